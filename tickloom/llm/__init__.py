"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. They select the
columns they need before adding their own, so extra input columns cannot cause name collisions.
"""

from tickloom.numpy_tasks import register_pickle_by_value

register_pickle_by_value(__name__)
