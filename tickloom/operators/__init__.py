"""DataFrame-to-DataFrame transformations.

Operators take no file paths. Most are lazy; a few eagerly compute input statistics or materialize
a small intermediate result.
"""
