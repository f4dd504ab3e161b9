"""Confusion matrix counts and derived metrics for binary classification.

The counts are additive, so they can be aggregated in stages before computing the metrics.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, get

from tickloom.functions.numeric import ratio_or_zero

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def positive_class_value(array_col: str) -> Column:
    """Return the positive-class element of a ``[down, up]`` array, or null if it is missing."""
    return get(array_col, 1)


def has_binary_label() -> Column:
    return (col("label") == 0) | (col("label") == 1)


def confusion_counts(predicted_class: Column) -> list[Column]:
    """Return ``tp, fp, fn, tn`` aggregates, ignoring rows with a non-binary class or ``label``."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return [
        count_if((predicted_class == predicted) & (col("label") == label)).alias(name)
        for name, (predicted, label) in cells.items()
    ]


def accuracy() -> Column:
    """Compute accuracy from the confusion counts, or 0 if all counts are zero."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return ratio_or_zero(tp + tn, tp + fp + fn + tn)


def positive_f1() -> Column:
    """Compute the F1 score of the positive class, as used in backtest reports."""
    tp, fp, fn, _ = map(col, CONFUSION_COLUMNS)
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def weighted_f1(positives: Column, negatives: Column) -> Column:
    """Compute the support-weighted F1 score of both classes, as used in the metrics log."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    positive_term = positives * ratio_or_zero(2 * tp, positives + tp + fp)
    negative_term = negatives * ratio_or_zero(2 * tn, negatives + tn + fn)
    return ratio_or_zero(positive_term + negative_term, positives + negatives)


def squared_error(probability: Column) -> Column:
    """Compute the per-row squared error, whose mean is the Brier score."""
    return F.pow(probability - col("label"), 2)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
