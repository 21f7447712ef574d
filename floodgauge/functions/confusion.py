"""Confusion matrix and classification metrics for predictions against the `is_ddos` label."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, try_divide

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def confusion_counts(flagged: Column) -> list[Column]:
    """Return aggregates for the four confusion matrix cells, ignoring null predictions."""
    is_ddos = col("is_ddos")
    outcomes = (
        flagged & is_ddos,
        flagged & ~is_ddos,
        ~flagged & is_ddos,
        ~flagged & ~is_ddos,
    )
    return [
        count_if(outcome).alias(cell)
        for cell, outcome in zip(CONFUSION_CELLS, outcomes, strict=True)
    ]


def classification_metrics() -> dict[str, Column]:
    """Return precision, recall, specificity and F1. Each is null if its denominator is 0."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return {
        "precision_rate": try_divide(tp, tp + fp),
        "recall": try_divide(tp, tp + fn),
        "specificity": try_divide(tn, tn + fp),
        "f1": try_divide(2 * tp, 2 * tp + fp + fn),
    }


def balanced_accuracy() -> Column:
    """Return the mean of recall and specificity, or null if either class is empty."""
    metrics = classification_metrics()
    return (metrics["recall"] + metrics["specificity"]) / 2


def balanced_accuracy_sort_key() -> Column:
    """Return an integer sort key for balanced accuracy that preserves ties exactly.

    Keys are only comparable between confusion matrices computed on the same records.
    """
    tp, fp, fn, tn = (col(cell).cast("decimal(18, 0)") for cell in CONFUSION_CELLS)
    return tp * (tn + fp) + tn * (tp + fn)
