"""Game outcome labels and log loss."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log, when

MIN_PROBABILITY = 1e-6


def line_label(margin: Column) -> Column:
    """Return 1 if the result beat the line, 0 if it fell short, and null for a push or a missing result."""
    return when(margin > 0, 1).when(margin < 0, 0)


def win_label(margin: Column, tie_is_push: bool = False) -> Column:
    """Return 1 for a home win and 0 for an away win. A tie is 0, or null if ``tie_is_push`` is set."""
    return line_label(margin) if tie_is_push else (margin > 0).cast("int")


def log_loss(probability: Column, label: Column) -> Column:
    """Return the negative log probability of the observed label, clipping at ``MIN_PROBABILITY`` to keep it finite."""
    label_probability = when(label == 1, probability).otherwise(1 - probability)
    return -log(greatest(label_probability, lit(MIN_PROBABILITY)))
