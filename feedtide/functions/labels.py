"""The three sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


def score_to_label(score: Column) -> Column:
    """Map the sign of ``score`` to a sentiment label."""
    return F.when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def label_counts(*labels: str) -> list[Column]:
    """Return aggregates ``n_positive``, ``n_negative``, ... that count rows by ``sentiment``."""
    return [
        F.count_if(F.col("sentiment") == label).alias(f"n_{label.lower()}")
        for label in labels
    ]
