"""Ground-truth labels derived from reader ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.labels import LABELS


def get_majority_labels(ratings: DataFrame) -> DataFrame:
    """Return ``post_id`` and its majority-vote label, ``truth``.

    Verdicts outside ``LABELS`` are ignored, and posts without a strict majority are dropped.
    """
    verdict = F.col("verdict")
    threshold = F.count("*") / 2
    majority_exprs = [
        F.when(F.count_if(verdict == label) > threshold, label) for label in LABELS
    ]
    return (
        ratings.filter(verdict.isin(*LABELS))
        .groupBy("post_id")
        .agg(F.coalesce(*majority_exprs).alias("truth"))
        .dropna()
    )
