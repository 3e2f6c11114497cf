"""Deduplicate feed deliveries into posts.

The feed redelivers some posts, sometimes with a different language or no text. Analyses that count
posts use the earliest delivery. Extract only what is needed from the text before calling these
functions to reduce shuffle size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import is_english


def deduplicate_posts(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``post_id``, ``arrived_at`` and ``columns`` from each post's earliest delivery.

    Deliveries of a post with the same timestamp are identical, so ties can be broken arbitrarily.
    """
    projected = deliveries.select("post_id", "arrived_at", *columns)
    return projected.groupBy("post_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        *(F.min_by(name, "arrived_at").alias(name) for name in projected.columns[2:]),
    )


def deduplicate_english_posts(
    deliveries: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like :func:`deduplicate_posts`, but keep only posts whose earliest delivery is in English."""
    posts = deduplicate_posts(deliveries, is_english().alias("is_english"), *columns)
    return posts.filter("is_english").drop("is_english")


def mask_text_unless(deliveries: DataFrame, condition: Column) -> DataFrame:
    """Null out ``text`` unless ``condition`` holds, to avoid tokenizing rows dropped later.

    Filtering them before deduplication would make a redelivery look like the post's first delivery.
    """
    return deliveries.withColumn("text", F.when(condition, F.col("text")))
