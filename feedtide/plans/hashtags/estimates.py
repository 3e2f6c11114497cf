"""Approximate distinct counts of hashtags and accounts using mergeable sketches.

Theta sketches are exact up to their size and within about 1.6% beyond it. Unlike HyperLogLog
sketches, their estimate does not depend on the order in which rows or sketches are combined.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, period_start
from feedtide.operators.hashtags import explode_hashtags
from feedtide.operators.sliding import (
    LONG_WINDOW_SECONDS,
    explode_windows,
    first_window_end,
    lasting,
)
from feedtide.sources.tables import Tables
from feedtide.storage import new_scratch_location, materialize

# A sketch keeps 2 ** 12 hashes at most, which is 32 KiB.
LOG_SKETCH_SIZE = 12


def estimate_window_totals(
    deliveries: DataFrame, window_seconds: int = LONG_WINDOW_SECONDS
) -> DataFrame:
    """Count hashtag uses and estimate distinct hashtags and accounts per sliding arrival window.

    Each pane is sketched once, and a window is the union of its panes' sketches.
    """
    panes = (
        explode_hashtags(deliveries, "user_id", first_window_end("arrived_at"))
        .groupBy("since")
        .agg(
            F.count("*").alias("n"),
            _sketch_agg("hashtag").alias("tags"),
            _sketch_agg("user_id").alias("authors"),
        )
    )
    # Adjacent panes share most of their windows, so co-locate them to merge sketches map-side.
    colocated_panes = panes.repartition(F.floor(F.col("since") / (5 * window_seconds)))
    return (
        explode_windows(lasting(colocated_panes, window_seconds))
        .groupBy("window_end")
        .agg(
            F.sum("n").alias("n"),
            F.theta_sketch_estimate(_sketch_union_agg("tags")).alias("approx_tags"),
            F.theta_sketch_estimate(_sketch_union_agg("authors")).alias(
                "approx_authors"
            ),
        )
    )


def build_audience_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a storable ``authors`` sketch for each hashtag and event-time hour."""
    return (
        explode_hashtags(
            deliveries, "user_id", period_start("ts", HOUR).alias("hour_start")
        )
        .groupBy("hashtag", "hour_start")
        .agg(_sketch_agg("user_id").alias("authors"))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct accounts for each hashtag."""
    running_window = Window.partitionBy("hashtag").orderBy("hour_start")
    return sketches.select(
        "hashtag",
        "hour_start",
        F.theta_sketch_estimate("authors").alias("approx_authors"),
        F.theta_sketch_estimate(
            _sketch_union_agg("authors").over(running_window)
        ).alias("approx_authors_so_far"),
    )


def _sketch_agg(column: str) -> Column:
    return F.theta_sketch_agg(column, LOG_SKETCH_SIZE)


def _sketch_union_agg(column: str) -> Column:
    return F.theta_union_agg(column, LOG_SKETCH_SIZE)


def approx_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hashtags and accounts per 60-second window in fixed memory."""
    return estimate_window_totals(Tables(spark, data_dir).posts())


def approx_hashtag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's hourly and cumulative audience from materialized hourly sketches."""
    sketches = build_audience_sketches(Tables(spark, data_dir).posts())
    return estimate_audiences(
        materialize(sketches, new_scratch_location(spark, "audience-sketches"))
    )
