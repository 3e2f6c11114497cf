"""Forecast each track's post count for the next minute."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start_epoch
from feedtide.operators.frames import scalar
from feedtide.operators.tracks import Tracks
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed

LEVEL_MINUTES = 30
TUNING_MINUTES = 60
PERSISTENCE_GRID = (0.2, 0.4, 0.6, 0.8, 1.0)


def count_posts_per_minute(
    deliveries: DataFrame, tracks: Tracks, start_epoch: int, end_epoch: int
) -> DataFrame:
    """Count posts per track and ``minute`` as ``n``, filling gaps with zero.

    The bounds are inclusive and given in epoch seconds. A track is included if it matches any
    delivery, even one outside this range.
    """
    counts = (
        tracks.route(tracks.find_terms(deliveries))
        .groupBy("track_name", period_start_epoch("arrived_at", MINUTE).alias("minute"))
        .agg(F.count("*").alias("n"))
        .transform(checkpointed)
    )
    minutes = F.explode(F.sequence(F.lit(start_epoch), F.lit(end_epoch), F.lit(MINUTE)))
    grid = counts.select("track_name").distinct().withColumn("minute", minutes)
    return grid.join(counts, ["track_name", "minute"], "left").fillna(0)


def with_forecast(series: DataFrame) -> DataFrame:
    """Add ``previous_n`` and ``forecast``, both computed from earlier minutes only.

    The forecast is the track's level (its rolling median) plus a fraction of the previous minute's
    deviation from it. That deviation is noise for a sparse track but signal for a busy one, so each
    track uses the persistence coefficient with the lowest absolute error over the last hour.
    """
    track_window = Window.partitionBy("track_name").orderBy("minute")
    level = F.col("level")
    previous = F.col("previous_n")
    candidates = [
        F.rint(level + persistence * (previous - level))
        for persistence in PERSISTENCE_GRID
    ]
    tuning_window = track_window.rowsBetween(-TUNING_MINUTES, -1)
    scored_candidates = [
        F.struct(
            F.sum(F.abs(candidate - F.col("n"))).over(tuning_window).alias("error"),
            F.lit(tie_breaker).alias("preference"),
            candidate.alias("guess"),
        )
        for tie_breaker, candidate in enumerate(candidates)
    ]
    rolling_median = F.percentile("n", 0.5).over(
        track_window.rowsBetween(-LEVEL_MINUTES, -1)
    )
    return (
        series.withColumn("previous_n", F.lag("n", default=0).over(track_window))
        .withColumn("level", F.zeroifnull(rolling_median))
        .withColumn("forecast", F.least(*scored_candidates)["guess"])
        .drop("level")
    )


def backtest(
    deliveries: DataFrame, tracks: Tracks, test_minutes: int = 60
) -> DataFrame:
    """Return each track's forecast and actual counts for the feed's last ``test_minutes``."""
    test_end = scalar(
        deliveries, period_start_epoch(F.max("arrived_at"), MINUTE), default=0
    )
    test_start = test_end - (test_minutes - 1) * MINUTE
    history_start = test_start - (LEVEL_MINUTES + TUNING_MINUTES) * MINUTE
    minute_start = F.timestamp_seconds("minute").alias("minute_start")
    return (
        with_forecast(
            count_posts_per_minute(deliveries, tracks, history_start, test_end)
        )
        .filter(F.col("minute") >= test_start)
        .select("track_name", minute_start, "n", "previous_n", "forecast")
    )


def learned_track_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute-ahead forecasts and actual counts for each track over the last hour."""
    tables = Tables(spark, data_dir)
    return backtest(tables.posts(), tables.tracks())
