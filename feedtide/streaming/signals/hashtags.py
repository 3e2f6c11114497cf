"""Streaming hashtag metrics: running totals, activity sessions and hourly heavy hitters."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
)
from feedtide.functions.text import distinct_hashtags
from feedtide.operators.hashtags import explode_hashtags
from feedtide.sinks.keyed_table import CopyOnWriteTable, MergeOnReadTable
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, Stage, StreamJob, wrap_stateful_writer


class HashtagTotalsJob(StreamJob):
    """Maintains each hashtag's count, first and last arrival time and decayed count in ``totals``.

    The ``heat`` column is an exponentially decayed count: each occurrence adds 1, and the value
    halves every ``half_life_seconds``. It is stored as of the latest occurrence, so a row is only
    updated when its hashtag appears. The result is independent of input order.
    """

    interval = MINUTE
    columns = ("arrived_at", "text")

    def __init__(self, folders: JobFolders, half_life_seconds: int = MINUTE):
        super().__init__(folders)
        self._half_life_seconds = half_life_seconds
        self.totals = MergeOnReadTable(
            folders.output / "totals",
            """
            hashtag STRING, n BIGINT, first_arrived_at TIMESTAMP, last_arrived_at TIMESTAMP,
            heat DOUBLE
            """,
            self._add_up,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return explode_hashtags(
            feed,
            F.lit(1).alias("n"),
            F.col("arrived_at").alias("first_arrived_at"),
            F.col("arrived_at").alias("last_arrived_at"),
            F.lit(1.0).alias("heat"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch, batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        """Aggregate partial totals into one row per hashtag.

        Decayed counts can only be summed at a common reference time, and the latest occurrence is
        not known up front. They are first rescaled to the start of a block of 64 half-lives, which
        avoids a join and cannot overflow. Each of a hashtag's few blocks is then rescaled to its
        latest occurrence.
        """
        aggregations = [
            F.sum("n").alias("n"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        ]
        return (
            df.withColumn(
                "block", period_start("last_arrived_at", 64 * self._half_life_seconds)
            )
            .groupBy("hashtag", "block")
            .agg(
                *aggregations,
                F.sum(self._heat("last_arrived_at", "block")).alias("heat"),
            )
            .withColumn(
                "last_use", F.max("last_arrived_at").over(Window.partitionBy("hashtag"))
            )
            .groupBy("hashtag")
            .agg(*aggregations, F.sum(self._heat("block", "last_use")).alias("heat"))
            .withColumn("heat", F.least(F.greatest("heat", F.lit(1.0)), "n"))
        )

    def _heat(self, from_time: str, to_time: str) -> Column:
        half_lives = micros_between(from_time, to_time) / (
            self._half_life_seconds * MICROS_PER_SECOND
        )
        return F.col("heat") * F.pow(0.5, half_lives)

    def result(self) -> DataFrame:
        return self.totals.read()


class HashtagSessionsJob(StreamJob):
    """Sessionizes hashtag activity into ``waves``, with an inactivity gap of ``quiet_seconds``.

    A gap of exactly that length continues the session. A late row can extend a session or merge
    two, so the result is independent of input order.
    """

    interval = 10
    columns = ("arrived_at", "text", "repost_of_id")

    def __init__(self, folders: JobFolders, gap_seconds: int = MINUTE):
        super().__init__(folders)
        self._quiet_seconds = gap_seconds
        self.waves = MergeOnReadTable(
            folders.output / "waves",
            """
            hashtag STRING, first_arrived_at TIMESTAMP, last_arrived_at TIMESTAMP, n BIGINT,
            n_reposts BIGINT
            """,
            self._joined,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            F.explode(distinct_hashtags("text")).alias("hashtag"),
            F.col("arrived_at").alias("first_arrived_at"),
            F.col("arrived_at").alias("last_arrived_at"),
            F.lit(1).alias("n"),
            F.col("repost_of_id").isNotNull().cast("int").alias("n_reposts"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.waves.merge(batch, batch_id)

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``gap_seconds`` apart.

        Sessions that start in the same gap-sized time bucket always merge. They are pre-aggregated
        before the shuffle, which reduces even a hot key to one row per bucket.
        """
        aggregations = [
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
            F.sum("n").alias("n"),
            F.sum("n_reposts").alias("n_reposts"),
        ]
        hashtag_window = Window.partitionBy("hashtag").orderBy("first_arrived_at")
        previous_end = F.max("last_arrived_at").over(
            hashtag_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_gap = (
            micros_between(previous_end, "first_arrived_at")
            > self._quiet_seconds * MICROS_PER_SECOND
        )
        return (
            sessions.groupBy(
                "hashtag", period_start("first_arrived_at", self._quiet_seconds)
            )
            .agg(*aggregations)
            .withColumn("follows_gap", follows_gap)
            .withColumn("wave", F.count_if("follows_gap").over(hashtag_window))
            .groupBy("hashtag", "wave")
            .agg(*aggregations)
            .drop("wave")
        )

    def result(self) -> DataFrame:
        return self.waves.read()


class HashtagHeavyHittersJob(StreamJob):
    """Tracks the hashtags with at least ``min_share`` of each hour's occurrences in ``hours``.

    The only state is one frequent-items sketch per hour, with ``sketch_size`` entries regardless of
    hashtag cardinality. Counts are overestimated by at most 3.5 / ``sketch_size`` of the hourly
    total. Input may be in any order.
    """

    interval = 10
    columns = ("arrived_at", "text")

    def __init__(
        self, folders: JobFolders, min_share: float = 0.004, sketch_size: int = 10_000
    ):
        super().__init__(folders)
        self._min_share = min_share
        self._counters = sketch_size
        self.hours = CopyOnWriteTable(
            folders.output / "hours",
            """
            hour_start TIMESTAMP, top ARRAY<STRUCT<hashtag: STRING, approx_n: BIGINT>>,
            n_total BIGINT
            """,
            keys=["hour_start"],
        )

    def stages(self, feed: DataFrame) -> list[Stage]:
        # At most 1 / min_share hashtags can reach the threshold; double that for overestimates.
        top_k = min(math.ceil(2 / self._min_share), self._counters)
        hourly_counts = (
            explode_hashtags(feed, period_start("arrived_at", HOUR).alias("hour_start"))
            .groupBy("hour_start")
            .agg(
                F.expr(f"approx_top_k(hashtag, {top_k}, {self._counters})").alias(
                    "top"
                ),
                F.count("*").alias("n_total"),
            )
        )
        return [
            Stage(
                "hours", hourly_counts, wrap_stateful_writer(self.write), mode="update"
            )
        ]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return (
            self.hours.read()
            .select("hour_start", F.inline("top"), "n_total")
            .filter(F.col("approx_n") >= self._min_share * F.col("n_total"))
        )


def stream_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`HashtagTotalsJob` and return the totals."""
    feed = Tables(spark, data_dir).stream("posts")
    return HashtagTotalsJob(JobFolders.in_scratch(spark)).finish(feed)


def stream_hashtag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`HashtagSessionsJob` and return all sessions."""
    feed = Tables(spark, data_dir).stream("posts")
    return HashtagSessionsJob(JobFolders.in_scratch(spark)).finish(feed)


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`HashtagHeavyHittersJob` and return its estimates."""
    feed = Tables(spark, data_dir).stream("posts")
    return HashtagHeavyHittersJob(JobFolders.in_scratch(spark)).finish(feed)
