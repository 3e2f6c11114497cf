"""An incrementally loaded reporting table of label counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    MINUTE,
    period_end_epoch,
    from_epoch_seconds,
    period_start,
)
from feedtide.operators.frames import scalar
from feedtide.operators.joins import filter_by_keys
from feedtide.operators.lexicon import Lexicon
from feedtide.sinks.keyed_table import CopyOnWriteTable
from feedtide.sources.tables import Tables
from feedtide.storage import Location, checkpointed, new_scratch_location


class LabelCountTable:
    """Counts of English posts by event-time minute and label.

    Each load covers an arrival window and adds the posts that first arrived in it to their
    event-time minute, however late they are. The table version is the high-water mark: the end of
    the last completed load, in epoch seconds. Data and progress are therefore committed atomically.
    """

    def __init__(
        self, location: Location, lexicon: Lexicon, load_seconds: int = 30 * MINUTE
    ):
        self._lexicon = lexicon
        self._load_seconds = load_seconds
        self.table = CopyOnWriteTable(
            location,
            """
            minute_start TIMESTAMP, sentiment STRING, n BIGINT, n_loads BIGINT,
            last_load_end TIMESTAMP
            """,
            keys=["minute_start", "sentiment"],
            combine=_add_up,
        )

    def load(
        self,
        deliveries: DataFrame,
        through: int | None = None,
        max_loads: int | None = None,
        feed_has_ended: bool = False,
    ) -> list[int]:
        """Run pending loads in order, up to ``max_loads`` if given, and return their end times.

        A load is never rerun, so it runs only once its window is complete: when the window ends by
        ``through`` (epoch seconds, defaulting to the latest arrival), or when the feed has ended.
        """
        high_water_mark = self.table.version()
        pending = (
            deliveries
            if high_water_mark is None
            else deliveries.filter(~_arrived_before(high_water_mark))
        )
        if through is None and not feed_has_ended:
            through = scalar(pending, F.unix_seconds(F.max("arrived_at")), default=0)
        if through is not None:
            pending = pending.filter(
                _arrived_before(through - through % self._load_seconds)
            )
        minute = period_start("ts", MINUTE).alias("minute_start")
        posts = self._lexicon.labelled_posts(pending, minute)
        if high_water_mark is not None:
            posts = checkpointed(posts)
            already_loaded = filter_by_keys(
                deliveries.filter(_arrived_before(high_water_mark)),
                posts.select("post_id"),
            )
            posts = posts.join(
                already_loaded.select("post_id").distinct(), "post_id", "left_anti"
            )
        return self._merge_by_load(posts, max_loads)

    def _merge_by_load(self, posts: DataFrame, max_loads: int | None) -> list[int]:
        load_end = period_end_epoch("arrived_at", self._load_seconds).alias("load_end")
        increments = (
            posts.groupBy(load_end, "minute_start", "sentiment")
            .agg(F.count("*").alias("n"))
            .withColumns(
                {"n_loads": F.lit(1), "last_load_end": from_epoch_seconds("load_end")}
            )
        )
        staging = new_scratch_location(posts.sparkSession, "increments")
        try:
            increments.write.partitionBy("load_end").parquet(staging.path)
            load_ends = sorted(int(name.partition("=")[2]) for name in staging.names())[
                :max_loads
            ]
            for end in load_ends:
                self.table.merge(
                    staging.spark.read.parquet((staging / f"load_end={end}").path), end
                )
            return load_ends
        finally:
            staging.discard()


def _arrived_before(epoch_second: int) -> Column:
    return F.col("arrived_at") < from_epoch_seconds(epoch_second)


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("minute_start", "sentiment").agg(
        F.sum("n").alias("n"),
        F.sum("n_loads").alias("n_loads"),
        F.max("last_load_end").alias("last_load_end"),
    )


def sentiment_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored feed into a new :class:`LabelCountTable` in 30-minute increments."""
    tables = Tables(spark, data_dir)
    counts = LabelCountTable(
        new_scratch_location(spark, "label-counts"), tables.lexicon()
    )
    counts.load(tables.posts(), feed_has_ended=True)
    return counts.table.read()
