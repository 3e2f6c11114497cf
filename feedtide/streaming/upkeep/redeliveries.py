"""Streaming deduplication of redelivered posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import MICROS_PER_SECOND, MINUTE, period_start_epoch
from feedtide.operators.frames import union_all
from feedtide.operators.joins import filter_by_keys
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.tables import Tables
from feedtide.storage import cached
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.slices import TimeSliceStore

_CONTENT_COLUMNS = ("user_id", "lang", "text")


class RedeliveryFilterJob(StreamJob):
    """Writes a delivery to ``passed`` unless its post was last seen within ``ttl_seconds``.

    Every delivery, emitted or dropped, refreshes the post's TTL, and expired state is evicted.
    ``dropDuplicatesWithinWatermark`` neither refreshes the TTL nor keeps a post's earliest row.
    Input must be in arrival order.
    """

    interval = 10
    columns = ("post_id", "arrived_at", *_CONTENT_COLUMNS)

    def __init__(self, folders: JobFolders, ttl_seconds: int = 10 * MINUTE):
        super().__init__(folders)
        self._memory_seconds = ttl_seconds
        self._seen = TimeSliceStore(
            folders.checkpoint / "seen", "post_id BIGINT, at BIGINT"
        )
        self.passed = BatchFolderSink(
            folders.output / "passed",
            "post_id BIGINT, arrived_at TIMESTAMP, user_id BIGINT, lang STRING, text STRING",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch, shuffling only the state of posts that reappear in it."""
        ttl_micros = self._memory_seconds * MICROS_PER_SECOND
        arrival_micros = F.unix_micros("arrived_at")
        with cached(self._slots(batch)) as buckets:
            earliest, latest = buckets.agg(F.min(arrival_micros), F.max("at")).first()
            if earliest is None:
                return
            matched_state = filter_by_keys(
                self._seen.before(batch_id, earliest - ttl_micros),
                buckets.select("post_id"),
            )
            last_seen = F.lag("at").over(
                Window.partitionBy("post_id").orderBy("arrived_at", "at")
            )
            should_emit = F.coalesce(
                arrival_micros - last_seen > ttl_micros, arrival_micros.isNotNull()
            )
            flagged = union_all(buckets, matched_state).withColumn(
                "passes", should_emit
            )
            self.passed.write(flagged.filter("passes"), batch_id)
            self._seen.add(buckets.filter(F.col("at") >= latest - ttl_micros), batch_id)

    def _slots(self, deliveries: DataFrame) -> DataFrame:
        """Aggregate by post and TTL-sized time bucket. Only a bucket's first row can be emitted."""
        bucket = period_start_epoch("arrived_at", self._memory_seconds).alias("slot")
        return deliveries.groupBy("post_id", bucket).agg(
            F.min("arrived_at").alias("arrived_at"),
            F.unix_micros(F.max("arrived_at")).alias("at"),
            *(F.min_by(name, "arrived_at").alias(name) for name in _CONTENT_COLUMNS),
        )

    def result(self) -> DataFrame:
        return self.passed.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through :class:`RedeliveryFilterJob` and return deduplicated posts."""
    return RedeliveryFilterJob(JobFolders.in_scratch(spark)).replay(
        Tables(spark, data_dir)
    )
