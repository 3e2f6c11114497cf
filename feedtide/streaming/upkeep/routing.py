"""Fan-out of one unfiltered feed to multiple subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, utc_date, utc_hour
from feedtide.operators.tracks import Tracks
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.tables import Tables
from feedtide.storage import Location
from feedtide.streaming.job import JobFolders, StreamJob

_ROUTED_SCHEMA = """
    track_name STRING, post_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, user_id BIGINT,
    lang STRING, text STRING, terms ARRAY<STRING>, track STRING
"""


class RoutingJob(StreamJob):
    """Writes each post to the ``track=<name>`` partition of every track it matches.

    ``terms`` lists the matched terms. The track name is also stored in the rows, because partition
    paths cannot represent every string, such as the empty string. Each micro-batch writes one file
    per track, so the trigger interval is one minute and :func:`compact_routed` compacts the files.
    """

    interval = MINUTE
    columns = ("post_id", "ts", "arrived_at", "user_id", "lang", "text")

    def __init__(self, folders: JobFolders, terms: DataFrame):
        super().__init__(folders)
        self._tracks = Tracks(terms)
        self.routed = BatchFolderSink(
            folders.output / "routed", _ROUTED_SCHEMA, partition_by=["track"]
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        routed = self._tracks.route(self._tracks.find_terms(batch))
        self.routed.write(routed.withColumn("track", F.col("track_name")), batch_id)

    def result(self) -> DataFrame:
        return self.routed.read().select("track_name", "post_id", "arrived_at", "terms")


def compact_routed(source: Location, target: Location) -> DataFrame:
    """Compact new micro-batches from ``source`` into ``target``, partitioned by track and hour.

    Each run atomically adds one directory named after its last micro-batch, so compaction is
    idempotent and safe while the job is running. Returns all rows of ``target``.
    """
    uncompacted = BatchFolderSink(source, _ROUTED_SCHEMA)
    compacted = BatchFolderSink(
        target, f"{_ROUTED_SCHEMA}, date DATE, hour INT", ["track", "date", "hour"]
    )
    last_compacted_id = max(compacted.batch_ids(), default=-1)
    pending_ids = [
        batch_id for batch_id in uncompacted.batch_ids() if batch_id > last_compacted_id
    ]
    if pending_ids:
        partition_columns = {
            "date": utc_date("arrived_at"),
            "hour": utc_hour("arrived_at"),
        }
        compacted.write(
            uncompacted.read_many(pending_ids).withColumns(partition_columns),
            pending_ids[-1],
        )
    return compacted.read()


def track_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`RoutingJob` and return each track's routed posts."""
    tables = Tables(spark, data_dir)
    job = RoutingJob(JobFolders.in_scratch(spark), tables.read("track_terms"))
    return job.finish(tables.stream("posts"))
