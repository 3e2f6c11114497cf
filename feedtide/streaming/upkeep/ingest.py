"""Ingestion of raw feed lines into a typed posts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import utc_date, utc_hour
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.raw_lines import (
    KEEP_ALIVE,
    NOTICE_FIELDS,
    NOTICE_KINDS,
    POST,
    POST_FIELDS,
    JsonField,
    parse_lines,
)
from feedtide.sources.tables import Tables
from feedtide.storage import cached
from feedtide.streaming.job import JobFolders, StreamJob

_LINE_SCHEMA = "line_id BIGINT, arrived_at TIMESTAMP"


class IngestJob(StreamJob):
    """Routes raw lines to ``posts``, ``notices`` or ``quarantine``, skipping keep-alives.

    Posts are partitioned by UTC arrival date and hour. Quarantined lines retain their payload and
    record a rejection reason, so they can be reprocessed once the failure is diagnosed.
    """

    interval = 30
    columns = ("line_id", "connection_id", "arrived_at", "payload")

    def __init__(self, folders: JobFolders):
        super().__init__(folders)
        self.posts = BatchFolderSink(
            folders.output / "posts",
            f"{_LINE_SCHEMA}, {_fields_to_ddl(POST_FIELDS)}, date DATE, hour INT",
            partition_by=["date", "hour"],
        )
        self.notices = BatchFolderSink(
            folders.output / "notices",
            f"{_LINE_SCHEMA}, connection_id BIGINT, kind STRING, payload STRING, "
            f"{_fields_to_ddl(NOTICE_FIELDS)}",
        )
        self.quarantine = BatchFolderSink(
            folders.output / "quarantine",
            f"{_LINE_SCHEMA}, payload STRING, reason STRING",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        kind = F.col("kind")
        partition_cols = {
            "date": utc_date("arrived_at"),
            "hour": utc_hour("arrived_at"),
        }
        parsed = parse_lines(batch).withColumn(
            "payload", F.when(kind != POST, F.col("payload"))
        )
        with cached(parsed):
            self.posts.write(
                parsed.filter(kind == POST).withColumns(partition_cols), batch_id
            )
            self.notices.write(parsed.filter(kind.isin(*NOTICE_KINDS)), batch_id)
            rejected = parsed.filter(~kind.isin(POST, KEEP_ALIVE, *NOTICE_KINDS))
            self.quarantine.write(rejected.withColumn("reason", kind), batch_id)

    def result(self) -> DataFrame:
        return self.posts.read().drop("date", "hour")


def _fields_to_ddl(fields: dict[str, JsonField]) -> str:
    return ", ".join(f"{name} {field.sql_type}" for name, field in fields.items())


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored raw lines through :class:`IngestJob` and return the valid posts."""
    lines = Tables(spark, data_dir).stream("feed_lines")
    return IngestJob(JobFolders.in_scratch(spark)).finish(lines)
