"""Publish posts to downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import is_english
from feedtide.operators.tracks import Track
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.programs.monitor import TRACK

# SQL equivalent of the published messages. Message IDs are omitted because they are arbitrary.
MESSAGES_SQL = """
SELECT post_id, arrived_at, text AS body, strlen(text)::INTEGER AS n_bytes
FROM posts
JOIN track_matches USING (post_id, arrived_at)
WHERE track_name = 'monitor' AND lang = 'en'
"""


class PublishJob(StreamJob):
    """Writes one message to ``outbox`` for each delivery of an English post that matches a track.

    A message has a unique ``message_id`` and the text as UTF-8 bytes in ``data``.
    """

    columns = ("post_id", "arrived_at", "lang", "text")

    def __init__(self, folders: JobFolders, terms: DataFrame, track: str = TRACK):
        super().__init__(folders)
        self._track = Track(terms, track)
        self.outbox = BatchFolderSink(
            folders.output / "outbox",
            "message_id STRING, post_id BIGINT, arrived_at TIMESTAMP, data BINARY",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return super().prepare(feed).filter(is_english())

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # IDs are generated by the task that writes them, and only one task attempt is committed.
        message_id = F.concat_ws("-", F.lit(batch_id), F.monotonically_increasing_id())
        messages = self._track.matching(batch).withColumns(
            {"message_id": message_id, "data": F.col("text").cast("binary")}
        )
        self.outbox.write(messages, batch_id)

    def result(self) -> DataFrame:
        return self.outbox.read().select(
            "message_id",
            "post_id",
            "arrived_at",
            F.col("data").cast("string").alias("body"),
            F.length("data").alias("n_bytes"),
        )


def publish_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`PublishJob` and read the outbox as a consumer."""
    tables = Tables(spark, data_dir)
    job = PublishJob(JobFolders.in_scratch(spark), tables.read("track_terms"))
    return job.finish(tables.stream("posts"))
