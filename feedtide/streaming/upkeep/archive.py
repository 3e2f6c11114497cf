"""Archive tables with one row per post, updated on redelivery or deletion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE
from feedtide.operators.frames import union_all
from feedtide.sinks.keyed_table import CopyOnWriteTable, MergeOnReadTable
from feedtide.sources.streams import SEVERAL
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.ledger import FirstSeenTable

_CONTENT_COLUMNS = ("ts", "user_id", "lang", "text")


class ArchiveJob(StreamJob):
    """Upserts each post's latest delivery, arrival time range and delivery count into ``archive``.

    A duplicate of a delivery can appear at any later time and must not be double-counted. A post
    can have too many arrival times to fit in one row, so they are kept in a separate state table.
    The result is independent of input order.
    """

    interval = MINUTE
    columns = ("post_id", "arrived_at", *_CONTENT_COLUMNS)

    def __init__(self, folders: JobFolders):
        super().__init__(folders)
        self._deliveries = FirstSeenTable(
            folders.checkpoint / "deliveries",
            "at BIGINT, post_id BIGINT",
            keys=["at", "post_id"],
        )
        self.archive = MergeOnReadTable(
            folders.output / "archive",
            """
            post_id BIGINT, ts TIMESTAMP, user_id BIGINT, lang STRING, text STRING,
            first_arrived_at TIMESTAMP, last_arrived_at TIMESTAMP, n_deliveries BIGINT
            """,
            _merge_latest_delivery,
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        arrived_at = F.col("arrived_at")
        deliveries = batch.select(
            F.unix_micros(arrived_at).alias("at"), "post_id"
        ).distinct()
        new_deliveries = self._deliveries.admit(deliveries, batch_id).withColumn(
            "n_deliveries", F.lit(1)
        )
        updates = batch.withColumns(
            {"first_arrived_at": arrived_at, "last_arrived_at": arrived_at}
        )
        self.archive.merge(union_all(updates, new_deliveries), batch_id)

    def result(self) -> DataFrame:
        return self.archive.read()


def _merge_latest_delivery(rows: DataFrame) -> DataFrame:
    return rows.groupBy("post_id").agg(
        *(F.max_by(name, "last_arrived_at").alias(name) for name in _CONTENT_COLUMNS),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )


class WithdrawalsJob(StreamJob):
    """Stores each post's first delivery in ``archive`` and applies delete notices.

    A deleted post is replaced by a tombstone with no content, which also suppresses the post if it
    arrives after its delete notice. Files that contained the post are rewritten. Both streams may
    be in any order.

    Each run purges the superseded files it wrote itself, at the latest once it has caught up.
    Superseded files from earlier runs are listed by ``archive.replaced_files()``.
    """

    interval = MINUTE
    columns = ("post_id", "arrived_at", "ts", "user_id", "text")
    notice_columns = ("post_id", "noticed_at")

    def __init__(self, folders: JobFolders, notices: DataFrame):
        super().__init__(folders)
        self._tombstones = notices.select(
            "post_id", F.col("noticed_at").alias("deleted_at")
        )
        self.archive = CopyOnWriteTable(
            folders.output / "archive",
            """
            post_id BIGINT, arrived_at TIMESTAMP, ts TIMESTAMP, user_id BIGINT, text STRING,
            deleted_at TIMESTAMP
            """,
            keys=["post_id"],
            combine=_deduplicate_with_tombstones,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return union_all(super().prepare(feed), self._tombstones)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.archive.merge(batch, batch_id)

    def catch_up(self, feed: DataFrame) -> DataFrame:
        archive = super().catch_up(feed)
        self.archive.purge()
        return archive

    def finish(self, feed: DataFrame) -> DataFrame:
        archive = super().finish(feed)
        self.archive.purge()
        return archive

    def result(self) -> DataFrame:
        return self.archive.read().drop("arrived_at")


def _deduplicate_with_tombstones(rows: DataFrame) -> DataFrame:
    deleted_at = F.min("deleted_at")
    content_cols = [
        F.when(deleted_at.isNull(), F.min_by(name, "arrived_at")).alias(name)
        for name in ("arrived_at", "ts", "user_id", "text")
    ]
    return rows.groupBy("post_id").agg(*content_cols, deleted_at.alias("deleted_at"))


def post_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through :class:`ArchiveJob` in batches and return the archive."""
    return ArchiveJob(JobFolders.in_scratch(spark)).replay(
        Tables(spark, data_dir), SEVERAL
    )


def archive_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and delete notices through :class:`WithdrawalsJob` and return the archive."""
    tables = Tables(spark, data_dir)
    with (
        tables.playback("posts", WithdrawalsJob.columns, SEVERAL) as feed,
        tables.playback(
            "delete_notices", WithdrawalsJob.notice_columns, SEVERAL
        ) as notices,
    ):
        return WithdrawalsJob(JobFolders.in_scratch(spark), notices.stream).play(
            feed, notices
        )
