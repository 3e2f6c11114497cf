"""Incremental hashtag counts from raw feed lines, with retractions for deleted posts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, from_epoch_seconds, period_start_epoch
from feedtide.functions.text import hashtags
from feedtide.operators.frames import conformed, union_all
from feedtide.operators.joins import filter_by_keys
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sinks.keyed_table import CopyOnWriteTable, MergeOnReadTable
from feedtide.sources.raw_lines import (
    KEEP_ALIVE,
    NOTICE_KINDS,
    POST,
    has_string_text,
    parse_lines,
)
from feedtide.sources.streams import SEVERAL
from feedtide.sources.tables import Tables
from feedtide.storage import cached
from feedtide.streaming.carry import BatchStateTable
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.supervision import run_concurrently

_POSTS_SCHEMA = """
    post_id BIGINT,
    first STRUCT<
        arrived_at: TIMESTAMP, line_id: BIGINT, minute: BIGINT, user_id: BIGINT,
        hashtags: ARRAY<STRING>
    >,
    is_withdrawn BOOLEAN
"""
_USAGE_KEYS = ["minute", "hashtag", "user_id"]
_USAGE_SCHEMA = "minute BIGINT, hashtag STRING, user_id BIGINT, n BIGINT"
_COUNT_KEYS = ["minute_start", "hashtag"]


class RawFeedCountsJob(StreamJob):
    """Maintains usage and distinct author counts per hashtag and event-time minute in ``counts``.

    Posts are deduplicated to their earliest line. A delete notice retracts a post, whichever of the
    two is read first. ``changes`` is a changelog of deltas that consumers can sum to get the counts.
    Lines that are not posts, notices or keep-alives go to ``quarantine``. The result is independent
    of input order.
    """

    interval = 10
    columns = ("line_id", "arrived_at", "payload")

    def __init__(self, folders: JobFolders):
        super().__init__(folders)
        self._posts = MergeOnReadTable(
            folders.checkpoint / "posts", _POSTS_SCHEMA, _deduplicate_with_tombstones
        )
        self._uses = MergeOnReadTable(
            folders.checkpoint / "uses",
            _USAGE_SCHEMA,
            partial(_sum_nonzero_by_key, _USAGE_KEYS),
        )
        self._deltas = BatchStateTable(
            folders.checkpoint / "deltas", f"{_USAGE_SCHEMA}, n_authors BIGINT"
        )
        key_schema = "minute_start TIMESTAMP, hashtag STRING"
        self.counts = CopyOnWriteTable(
            folders.output / "counts",
            f"{key_schema}, n BIGINT, n_authors BIGINT",
            _COUNT_KEYS,
            partial(_sum_nonzero_by_key, _COUNT_KEYS),
        )
        self.changes = BatchFolderSink(
            folders.output / "changes", f"{key_schema}, change BIGINT"
        )
        self.quarantine = BatchFolderSink(
            folders.output / "quarantine",
            "line_id BIGINT, payload STRING, reason STRING",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Deltas are saved first, as they cannot be recomputed after a merge."""
        kind = F.col("kind")
        with cached(_classify_lines(batch)) as lines:
            rejected = lines.filter(~kind.isin(POST, KEEP_ALIVE, *NOTICE_KINDS))
            self.quarantine.write(rejected.withColumn("reason", kind), batch_id)
            post_updates = conformed(
                lines.filter(F.col("post_id").isNotNull()), _POSTS_SCHEMA
            )
            with cached(self._use_deltas(post_updates)) as usage_deltas:
                deltas = self._deltas.leave(self._with_authors(usage_deltas), batch_id)
            count_deltas = deltas.select(
                from_epoch_seconds("minute").alias("minute_start"),
                "hashtag",
                "n",
                "n_authors",
            )
            changes = _sum_nonzero_by_key(_COUNT_KEYS, count_deltas).withColumnRenamed(
                "n", "change"
            )
            writes = [
                partial(self._posts.merge, post_updates, batch_id),
                partial(self._uses.merge, deltas, batch_id),
                partial(self.counts.merge, count_deltas, batch_id),
                partial(self.changes.write, changes, batch_id),
            ]
            run_concurrently(batch.sparkSession, writes)

    def _use_deltas(self, post_updates: DataFrame) -> DataFrame:
        """Return the net change in hashtag usage from applying ``post_updates``."""
        before = filter_by_keys(self._posts.read(), post_updates.select("post_id"))
        after = _deduplicate_with_tombstones(before.unionByName(post_updates))
        signed = union_all(
            after.withColumn("n", F.lit(1)), before.withColumn("n", F.lit(-1))
        )
        hashtag = F.explode("first.hashtags").alias("hashtag")
        return _sum_nonzero_by_key(
            _USAGE_KEYS, signed.select("first.minute", "first.user_id", "n", hashtag)
        )

    def _with_authors(self, deltas: DataFrame) -> DataFrame:
        """Add ``n_authors``: +1 when a user's count rises from zero, -1 when it drops to zero."""
        stored = filter_by_keys(
            self._uses.read(), deltas.select(*_USAGE_KEYS)
        ).withColumnRenamed("n", "had")
        previous_count = F.zeroifnull("had")
        author_delta = F.signum(previous_count + F.col("n")) - F.signum(previous_count)
        return deltas.join(stored, _USAGE_KEYS, "left").withColumn(
            "n_authors", author_delta
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` and extract post state from posts and delete notices."""
    kind = F.col("kind")
    is_post = kind == POST
    is_delete = kind == "delete"
    post_id = F.when(is_post, F.col("post_id")).when(
        is_delete, F.col("deleted_post_id")
    )
    minute = period_start_epoch("ts", MINUTE)
    delivery = F.struct("arrived_at", "line_id", minute, "user_id", hashtags("text"))
    return (
        parse_lines(lines)
        .withColumn(
            "kind", F.when(is_post & ~has_string_text(), "no_text").otherwise(kind)
        )
        .select(
            "line_id",
            "kind",
            F.when(~is_post, F.col("payload")).alias("payload"),
            post_id.alias("post_id"),
            F.when(is_post, delivery).alias("first"),
            is_delete.alias("is_withdrawn"),
        )
    )


def _deduplicate_with_tombstones(posts: DataFrame) -> DataFrame:
    is_deleted = F.bool_or("is_withdrawn")
    first_delivery = F.when(~is_deleted, F.min("first"))
    return posts.groupBy("post_id").agg(
        first_delivery.alias("first"), is_deleted.alias("is_withdrawn")
    )


def _sum_nonzero_by_key(keys: list[str], rows: DataFrame) -> DataFrame:
    """Sum all non-key columns by ``keys``, dropping groups whose ``n`` sums to zero."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums).filter(F.col("n") != 0)


def raw_feed_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored raw lines through :class:`RawFeedCountsJob` and return its counts."""
    job = RawFeedCountsJob(JobFolders.in_scratch(spark))
    with Tables(spark, data_dir).playback("feed_lines", job.columns, SEVERAL) as lines:
        return job.play(lines)
