"""Time-bounded streaming join of replies to their parent posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    millis_between,
    add_seconds,
)
from feedtide.operators.frames import scalar, union_all
from feedtide.operators.joins import filter_by_keys, salted_join
from feedtide.operators.lexicon import Lexicon
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.ledger import FirstSeenTable


class ReplyPairsJob(StreamJob):
    """Appends each reply-parent pair and its scores to ``pairs`` once both posts have arrived.

    The reply must be created within ``max_delay_seconds`` after its parent, and the two must arrive
    within ``max_wait_seconds`` of each other, in either order. Posts are deduplicated to their
    first delivery, however late a duplicate arrives. A stream-stream join would evict that state,
    so a small record per post is kept in a state table. The feed must be in arrival order.
    """

    interval = MINUTE
    columns = ("post_id", "ts", "arrived_at", "reply_to_id", "text")

    def __init__(
        self,
        folders: JobFolders,
        lexicon: Lexicon,
        max_delay_seconds: int = 10 * MINUTE,
        max_wait_seconds: int = 30 * MINUTE,
    ):
        super().__init__(folders)
        self._lexicon = lexicon
        self._max_delay_seconds = max_delay_seconds
        self._max_wait_seconds = max_wait_seconds
        self._seen = FirstSeenTable(
            folders.checkpoint / "seen",
            "post_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, reply_to_id BIGINT, score INT",
            keys=["post_id"],
        )
        self.pairs = BatchFolderSink(
            folders.output / "pairs",
            "reply_id BIGINT, parent_id BIGINT, delay_ms BIGINT, reply_score INT, parent_score INT",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        new_posts = self._seen.admit(
            self._lexicon.scored_posts(batch, "ts", "reply_to_id"), batch_id
        )
        min_arrival_micros = scalar(new_posts, F.unix_micros(F.min("arrived_at")))
        if min_arrival_micros is None:
            return
        cutoff = add_seconds(
            F.timestamp_micros(F.lit(min_arrival_micros)), -self._max_wait_seconds
        )
        is_candidate = (F.col("arrived_at") >= cutoff) & (F.col("batch_id") < batch_id)
        candidates = self._seen.read().filter(is_candidate)
        parents = filter_by_keys(
            candidates, new_posts.select(F.col("reply_to_id").alias("post_id")).dropna()
        )
        replies = filter_by_keys(
            candidates, new_posts.select(F.col("post_id").alias("reply_to_id"))
        )
        pairs = self._pairs(
            union_all(new_posts, replies), union_all(new_posts, parents), batch_id
        )
        self.pairs.write(pairs, batch_id)

    def _pairs(
        self, replies: DataFrame, parents: DataFrame, batch_id: int
    ) -> DataFrame:
        """Join replies to their parents and return the pairs completed by this micro-batch."""
        post = F.struct("post_id", "ts", "arrived_at", "score", "batch_id")
        replies = replies.filter(F.col("reply_to_id") != F.col("post_id")).select(
            F.col("reply_to_id").alias("parent_id"), post.alias("reply")
        )
        parents = parents.select(
            F.col("post_id").alias("parent_id"), post.alias("parent")
        )
        reply_delay = micros_between("parent.ts", "reply.ts")
        arrival_gap = F.abs(micros_between("parent.arrived_at", "reply.arrived_at"))
        return (
            salted_join(replies, parents, ["parent_id"])
            .filter(F.greatest("reply.batch_id", "parent.batch_id") == batch_id)
            .filter(reply_delay.between(0, self._max_delay_seconds * MICROS_PER_SECOND))
            .filter(arrival_gap <= self._max_wait_seconds * MICROS_PER_SECOND)
            .select(
                F.col("reply.post_id").alias("reply_id"),
                "parent_id",
                millis_between("parent.ts", "reply.ts").alias("delay_ms"),
                F.col("reply.score").alias("reply_score"),
                F.col("parent.score").alias("parent_score"),
            )
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through :class:`ReplyPairsJob` and return its pairs."""
    tables = Tables(spark, data_dir)
    return ReplyPairsJob(JobFolders.in_scratch(spark), tables.lexicon()).replay(tables)
