"""Account profiles derived from the author and location metadata on posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE
from feedtide.functions.geo import is_valid_position
from feedtide.sinks.keyed_table import MergeOnReadTable
from feedtide.sources.streams import SEVERAL
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob

_RECENCY_COLUMNS = ("ts", "post_id", "arrived_at")
_RECENCY_FIELDS = "ts: TIMESTAMP, post_id: BIGINT, arrived_at: TIMESTAMP"


class ProfilesJob(StreamJob):
    """Upserts each account's latest profile and latest valid position into ``accounts``.

    Both are structs whose first field is the source post's event time, so ``max`` selects the
    latest. A late-arriving older post overwrites neither, and the result is independent of input
    order.
    """

    interval = MINUTE
    columns = ("post_id", "ts", "arrived_at", "user_id", "author", "geo")

    def __init__(self, folders: JobFolders):
        super().__init__(folders)
        self.accounts = MergeOnReadTable(
            folders.output / "accounts",
            f"""
            user_id BIGINT,
            profile STRUCT<
                {_RECENCY_FIELDS}, screen_name: STRING, followers: BIGINT, verified: BOOLEAN
            >,
            position STRUCT<{_RECENCY_FIELDS}, lat: DOUBLE, lon: DOUBLE>,
            first_ts TIMESTAMP,
            last_ts TIMESTAMP
            """,
            _newest,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "user_id",
            F.when(
                F.col("author").isNotNull(), F.struct(*_RECENCY_COLUMNS, "author.*")
            ).alias("profile"),
            F.when(
                is_valid_position(F.col("geo")), F.struct(*_RECENCY_COLUMNS, "geo.*")
            ).alias("position"),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.accounts.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.accounts.read().select(
            "user_id",
            "profile.screen_name",
            "profile.followers",
            "profile.verified",
            F.col("profile.ts").alias("profile_ts"),
            "position.lat",
            "position.lon",
            "first_ts",
            "last_ts",
        )


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in ("profile", "position", "last_ts")),
        F.min("first_ts").alias("first_ts"),
    )


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through :class:`ProfilesJob` in batches and return the accounts."""
    return ProfilesJob(JobFolders.in_scratch(spark)).replay(
        Tables(spark, data_dir), SEVERAL
    )
