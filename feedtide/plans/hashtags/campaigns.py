"""Detect hashtags inflated by many accounts posting identical text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start_epoch,
)
from feedtide.functions.text import text_digest
from feedtide.operators.frames import union_all
from feedtide.operators.hashtags import each_hashtag, posts_with_hashtags
from feedtide.operators.joins import salted_join
from feedtide.operators.ranking import top_k
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed


def detect_hashtag_campaigns(
    deliveries: DataFrame, min_accounts: int = 5, within_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Summarize copy-pasted posts per hashtag: post count, distinct accounts and first timestamp.

    A post counts as pasted if at least ``min_accounts`` accounts posted its exact text within
    ``within_seconds`` of it. Reposts are attributed copies and are excluded from all counts.
    """
    posts = checkpointed(
        posts_with_hashtags(
            deliveries,
            "ts",
            "user_id",
            "repost_of_id",
            text_digest("text").alias("digest"),
        )
        .filter(F.col("repost_of_id").isNull() & (F.size("hashtags") > 0))
        .select("digest", "ts", "user_id", "hashtags")
    ).withColumn("slot", period_start_epoch("ts", within_seconds))
    boundary_uses = _get_slot_boundary_uses(posts, min_accounts, within_seconds)
    uses_in_window = F.filter(
        "witnesses",
        lambda use: F.abs(micros_between(use["ts"], "ts"))
        <= within_seconds * MICROS_PER_SECOND,
    )
    is_pasted = F.size(F.array_distinct(uses_in_window["user_id"])) >= min_accounts
    return (
        salted_join(posts, boundary_uses, ["digest", "slot"], "left")
        .select(
            "hashtags", F.when(is_pasted, F.struct("user_id", "ts")).alias("pasted")
        )
        .transform(each_hashtag)
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.count("pasted").alias("n_pasted"),
            F.count_distinct("pasted.user_id").alias("n_accounts"),
            F.min("pasted.ts").alias("first_pasted_ts"),
        )
        .filter(F.col("n_pasted") > 0)
    )


def _get_slot_boundary_uses(
    posts: DataFrame, min_accounts: int, slot_seconds: int
) -> DataFrame:
    """Collect a bounded list of uses per text and time slot, sufficient to detect pasted posts.

    The window around a post covers its own slot, the end of the previous slot and the start of the
    next. It is enough to keep the last ``min_accounts`` accounts of the previous slot and the first
    ``min_accounts`` of the current and next slots: if any of these lists is truncated inside the
    window, that list alone meets the threshold.
    """
    slot_keys = ["digest", "slot"]
    accounts = posts.groupBy(*slot_keys, "user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    earliest = top_k(accounts, slot_keys, ["first_ts", "user_id"], min_accounts)
    latest = top_k(accounts, slot_keys, [F.desc("last_ts"), "user_id"], min_accounts)

    def explode_slots(uses: DataFrame, ts_col: str, *offsets: int) -> DataFrame:
        slots = F.array(*(F.col("slot") + offset * slot_seconds for offset in offsets))
        use = F.struct("user_id", F.col(ts_col).alias("ts"))
        return uses.select(
            "digest", F.explode(slots).alias("slot"), use.alias("witness")
        )

    return (
        union_all(
            explode_slots(earliest, "first_ts", -1, 0),
            explode_slots(latest, "last_ts", 1),
        )
        .groupBy(*slot_keys)
        .agg(F.collect_list("witness").alias("witnesses"))
        .filter(F.size("witnesses") >= min_accounts)
    )


def pushed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hashtags promoted by five or more accounts posting identical text within minutes."""
    return detect_hashtag_campaigns(Tables(spark, data_dir).posts())
