"""Detect rings of accounts that repeatedly repost the same posts at the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MICROS_PER_SECOND, MINUTE, period_start_epoch
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.forests import connected_components
from feedtide.operators.joins import lookup_join, salted_join
from feedtide.operators.running import max_before, with_running
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed

_REPOST_KEYS = ["user_id", "original"]


def detect_repost_rings(
    deliveries: DataFrame, within_seconds: int = MINUTE
) -> DataFrame:
    """Return original post counts, link count and ring membership for each reposting account.

    Two accounts co-repost an original if they repost it at most ``within_seconds`` apart, and are
    linked if they co-repost at least two originals. A ring is a connected component of the links.
    """
    posts = deduplicate_posts(
        deliveries, "user_id", "ts", F.col("repost_of_id").alias("original")
    )
    # Only an account's first and last repost of an original in each time slot affect the result.
    repost_spans = checkpointed(
        posts.filter(F.col("original").isNotNull())
        .groupBy(*_REPOST_KEYS, period_start_epoch("ts", within_seconds).alias("slot"))
        .agg(
            F.unix_micros(F.min("ts")).alias("first"),
            F.unix_micros(F.max("ts")).alias("last"),
        )
    )
    co_reposts = checkpointed(_find_co_reposts(repost_spans, within_seconds))
    edges = checkpointed(
        _build_co_repost_edges(
            repost_spans.join(co_reposts, _REPOST_KEYS, "left_semi"), within_seconds
        )
    )
    members = checkpointed(
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
        .join(connected_components(edges), "node", "left")
        .select("node", "count", F.coalesce("root", "node"))
        .toDF("user_id", "n_links", "ring_id")
    )
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return (
        repost_spans.groupBy("user_id")
        .agg(F.count_distinct("original").alias("n_originals"))
        .join(
            co_reposts.groupBy("user_id").agg(F.count("*").alias("n_together")),
            "user_id",
            "left",
        )
        .join(salted_join(members, ring_sizes, ["ring_id"]), "user_id", "left")
        .fillna(0, ["n_together", "n_links"])
        .select(
            "user_id", "n_originals", "n_together", "n_links", "ring_id", "ring_size"
        )
    )


def _find_co_reposts(repost_spans: DataFrame, within_seconds: int) -> DataFrame:
    """Return the originals that each account co-reposted with any other account.

    No self-join is needed: an account that co-reposts with anyone also does so with an adjacent
    account in timestamp order.
    """
    reposts = repost_spans.select(
        *_REPOST_KEYS, F.explode(F.array_distinct(F.array("first", "last"))).alias("at")
    )
    is_within_window = (
        F.col("at") - F.col("previous.at") <= within_seconds * MICROS_PER_SECOND
    )
    return (
        with_running(
            reposts,
            ["original"],
            ["at", "user_id"],
            previous=max_before(F.struct("at", "user_id")),
        )
        .filter(is_within_window & (F.col("previous.user_id") != F.col("user_id")))
        .select(
            F.explode(F.array("user_id", "previous.user_id")).alias("user_id"),
            "original",
        )
        .distinct()
    )


def _build_co_repost_edges(repost_spans: DataFrame, within_seconds: int) -> DataFrame:
    """Return the account pairs ``a`` < ``b`` that co-reposted at least two originals.

    An account's *top* original is the most widely reposted one it shared. The less reposted of two
    shared originals cannot be either account's top, so the self-join excludes top originals, which
    reduces skew from viral posts. Pairs with only one match are then checked on their top originals.
    """
    span_counts = checkpointed(
        repost_spans.groupBy("original").agg(F.count("*").alias("crowd"))
    )
    top_original = F.max(F.struct("crowd", "original"))["original"].alias("top")
    top_originals = checkpointed(
        lookup_join(repost_spans, span_counts, ["original"])
        .groupBy("user_id")
        .agg(top_original)
    )
    repost_spans = checkpointed(lookup_join(repost_spans, top_originals, ["user_id"]))
    non_top_spans = repost_spans.filter(F.col("original") != F.col("top"))
    candidate_pairs = checkpointed(
        _join_nearby_reposts(
            _alias_join_side("a", non_top_spans), non_top_spans, [], within_seconds
        )
        .groupBy("a", "b", "a_top", "b_top")
        .agg((F.min("original") < F.max("original")).alias("twice"))
    )
    either_top = F.explode(F.array_distinct(F.array("a_top", "b_top"))).alias(
        "original"
    )
    single_match_pairs = candidate_pairs.filter(~F.col("twice")).select(
        "a", "b", either_top
    )
    top_spans = checkpointed(
        salted_join(
            single_match_pairs, _alias_join_side("a", repost_spans), ["a", "original"]
        )
    )
    confirmed_pairs = (
        _join_nearby_reposts(top_spans, repost_spans, ["b"], within_seconds)
        .select("a", "b")
        .distinct()
    )
    return candidate_pairs.filter("twice").select("a", "b").union(confirmed_pairs)


def _alias_join_side(side: str, repost_spans: DataFrame) -> DataFrame:
    prefixed_cols = [
        F.col(name).alias(f"{side}_{name}") for name in ("first", "last", "top")
    ]
    return repost_spans.select(
        "original", "slot", F.col("user_id").alias(side), *prefixed_cols
    )


def _join_nearby_reposts(
    a_spans: DataFrame,
    repost_spans: DataFrame,
    extra_join_keys: list[str],
    seconds: int,
) -> DataFrame:
    """Join the repost spans of accounts ``a`` < ``b`` that are at most ``seconds`` apart."""
    nearby_slots = F.sequence(
        F.col("slot") - seconds, F.col("slot") + seconds, F.lit(seconds)
    )
    b_spans = _alias_join_side("b", repost_spans).withColumn(
        "slot", F.explode(nearby_slots)
    )
    gap_micros = F.greatest("a_first", "b_first") - F.least("a_last", "b_last")
    joined = salted_join(a_spans, b_spans, ["original", "slot", *extra_join_keys])
    return joined.filter(
        (F.col("a") < F.col("b")) & (gap_micros <= seconds * MICROS_PER_SECOND)
    )


def coordinated_reposters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly repost the same posts within a minute of each other."""
    return detect_repost_rings(Tables(spark, data_dir).posts())
