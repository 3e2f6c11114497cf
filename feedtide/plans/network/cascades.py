"""Trace how hashtags spread between accounts through replies and reposts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.forests import find_roots
from feedtide.operators.frames import union_all
from feedtide.operators.hashtags import each_hashtag, posts_with_hashtags
from feedtide.operators.joins import choose_join_strategy, salted_join
from feedtide.operators.running import max_before, with_running
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed

_PAIR_KEYS = ["user_id", "other_id"]


def trace_cascades(deliveries: DataFrame) -> DataFrame:
    """Return each account's adoption (first use) of each hashtag, with its source and seed.

    The source is the account it last replied to or reposted, at or before adoption, among those
    that had used the hashtag before the interaction. An account without a source is its own seed.
    """
    event_order = F.struct("ts", "post_id").alias("moment")
    posts = checkpointed(
        posts_with_hashtags(
            deliveries, "user_id", event_order, "reply_to_id", "repost_of_id"
        )
    )
    adoptions = checkpointed(
        each_hashtag(posts)
        .groupBy("hashtag", "user_id")
        .agg(F.min("moment").alias("moment"))
    )
    sources = checkpointed(
        _find_adoption_sources(adoptions, checkpointed(_extract_interactions(posts)))
    )
    node, parent = (
        F.struct("hashtag", F.col(id_col).alias("user_id"))
        for id_col in ("user_id", "source_id")
    )
    seeds = find_roots(sources.select(node.alias("node"), parent.alias("parent")))
    join_keys = ["hashtag", "user_id"]
    return (
        adoptions.join(sources, join_keys, "left")
        .join(seeds.select("node.*", "root", "depth"), join_keys, "left")
        .select(
            *join_keys,
            F.col("moment.ts").alias("adopted_ts"),
            "source_id",
            F.coalesce("root.user_id", "user_id").alias("seed_id"),
            F.zeroifnull("depth").alias("depth"),
        )
    )


def _extract_interactions(posts: DataFrame) -> DataFrame:
    """Return each ``moment`` at which ``user_id`` replied to or reposted ``other_id``."""
    target_post_id = F.explode(F.array("reply_to_id", "repost_of_id")).alias("post_id")
    reactions = posts.select("user_id", "moment", target_post_id).dropna()
    authors = posts.select("post_id", F.col("user_id").alias("other_id"))
    interactions = salted_join(reactions, authors, ["post_id"])
    return interactions.filter(F.col("user_id") != F.col("other_id")).drop("post_id")


def _find_common_hashtags(adoptions: DataFrame, interactions: DataFrame) -> DataFrame:
    """Find hashtags that two interacting accounts both adopted, at ``moment`` and ``other_moment``.

    Candidates come from the account with fewer hashtags, which avoids a join explosion for
    accounts with both many neighbors and many hashtags.
    """
    hashtag_counts = checkpointed(adoptions.groupBy("user_id").count())
    pairs = interactions.select(*_PAIR_KEYS).distinct()
    join = choose_join_strategy(hashtag_counts)
    for id_col in _PAIR_KEYS:
        pairs = join(pairs, hashtag_counts.toDF(id_col, f"size_{id_col}"), [id_col])
    user_has_fewer = F.col("size_user_id") <= F.col("size_other_id")
    smaller_side, larger_side = (
        F.when(user_has_fewer, F.col(a)).otherwise(F.col(b))
        for a, b in (_PAIR_KEYS, _PAIR_KEYS[::-1])
    )
    pairs = checkpointed(
        pairs.withColumns({"fewer": smaller_side, "more": larger_side})
    )
    candidates = checkpointed(
        salted_join(pairs, adoptions.toDF("hashtag", "fewer", "first"), ["fewer"])
    )
    common_hashtags = salted_join(
        candidates, adoptions.toDF("hashtag", "more", "second"), ["hashtag", "more"]
    )
    return common_hashtags.select(
        *_PAIR_KEYS,
        "hashtag",
        F.when(user_has_fewer, F.col("first"))
        .otherwise(F.col("second"))
        .alias("moment"),
        F.when(user_has_fewer, F.col("second"))
        .otherwise(F.col("first"))
        .alias("other_moment"),
    )


def _find_adoption_sources(adoptions: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``hashtag``, ``user_id`` and ``source_id`` for each adoption that has a source."""
    candidate_sources = _find_common_hashtags(adoptions, interactions).filter(
        F.col("other_moment") < F.col("moment")
    )
    # An interaction has a null hashtag, so it sorts before an adoption in the same post.
    events = union_all(
        candidate_sources, interactions.withColumn("contact", F.col("moment"))
    )
    return (
        with_running(
            events, _PAIR_KEYS, ["moment", "hashtag"], met=max_before(F.col("contact"))
        )
        .filter(F.col("met") > F.col("other_moment"))
        .groupBy("hashtag", "user_id")
        .agg(
            F.max_by("other_id", F.struct("met", F.bitwise_not("other_id"))).alias(
                "source_id"
            )
        )
    )


def hashtag_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each hashtag adoption to its source account and the seed of its cascade."""
    return trace_cascades(Tables(spark, data_dir).posts())
