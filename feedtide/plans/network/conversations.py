"""Repost reach and reply thread statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.forests import find_roots
from feedtide.operators.joins import salted_join
from feedtide.operators.lexicon import Lexicon
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed


def compute_repost_reach(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the repost count, follower reach and sentiment score of each reposted post.

    Each reposting account contributes to reach once, with its maximum follower count. The score is
    null if the original post was never received.
    """
    posts = checkpointed(
        lexicon.scored_posts(
            deliveries, "repost_of_id", "user_id", "ts", "author.followers"
        )
    )
    repost_stats = (
        posts.filter(F.col("repost_of_id").isNotNull())
        .groupBy(F.col("repost_of_id").alias("original_id"), "user_id")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("followers").alias("followers"),
        )
        .groupBy("original_id")
        .agg(
            F.sum("n").alias("n_reposts"),
            F.count("*").alias("n_authors"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.zeroifnull(F.sum("followers")).alias("reach"),
        )
    )
    scores = posts.select(F.col("post_id").alias("original_id"), "score")
    return repost_stats.join(scores, "original_id", "left")


def summarize_threads(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the size, depth and sentiment scores of each thread with at least one reply.

    A reply whose parent was never received becomes the root of its own thread. So does a reply
    that references itself or a later post, which prevents cycles.
    """
    posts = checkpointed(lexicon.scored_posts(deliveries, "user_id", "reply_to_id"))
    candidate_edges = posts.filter(F.col("reply_to_id") < F.col("post_id")).select(
        F.col("post_id").alias("node"), F.col("reply_to_id").alias("parent")
    )
    edges = salted_join(
        candidate_edges, posts.select(F.col("post_id").alias("parent")), ["parent"]
    )
    is_reply = F.col("depth").isNotNull()
    return (
        posts.join(
            find_roots(edges).withColumnRenamed("node", "post_id"), "post_id", "left"
        )
        .groupBy(F.coalesce("root", "post_id").alias("root_id"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("user_id").alias("n_authors"),
            F.max("depth").alias("max_depth"),
            F.max(F.when(~is_reply, F.col("score"))).alias("root_score"),
            F.sum(F.when(is_reply, F.col("score"))).alias("replies_score"),
        )
        .filter(F.col("n_posts") > 1)
    )


def repost_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reach and sentiment score of each reposted post."""
    tables = Tables(spark, data_dir)
    return compute_repost_reach(tables.posts(), tables.lexicon())


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize threads of any depth, with sentiment scores for the root post and its replies."""
    tables = Tables(spark, data_dir)
    return summarize_threads(tables.posts(), tables.lexicon())
