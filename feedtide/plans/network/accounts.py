"""Account influence and communities in the mention, reply and repost graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import mentions
from feedtide.operators.communities import find_communities
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.frames import scalar
from feedtide.operators.joins import choose_join_strategy, salted_join
from feedtide.operators.propagation import flow_along, solve_fixed_point
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed, with_ids


def rank_by_mentions(deliveries: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over edges from each post's author to every other handle it mentions.

    Teleportation and dangling nodes both distribute rank uniformly, so they only scale the result.
    It is enough to initialize each handle to 1, propagate, and normalize the ranks to sum to 1.
    """
    author = F.lower("author.screen_name").alias("source")
    edges = checkpointed(
        deduplicate_posts(deliveries, author, mentions("text").alias("targets"))
        .withColumn("target", F.explode("targets"))
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .count()
    )
    handles = (
        edges.select("source", "count", F.lit(0))
        .union(edges.select("target", F.lit(0), "count"))
        .toDF("handle", "out_weight", "in_weight")
        .groupBy("handle")
        .agg(
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_weight").alias("in_weight"),
        )
        .transform(with_ids, "node")
    )
    join = choose_join_strategy(handles)
    source_nodes = handles.select("handle", "node", "out_weight").toDF(
        "source", "sender", "total"
    )
    target_nodes = handles.select("handle", "node").toDF("target", "receiver")
    weighted_edges = (
        join(join(edges, source_nodes, ["source"]), target_nodes, ["target"])
        .select("sender", "receiver", damping * F.col("count") / F.col("total"))
        .toDF("source", "target", "weight")
    )
    with flow_along(checkpointed(weighted_edges)) as propagate:
        ranks = solve_fixed_point(
            handles.select("node", F.lit(1.0).alias("value")), propagate
        )
    influence = F.col("value") / scalar(ranks, F.sum("value"), default=1)
    return handles.join(ranks, "node").select(
        "handle", "in_weight", influence.alias("influence")
    )


def build_interaction_edges(deliveries: DataFrame) -> DataFrame:
    """Return distinct account pairs ``a < b`` where one replied to or reposted the other."""
    posts = checkpointed(
        deduplicate_posts(deliveries, "user_id", "reply_to_id", "repost_of_id")
    )
    reactions = posts.select(
        F.col("user_id").alias("reactor"),
        F.explode(F.array("reply_to_id", "repost_of_id")).alias("post_id"),
    ).dropna()
    return (
        salted_join(reactions, posts.select("post_id", "user_id"), ["post_id"])
        .filter(F.col("reactor") != F.col("user_id"))
        .select(F.least("reactor", "user_id"), F.greatest("reactor", "user_id"))
        .toDF("a", "b")
        .distinct()
    )


def detect_communities(deliveries: DataFrame) -> DataFrame:
    """Return each connected account's degree and community, identified by its lowest member id."""
    edges = checkpointed(build_interaction_edges(deliveries))
    members = checkpointed(
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
        .join(find_communities(edges), "node", "left")
        .select(
            F.col("node").alias("user_id"),
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    communities = members.groupBy("root").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return salted_join(members, communities, ["root"]).drop("root")


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's PageRank in the mention graph."""
    return rank_by_mentions(Tables(spark, data_dir).posts())


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of accounts that interact mostly with each other."""
    return detect_communities(Tables(spark, data_dir).posts())
