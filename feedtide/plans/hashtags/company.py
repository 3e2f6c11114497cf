"""Hashtag co-occurrence analysis: lift, clustering and sentiment propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import distinct_hashtags
from feedtide.operators.forests import connected_components
from feedtide.operators.frames import scalar
from feedtide.operators.hashtags import (
    each_hashtag,
    find_frequent_pairs,
    materialize_hashtag_sets,
    posts_with_hashtags,
)
from feedtide.operators.joins import lookup_join, salted_join
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.propagation import flow_along, solve_fixed_point
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed, with_ids


def compute_pair_lift(deliveries: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return co-occurring hashtag pairs with ``lift``, the ratio of observed to expected count."""
    tag_sets = materialize_hashtag_sets(posts_with_hashtags(deliveries))
    n_tagged_posts = float(scalar(tag_sets, F.sum("n_posts"), default=0))
    lift = (
        F.col("n_both") * n_tagged_posts / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return find_frequent_pairs(tag_sets, min_posts).select(
        "tag_a", "tag_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def cluster_hashtags(
    deliveries: DataFrame, min_posts: int = 2, max_union_ratio: int = 20
) -> DataFrame:
    """Cluster hashtags into connected components, each labelled with its most used hashtag.

    Two hashtags are linked if they share at least ``min_posts`` posts and their Jaccard similarity
    is at least ``1 / max_union_ratio``, so a ubiquitous hashtag does not merge unrelated clusters.
    """
    tag_sets = materialize_hashtag_sets(posts_with_hashtags(deliveries))
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_both")
    edges = checkpointed(
        find_frequent_pairs(tag_sets, min_posts).filter(
            F.col("n_both") * max_union_ratio >= union_size
        )
    )
    components = connected_components(edges.select("tag_a", "tag_b").toDF("a", "b"))
    members = checkpointed(
        edges.select("tag_a", "n_a")
        .union(edges.select("tag_b", "n_b"))
        .toDF("hashtag", "n_posts")
        .distinct()
        .join(components.withColumnRenamed("node", "hashtag"), "hashtag", "left")
        .withColumn("root", F.coalesce("root", "hashtag"))
    )
    clusters = members.groupBy("root").agg(
        F.min_by("hashtag", F.struct(-F.col("n_posts"), "hashtag")).alias(
            "lead_hashtag"
        ),
        F.count("*").alias("cluster_size"),
    )
    return salted_join(members, clusters, ["root"]).drop("root")


def propagate_sentiment(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each hashtag from 0 to 1, averaging its sentiment with that of co-occurring hashtags.

    ``own_mood`` is the smoothed share of positive posts among its positive and negative ones.
    Scores propagate from hashtags to hashtag sets and back, which avoids generating hashtag pairs.
    """
    posts = lexicon.scored_posts(
        deliveries, distinct_hashtags("text").alias("hashtags")
    )
    score = F.col("score")
    polarity_aggs = [
        F.count_if(score > 0).alias("n_above"),
        F.count_if(score != 0).alias("n_scored"),
    ]
    uses = each_hashtag(
        materialize_hashtag_sets(posts, *polarity_aggs).withColumn(
            "n_others", F.size("hashtags") - 1
        )
    )
    has_neighbours = F.col("n_others") > 0

    # Each set propagates the sum of its members' scores, including the hashtag's own. With
    # neighbour weight w and self-loop weight e: mood = (own_mood * w + propagated) / (2 * w + e).
    weight = F.sum(F.col("n_posts") * F.col("n_others"))
    divisor = 2 * weight + F.sum(F.when(has_neighbours, F.col("n_posts")))
    own_sentiment = (F.sum("n_above") + 1) / (F.sum("n_scored") + 2)
    tags = with_ids(
        uses.groupBy("hashtag").agg(
            own_sentiment.alias("own_mood"),
            F.coalesce(own_sentiment * weight / divisor, own_sentiment).alias("base"),
            divisor.alias("divisor"),
        ),
        "node",
    )
    members = checkpointed(
        lookup_join(uses.filter(has_neighbours), tags, ["hashtag"]).select(
            "set_id", "node", (F.col("n_posts") / F.col("divisor")).alias("weight")
        )
    )
    edge_cols = ("source", "target", "weight")
    with (
        flow_along(
            members.select("node", "set_id", F.lit(1.0)).toDF(*edge_cols)
        ) as propagate_to_sets,
        flow_along(members.toDF(*edge_cols)) as propagate_to_tags,
    ):
        base = tags.select("node", F.col("base").alias("value"))
        sentiments = solve_fixed_point(
            base, lambda values: propagate_to_tags(propagate_to_sets(values))
        )
    return tags.join(sentiments.toDF("node", "mood"), "node").select(
        "hashtag", "own_mood", "mood"
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring hashtag pairs and their lift."""
    return compute_pair_lift(Tables(spark, data_dir).posts())


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related hashtags so that trend lists can be deduplicated by topic."""
    return cluster_hashtags(Tables(spark, data_dir).posts())


def hashtag_mood_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment for every hashtag, including those whose posts the lexicon cannot score."""
    tables = Tables(spark, data_dir)
    return propagate_sentiment(tables.posts(), tables.lexicon())
