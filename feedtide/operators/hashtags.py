"""Extract hashtag occurrences and co-occurrences from posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import distinct_hashtags, hashtags
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.joins import salted_join
from feedtide.storage import with_ids

TILE = 64


def explode_hashtags(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``hashtag`` and ``columns`` per occurrence in every delivery, including duplicates."""
    return deliveries.select(F.explode(hashtags("text")).alias("hashtag"), *columns)


def explode_hashtags_with_heartbeats(deliveries: DataFrame, time_col: str) -> DataFrame:
    """Return ``time_col``, ``hashtag`` and a count ``n`` of 1 for each occurrence.

    A delivery without hashtags emits a heartbeat (null hashtag, count 0) so time still advances.
    """
    exploded = deliveries.select(
        time_col, F.explode_outer(hashtags("text")).alias("hashtag")
    )
    return exploded.withColumn("n", F.col("hashtag").isNotNull().cast("int"))


def posts_with_hashtags(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post with ``columns`` and its distinct ``hashtags`` (possibly empty)."""
    return deduplicate_posts(
        deliveries, distinct_hashtags("text").alias("hashtags"), *columns
    )


def each_hashtag(posts: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into one row per ``hashtag`` and drop the array."""
    return posts.withColumn("hashtag", F.explode("hashtags")).drop("hashtags")


def materialize_hashtag_sets(posts: DataFrame, *aggregates: Column) -> DataFrame:
    """Materialize distinct ``hashtags`` sets with ``set_id``, ``n_posts`` and ``aggregates``.

    This collapses reposts and copy-pasted texts into one row before any per-set processing.
    """
    return (
        posts.filter(F.size("hashtags") > 0)
        .groupBy(F.sort_array("hashtags").alias("hashtags"))
        .agg(F.count("*").alias("n_posts"), *aggregates)
        .transform(with_ids, "set_id")
    )


def find_frequent_pairs(hashtag_sets: DataFrame, min_posts: int) -> DataFrame:
    """Return pairs ``tag_a < tag_b`` that co-occur in at least ``min_posts`` posts.

    ``hashtag_sets`` must be materialized. ``n_both``, ``n_a`` and ``n_b`` are post counts. Pairs
    are generated within each post, never across posts that share a hashtag. Hashtags below the
    minimum support are pruned first, which removes most entries from long lists.
    """
    exploded = each_hashtag(hashtag_sets)
    frequent_tags = (
        exploded.groupBy("hashtag")
        .agg(F.sum("n_posts").alias("n"))
        .filter(F.col("n") >= min_posts)
    )
    candidates = (
        salted_join(
            each_hashtag(hashtag_sets.filter(F.size("hashtags") > 1)),
            frequent_tags,
            ["hashtag"],
        )
        .groupBy("set_id", "n_posts")
        .agg(F.sort_array(F.collect_list(F.struct("hashtag", "n"))).alias("tags"))
    )
    return (
        _tiles(candidates)
        .select("n_posts", "right", F.inline("left").alias("tag_a", "n_a"))
        .select("n_posts", "tag_a", "n_a", F.inline("right").alias("tag_b", "n_b"))
        .filter(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b", "n_a", "n_b")
        .agg(F.sum("n_posts").alias("n_both"))
        .filter(F.col("n_both") >= min_posts)
    )


def _tiles(hashtag_sets: DataFrame) -> DataFrame:
    """Split each set's pairs into ``left`` x ``right`` tiles, rebalancing those of large sets.

    Each row expands to at most ``TILE`` squared pairs, regardless of how many hashtags a post has.
    """
    size = F.size("tags")
    small_set_tiles = hashtag_sets.filter(size.between(2, TILE)).select(
        "n_posts", F.col("tags").alias("left"), F.col("tags").alias("right")
    )
    large_set_tiles = (
        hashtag_sets.filter(size > TILE)
        .withColumn("left", F.explode(F.sequence(F.lit(1), size, F.lit(TILE))))
        .withColumn("right", F.explode(F.sequence("left", size, F.lit(TILE))))
        .select(
            "n_posts",
            *(F.slice("tags", side, TILE).alias(side) for side in ("left", "right"))
        )
    )
    return small_set_tiles.unionByName(large_set_tiles.hint("rebalance"))
