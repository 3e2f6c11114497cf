"""Hashtag trends by geographic grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, period_start
from feedtide.functions.geo import grid_cell_columns
from feedtide.operators.hashtags import each_hashtag, posts_with_hashtags
from feedtide.operators.ranking import order_by_count_desc, top_k
from feedtide.operators.running import max_before, with_running
from feedtide.sources.tables import Tables


def top_hashtags_per_cell(deliveries: DataFrame) -> DataFrame:
    """Return the top ten hashtags by post count for each one-degree cell and event-time hour.

    Few posts are geotagged, so each account's last known location is forward-filled.
    """
    has_cell = F.col("cell_lat").isNotNull()
    location = F.when(has_cell, F.struct("ts", "post_id", "cell_lat", "cell_lon"))
    posts = posts_with_hashtags(
        deliveries, "ts", "user_id", *grid_cell_columns(F.col("geo"))
    )
    relevant_posts = posts.filter(has_cell | (F.size("hashtags") > 0)).drop(
        "arrived_at"
    )
    geolocated_posts = (
        with_running(
            relevant_posts, ["user_id"], ["ts", "post_id"], fix=max_before(location)
        )
        .withColumn("fix", F.coalesce(location, "fix"))
        .filter(F.col("fix").isNotNull())
        .select("ts", "fix.cell_lat", "fix.cell_lon", "hashtags")
        .withColumn("hour_start", period_start("ts", HOUR))
    )
    group_keys = ["hour_start", "cell_lat", "cell_lon"]
    counts = (
        each_hashtag(geolocated_posts)
        .groupBy(*group_keys, "hashtag")
        .agg(F.count("*").alias("n"))
    )
    return top_k(counts, group_keys, order_by_count_desc("n", "hashtag")).select(
        *group_keys, "place", "hashtag", "n"
    )


def local_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly top ten hashtags for each grid cell."""
    return top_hashtags_per_cell(Tables(spark, data_dir).posts())
