"""Hashtag usage: inverted index, hourly rankings, spelling variants and lifecycles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, MINUTE, period_start, add_seconds
from feedtide.functions.text import hashtag_topic, hashtags
from feedtide.operators.frames import evaluated_once
from feedtide.operators.hashtags import (
    each_hashtag,
    explode_hashtags,
    posts_with_hashtags,
)
from feedtide.operators.joins import lookup_join
from feedtide.operators.ranking import order_by_count_desc, rank_within_groups
from feedtide.sources.tables import Tables
from feedtide.storage import Location, checkpointed, new_scratch_location, materialize


def write_index(deliveries: DataFrame, index: Location) -> DataFrame:
    """Write one row per hashtag use, sorted for data skipping, and return the table.

    ``tag_no`` is the hashtag's 1-based position among its post's hashtags. The range partitioning
    includes timestamp and post ID, so a popular hashtag spans several files, not one huge one.
    """
    uses = deliveries.select(
        F.posexplode(hashtags("text")).alias("position", "hashtag"),
        "post_id",
        "ts",
        "user_id",
    ).select(
        "hashtag", "post_id", "ts", "user_id", (F.col("position") + 1).alias("tag_no")
    )
    sort_keys = ["hashtag", "ts", "post_id", "tag_no"]
    # The partition ID breaks ties between exact duplicates, which no data column can distinguish.
    clustered = uses.withColumn("task", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "task"
    )
    return materialize(clustered.drop("task").sortWithinPartitions(*sort_keys), index)


def rank_hashtags_by_hour(deliveries: DataFrame) -> DataFrame:
    """Return each hashtag's count, rank, share and previous-hour rank per event-time hour."""
    counts = checkpointed(
        explode_hashtags(deliveries, period_start("ts", HOUR).alias("hour_start"))
        .groupBy("hour_start", "hashtag")
        .agg(F.count("*").alias("n"))
    )
    totals = checkpointed(counts.groupBy("hour_start").agg(F.sum("n").alias("total")))
    ranked = rank_within_groups(
        counts, ["hour_start"], order_by_count_desc("n", "hashtag")
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy("hour_start")
    used_previous_hour = F.lag("hour_start").over(hashtag_window) == add_seconds(
        "hour_start", -HOUR
    )
    return lookup_join(ranked, totals, ["hour_start"]).select(
        "hour_start",
        "hashtag",
        "n",
        "place",
        (F.col("n") / F.col("total")).alias("share"),
        F.when(used_previous_hour, F.lag("place").over(hashtag_window)).alias(
            "previous_place"
        ),
    )


def aggregate_spelling_variants(deliveries: DataFrame) -> DataFrame:
    """Count each topic's uses across spellings (``#Abc``, ``#abc!``) and pick the most common."""
    top_spelling = F.min_by("hashtag", F.struct(-F.col("count"), "hashtag"))
    return (
        explode_hashtags(deliveries)
        .groupBy("hashtag")
        .count()
        .transform(evaluated_once, topic=hashtag_topic("hashtag"))
        .filter(F.col("topic") != "")
        .groupBy("topic")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("n_spellings"),
            top_spelling.alias("top_spelling"),
            F.max("count").alias("top_n"),
        )
    )


def summarize_hashtag_lifecycles(deliveries: DataFrame) -> DataFrame:
    """Return each hashtag's first author, peak minute, and first, median and last post times.

    Per-minute counts identify the minute containing the median post, so only that minute is sorted.
    """
    uses = checkpointed(
        each_hashtag(posts_with_hashtags(deliveries, "ts", "user_id")).drop(
            "arrived_at"
        )
    ).withColumn("minute", period_start("ts", MINUTE))
    hashtag_window = Window.partitionBy("hashtag")
    n_prior_posts = F.sum("n").over(hashtag_window.orderBy("minute")) - F.col("n")
    minute_stats = checkpointed(
        uses.groupBy("hashtag", "minute")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("ts", "post_id", "user_id")).alias("first"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "middle", F.ceil(F.sum("n").over(hashtag_window) / 2) - n_prior_posts
        )
    )
    lifecycles = minute_stats.groupBy("hashtag").agg(
        F.sum("n").alias("n_posts"),
        F.min("first").alias("first"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("minute", F.struct(-F.col("n"), "minute")).alias("peak_minute"),
        F.max("n").alias("peak_posts"),
    )
    return lifecycles.join(
        _compute_median_post_times(uses, minute_stats), "hashtag"
    ).select(
        "hashtag",
        "n_posts",
        F.col("first.ts").alias("first_ts"),
        F.col("first.user_id").alias("first_user_id"),
        "half_ts",
        "last_ts",
        "peak_minute",
        "peak_posts",
    )


def _compute_median_post_times(uses: DataFrame, minute_stats: DataFrame) -> DataFrame:
    """Return each hashtag's median post time as ``half_ts``.

    ``middle`` in ``minute_stats`` is the median post's rank relative to the start of each minute.
    """
    median_minutes = minute_stats.filter(F.col("middle").between(1, F.col("n")))
    candidates = lookup_join(
        uses,
        median_minutes.select("hashtag", "minute", "middle"),
        ["hashtag", "minute"],
    )
    return (
        rank_within_groups(candidates, ["hashtag"], ["ts", "post_id"])
        .filter(F.col("place") == F.col("middle"))
        .select("hashtag", F.col("ts").alias("half_ts"))
    )


def hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index for looking up posts by hashtag."""
    return write_index(
        Tables(spark, data_dir).posts(), new_scratch_location(spark, "hashtag-index")
    )


def hashtag_hourly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full hashtag ranking for each hour."""
    return rank_hashtags_by_hour(Tables(spark, data_dir).posts())


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's usage across spelling variants and the spelling to display."""
    return aggregate_spelling_variants(Tables(spark, data_dir).posts())


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hashtag's first, peak, median and last usage times."""
    return summarize_hashtag_lifecycles(Tables(spark, data_dir).posts())
