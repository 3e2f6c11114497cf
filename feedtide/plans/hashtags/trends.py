"""Top-ten hashtag rankings over arrival-time windows that slide every 2 seconds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, period_start_epoch
from feedtide.functions.labels import NEGATIVE, POSITIVE, label_counts
from feedtide.functions.text import distinct_hashtags, is_english
from feedtide.operators.hashtags import explode_hashtags
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ranking import order_by_count_desc
from feedtide.operators.sliding import (
    LONG_WINDOW_SECONDS,
    SLIDE_SECONDS,
    cut_into_blocks,
    first_window_end,
    lasting,
    steps,
    top_k_per_window,
)
from feedtide.sources.tables import Tables


def top_by_uses(
    deliveries: DataFrame, window_seconds: int = LONG_WINDOW_SECONDS
) -> DataFrame:
    """Return the ten most used hashtags in each window."""
    panes = (
        explode_hashtags(deliveries, first_window_end("arrived_at"))
        .groupBy("hashtag", "since")
        .agg(F.count("*").alias("n"))
    )
    counts = steps(lasting(panes, window_seconds), ["hashtag"], ["n"])
    return top_k_per_window(counts, order_by_count_desc("n", "hashtag")).select(
        "window_end", "place", "hashtag", "n"
    )


def find_top_ten_streaks(
    deliveries: DataFrame, window_seconds: int = LONG_WINDOW_SECONDS
) -> DataFrame:
    """Find each hashtag's streaks of consecutive top-ten windows, with best rank and peak count."""
    streak_aggs = [
        F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"),
        F.min("best_place").alias("best_place"),
        F.max("peak_n").alias("peak_n"),
    ]

    def merge_adjacent(streaks: DataFrame, *group_keys: Column) -> DataFrame:
        hashtag_window = Window.partitionBy("hashtag", *group_keys).orderBy("first_end")
        gap = F.unix_seconds("first_end") - F.unix_seconds(
            F.lag("last_end").over(hashtag_window)
        )
        numbered = streaks.withColumn("gap", gap).withColumn(
            "spell", F.count_if(F.col("gap") > SLIDE_SECONDS).over(hashtag_window)
        )
        return (
            numbered.groupBy("hashtag", *group_keys, "spell")
            .agg(*streak_aggs)
            .select(streaks.columns)
        )

    single_windows = (
        top_by_uses(deliveries, window_seconds)
        .select("hashtag", "window_end", "window_end", "place", "n")
        .toDF("hashtag", "first_end", "last_end", "best_place", "peak_n")
    )
    # Merge within each hour first to limit skew: an always-trending hashtag has one row per hour.
    return merge_adjacent(
        merge_adjacent(single_windows, period_start_epoch("first_end", HOUR))
    )


def top_by_authors(
    deliveries: DataFrame, window_seconds: int = LONG_WINDOW_SECONDS
) -> DataFrame:
    """Return the top ten by exact distinct account count, which one spammer cannot inflate.

    For the account count, each use's interval is truncated at the account's next use of the
    hashtag. Each account then appears once per window, so a plain sum gives the distinct count.
    """
    author_window = Window.partitionBy("hashtag", "user_id", "block").orderBy(
        "since", "until"
    )
    next_use = F.lead("since").over(author_window)
    uses = (
        explode_hashtags(deliveries, "user_id", first_window_end("arrived_at"))
        .groupBy("hashtag", "user_id", "since")
        .count()
        .transform(lasting, window_seconds)
        .transform(cut_into_blocks, HOUR)
        .withColumn("relieved", F.least("until", next_use))
    )
    use_interval = F.struct(
        "until", F.col("count").alias("n"), F.lit(0).alias("n_authors")
    )
    author_interval = F.struct(
        F.col("relieved").alias("until"),
        F.lit(0).alias("n"),
        F.lit(1).alias("n_authors"),
    )
    intervals = (
        uses.select(
            "hashtag", "since", F.inline(F.array(use_interval, author_interval))
        )
        .groupBy("hashtag", "since", "until")
        .agg(F.sum("n").alias("n"), F.sum("n_authors").alias("n_authors"))
    )
    counts = steps(intervals, ["hashtag"], ["n", "n_authors"])
    return top_k_per_window(counts, order_by_count_desc("n_authors", "hashtag")).select(
        "window_end", "place", "hashtag", "n_authors", "n"
    )


def top_with_labels(
    deliveries: DataFrame, lexicon: Lexicon, window_seconds: int = LONG_WINDOW_SECONDS
) -> DataFrame:
    """Return the top ten hashtags by English deliveries, with positive and negative counts."""
    measures = ["n", "n_positive", "n_negative"]
    panes = (
        lexicon.label(deliveries.filter(is_english() & F.col("text").contains("#")))
        .withColumn("hashtag", F.explode(distinct_hashtags("text")))
        .groupBy("hashtag", first_window_end("arrived_at"))
        .agg(F.count("*").alias("n"), *label_counts(POSITIVE, NEGATIVE))
    )
    counts = steps(lasting(panes, window_seconds), ["hashtag"], measures)
    return top_k_per_window(counts, order_by_count_desc("n", "hashtag")).select(
        "window_end", "place", "hashtag", *measures
    )


def trending_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, end and best rank of each hashtag's top-ten streaks."""
    return find_top_ten_streaks(Tables(spark, data_dir).posts())


def trending_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten hashtags per sliding window, ranked by distinct accounts."""
    return top_by_authors(Tables(spark, data_dir).posts())


def trending_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten hashtags in English posts per sliding window, with sentiment counts."""
    tables = Tables(spark, data_dir)
    return top_with_labels(tables.posts(), tables.lexicon())
