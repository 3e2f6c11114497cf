"""Sentiment breakdowns by location, author, mentioned account and contributing word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import period_end
from feedtide.functions.geo import is_valid_position, grid_cell_columns
from feedtide.functions.labels import LABELS, label_counts
from feedtide.functions.text import is_english, mentions, stripped_words
from feedtide.operators.deliveries import mask_text_unless
from feedtide.operators.joins import lookup_join
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ranking import order_by_count_desc, top_k
from feedtide.operators.running import sum_before, with_running
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed


def count_labels_per_cell(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the labels and distinct authors of English posts per one-degree grid cell."""
    geo = F.col("geo")
    masked = mask_text_unless(deliveries, is_valid_position(geo))
    posts = lexicon.labelled_posts(masked, "user_id", *grid_cell_columns(geo))
    return _count_labels(
        posts.filter(F.col("cell_lat").isNotNull()), "cell_lat", "cell_lon"
    )


def count_labels_per_mention(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the labels and distinct authors of English posts per mentioned handle.

    Reposts are excluded because they mention the original author without expressing an opinion.
    """
    may_mention = F.col("repost_of_id").isNull() & F.col("text").contains("@")
    posts = lexicon.labelled_posts(
        mask_text_unless(deliveries, may_mention),
        "user_id",
        mentions("text").alias("handles"),
    )
    return _count_labels(posts.withColumn("handle", F.explode("handles")), "handle")


def _count_labels(posts: DataFrame, *group_cols: str) -> DataFrame:
    n_authors = F.count_distinct("user_id").alias("n_authors")
    return posts.groupBy(*group_cols).agg(*label_counts(*LABELS), n_authors)


def summarize_author_sentiment(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each account's score totals, polarity flip count and longest negative streak.

    Neutral posts neither continue nor break a streak.
    """
    score = F.col("score")
    posts = checkpointed(
        lexicon.scored_posts(deliveries, "user_id", "ts").drop("arrived_at")
    )
    totals = posts.groupBy("user_id").agg(
        F.count("*").alias("n_posts"),
        F.count_if(score > 0).alias("n_positive"),
        F.count_if(score < 0).alias("n_negative"),
        F.sum(score).alias("total_score"),
    )
    # Gaps and islands: negative posts with the same number of earlier positive posts form a streak.
    positives_before = sum_before((score > 0).cast("int"))
    streaks = (
        posts.filter(score != 0)
        .transform(
            with_running, ["user_id"], ["ts", "post_id"], streak=positives_before
        )
        .filter(score < 0)
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_streaks"),
            F.min("streak").alias("first_streak"),
            F.max("streak").alias("last_streak"),
            F.max("count").alias("longest"),
        )
    )
    # Polarity flips at both ends of a streak, except at the start or end of the account's history.
    n_flips = (
        2 * F.col("n_streaks")
        - (F.col("first_streak") == 0).cast("int")
        - (F.col("last_streak") == F.col("n_positive")).cast("int")
    )
    return totals.join(streaks, "user_id", "left").select(
        *totals.columns,
        F.zeroifnull(n_flips).alias("n_flips"),
        F.zeroifnull("longest").alias("longest_negative_run"),
    )


def leading_words(
    deliveries: DataFrame, lexicon: Lexicon, window_seconds: int = 30
) -> DataFrame:
    """Return the ten most frequent words in English posts per polarity and arrival window."""
    words = deliveries.filter(is_english()).select(
        period_end("arrived_at", window_seconds).alias("window_end"),
        F.explode(stripped_words("text")).alias("word"),
    )
    polarities = lexicon.entries.filter(F.col("polarity") != 0).select(
        "word", "polarity"
    )
    counts = (
        lookup_join(words, polarities, ["word"])
        .groupBy("window_end", "polarity", "word")
        .agg(F.count("*").alias("n"))
    )
    return top_k(
        counts, ["window_end", "polarity"], order_by_count_desc("n", "word")
    ).select("window_end", "polarity", "place", "word", "n")


def sentiment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment label counts for each one-degree grid cell."""
    tables = Tables(spark, data_dir)
    return count_labels_per_cell(tables.posts(), tables.lexicon())


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment label counts for each mentioned account."""
    tables = Tables(spark, data_dir)
    return count_labels_per_mention(tables.posts(), tables.lexicon())


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's sentiment and its stability over time."""
    tables = Tables(spark, data_dir)
    return summarize_author_sentiment(tables.posts(), tables.lexicon())


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that drive the label counts in each 30-second window."""
    tables = Tables(spark, data_dir)
    return leading_words(tables.posts(), tables.lexicon())
