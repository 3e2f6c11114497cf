"""Detect hashtags and phrases whose usage is rising relative to their recent baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start_epoch
from feedtide.functions.text import english_text, stripped_words
from feedtide.operators.deliveries import deduplicate_english_posts
from feedtide.operators.hashtags import each_hashtag, posts_with_hashtags
from feedtide.operators.ranking import order_by_count_desc, top_k
from feedtide.operators.word_set import WordSet
from feedtide.sources.tables import Tables


def detect_bursts(
    deliveries: DataFrame,
    min_posts: int = 5,
    factor: int = 5,
    lookback_minutes: int = 10,
) -> DataFrame:
    """Find event-time minutes in which a hashtag reaches ``factor`` times its recent post rate.

    ``prior_n`` counts its posts in the lookback window, and ``is_new`` flags its first appearance.
    """
    hashtag_window = Window.partitionBy("hashtag").orderBy("minute")
    lookback_window = hashtag_window.rangeBetween(-lookback_minutes * MINUTE, -MINUTE)
    is_burst = F.col("n") * lookback_minutes >= F.col("prior_n") * factor
    return (
        each_hashtag(
            posts_with_hashtags(
                deliveries, period_start_epoch("ts", MINUTE).alias("minute")
            )
        )
        .groupBy("hashtag", "minute")
        .agg(F.count("*").alias("n"))
        .select(
            F.timestamp_seconds("minute").alias("minute_start"),
            "hashtag",
            "n",
            F.zeroifnull(F.sum("n").over(lookback_window)).alias("prior_n"),
            F.lag("minute").over(hashtag_window).isNull().alias("is_new"),
        )
        .filter((F.col("n") >= min_posts) & is_burst)
    )


def find_rising_bigrams(
    deliveries: DataFrame, stop_words: WordSet, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return the top ten bigrams by gain in English posts over the previous event-time window.

    Bigrams are formed after stop word removal, so ``end of days`` yields ``end days``.
    """
    window = period_start_epoch("ts", window_seconds).alias("window")
    posts = deduplicate_english_posts(deliveries, window, english_text().alias("text"))
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    previous_window = (
        Window.partitionBy("phrase")
        .orderBy("window")
        .rangeBetween(-window_seconds, -window_seconds)
    )
    gains = (
        stop_words.unlisted(posts, stripped_words("text"), "words")
        .select("window", F.explode(F.array_distinct(bigrams)).alias("phrase"))
        .dropna()
        .groupBy("window", "phrase")
        .agg(F.count("*").alias("n"))
        .withColumn("gain", F.col("n") - F.zeroifnull(F.sum("n").over(previous_window)))
        .filter(F.col("gain") > 0)
    )
    return top_k(gains, ["window"], order_by_count_desc("gain", "phrase")).select(
        F.timestamp_seconds("window").alias("window_start"),
        "place",
        "phrase",
        "n",
        "gain",
    )


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minutes in which a hashtag's usage spiked."""
    return detect_bursts(Tables(spark, data_dir).posts())


def trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rising bigrams, which can reveal a topic before it has a hashtag."""
    tables = Tables(spark, data_dir)
    return find_rising_bigrams(tables.posts(), WordSet(tables.read("stop_words")))
