"""Tokenize, score and label each delivery without shuffling the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.labels import score_to_label
from feedtide.functions.text import is_english, plain_words, stripped_words
from feedtide.operators.frames import evaluated_once
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.word_set import WordSet
from feedtide.sources.tables import Tables


def remove_stop_words(
    deliveries: DataFrame, words: Column, stop_words: WordSet
) -> DataFrame:
    """Remove stop words from each delivery's ``words`` and count the remaining words."""
    filtered = stop_words.unlisted(deliveries, words, "words")
    return evaluated_once(filtered, words=F.col("words")).select(
        "post_id", "arrived_at", "words", F.size("words").alias("n_words")
    )


def score_deliveries(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return deliveries with a non-zero score, with their word count excluding stop words."""
    scored = lexicon.score(deliveries).filter(F.col("score") != 0)
    return lexicon.stop_words.unlisted(scored, plain_words("text"), "words").select(
        "post_id", "arrived_at", F.size("words").alias("n_words"), "score"
    )


def label_deliveries(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each delivery's label and its positive, negative and neutral word counts."""
    words = remove_stop_words(deliveries, stripped_words("text"), lexicon.stop_words)
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    return lexicon.tally(words, F.col("words")).select(
        "post_id",
        "arrived_at",
        n_positive,
        n_negative,
        (F.col("n_words") - n_positive - n_negative).alias("n_neutral"),
        score_to_label(n_positive - n_negative).alias("sentiment"),
    )


def strict_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used for scoring, for each delivery that has any."""
    tables = Tables(spark, data_dir)
    stop_words = WordSet(tables.read("stop_words"))
    words = remove_stop_words(tables.posts(), plain_words("text"), stop_words)
    return words.filter(F.col("n_words") > 0)


def clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used to label each English delivery."""
    tables = Tables(spark, data_dir)
    stop_words = WordSet(tables.read("stop_words"))
    return remove_stop_words(
        tables.posts().filter(is_english()), stripped_words("text"), stop_words
    )


def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of every non-neutral delivery, in any language."""
    tables = Tables(spark, data_dir)
    return score_deliveries(tables.posts(), tables.lexicon())


def post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment label of every English delivery."""
    tables = Tables(spark, data_dir)
    return label_deliveries(tables.posts().filter(is_english()), tables.lexicon())
