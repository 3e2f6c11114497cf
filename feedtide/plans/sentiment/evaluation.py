"""Coverage and accuracy metrics for the sentiment lexicon."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.labels import LABELS, score_to_label
from feedtide.functions.text import english_text, plain_words, stripped_words
from feedtide.operators.deliveries import deduplicate_posts, deduplicate_english_posts
from feedtide.operators.frames import scalar
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ratings import get_majority_labels
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed

UNKNOWN_LANGUAGE = "und"


def compare_scorers(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate English posts by their labels under the strict and lenient tokenizers."""
    strict_scored = lexicon.score(deliveries, english_text()).withColumnRenamed(
        "score", "strict_score"
    )
    label_pairs = checkpointed(
        lexicon.labelled_posts(strict_scored, "strict_score")
        .groupBy(
            score_to_label(F.col("strict_score")).alias("strict_label"),
            F.col("sentiment").alias("clean_label"),
        )
        .agg(F.count("*").alias("n"), F.min("post_id").alias("example_post_id"))
    )
    share = F.col("n") / scalar(label_pairs, F.sum("n"), default=1)
    return label_pairs.select(
        "strict_label", "clean_label", "n", share.alias("share"), "example_post_id"
    )


def compute_lexicon_coverage(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the posts and words the lexicon matches, and the distinct entries used, per language."""
    lang = F.coalesce(F.nullif("lang", F.lit("")), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    words = lexicon.stop_words.unlisted(deliveries, plain_words("text"), "words")
    hits = lexicon.feeling_words.listed(words, "words", "hits")
    posts = checkpointed(
        deduplicate_posts(hits, lang, F.size("words").alias("n_words"), "hits")
    )
    totals = posts.groupBy("lang").agg(
        F.count("*").alias("n_posts"),
        F.count_if(F.col("n_words") > 0).alias("n_with_words"),
        F.count_if(F.size("hits") > 0).alias("n_with_hits"),
        F.sum("n_words").alias("n_words"),
        F.sum(F.size("hits")).alias("n_hits"),
    )
    entry_counts = (
        posts.select("lang", F.explode_outer("hits").alias("word"))
        .groupBy("lang")
        .agg(F.count_distinct("word").alias("n_entries_used"))
    )
    return totals.join(entry_counts, "lang")


def compute_precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute per-label precision and recall of the predicted ``sentiment`` against ``truth``."""
    predicted = F.col("sentiment")
    truth = F.col("truth")
    per_label = [
        F.struct(
            F.lit(label).alias("sentiment"),
            F.count_if(predicted == label).alias("n_labelled"),
            F.count_if(truth == label).alias("n_true"),
            F.count_if((predicted == label) & (truth == label)).alias("n_right"),
        )
        for label in LABELS
    ]
    return (
        predictions.agg(F.array(*per_label).alias("labels"))
        .select(F.inline("labels"))
        .withColumn("label_precision", F.try_divide("n_right", "n_labelled"))
        .withColumn("label_recall", F.try_divide("n_right", "n_true"))
    )


def evaluate_labels(
    deliveries: DataFrame, ratings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute label precision and recall for English posts that have a majority rating."""
    posts = lexicon.labelled_posts(deliveries)
    return compute_precision_recall(posts.join(get_majority_labels(ratings), "post_id"))


def evaluate_lexicon_entries(
    deliveries: DataFrame, ratings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count rated English posts per lexicon word, and how many confirm or contradict its polarity."""
    hits = lexicon.feeling_words.listed(
        deliveries, stripped_words(english_text()), "hits"
    )
    polarity = F.col("polarity")
    truth = F.col("truth")

    def count_rated_as(label: Column) -> Column:
        return F.sum(F.when(truth == label, F.col("count")).otherwise(0))

    return (
        deduplicate_english_posts(hits, "hits")
        .join(get_majority_labels(ratings), "post_id")
        .withColumn("word", F.explode(F.array_distinct("hits")))
        .groupBy("word", "truth")
        .count()
        .join(lexicon.entries, "word")
        .groupBy("word", "polarity")
        .agg(
            F.sum("count").alias("n_rated"),
            count_rated_as(score_to_label(polarity)).alias("n_confirmed"),
            count_rated_as(score_to_label(-polarity)).alias("n_contradicted"),
        )
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the choice of tokenizer affects post labels."""
    tables = Tables(spark, data_dir)
    return compare_scorers(tables.posts(), tables.lexicon())


def word_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lexicon coverage for each language."""
    tables = Tables(spark, data_dir)
    return compute_lexicon_coverage(tables.posts(), tables.lexicon())


def labels_against_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon-based labels against human ratings."""
    tables = Tables(spark, data_dir)
    return evaluate_labels(
        tables.posts(), tables.read("post_ratings"), tables.lexicon()
    )


def entries_against_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often raters agree with each lexicon entry, to find misleading entries."""
    tables = Tables(spark, data_dir)
    return evaluate_lexicon_entries(
        tables.posts(), tables.read("post_ratings"), tables.lexicon()
    )
