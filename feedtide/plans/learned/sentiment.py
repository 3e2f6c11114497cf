"""Train a sentiment classifier on reader ratings and find candidate words for the lexicon."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    label_counts,
    score_to_label,
)
from feedtide.functions.text import english_text, tokenize_for_model, stripped_words
from feedtide.operators.deliveries import deduplicate_english_posts
from feedtide.operators.frames import scalar
from feedtide.operators.joins import lookup_join
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ratings import get_majority_labels
from feedtide.plans.learned.training import is_held_out, report
from feedtide.sources.tables import Tables
from feedtide.storage import Location, checkpointed, new_scratch_location, materialize

# Ties resolve to the first label in this order.
_LABELS = (NEUTRAL, POSITIVE, NEGATIVE)
# Sentinel token added to every post. Its weights encode the class priors.
_PRIOR_TOKEN = ""


def prepare_rated_posts(deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each English post's ``tokens``, ``truth`` label (if any) and ``used_for`` split."""
    split = F.when(F.col("truth").isNull(), "unrated").when(is_held_out(), "test")
    return (
        deduplicate_english_posts(deliveries, english_text().alias("text"))
        .join(get_majority_labels(ratings), "post_id", "left")
        .select(
            "post_id",
            tokenize_for_model("text").alias("tokens"),
            "truth",
            split.otherwise("train").alias("used_for"),
        )
    )


def fit_classifier(training: DataFrame, min_posts: int = 2) -> DataFrame:
    """Fit a Naive Bayes model, returning each ``token`` with its ``weights`` for the three labels.

    Training takes one pass, and with ratings this noisy it is as accurate as logistic regression.
    Every token that occurs in at least ``min_posts`` posts gets a row. Log weights are scaled by
    1e6 and stored as integers, so their sum does not depend on aggregation order.
    """
    counts_by_label = F.array(
        *(F.count_if(F.col("truth") == label) for label in _LABELS)
    ).alias("n")
    is_prior = F.col("token") == _PRIOR_TOKEN
    counts = checkpointed(
        _explode_tokens(training)
        .groupBy("token")
        .agg(counts_by_label, F.count("*").alias("n_posts"))
        .filter((F.col("n_posts") >= min_posts) | is_prior)
    )
    smoothed_totals = F.array(*(F.sum(F.col("n")[i] + 1) for i in range(len(_LABELS))))
    totals = F.lit(
        [total or 1 for total in scalar(counts.filter(~is_prior), smoothed_totals)]
    )

    def compute_log_weight(n: Column, total: Column) -> Column:
        return (1e6 * F.log((n + 1) / F.when(is_prior, 1).otherwise(total))).cast(
            "long"
        )

    return counts.select(
        "token", F.zip_with("n", totals, compute_log_weight).alias("weights")
    )


def classify(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted`` label to materialized posts. An empty model always predicts neutral."""
    weight_sums = F.array(*(F.sum(F.col("weights")[i]) for i in range(len(_LABELS))))
    weighted_tokens = lookup_join(
        _explode_tokens(posts).select("post_id", "token"), model, ["token"]
    )
    scores = weighted_tokens.groupBy("post_id").agg(weight_sums.alias("scores"))
    best_index = F.zeroifnull(
        F.array_position("scores", F.array_max("scores")) - 1
    ).cast("int")
    predicted = F.get(F.lit(list(_LABELS)), best_index)
    return (
        posts.join(scores, "post_id", "left")
        .withColumn("predicted", predicted)
        .drop("scores")
    )


def _explode_tokens(posts: DataFrame) -> DataFrame:
    return posts.withColumn("token", F.explode(F.array_append("tokens", _PRIOR_TOKEN)))


def compute_test_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if it is empty."""
    is_correct = F.col("predicted") == F.col("truth")
    return scalar(
        predictions.filter(F.col("used_for") == "test"), F.avg(is_correct.cast("int"))
    )


def train_and_label(
    deliveries: DataFrame, ratings: DataFrame, output_dir: Location
) -> DataFrame:
    """Train a classifier and label all English posts.

    The model and its test accuracy are saved in ``output_dir``.
    """
    posts = checkpointed(prepare_rated_posts(deliveries, ratings))
    model = materialize(
        fit_classifier(posts.filter(F.col("used_for") == "train")), output_dir / "model"
    )
    predictions = checkpointed(classify(posts, model).drop("tokens"))
    report(output_dir, test_accuracy=compute_test_accuracy(predictions))
    return predictions.select("post_id", "truth", "used_for", "predicted")


def find_lexicon_candidates(
    deliveries: DataFrame, lexicon: Lexicon, min_posts: int = 5
) -> DataFrame:
    """Count the positive and negative English posts containing each word with no lexicon polarity.

    ``lean`` is the word's likelihood ratio between positive and negative posts, with add-one
    smoothing so that it is never 0 or infinite.
    """
    posts = deduplicate_english_posts(deliveries, english_text().alias("text"))
    words = posts.select(stripped_words("text").alias("words"))
    non_neutral_posts = checkpointed(
        lexicon.tally(words, F.col("words"))
        .select(
            F.array_distinct("words").alias("words"),
            score_to_label(F.col("n_positive") - F.col("n_negative")).alias(
                "sentiment"
            ),
        )
        .filter(F.col("sentiment") != NEUTRAL)
    )
    counts = label_counts(POSITIVE, NEGATIVE)
    total_positive, total_negative = non_neutral_posts.agg(*counts).first()
    positive_likelihood = (F.col("n_positive") + 1) / (total_positive + 2)
    negative_likelihood = (F.col("n_negative") + 1) / (total_negative + 2)
    return (
        non_neutral_posts.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*counts)
        .filter(F.col("n_positive") + F.col("n_negative") >= min_posts)
        .join(lexicon.entries.select("word", "polarity"), "word", "left")
        .filter(F.col("polarity").isNull())
        .select(
            "word",
            "n_positive",
            "n_negative",
            (positive_likelihood / negative_likelihood).alias("lean"),
        )
    )


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each English post's sentiment with a model trained on reader ratings."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_location(spark, "sentiment-model")
    return train_and_label(tables.posts(), tables.read("post_ratings"), output_dir)


def learned_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate lexicon words, scored by their occurrence in positive and negative posts."""
    tables = Tables(spark, data_dir)
    return find_lexicon_candidates(tables.posts(), tables.lexicon())
