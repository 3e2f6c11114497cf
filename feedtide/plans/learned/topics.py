"""Topic model for English posts: a mixture of unigrams fitted by expectation-maximization (EM).

Posts are short, so each is assumed to have a single topic (Nigam et al., 2000). The model is a
DataFrame with one row per word, so the vocabulary size is unbounded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start
from feedtide.functions.labels import LABELS, label_counts
from feedtide.functions.text import english_text, tokenize_for_model
from feedtide.operators.deliveries import deduplicate_english_posts
from feedtide.operators.frames import conformed
from feedtide.operators.joins import choose_join_strategy, lookup_join
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ranking import order_by_count_desc, top_k
from feedtide.sources.tables import Tables
from feedtide.storage import (
    Location,
    LineageTruncator,
    cached,
    checkpointed,
    new_scratch_location,
    materialize,
    with_ids,
)

TIMELINE_SCHEMA = """
    topic INT, window_start TIMESTAMP, leading_words ARRAY<STRING>, n_posts BIGINT,
    n_positive BIGINT, n_negative BIGINT, n_neutral BIGINT
"""
N_TOPICS = 12
#: Topic id for posts with no words in the model's vocabulary.
UNASSIGNED = -1

_SMOOTHING = 0.1
_MIN_POSTS_PER_TASK = 10_000
_MAX_POSTS_PER_TASK = 150_000


def extract_topic_words(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each English post's ``ts``, ``sentiment`` and candidate topic ``words``.

    Sentiment words are excluded so that they do not form topics of their own. Stop words, handles
    and numbers are also excluded.
    """
    posts = lexicon.label(
        deduplicate_english_posts(deliveries, "ts", english_text().alias("text"))
    )
    words = F.filter(
        tokenize_for_model("text"), lambda token: token.rlike(r"\A#?\p{L}")
    )
    posts = lexicon.stop_words.unlisted(posts, words, "words")
    posts = lexicon.feeling_words.unlisted(posts, "words", "words")
    return posts.select("post_id", "ts", "sentiment", "words")


def fit_topics(
    posts: DataFrame,
    n_topics: int = N_TOPICS,
    min_posts: int = 5,
    max_share: float = 0.05,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit the model, returning each ``word`` with its per-topic log-probabilities as ``weights``.

    Posts are deduplicated by their words, so frequently copied text does not become a topic.
    Words in fewer than ``min_posts`` of these documents, or in more than ``max_share`` of them, are
    dropped as uninformative. Training stops when an iteration improves the per-word log-likelihood
    by less than ``tolerance``.
    """
    documents = with_ids(posts.select("words").distinct(), "post_id")
    post_words = documents.select("post_id", F.explode("words").alias("word"))
    n_documents = documents.count()
    is_informative = F.col("count").between(min_posts, max_share * n_documents)
    vocabulary = with_ids(
        post_words.groupBy("word").count().filter(is_informative), "word_id"
    )
    # Assign each word an initial topic by hash, which breaks symmetry regardless of the feed's
    # size.
    initial_topic = F.pmod(F.xxhash64("word"), F.lit(n_topics))
    initial_counts = F.array(
        *(
            F.col("count") * (initial_topic == topic).cast("double")
            for topic in range(n_topics)
        )
    )
    truncator = LineageTruncator()
    counts = vocabulary.select("word_id", initial_counts.alias("n"))
    join = choose_join_strategy(counts)
    model = _normalize_counts(counts, n_topics)[0]
    log_likelihood = float("-inf")
    indexed_words = lookup_join(post_words, vocabulary, ["word"]).select(
        "post_id", "word_id"
    )
    # Partition by post up front to avoid shuffling posts on every iteration.
    with cached(_repartition_by_post(indexed_words, n_documents)) as partitioned_words:
        partitioned_words.count()
        while True:
            post_scores = _compute_log_likelihoods(
                join(partitioned_words, model, ["word_id"]), n_topics
            )
            counts = truncator.keep(
                _compute_expected_counts(partitioned_words, post_scores, n_topics)
            )
            model, n_tokens = _normalize_counts(counts, n_topics)
            previous_log_likelihood, log_likelihood = log_likelihood, (
                counts.agg(F.sum("fit")).first()[0] or 0
            ) / max(n_tokens, 1)
            if log_likelihood - previous_log_likelihood < tolerance:
                return vocabulary.join(model, "word_id").select("word", "weights")


def _repartition_by_post(post_words: DataFrame, n_posts: int) -> DataFrame:
    """Repartition by ``post_id``, sizing partitions so that each task's scores fit in memory."""
    n_cores = post_words.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_posts // _MAX_POSTS_PER_TASK + 1, min(n_posts // _MIN_POSTS_PER_TASK, n_cores)
    )
    # Spark does not treat a single partition as hash-partitioned and would shuffle it again.
    return post_words.repartition(max(n_partitions, 2), "post_id")


def _normalize_counts(counts: DataFrame, n_topics: int) -> tuple[DataFrame, float]:
    """Return smoothed log-probabilities from expected counts ``n`` (M-step), and the total count."""
    n_words, totals = counts.agg(F.count("*"), _sum_arrays("n", n_topics)).first()
    totals = [total or 0.0 for total in totals]
    smoothed_totals = F.lit([total + _SMOOTHING * n_words for total in totals])
    weights = F.zip_with(
        "n", smoothed_totals, lambda n, total: F.log((n + _SMOOTHING) / total)
    )
    return counts.select("word_id", weights.alias("weights")), sum(totals)


def _compute_log_likelihoods(weighted_words: DataFrame, n_topics: int) -> DataFrame:
    """Return each post's per-topic log-likelihoods as ``scores``, along with its ``n_words``."""
    return weighted_words.groupBy("post_id").agg(
        _sum_arrays("weights", n_topics).alias("scores"), F.count("*").alias("n_words")
    )


def _compute_expected_counts(
    post_words: DataFrame, post_scores: DataFrame, n_topics: int
) -> DataFrame:
    """Sum the posts' topic posteriors and per-word log-likelihoods (``fit``) by word (E-step).

    The per-topic expressions are unrolled to enable code generation, since Spark interprets
    higher-order array functions.
    """
    topics = range(n_topics)
    max_score = F.col("best")
    likelihoods = F.col("odds")
    total = F.col("total")
    posteriors = (
        post_scores.withColumn("best", F.array_max("scores"))
        .withColumn(
            "odds",
            F.array(*(F.exp(F.col("scores")[topic] - max_score) for topic in topics)),
        )
        .withColumn("total", sum(likelihoods[topic] for topic in topics))
        .select(
            "post_id",
            F.array(*(likelihoods[topic] / total for topic in topics)).alias("shares"),
            ((max_score + F.log(total)) / F.col("n_words")).alias("fit"),
        )
    )
    return (
        post_words.join(posteriors.hint("shuffle_hash"), "post_id")
        .groupBy("word_id")
        .agg(_sum_arrays("shares", n_topics).alias("n"), F.sum("fit").alias("fit"))
    )


def _sum_arrays(array_col: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i]) for i in range(length)))


def build_topic_timeline(
    posts: DataFrame,
    model: DataFrame,
    n_topics: int = N_TOPICS,
    window_seconds: int = 10 * MINUTE,
    n_words: int = 10,
) -> DataFrame:
    """Return each topic's top words, with post and sentiment counts per event-time window.

    Each post is counted once, under its most likely topic or as ``UNASSIGNED``.
    """
    topic_weights = model.select(
        "word", F.posexplode("weights").alias("topic", "weight")
    )
    top_words = (
        top_k(topic_weights, ["topic"], order_by_count_desc("weight", "word"), n_words)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "leading_words"
            )
        )
    )
    post_words = posts.select("post_id", F.explode("words").alias("word"))
    best_topic = F.array_position("scores", F.array_max("scores")) - 1
    return (
        posts.join(
            _compute_log_likelihoods(
                lookup_join(post_words, model, ["word"]), n_topics
            ),
            "post_id",
            "left",
        )
        .groupBy(
            F.coalesce(best_topic, F.lit(UNASSIGNED)).alias("topic"),
            period_start("ts", window_seconds).alias("window_start"),
        )
        .agg(F.count("*").alias("n_posts"), *label_counts(*LABELS))
        .join(F.broadcast(top_words), "topic", "left")
        .withColumn("leading_words", F.coalesce("leading_words", F.array()))
        .transform(conformed, TIMELINE_SCHEMA)
    )


def train_and_build_timeline(
    deliveries: DataFrame, lexicon: Lexicon, output_dir: Location
) -> DataFrame:
    """Train a topic model, save it in ``output_dir`` and return the topic timeline."""
    posts = checkpointed(extract_topic_words(deliveries, lexicon))
    return build_topic_timeline(
        posts, materialize(fit_topics(posts), output_dir / "model")
    )


def learned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of English posts with their top words, volume and sentiment."""
    tables = Tables(spark, data_dir)
    return train_and_build_timeline(
        tables.posts(), tables.lexicon(), new_scratch_location(spark, "topic-model")
    )
