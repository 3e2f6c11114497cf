"""Suggest hashtags from a post's other words using word-to-hashtag association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import (
    distinct_hashtags,
    tokenize_for_model,
    remove_hashtags,
)
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.frames import scalar, union_all
from feedtide.operators.hashtags import TILE, each_hashtag
from feedtide.operators.joins import lookup_join, salted_join
from feedtide.operators.ranking import order_by_count_desc, top_k
from feedtide.plans.learned.training import is_held_out, report
from feedtide.sources.tables import Tables
from feedtide.storage import Location, checkpointed, new_scratch_location, materialize

N_SUGGESTIONS = 5

# Sentinel token added to every post. Its rules suggest the most frequent hashtags overall.
_PRIOR_TOKEN = ""


def split_posts(deliveries: DataFrame) -> DataFrame:
    """Return ``hashtags``, non-hashtag ``words`` and ``is_training`` for each post with text."""
    words = F.array_append(tokenize_for_model(remove_hashtags("text")), _PRIOR_TOKEN)
    return (
        deduplicate_posts(deliveries, "text")
        .filter(F.col("text").isNotNull())
        .select(
            "post_id", distinct_hashtags("text").alias("hashtags"), words.alias("words")
        )
        .withColumn("is_training", (F.size("hashtags") > 0) & ~is_held_out())
    )


def fit_rules(
    training: DataFrame, k: int = N_SUGGESTIONS, smoothing: float = 5
) -> DataFrame:
    """Fit association ``rules`` that map each ``word`` to its ``k`` most likely hashtags.

    Confidence is the fraction of the word's posts that contain the hashtag. To penalize rare words,
    one co-occurrence is discounted as chance and ``smoothing`` is added to the denominator. A
    suggestion is scored by its best rule, so rules outside a word's top ``k`` cannot affect results.
    """
    word_counts = checkpointed(
        _count_posts_per_item("words", training).toDF("word", "n_word")
    )
    cooccurrences = (
        each_hashtag(
            _tiles(training, word_counts).withColumn("word", F.explode("words"))
        )
        .groupBy("word", "hashtag")
        .count()
        .filter((F.col("count") > 1) | (F.col("word") == _PRIOR_TOKEN))
    )
    confidence = (F.col("count") - 1) / (F.col("n_word") + smoothing)
    return (
        top_k(cooccurrences, ["word"], order_by_count_desc("count", "hashtag"), k)
        .join(word_counts, "word")
        .groupBy("word")
        .agg(
            F.collect_list(F.struct(confidence.alias("confidence"), "hashtag")).alias(
                "rules"
            )
        )
    )


def _count_posts_per_item(array_col: str, posts: DataFrame) -> DataFrame:
    return posts.select(F.explode(array_col).alias("item")).groupBy("item").count()


def _tiles(training: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Split ``words`` and ``hashtags`` into rows that yield at most about ``TILE`` squared pairs.

    For larger posts, words and hashtags found in no other post are dropped first, since they cannot
    form a rule. The remainder is split into tiles, which are rebalanced across tasks.
    """
    is_long = F.size("words").cast("long") * F.size("hashtags") > TILE * TILE
    long_posts = checkpointed(
        training.filter(is_long).withColumn(
            "words", F.array_remove("words", _PRIOR_TOKEN)
        )
    )
    short_posts = training.filter(~is_long).select("words", "hashtags")
    if long_posts.isEmpty():
        return short_posts

    def split_into_buckets(array_col: str, counts: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("item"), F.col("n_strips"))
        n_buckets = F.ceil(F.size(array_col) / TILE).alias("n_strips")
        exploded = long_posts.select(
            "post_id", n_buckets, F.explode(array_col).alias("item")
        )
        recurring = salted_join(
            exploded, counts.toDF("item", "n").filter(F.col("n") > 1), ["item"]
        )
        return recurring.groupBy("post_id", bucket).agg(
            F.collect_list("item").alias(array_col)
        )

    tiles = split_into_buckets("words", word_counts).join(
        split_into_buckets("hashtags", _count_posts_per_item("hashtags", training)),
        "post_id",
    )
    prior_rows = long_posts.select(
        F.array(F.lit(_PRIOR_TOKEN)).alias("words"), "hashtags"
    )
    return union_all(
        short_posts, prior_rows, tiles.select("words", "hashtags").hint("rebalance")
    )


def suggest_hashtags(
    posts: DataFrame, rules: DataFrame, k: int = N_SUGGESTIONS
) -> DataFrame:
    """Add ``suggested``: the top ``k`` hashtags for a post's words, ranked by rule confidence."""
    words = posts.select("post_id", F.explode("words").alias("word"))
    matched_rules = F.flatten(F.collect_list("rules"))
    ranked_rules = F.sort_array(
        F.transform(
            matched_rules,
            lambda rule: rule.withField("confidence", -rule["confidence"]),
        )
    )
    suggestions = (
        lookup_join(words, rules, ["word"])
        .groupBy("post_id")
        .agg(
            F.slice(F.array_distinct(ranked_rules["hashtag"]), 1, k).alias("suggested")
        )
    )
    empty_array = F.array().cast("array<string>")
    return posts.join(suggestions, "post_id", "left").withColumn(
        "suggested", F.coalesce("suggested", empty_array)
    )


def compute_hit_rate(suggestions: DataFrame) -> float | None:
    """Return the fraction of tagged posts that use a suggested hashtag; None if none are tagged."""
    is_hit = F.arrays_overlap("hashtags", "suggested")
    return scalar(suggestions.filter(F.size("hashtags") > 0), F.avg(is_hit.cast("int")))


def train_and_suggest(deliveries: DataFrame, output_dir: Location) -> DataFrame:
    """Fit association rules and suggest hashtags for posts outside the training set.

    The rules and their test hit rate are saved in ``output_dir``.
    """
    posts = checkpointed(split_posts(deliveries))
    rules = materialize(fit_rules(posts.filter("is_training")), output_dir / "model")
    suggestions = checkpointed(
        suggest_hashtags(posts.filter(~F.col("is_training")), rules).drop("words")
    )
    report(output_dir, test_hit_share=compute_hit_rate(suggestions))
    return suggestions.select(
        "post_id", (F.size("hashtags") > 0).alias("is_test"), "suggested"
    )


def learned_hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five hashtags for each post outside the training set."""
    return train_and_suggest(
        Tables(spark, data_dir).posts(), new_scratch_location(spark, "hashtag-rules")
    )
