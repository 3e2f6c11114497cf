"""Detect automated accounts.

No labels are available, so the model is unsupervised: it estimates a population baseline and
scores how far each account deviates from it in the directions associated with automation.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MICROS_PER_SECOND, micros_between
from feedtide.functions.text import has_link, text_digest
from feedtide.operators.hashtags import each_hashtag, posts_with_hashtags
from feedtide.operators.joins import lookup_join
from feedtide.operators.running import max_before, with_running
from feedtide.plans.hashtags.trends import top_by_uses
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed

# Each feature ranges from 0 to 1 and is higher for automated accounts.
BEHAVIOR_FEATURES = (
    "regularity",
    "copied_share",
    "link_share",
    "monologue_share",
    "top_hashtag_share",
)

# Upper bound on an account's effective sample size, regardless of its post count.
MAX_EVIDENCE_POSTS = 50

# Standard deviation of the log inter-arrival times of a Poisson process.
_POISSON_LOG_GAP_STDDEV = math.pi / math.sqrt(6)


def compute_account_features(deliveries: DataFrame) -> DataFrame:
    """Compute ``n_posts`` and the ``BEHAVIOR_FEATURES`` for each account.

    The features measure how regularly it posts and the fractions of its posts that have duplicated
    text, contain a link, are neither replies nor reposts, and use its most frequent hashtag.
    """
    is_not_repost = F.col("repost_of_id").isNull()
    posts = checkpointed(
        posts_with_hashtags(
            deliveries,
            "user_id",
            "ts",
            has_link("text").alias("has_link"),
            (is_not_repost & F.col("reply_to_id").isNull()).alias("is_monologue"),
            F.when(is_not_repost, text_digest("text")).alias("digest"),
        )
    )
    duplicate_digests = checkpointed(
        posts.groupBy("digest").count().filter(F.col("count") > 1).dropna()
    )
    with_previous_ts = with_running(
        posts.drop("hashtags"),
        ["user_id"],
        ["ts", "post_id"],
        previous=max_before(F.col("ts")),
    )
    log_gap = F.log(micros_between("previous", "ts") / MICROS_PER_SECOND + 0.001)
    regularity = F.greatest(1 - F.stddev(log_gap) / _POISSON_LOG_GAP_STDDEV, F.lit(0.0))
    top_hashtag_counts = (
        each_hashtag(posts)
        .groupBy("user_id", "hashtag")
        .count()
        .groupBy("user_id")
        .agg(F.max("count").alias("n_favourite"))
    )
    return (
        lookup_join(with_previous_ts, duplicate_digests, ["digest"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_posts"),
            regularity.alias("regularity"),
            _fraction_where(F.col("count").isNotNull()).alias("copied_share"),
            _fraction_where(F.col("has_link")).alias("link_share"),
            _fraction_where(F.col("is_monologue")).alias("monologue_share"),
        )
        .join(top_hashtag_counts, "user_id", "left")
        .withColumn("top_hashtag_share", F.zeroifnull("n_favourite") / F.col("n_posts"))
        .drop("n_favourite")
    )


def score_accounts(features: DataFrame, evidence_threshold: float = 15) -> DataFrame:
    """Add an ``automation`` score (0 to 1) and ``is_automated`` (>= 0.5) to materialized features.

    The evidence is the log-likelihood ratio of an account's features to the population baseline,
    summed over the features that exceed it. It grows with the post count but saturates, so neither
    a few unusual posts nor small deviations in a very active account produce a high score.
    """
    weight = (
        F.col("n_posts") * MAX_EVIDENCE_POSTS / (F.col("n_posts") + MAX_EVIDENCE_POSTS)
    )
    means = [
        (F.sum(weight * F.col(feature)) + 1) / (F.sum(weight) + 2)
        for feature in BEHAVIOR_FEATURES
    ]
    baselines = features.agg(*means).toDF(*BEHAVIOR_FEATURES).fillna(0.5).first()
    evidence = weight * sum(
        _one_sided_kl_divergence(F.col(feature), baseline)
        for feature, baseline in zip(BEHAVIOR_FEATURES, baselines)
    )
    automation = evidence / (evidence + evidence_threshold)
    return features.withColumns(
        {"automation": automation, "is_automated": automation >= 0.5}
    )


def _one_sided_kl_divergence(rate: Column, baseline: float) -> Column:
    """Return the KL divergence of ``rate`` from ``baseline`` if ``rate`` is greater, else 0."""
    complement_term = F.when(
        rate < 1, (1 - rate) * F.log((1 - rate) / (1 - baseline))
    ).otherwise(0)
    return F.when(
        rate > baseline, rate * F.log(rate / baseline) + complement_term
    ).otherwise(0)


def exclude_automated_accounts(deliveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out deliveries from automated ``accounts``, preserving the input schema."""
    automated_accounts = accounts.filter("is_automated").select(
        "user_id", "is_automated"
    )
    flagged = lookup_join(deliveries, automated_accounts, ["user_id"], "left")
    return flagged.filter(F.col("is_automated").isNull()).select(*deliveries.columns)


def _fraction_where(condition: Column) -> Column:
    return F.avg(condition.cast("int"))


def learned_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavior features and automation score for each account."""
    return score_accounts(
        checkpointed(compute_account_features(Tables(spark, data_dir).posts()))
    )


def trending_without_automated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per sliding window, excluding automated accounts."""
    accounts = learned_automated_accounts(spark, data_dir)
    return top_by_uses(
        exclude_automated_accounts(Tables(spark, data_dir).posts(), accounts)
    )
