"""Cohort retention analysis of the accounts that post in each track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start
from feedtide.operators.deliveries import mask_text_unless
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.tracks import Tracks
from feedtide.sources.tables import Tables


def build_audience_cohorts(
    deliveries: DataFrame,
    tracks: Tracks,
    lexicon: Lexicon,
    period_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Aggregate activity and sentiment by track, cohort and period.

    A cohort is the set of accounts that first posted in a track in the same period, and
    ``retention`` is the share of it that is active. Posts are pre-aggregated to one row per account,
    track and period before cohorts are assigned, regardless of how much an account posts.
    """
    masked = mask_text_unless(tracks.find_terms(deliveries), F.size("found") > 0)
    period = period_start("ts", period_seconds).alias("period_start")
    posts = lexicon.scored_posts(masked, "user_id", period, "found")
    cohort_start = F.min("period_start").over(
        Window.partitionBy("track_name", "user_id")
    )
    cohort_size = F.max("n_active").over(
        Window.partitionBy("track_name", "cohort_start")
    )
    return (
        tracks.route(posts)
        .groupBy("track_name", "user_id", "period_start")
        .agg(F.count("*").alias("n_posts"), F.sum("score").alias("total_score"))
        .withColumn("cohort_start", cohort_start)
        .groupBy("track_name", "cohort_start", "period_start")
        .agg(
            F.count("*").alias("n_active"),
            F.sum("n_posts").alias("n_posts"),
            F.sum("total_score").alias("total_score"),
        )
        .withColumn("retention", F.col("n_active") / cohort_size)
    )


def track_audience_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and sentiment for each track's 30-minute cohorts."""
    tables = Tables(spark, data_dir)
    return build_audience_cohorts(tables.posts(), tables.tracks(), tables.lexicon())
