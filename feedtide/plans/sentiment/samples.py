"""Estimate label shares from a sample when labelling every post is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, period_start
from feedtide.functions.labels import LABELS
from feedtide.functions.text import is_english
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.sampling import sample_per_group
from feedtide.sources.tables import Tables
from feedtide.storage import new_scratch_location, materialize

# At this sample size, an estimated share has a standard error of at most 0.011.
SAMPLE_SIZE = 2_000


def label_sample(
    deliveries: DataFrame, lexicon: Lexicon, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample ``size`` English deliveries per arrival hour, with their text and ``sentiment``.

    ``deliveries`` must be read from Parquet files, because only the file name and row index
    distinguish exact duplicates.
    """
    english_deliveries = deliveries.filter(is_english()).select(
        period_start("arrived_at", HOUR).alias("hour_start"),
        "post_id",
        "arrived_at",
        "text",
        F.struct("_metadata.file_name", "_metadata.row_index").alias("origin"),
    )
    sample = sample_per_group(
        english_deliveries, ["hour_start"], ["post_id", "arrived_at", "origin"], size
    )
    return lexicon.label(sample)


def estimate_shares(sample: DataFrame) -> DataFrame:
    """Return each label's share of ``sample`` per hour, with the population and sample sizes."""
    shares = [
        F.struct(
            F.lit(label).alias("sentiment"),
            (F.count_if(F.col("sentiment") == label) / F.count("*")).alias(
                "approx_share"
            ),
        )
        for label in LABELS
    ]
    return (
        sample.groupBy("hour_start", "n_rows")
        .agg(F.count("*").alias("n_sampled"), F.array(*shares).alias("shares"))
        .select("*", F.inline("shares"))
        .select("hour_start", "sentiment", "n_rows", "n_sampled", "approx_share")
    )


def approx_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label shares from 2,000 posts per hour, saving the sample for manual review."""
    tables = Tables(spark, data_dir)
    sample = label_sample(tables.posts(), tables.lexicon())
    return estimate_shares(
        materialize(sample, new_scratch_location(spark, "label-sample"))
    )
