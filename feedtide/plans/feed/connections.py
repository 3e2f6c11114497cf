"""Per-connection metrics for received lines and posts dropped by rate limiting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start
from feedtide.operators.running import max_before, with_running
from feedtide.sources.raw_lines import parse_lines
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count lines and bytes by connection and kind, with the first line ID as a sample."""
    return (
        parse_lines(lines)
        .groupBy("connection_id", "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.zeroifnull(F.sum(F.octet_length("payload"))).alias("n_bytes"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def count_missed_per_minute(lines: DataFrame) -> DataFrame:
    """Count posts dropped by rate limiting, by connection and minute.

    A limit notice reports the cumulative total since the connection opened. Notices can be stale,
    so each contributes only its increase over the previous running maximum.
    """
    minute = period_start("arrived_at", MINUTE).alias("minute_start")
    notices = checkpointed(
        parse_lines(lines)
        .filter(F.col("missed") >= 0)
        .select("connection_id", "line_id", minute, "missed")
    )
    missed_delta = F.greatest(F.col("missed") - F.zeroifnull("known"), F.lit(0))
    return (
        with_running(
            notices, ["connection_id"], ["line_id"], known=max_before(F.col("missed"))
        )
        .groupBy("connection_id", "minute_start")
        .agg(
            F.count("*").alias("n_notices"),
            F.count_if(missed_delta == 0).alias("n_stale"),
            F.sum(missed_delta).alias("n_missed"),
        )
    )


def feed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the raw lines of each connection were classified."""
    return audit_lines(Tables(spark, data_dir).read("feed_lines"))


def feed_missed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of posts missed each minute due to rate limiting."""
    return count_missed_per_minute(Tables(spark, data_dir).read("feed_lines"))
