"""Feed health metrics: outages, data quality and delivery lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    MINUTE,
    period_end_epoch,
    millis_between,
    period_start,
    add_seconds,
)
from feedtide.functions.geo import is_valid_position
from feedtide.functions.text import is_blank, is_english
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.running import max_before, with_running
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed

LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def compute_batch_volume(deliveries: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Count rows, English rows and text bytes per batch interval, including empty batches.

    ``idle_batches`` counts the immediately preceding empty batches, so the first batch after an
    outage reports the length of that outage.
    """
    non_empty_batches = checkpointed(
        deliveries.groupBy(
            period_end_epoch("arrived_at", batch_seconds).alias("second")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_english()).alias("n_english"),
            F.sum(F.octet_length("text")).alias("n_bytes"),
        )
    )
    first, last = non_empty_batches.agg(F.min("second"), F.max("second")).first()
    start, stop = (0, 0) if first is None else (first, last + 1)
    time_spine = deliveries.sparkSession.range(start, stop, batch_seconds).toDF(
        "second"
    )
    batches = with_running(
        time_spine.join(non_empty_batches, "second", "left").fillna(0),
        group=[],
        order=["second"],
        last_busy=max_before(F.when(F.col("n_rows") > 0, F.col("second"))),
    )
    batches_since_data = ((F.col("second") - F.col("last_busy")) / batch_seconds).cast(
        "long"
    )
    return batches.select(
        F.timestamp_seconds("second").alias("batch_end"),
        "n_rows",
        "n_english",
        "n_bytes",
        F.zeroifnull(batches_since_data - 1).alias("idle_batches"),
    )


def count_faults_per_minute(
    deliveries: DataFrame, late_seconds: int = MINUTE
) -> DataFrame:
    """Count duplicate, incomplete, invalid-location, late and early deliveries per minute."""
    minute = period_start("arrived_at", MINUTE).alias("minute_start")
    fault_conditions = {
        "n_no_text": is_blank("text"),
        "n_no_lang": F.col("lang").isNull() | F.col("lang").isin("", "und"),
        "n_no_author": F.col("author.screen_name").isNull(),
        "n_bad_geo": F.col("geo").isNotNull() & ~is_valid_position(F.col("geo")),
        "n_late": F.col("arrived_at") > add_seconds("ts", late_seconds),
        "n_early": F.col("arrived_at") < F.col("ts"),
    }
    fault_counts = deliveries.groupBy(minute).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ),
    )
    # Duplicates are a minute's rows minus its first-seen posts, which avoids flagging each row.
    first_seen_counts = deduplicate_posts(deliveries).groupBy(minute).count()
    n_duplicates = (F.col("n_rows") - F.zeroifnull("count")).alias("n_repeats")
    return fault_counts.join(first_seen_counts, "minute_start", "left").select(
        "minute_start", "n_rows", n_duplicates, *fault_conditions
    )


def compute_lag_quantiles(
    deliveries: DataFrame, window_seconds: int = 10 * MINUTE, accuracy: int = 5_000
) -> DataFrame:
    """Compute delivery lag quantiles per arrival window, for tuning lateness thresholds.

    Lag is the number of milliseconds from event time to arrival. Each quantile is an observed lag
    with a relative rank error of at most ``1 / accuracy``.
    """
    lag = millis_between("ts", "arrived_at")
    return (
        deliveries.groupBy(
            period_start("arrived_at", window_seconds).alias("window_start")
        )
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(lag, list(LAG_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(lag).alias("max_ms"),
        )
        .select(
            "window_start",
            "n",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(LAG_QUANTILES)
            ),
            "max_ms",
        )
    )


def batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume per 2-second batch, to show outages and the spikes that follow."""
    return compute_batch_volume(Tables(spark, data_dir).posts())


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-minute counts of each data quality issue."""
    return count_faults_per_minute(Tables(spark, data_dir).posts())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate delivery lag quantiles and the maximum lag per 10-minute window."""
    return compute_lag_quantiles(Tables(spark, data_dir).posts())
