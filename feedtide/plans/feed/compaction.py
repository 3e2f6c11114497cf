"""Compact the small files of a capture into a table partitioned by date and hour."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, period_start, utc_date, utc_hour
from feedtide.operators.frames import empty_dataframe
from feedtide.operators.joins import lookup_join
from feedtide.storage import Location, checkpointed

CAPTURE_SCHEMA = "post_id BIGINT, arrived_at TIMESTAMP, text STRING"
TABLE_SCHEMA = f"{CAPTURE_SCHEMA}, source_file STRING, date DATE, hour INT"
TARGET_FILE_BYTES = 256 << 20


def compact_capture(
    capture: Location, table: Location, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Incrementally compact Parquet files from ``capture`` into ``table`` and return its summary.

    The table is partitioned as ``date=.../hour=.../run=...``. Each hour is staged, validated by row
    count, and then renamed into place. Rows record their source file, so a later run picks up both
    the hours left by an interrupted run and late-arriving files. The capture is not modified.
    """
    pending = _get_pending_rows(capture, table)
    expected = _count_rows_per_hour(pending)
    if expected:
        staging = table.fresh("_unfinished")
        bytes_per_row = capture.size() / _read_capture(capture).count()
        n_files = math.ceil(sum(expected.values()) * bytes_per_row / target_file_bytes)
        _write_hours(pending, n_files, staging)
        written = _count_rows_per_hour(
            table.spark.read.schema(TABLE_SCHEMA).parquet(staging.path)
        )
        run_id = staging.path.rpartition("-")[2]
        for partition, n_rows in sorted(expected.items()):
            if written.get(partition) != n_rows:
                raise RuntimeError(
                    f"{partition} has {n_rows} rows, but {written.get(partition)} were copied"
                )
            (staging / partition).publish_as(table / partition / f"run={run_id}")
        staging.discard()
    return summarize_hours(read_compacted(table))


def read_compacted(table: Location) -> DataFrame:
    """Read a compacted table, or return an empty DataFrame if it does not exist."""
    if not table.exists():
        return empty_dataframe(table.spark, TABLE_SCHEMA)
    return (
        table.spark.read.schema(f"{TABLE_SCHEMA}, run STRING")
        .parquet(table.path)
        .drop("run")
    )


def summarize_hours(compacted: DataFrame) -> DataFrame:
    """Return row statistics, source folder count and output file count for each hour."""
    hour = period_start("arrived_at", HOUR).alias("hour_start")
    source_folder = F.regexp_replace("source_file", "/[^/]*$", "")
    hourly_stats = (
        compacted.withColumn("file", F.input_file_name())
        .groupBy(hour, "source_file", "file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("text").isNull()).alias("n_null_texts"),
            F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
        )
        .groupBy("hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_null_texts", "n_bytes")
            ),
            F.count_distinct(source_folder).alias("n_folders"),
            F.count_distinct("file").alias("n_files"),
        )
    )
    post_counts = compacted.groupBy(hour).agg(
        F.count_distinct("post_id").alias("n_posts")
    )
    return hourly_stats.join(post_counts, "hour_start").select(
        "hour_start",
        "n_rows",
        "n_posts",
        "n_null_texts",
        "n_bytes",
        "n_folders",
        "n_files",
    )


def _read_capture(capture: Location) -> DataFrame:
    reader = capture.spark.read.schema(CAPTURE_SCHEMA)
    return reader.parquet(capture.path, recursiveFileLookup=True).withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "row_no": F.col("_metadata.row_index"),
            "date": utc_date("arrived_at"),
            "hour": utc_hour("arrived_at"),
        }
    )


def _get_pending_rows(capture: Location, table: Location) -> DataFrame:
    """Return the capture rows whose (source file, date, hour) is not yet in the table."""
    rows = _read_capture(capture)
    if not table.names():
        return rows
    join_keys = ["source_file", "date", "hour"]
    processed = checkpointed(
        read_compacted(table).select(*join_keys, F.lit(True).alias("done")).distinct()
    )
    return (
        lookup_join(rows, processed, join_keys, "left")
        .filter(F.col("done").isNull())
        .drop("done")
    )


def _count_rows_per_hour(rows: DataFrame) -> dict[str, int]:
    """Return row counts keyed by hourly partition path."""
    counts = rows.groupBy("date", "hour").count().collect()
    return {f"date={date}/hour={hour}": n_rows for date, hour, n_rows in counts}


def _write_hours(rows: DataFrame, n_files: int, target: Location) -> None:
    """Write rows range-partitioned by arrival time, so busier hours get more files."""
    # Source file and row index break ties, so even exact duplicates can be split across partitions.
    (
        rows.repartitionByRange(n_files, "arrived_at", "source_file", "row_no")
        .drop("row_no")
        .sortWithinPartitions("date", "hour", "arrived_at")
        .write.partitionBy("date", "hour")
        .parquet(target.path)
    )
