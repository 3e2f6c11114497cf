"""Reader for the ``(text,Label)`` text files written by the monitor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.labels import LABELS
from feedtide.storage import checkpointed

# Records are assembled in blocks of 2 ** 12 consecutive lines.
LOG_BLOCK_LINES = 12

_FILE_ORDER_COLUMNS = ["split", "position"]


def read_saved_labels(spark: SparkSession, path: str) -> DataFrame:
    """Return ``text``, ``sentiment`` and ``n_lines`` for each record in the files under ``path``.

    Posts are saved with unescaped newlines, so a record continues until a line ends in a label. The
    format is ambiguous: a post that itself contains such a line is read as two records. Lines after
    the last label in a file are dropped.

    Only the few lines at block boundaries are partitioned by file, so this scales to any file size.
    """
    block_keys = ["file", "split", "block"]
    n_records = F.count("sentiment").over(Window.partitionBy(*block_keys))
    run_id = F.col("run")
    is_run_start = run_id != F.lag("run").over(
        Window.partitionBy(*block_keys).orderBy(*_FILE_ORDER_COLUMNS)
    )
    lines_df = checkpointed(
        _assign_run_ids(_read_lines(spark, path), block_keys).withColumns(
            {
                "at_edge": (run_id == 0) | (run_id == n_records),
                "is_record": is_run_start & F.col("sentiment").isNotNull(),
            }
        )
    )
    interior_df = lines_df.filter(~F.col("at_edge"))
    records_df = (
        interior_df.filter("is_record")
        .select("value", "sentiment", F.lit(1).alias("n_lines"))
        .union(_assemble_records(interior_df.filter(~F.col("is_record")), block_keys))
        .union(
            _assemble_records(
                _assign_run_ids(lines_df.filter("at_edge"), ["file"]), ["file"]
            )
        )
    )
    prefix_length = F.col("value").startswith("(").cast("int")
    text_length = F.length("value") - prefix_length - F.length("sentiment") - len(",)")
    text = F.substr("value", prefix_length + 1, text_length).alias("text")
    return records_df.select(text, "sentiment", "n_lines")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its position in the file and, if it ends a record, its ``sentiment``."""
    label_matches = [
        F.when(F.col("value").endswith(f",{label})"), label) for label in LABELS
    ]
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        "value",
        F.coalesce(*label_matches).alias("sentiment"),
    )
    return lines_df.withColumn("block", F.shiftright("position", LOG_BLOCK_LINES))


def _assign_run_ids(lines_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Set ``run`` to the number of records that end before each line in its window partition."""
    ordered_window = Window.partitionBy(*partition_keys).orderBy(*_FILE_ORDER_COLUMNS)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return lines_df.withColumn("run", F.count("sentiment").over(preceding_window))


def _assemble_records(lines_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Concatenate each run of lines that ends in a label into a single record."""
    values = F.sort_array(F.collect_list(F.struct(*_FILE_ORDER_COLUMNS, "value")))[
        "value"
    ]
    return (
        lines_df.groupBy(*partition_keys, "run")
        .agg(
            F.array_join(values, "\n").alias("value"),
            F.max("sentiment").alias("sentiment"),
            F.count("*").cast("int").alias("n_lines"),
        )
        .filter(F.col("sentiment").isNotNull())
        .select("value", "sentiment", "n_lines")
    )
