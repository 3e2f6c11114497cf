"""Streaming sources for directories and stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtide.storage import Location, new_scratch_location

# Session config key for the number of backlog bytes to read per micro-batch.
BATCH_BYTES_SETTING = "spark.feedtide.batchBytes"

MEBIBYTE = 1 << 20
TARGET_FILE_BYTES = 128 * MEBIBYTE
FILES_PER_CORE = 4
#: Minimum number of replay chunks needed to exercise a job's merging across micro-batches.
SEVERAL = 3


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a directory, oldest first, or a single file.

    A backlog is split into micro-batches of ``files_per_batch`` files if given, otherwise of
    :func:`get_batch_bytes` bytes.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        parent_dir, slash, name = path.rpartition("/")
        path = f"{parent_dir}{slash}{{{name}}}"
    return reader.load(path)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the configured micro-batch size in bytes. The default gives each core a few tasks."""
    default = FILES_PER_CORE * spark.sparkContext.defaultParallelism * TARGET_FILE_BYTES
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


class TableReplay:
    """Replays a stored table as a stream, in chunks ordered by ``time_column``.

    No rows are added, dropped or modified. The chunks are written to a staging directory, and each
    :meth:`advance` call moves one into the source directory of ``stream``, so ordering does not
    depend on file system metadata. The staged copy is deleted when the ``with`` block exits. A
    table whose files are known to be ordered does not need this and can be streamed in place.
    """

    def __init__(
        self, table: Location, df: DataFrame, time_column: str, min_chunks: int = 1
    ):
        """``df`` is ``table`` projected to the columns to replay."""
        spark, n_bytes = table.spark, table.size()
        n_chunks = max(math.ceil(n_bytes / get_batch_bytes(spark)), min_chunks)
        files_per_chunk = _compute_file_count(spark, n_bytes / n_chunks)
        self._folder = new_scratch_location(spark, "playback")
        self._waiting, self._arrived = (
            self._folder / "waiting",
            self._folder / "arrived",
        )
        # Including the partition ID lets rows with the same timestamp be split across files.
        (
            df.withColumn("task", F.spark_partition_id())
            .repartitionByRange(n_chunks * files_per_chunk, time_column, "task")
            .select(
                *df.columns,
                F.floor(F.spark_partition_id() / files_per_chunk).alias("portion"),
            )
            .write.partitionBy("portion")
            .parquet(self._waiting.path)
        )
        self._portions = sorted(
            int(name.partition("=")[2]) for name in self._waiting.names()
        )
        self.stream = spark.readStream.schema(df.schema).parquet(
            (self._arrived / "*").path
        )

    def __enter__(self) -> TableReplay:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def advance(self) -> bool:
        """Publish the next chunk, if any, to the stream. Return True if more chunks remain."""
        if self._portions:
            chunk_id = self._portions.pop(0)
            (self._waiting / f"portion={chunk_id}").publish_as(
                self._arrived / str(chunk_id)
            )
        return bool(self._portions)


def _compute_file_count(spark: SparkSession, n_bytes: float) -> int:
    """Return a file count that targets ``TARGET_FILE_BYTES`` and parallelizes small batches."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(n_bytes / TARGET_FILE_BYTES),
        min(cores, math.ceil(n_bytes / MEBIBYTE)),
        1,
    )
