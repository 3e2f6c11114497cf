"""Paths on the cluster's file system, and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.session import is_local


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def fresh(self, prefix: str) -> Location:
        """Return a unique path inside this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those Spark hides (``_`` or ``.`` prefix)."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in :meth:`names`, using a single listing."""
        entries = self._file_system.listStatus(self._hadoop_path)
        sizes = sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def publish_as(self, target: Location) -> None:
        """Atomically rename to ``target``, failing if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def discard(self) -> None:
        """Recursively delete this path. Only use on working files created by the current run."""
        self._file_system.delete(self._hadoop_path, True)


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names."""
    return Location(spark, _get_checkpoint_dir(spark)).fresh(prefix)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column ``name`` and checkpoint the result to keep the IDs stable."""
    return checkpointed(rows.withColumn(name, F.monotonically_increasing_id()))


def materialize(rows: DataFrame, location: Location) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)


class LineageTruncator:
    """Truncates the lineage after each iteration of an iterative algorithm.

    Checkpointing is cheaper than writing a table, but it preserves Spark's size estimate. A
    self-join squares that estimate on every iteration, until planning takes longer than execution.
    Writing to Parquet every ``table_every`` iterations resets the estimate to the actual size.
    """

    def __init__(self, table_every: int = 8):
        self._as_table = cycle([False] * (table_every - 1) + [True])

    def keep(self, rows: DataFrame) -> DataFrame:
        if next(self._as_table):
            return materialize(rows, new_scratch_location(rows.sparkSession, "pass"))
        return checkpointed(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="feedtide-"))
    return sc.getCheckpointDir()
