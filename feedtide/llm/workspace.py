"""Intermediate tables and packaged code in the cluster's shared storage."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import feedtide
from feedtide.session import default_settings
from feedtide.storage import Location, new_scratch_location

# Shuffle files are never read again once the table is written, so clean them up immediately.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


class Workspace:
    """Manages intermediate tables that survive executor loss and are deleted on context exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = new_scratch_location(spark, purpose)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table and return a DataFrame that reads it."""
        return _write_and_reload(df, self._folder.fresh("table"))


def materialize_shared(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table that persists for the lifetime of the shared directory."""
    return _write_and_reload(df, new_scratch_location(df.sparkSession, purpose))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(feedtide.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{new_scratch_location(spark, 'code').path}.zip")
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.path)
    _contexts_with_package.add(context)


def _write_and_reload(df: DataFrame, location: Location) -> DataFrame:
    with default_settings(location.spark, _WRITE_CONF):
        df.write.parquet(location.path)
    return location.spark.read.schema(df.schema).parquet(location.path)
