"""Default Spark settings for the jobs. Values set by the user or the cluster take precedence."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These are fixed at session startup, so they apply only to sessions created by build_session.
STARTUP_SETTINGS = {
    # Some jobs checkpoint in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch builds the same plans, so reuse generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STREAMING = "org.apache.spark.sql.execution.streaming"

STREAM_DEFAULTS = {
    # Keep window state off-heap and upload only the changelog on each commit.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Hadoop already writes its own checksums, and its FileContext API spawns a process
# for every rename.
LOCAL_STREAM_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(app_name: str = "feedtide") -> SparkSession:
    """Get or create the SparkSession; master and resources come from ``spark-submit``.

    Without ``spark-submit``, the session runs in local mode with the Spark UI disabled.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
        if "PYSPARK_GATEWAY_PORT" not in os.environ:
            builder = builder.config("spark.ui.enabled", "false")
        spark = builder.getOrCreate()
    _apply_missing_defaults(spark, SESSION_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the streaming defaults while queries start. Each query copies its settings at startup."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_STREAM_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, defaults)


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``defaults`` that are not already set on the session."""
    applied_keys = _apply_missing_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
