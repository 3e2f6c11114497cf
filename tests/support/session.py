"""SparkSession setup for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

from feedtide.session import STARTUP_SETTINGS

_JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def start_session(base_dir: Path) -> SparkSession:
    """Start a local SparkSession with checkpoint and warehouse directories under ``base_dir``."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Hours and dates must be in UTC. An unusual offset exposes accidental use of local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        # On inputs this small, the JVM's optimizing compiler costs more than it saves.
        .config("spark.driver.extraJavaOptions", _JVM_JIT_OPTIONS)
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
