"""Kafka source for raw feed lines. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_CORE = 500_000


def read_topic(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """Stream ``topic`` from the earliest offset, using the ``feed_lines`` schema."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": RECORDS_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return kafka_records_to_lines(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_lines(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to feed lines, using partition as connection ID and offset as line ID."""
    return records_df.select(
        F.col("offset").alias("line_id"),
        F.col("partition").cast("long").alias("connection_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
