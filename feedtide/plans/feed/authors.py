"""Author profile and geolocation fields of each post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import is_english
from feedtide.sources.tables import Tables


def flatten_author_and_geo(deliveries: DataFrame) -> DataFrame:
    """Flatten the ``author`` and ``geo`` structs into columns, leaving their values unchanged."""
    has_geo = F.col("geo").isNotNull().alias("has_geo")
    return deliveries.select("post_id", "ts", "user_id", "author.*", has_geo, "geo.*")


def post_author_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author and geolocation of each English delivery."""
    return flatten_author_and_geo(Tables(spark, data_dir).posts().filter(is_english()))
