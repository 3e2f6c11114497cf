"""Readers for user-maintained word lists and track terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.lexicon import Lexicon


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``word`` column from a ``.parquet`` table or a text file with one entry per line.

    Lines are read verbatim, including blank lines and comments.
    """
    file_format = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    return spark.read.format(file_format).schema("word STRING").load(path)


def read_lexicon(
    spark: SparkSession, stop_path: str, positive_path: str, negative_path: str
) -> Lexicon:
    """Load the stop, positive and negative word lists into a lexicon."""
    return Lexicon.from_lists(
        *(
            read_word_list(spark, path)
            for path in (stop_path, positive_path, negative_path)
        )
    )


def keywords_as_track(
    spark: SparkSession, keywords: Sequence[str], track_name: str
) -> DataFrame:
    """Build a ``track_terms`` DataFrame for a single track, with one row per keyword."""
    terms = F.explode(F.lit(list(keywords)))
    return spark.range(1).select(
        F.lit(track_name).alias("track_name"), terms.alias("term")
    )
