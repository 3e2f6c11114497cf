"""Readers for a data directory with one ``NAME.parquet`` file or directory per input table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators.lexicon import WORD_LIST_NAMES, Lexicon
from feedtide.operators.tracks import Tracks
from feedtide.sources.schemas import TIME_COLUMNS, SCHEMAS
from feedtide.sources.streams import TableReplay, read_stream
from feedtide.sources.word_lists import read_lexicon
from feedtide.storage import Location


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The input tables in a data directory. Only the tables that are accessed need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Location(spark, data_dir)

    def location(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, name, self.location(name).path)

    def posts(self) -> DataFrame:
        """Read the ``posts`` table, which has one row per delivery of a post."""
        return self.read("posts")

    def lexicon(self) -> Lexicon:
        """Eagerly load the stop, positive and negative word lists."""
        return read_lexicon(
            self.spark,
            *(self.location(f"{name}_words").path for name in WORD_LIST_NAMES),
        )

    def tracks(self) -> Tracks:
        """Eagerly load all track subscriptions."""
        return Tracks(self.read("track_terms"))

    def stream(self, name: str) -> DataFrame:
        """Stream a table in place, for jobs that do not depend on row order."""
        return read_stream(self.spark, self.location(name).path, SCHEMAS[name])

    def playback(
        self, name: str, columns: Sequence[str], min_chunks: int = 1
    ) -> TableReplay:
        """Prepare a replay of the table's ``columns`` in arrival order."""
        df = self.read(name).select(*columns)
        return TableReplay(self.location(name), df, TIME_COLUMNS[name], min_chunks)
