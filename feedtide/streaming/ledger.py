"""Streaming deduplication with no key expiry.

Streaming ``dropDuplicates`` either keeps every key in the state store forever or, with a watermark,
misses late duplicates. This module stores the keys in Parquet instead, and each micro-batch scans
only the data that overlaps its own key range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.joins import filter_by_keys
from feedtide.sinks.keyed_table import MergeOnReadTable
from feedtide.storage import Location, cached


class FirstSeenTable:
    """Stores the first row seen for each key, with the ``batch_id`` it arrived in.

    The first column in ``keys`` should be numeric and increase over time, so that Parquet
    statistics can prune most of the historical data.
    """

    def __init__(self, location: Location, schema: str, keys: Sequence[str]):
        self._table = MergeOnReadTable(
            location, f"{schema}, batch_id BIGINT", lambda df: df
        )
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Return all rows inserted so far."""
        return self._table.read()

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return rows with previously unseen keys. Input must have one row per key."""
        with cached(batch_df):
            seen_df = filter_by_keys(self.read(), batch_df.select(*self._keys))
            new_df = batch_df.join(seen_df, self._keys, "left_anti")
            self._table.merge(new_df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        return self.read().filter(F.col("batch_id") == batch_id)
