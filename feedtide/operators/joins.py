"""Join strategies for large tables and skewed keys."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from feedtide.operators.frames import scalar
from feedtide.storage import checkpointed

MAX_BROADCAST_BYTES = 64 << 20
# Iterative algorithms split the broadcast budget across an assumed number of tables.
TABLES_PER_ITERATION = 64
ROWS_PER_LANE = 100_000
MAX_SALT_BUCKETS = 2_000
MAX_HOT_KEYS = 10_000
MAX_KEY_RANGES = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast limit."""
    return F.broadcast(df) if is_small(df) else df


def filter_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large ``history`` table to ``keys``, which should be materialized or cached.

    The first key column must be an integer, ideally one that increases over time. Up to
    ``MAX_KEY_RANGES`` range predicates on it are pushed down to the scan, so a single old outlier
    does not force a read of all later data.
    """
    leading_key = F.col(keys.columns[0])
    min_key, max_key = keys.agg(F.min(leading_key), F.max(leading_key)).first()
    if min_key is None:
        return history.limit(0)
    shift = ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length()
    ranges = keys.groupBy(F.shiftright(leading_key, shift)).agg(
        F.min(leading_key), F.max(leading_key)
    )
    in_range = reduce(
        operator.or_, (leading_key.between(*bounds) for _, *bounds in ranges.collect())
    )
    return history.filter(in_range).join(
        broadcast_if_small(keys), keys.columns, "left_semi"
    )


def lookup_join(
    many: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``table``, using a broadcast join if it is small, else a salted join."""
    return choose_join_strategy(table)(many, table, keys, how)


def choose_join_strategy(table: DataFrame) -> Callable[..., DataFrame]:
    """Return the join function :func:`lookup_join` would use, so joins can share one size check."""
    return _broadcast_join if is_small(table) else salted_join


def choose_iterative_join_strategy(table: DataFrame) -> Callable[..., DataFrame]:
    """Like :func:`choose_join_strategy`, for a materialized table replaced on every iteration.

    Broadcasts go through the driver and accumulate across iterations, so all but tiny tables use a
    sort-merge join. Adaptive query execution (AQE) handles skew in that join, provided it is not
    directly followed by an aggregation on the same keys.
    """
    return (
        _broadcast_join if is_small(table, TABLES_PER_ITERATION) else _sort_merge_join
    )


def salted_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``many`` to spread them across tasks.

    AQE only handles skew when both sides come directly from a shuffle, which an aggregated side
    does not. ``many`` is read twice, so it should be materialized or cheap to recompute.
    """
    salter = KeySalter(many, keys)
    # A retried task has the same partition ID, so the salt is stable across retries.
    salted = salter.deal(many, F.spark_partition_id())
    return salted.join(salter.copy(few), salter.keys, how).drop("lane")


class KeySalter:
    """Salts hot join keys on the skewed side and replicates matching rows on the other side.

    The salt bucket is stored in the ``lane`` column. Other keys get a single bucket, and the query
    plan is unchanged if there are no hot keys.
    """

    def __init__(self, many: DataFrame, keys: Sequence[str]):
        hot_keys = checkpointed(find_hot_keys(many, keys))
        self._hot = None if hot_keys.isEmpty() else F.broadcast(hot_keys)
        self._plain_keys = list(keys)
        #: Join keys, including the salt column when there are hot keys.
        self.keys = self._plain_keys if self._hot is None else [*keys, "lane"]

    def deal(self, df: DataFrame, salt: Column) -> DataFrame:
        """Assign each row to a bucket: ``salt`` modulo the bucket count of its key."""
        return self._with_lane(df, F.pmod(salt, F.col("lanes")).cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._with_lane(df, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))

    def _with_lane(self, df: DataFrame, salt_bucket: Column) -> DataFrame:
        if self._hot is None:
            return df
        with_bucket_counts = df.join(self._hot, self._plain_keys, "left").fillna(
            1, "lanes"
        )
        return with_bucket_counts.withColumn("lane", salt_bucket).drop("lanes")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with too many rows for one task, with their salt bucket count in ``lanes``.

    The result is capped so it can be broadcast. A key excluded by the cap accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows and is joined without salting.
    """
    n_buckets = F.least(F.ceil(F.col("count") / ROWS_PER_LANE), F.lit(MAX_SALT_BUCKETS))
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_buckets.cast("int").alias("lanes"))
    )


def _broadcast_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return many.join(F.broadcast(few), list(keys), how)


def _sort_merge_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return many.join(few.hint("merge"), list(keys), how)


def is_small(df: DataFrame, n_broadcasts: int = 1) -> bool:
    """Scan ``df`` to check whether ``n_broadcasts`` copies fit within the broadcast limit."""
    row_bytes = sum((_estimate_field_bytes(field) for field in df.schema), F.lit(8))
    return scalar(df, F.sum(row_bytes), default=0) * n_broadcasts <= MAX_BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column | int:
    """Estimate the per-row size of a field in bytes."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return 8 + F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return 8
