"""Ranking within groups, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.operators.running import sum_before, with_running

DEFAULT_TOP_K = 10


def order_by_count_desc(count_col: str, name_col: str) -> list[Column]:
    """Order by ``count_col`` descending, breaking ties by ``name_col`` in code point order."""
    return [F.desc(count_col), F.asc(name_col)]


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each partition to ``k`` rows per
    group before the shuffle. For larger ``k`` the same limit is applied explicitly, so the final
    sort never processes an entire group.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        with_partition_id = df.withColumn("task", F.spark_partition_id())
        df = _filter_top_k(with_partition_id, [*group, "task"], order, k).drop(
            "task", "place"
        )
    return _filter_top_k(df, group, order, k)


def rank_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Scales to groups of any size."""
    ranked = with_running(df, group, order, place=sum_before(F.lit(1)))
    return ranked.withColumn("place", F.col("place") + 1)


def _filter_top_k(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
