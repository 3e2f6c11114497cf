"""Running aggregates within groups of any size.

A window function sorts each group in a single task, which becomes a straggler when one group holds
a third of the feed. Here rows are range-partitioned by group and sort order, so a large group spans
several partitions (the ``slab`` column). Each partition is aggregated independently and then
combined with an offset: the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.storage import checkpointed


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define the maximum ``value`` over the group's preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **totals: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate in ``totals``.

    ``group`` columns must not be null, and ``order`` must be unique within each group.
    """
    # Range boundaries are sampled and the result is read twice, so checkpoint to keep them stable.
    partitioned = checkpointed(
        rows.repartitionByRange(*group, *order).withColumn(
            "slab", F.spark_partition_id()
        )
    )
    local_window = _preceding_rows_window([*group, "slab"], order)
    # Safe to broadcast: only a partition's first group can start earlier, so at most one row each.
    offsets = F.broadcast(_compute_bucket_offsets(partitioned, group, totals))
    return partitioned.join(offsets, [*group, "slab"], "left").select(
        *rows.columns,
        *(
            total.combine(
                F.col(name), total.aggregate(total.value).over(local_window)
            ).alias(name)
            for name, total in totals.items()
        ),
    )


def _compute_bucket_offsets(
    df: DataFrame, group: Sequence[str], totals: dict[str, RunningAggregate]
) -> DataFrame:
    """For each group and partition, aggregate the group's rows in all preceding partitions."""
    preceding_window = _preceding_rows_window(group, ["slab"])
    subtotals = df.groupBy(*group, "slab").agg(
        *(total.aggregate(total.value).alias(name) for name, total in totals.items())
    )
    offsets = {
        name: total.aggregate(F.col(name)).over(preceding_window)
        for name, total in totals.items()
    }
    return (
        subtotals.withColumns(
            {**offsets, "began_earlier": F.count("*").over(preceding_window) > 0}
        )
        .filter("began_earlier")
        .drop("began_earlier")
    )


def _preceding_rows_window(group: Sequence[str], order: Sequence[Column | str]):
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
