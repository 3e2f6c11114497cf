"""Fixed-point propagation over a weighted graph: ``value = base + propagate(value)``.

Convergence takes dozens of iterations, and shuffling one row per link in each would cost far more
than the arithmetic. Values are therefore packed into arrays: each row is a ``block`` of consecutive
nodes, and ``values`` holds each node's value (or null) at offset ``place``. Assign node IDs with
:func:`feedtide.storage.with_ids` to keep the blocks dense.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import evaluated_once, scalar, union_all
from feedtide.operators.joins import KeySalter
from feedtide.storage import cached, checkpointed

TOLERANCE = 1e-9
STEPS_PER_CYCLE = 9
MAX_CYCLES = 200
MIN_LINKS_PER_TASK = 50_000
MAX_LINKS_PER_TASK = 1_000_000
BLOCK_BITS = 14

PropagationFn = Callable[[DataFrame], DataFrame]


@contextmanager
def flow_along(links: DataFrame) -> Iterator[PropagationFn]:
    """Yield a function that propagates blocks of values along links and sums them per target.

    ``links`` is a materialized table of ``source``, ``target`` and ``weight``. It is partitioned
    once, with skewed blocks salted, so each iteration shuffles only values. Each salt bucket sends
    one message per destination block, containing one partial sum per target.
    """
    links = links.select(*_block_and_offset("source"), "target", "weight")
    salter = KeySalter(links, ["block"])

    def add_contribution(acc: Column, link: Column) -> Column:
        return acc + link["weight"] * F.coalesce(
            F.get("values", link["place"]), F.lit(0.0)
        )

    def sum_contributions(target: Column) -> Column:
        value = F.aggregate(target["links"], F.lit(0.0), add_contribution)
        return F.struct(target["place"].alias("place"), value.alias("value"))

    def build_message(route: Column) -> Column:
        partial_sums = F.transform(route["targets"], sum_contributions)
        return F.struct(route["to"].alias("block"), partial_sums.alias("sums"))

    def propagate(blocks: DataFrame) -> DataFrame:
        return _pack_blocks(
            cached_routes.join(salter.copy(blocks).hint("shuffle_hash"), salter.keys)
            .select(F.inline(F.transform("routes", build_message)))
            .repartition(n_partitions, "block")
            .select("block", F.inline("sums"))
            .groupBy("block", "place")
            .agg(F.sum("value").alias("values"))
        )

    n_partitions = _task_count(links)
    target_block, target_offset = _block_and_offset("target")
    routes = (
        salter.deal(links, F.xxhash64("target"))
        .repartition(n_partitions, *salter.keys)
        .groupBy(*salter.keys, "target")
        .agg(F.collect_list(F.struct("place", "weight")).alias("links"))
        .groupBy(*salter.keys, target_block.alias("to"))
        .agg(F.collect_list(F.struct(target_offset, "links")).alias("targets"))
        .groupBy(*salter.keys)
        .agg(F.collect_list(F.struct("to", "targets")).alias("routes"))
    )
    with cached(routes) as cached_routes:
        cached_routes.count()
        yield propagate


def _block_and_offset(node_col: str) -> tuple[Column, Column]:
    """Return a node's ``block`` and its offset within that block (``place``)."""
    offset = F.pmod(node_col, F.lit(1 << BLOCK_BITS)).cast("int")
    return F.shiftright(F.col(node_col).cast("long"), BLOCK_BITS).alias(
        "block"
    ), offset.alias("place")


def _pack_blocks(entries: DataFrame) -> DataFrame:
    """Return one row per ``block``, with each value column as an array indexed by ``place``."""
    value_cols = entries.drop("block", "place").columns

    def to_dense_array(name: str) -> Column:
        def pad_with_nulls(entry: Column, index: Column) -> Column:
            gap_start = F.coalesce(F.get("entries", index - 1)["place"] + 1, F.lit(0))
            padding = F.array_repeat(
                F.lit(None).cast("double"), entry["place"] - gap_start
            )
            return F.concat(padding, F.array(entry[name]))

        return F.flatten(F.transform("entries", pad_with_nulls)).alias(name)

    sorted_entries = F.sort_array(F.collect_list(F.struct("place", *value_cols))).alias(
        "entries"
    )
    blocks = evaluated_once(
        entries.groupBy("block").agg(sorted_entries), entries=F.col("entries")
    )
    return blocks.select("block", *map(to_dense_array, value_cols))


def _unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per ``node`` present in any of the arrays, filling missing values with 0."""
    value_cols = blocks.drop("block").columns
    node = F.shiftleft("block", BLOCK_BITS) + F.col("place")
    return (
        blocks.select(
            "block", F.posexplode(F.arrays_zip(*value_cols)).alias("place", "entry")
        )
        .select(node.alias("node"), "entry.*")
        .dropna(how="all", subset=value_cols)
        .fillna(0.0, value_cols)
    )


def _task_count(links: DataFrame) -> int:
    """Choose the number of partitions for the cached links.

    AQE does not coalesce cached partitions, so too many would add overhead to every iteration.
    """
    n_links = links.count()
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(math.ceil(n_links / MIN_LINKS_PER_TASK), n_cores)
    return max(math.ceil(n_links / MAX_LINKS_PER_TASK), target_parallelism, 1)


def solve_fixed_point(
    base: DataFrame, propagate: PropagationFn, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve ``value = base + propagate(value)`` for rows of ``node`` and ``value``.

    ``propagate`` must be a linear contraction on blocks. The result satisfies the equation within
    ``tolerance`` at every node. Reduced rank extrapolation combines the iterates every few steps
    to cancel their errors, which saves more than half of the passes over the links.
    """
    residual_cols = [f"residual_{step}" for step in range(STEPS_PER_CYCLE + 1)]
    state = base.select(
        "node", F.lit(0.0).alias("value"), F.col("value").alias("residual")
    )
    for _ in range(MAX_CYCLES):
        if scalar(state, F.max(F.abs("residual")), default=0) <= tolerance:
            return state.drop("residual")
        history = _compute_residual_history(state, propagate, residual_cols)
        weights = _compute_mixing_weights(history, residual_cols)
        # Iterate k equals the current value plus residuals 0 through k - 1.
        state = history.select(
            "node",
            (
                F.col("value") + _weighted_sum(residual_cols, 1 - np.cumsum(weights))
            ).alias("value"),
            _weighted_sum(residual_cols, weights).alias("residual"),
        )
    raise RuntimeError(f"values did not settle in {MAX_CYCLES * STEPS_PER_CYCLE} steps")


def _compute_residual_history(
    state: DataFrame, propagate: PropagationFn, residual_cols: list[str]
) -> DataFrame:
    """Return each node's value, and its residuals after 0, 1, 2, ... steps in ``residual_cols``."""
    initial = checkpointed(
        _pack_blocks(state.select(*_block_and_offset("node"), "value", "residual"))
    )
    vectors = [
        initial.select("block", F.col(name).alias("values"))
        for name in ("value", "residual")
    ]
    for _ in residual_cols[1:]:
        vectors.append(checkpointed(propagate(vectors[-1])))
    indexed = [
        vector.withColumn("part", F.lit(index)) for index, vector in enumerate(vectors)
    ]
    pivot_exprs = [
        F.expr(
            f"coalesce(first(`values`) FILTER (WHERE part = {index}), array()) AS {name}"
        )
        for index, name in enumerate(["value", *residual_cols])
    ]
    return _unpack_blocks(
        checkpointed(union_all(*indexed).groupBy("block").agg(*pivot_exprs))
    )


def _compute_mixing_weights(history: DataFrame, residual_cols: list[str]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residual.

    Fall back to the last iterate if its residual is zero, or if extrapolation does not reduce the
    initial residual norm by more than half.
    """
    fallback_weights = np.eye(len(residual_cols))[-1]
    dot_products = history.selectExpr(
        *(f"sum({a} * {b})" for a in residual_cols for b in residual_cols)
    )
    gram = np.array(dot_products.first()).reshape(
        len(residual_cols), len(residual_cols)
    )
    norms = np.sqrt(np.diag(gram))
    if norms[-1] == 0:
        return fallback_weights
    normalized_gram = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(residual_cols))
    weights = np.linalg.solve(normalized_gram, 1 / norms) / norms
    weights /= weights.sum()
    return weights if weights @ gram @ weights < gram[0, 0] / 4 else fallback_weights


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(F.col(name) * float(weight) for name, weight in zip(columns, weights))
