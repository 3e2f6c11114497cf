"""Find tree roots and connected components, with iteration counts that grow with log(depth)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import union_all
from feedtide.operators.joins import choose_iterative_join_strategy
from feedtide.storage import LineageTruncator


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth``, given edges from ``node`` to its single ``parent``.

    The input must be acyclic, and roots are omitted from the output. Uses pointer jumping: each
    iteration replaces a node's ancestor with that ancestor's ancestor, doubling the distance
    covered. Resolved nodes are not rewritten.
    """
    truncator = LineageTruncator(table_every=4)
    # Rebalance, or a union of many inputs would keep all its partitions in every iteration.
    initial = edges.select(
        "node", F.col("parent").alias("root"), F.lit(1).alias("depth")
    )
    unresolved = truncator.keep(initial.hint("rebalance"))
    resolved = [unresolved.limit(0)]
    max_depth = 1
    while not unresolved.isEmpty():
        ancestors = union_all(unresolved, *resolved).toDF(
            "root", "next_root", "next_depth"
        )
        updated = truncator.keep(
            choose_iterative_join_strategy(ancestors)(
                unresolved, ancestors, ["root"], "left"
            ).select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
            )
        )
        # A node whose depth is below this iteration's maximum has reached its root.
        max_depth *= 2
        resolved.append(updated.filter(F.col("depth") < max_depth))
        unresolved = updated.filter(F.col("depth") == max_depth)
    return union_all(*resolved)


def contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Remap edge endpoints ``a`` and ``b`` from ``node`` to ``root`` using ``root_mapping``."""
    join = choose_iterative_join_strategy(root_mapping)
    for endpoint in ("a", "b"):
        roots = root_mapping.select(F.col("node").alias(endpoint), "root")
        edges = join(edges, roots, [endpoint], "left")
        edges = edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop("root")
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with ``root``, the smallest node in its connected component.

    ``edges`` must be materialized, with columns ``a`` and ``b``. Roots are omitted from the output.
    Each iteration links every node to its smallest neighbour with a lower id and contracts the
    resulting trees, which halves a component at least every two iterations.
    """
    truncator = LineageTruncator(table_every=1)
    merges = []
    while not merges or not edges.isEmpty():
        parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("parent")
        )
        root_mapping = find_roots(parents.filter(F.col("node") != F.col("parent")))
        merges.append(root_mapping.select("node", F.col("root").alias("parent")))
        edges = truncator.keep(
            contract_edges(edges, root_mapping)
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )
    return find_roots(union_all(*merges)).drop("depth")
