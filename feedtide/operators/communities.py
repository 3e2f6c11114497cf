"""Community detection by greedy modularity merging, refined with local node moves."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.forests import contract_edges, find_roots
from feedtide.operators.frames import scalar, union_all
from feedtide.operators.joins import choose_iterative_join_strategy
from feedtide.storage import LineageTruncator, checkpointed

# In each iteration, about one in this many communities is held fixed as a merge target.
_STAY_MODULUS = 3


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its numeric community id, ``root``.

    ``edges`` must be materialized and contain each undirected edge once, as ``a`` and ``b``.
    Communities are merged until no merge increases modularity. Early merges use little information,
    so nodes are then reassigned to their best community while modularity keeps improving. Integer
    weights and hash-based choices make the result independent of row partitioning.
    """
    n_edges = max(edges.count(), 1)
    directed_edges = edges.select("a", "b").union(edges.select("b", "a"))
    assignments = (
        directed_edges.groupBy(F.col("a").alias("node"))
        .agg(F.count("*").alias("degree"))
        .join(_merge_communities(edges, n_edges), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    truncator = LineageTruncator(table_every=1)
    best = _with_candidate_moves(edges, truncator.keep(assignments), n_edges)
    while True:
        candidate = _with_candidate_moves(
            edges, truncator.keep(best.withColumn("root", F.col("wanted"))), n_edges
        )
        if _modularity(candidate) <= _modularity(best):
            return best.select("node", "root")
        best = candidate


def _merge_communities(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``node`` and ``root`` after repeated parallel merging and graph contraction."""
    truncator = LineageTruncator(table_every=2)
    graph = edges.select("a", "b", F.lit(1).cast("long").alias("weight"))
    merges = []
    for iteration in count():
        proposals = checkpointed(_propose_merges(graph, n_edges, iteration))
        merges.append(proposals.dropna().toDF("node", "parent"))
        n_proposals, n_merges = proposals.agg(F.count("*"), F.count("root")).first()
        if not n_proposals:
            return find_roots(union_all(*merges)).drop("depth")
        if n_merges:
            graph = truncator.keep(
                contract_edges(graph, proposals.dropna())
                .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .agg(F.sum("weight").alias("weight"))
            )


def _propose_merges(graph: DataFrame, n_edges: int, iteration: int) -> DataFrame:
    """Return each community with a positive merge gain and its target ``root``, if any.

    The target is the best neighbour held fixed in this iteration, provided its modularity gain is
    at least half the best gain over all neighbours. Fixing the targets prevents swaps and chains.
    """

    def is_merge_target(endpoint: str) -> Column:
        return F.xxhash64(endpoint, F.lit(iteration)) % _STAY_MODULUS == 0

    directed_edges = graph.union(graph.select("b", "a", "weight"))
    volumes = checkpointed(directed_edges.groupBy("a").agg(F.sum("weight")))
    candidates = _join_node_attributes(
        graph.filter(F.col("a") != F.col("b")), volumes.toDF("node", "volume")
    )
    gain = F.col("weight") - F.col("volume_a").cast("double") * F.col("volume_b") / (
        2 * n_edges
    )
    eligible_merge = F.when(
        is_merge_target("b") & ~is_merge_target("a"),
        F.struct("gain", F.xxhash64("a", "b"), "b"),
    )
    has_enough_gain = 2 * F.col("offer.gain") >= F.col("gain")
    return (
        candidates.withColumn("gain", gain)
        .filter(F.col("gain") > 0)
        .select(
            "gain",
            _explode_both_directions(
                lambda src, dst: F.struct(F.col(src).alias("a"), F.col(dst).alias("b"))
            ),
        )
        .groupBy(F.col("a").alias("node"))
        .agg(F.max(eligible_merge).alias("offer"), F.max("gain").alias("gain"))
        .select("node", F.when(has_enough_gain, F.col("offer.b")).alias("root"))
    )


def _with_candidate_moves(
    edges: DataFrame, assignments: DataFrame, n_edges: int
) -> DataFrame:
    """Add each node's current modularity score (``fits``) and best community (``wanted``)."""
    candidate_cols = ["node", "degree", "root", "other"]

    def build_candidate(src: str, dst: str) -> Column:
        source_cols = (src, f"degree_{src}", f"root_{src}", f"root_{dst}")
        return F.struct(
            *(
                F.col(column).alias(name)
                for column, name in zip(source_cols, candidate_cols)
            )
        )

    candidates = (
        _join_node_attributes(edges, assignments.select("node", "degree", "root"))
        .select(_explode_both_directions(build_candidate), F.lit(1).alias("n"))
        .union(assignments.select("node", "degree", "root", "root", F.lit(0)))
        .groupBy(*candidate_cols)
        .agg(F.sum("n").alias("n"))
    )
    volumes = checkpointed(
        assignments.groupBy("root").agg(F.sum("degree")).toDF("other", "volume")
    )
    is_current = F.col("other") == F.col("root")
    degree = F.col("degree").cast("decimal(18)")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    score = (
        F.col("n").cast("decimal(18)") * (2 * n_edges) - degree * volume_without_node
    )
    return checkpointed(
        choose_iterative_join_strategy(volumes)(candidates, volumes, ["other"])
        .groupBy("node", "degree", "root")
        .agg(
            F.max(F.when(is_current, score)).alias("fits"),
            F.max(F.struct(score, is_current, "other"))["other"].alias("wanted"),
        )
    )


def _join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join attributes of materialized ``nodes`` to both endpoints, suffixed ``_a`` and ``_b``."""
    join = choose_iterative_join_strategy(nodes)
    for endpoint in ("a", "b"):
        names = (
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in nodes.columns
        )
        edges = join(edges, nodes.toDF(*names), [endpoint])
    return edges


def _explode_both_directions(build_struct: Callable[[str, str], Column]) -> Column:
    """Explode an edge into one row per direction, with fields from ``build_struct``."""
    return F.inline(F.array(build_struct("a", "b"), build_struct("b", "a")))


def _modularity(assignments: DataFrame) -> int:
    """Return modularity up to a scale factor and offset that are the same for all assignments."""
    return int(scalar(assignments, F.sum("fits"), default=0))
