"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with too many shingles found nowhere else are pruned, and identical sets are
   deduplicated into one equivalence *class*.
2. Prefix filtering: two similar sets must share a shingle that is among the rarest of both, so each
   set is assigned to the *groups* of its rarest shingles. A group is keyed by the smallest id with
   the shingle, so shingles from one passage map to the same group, which limits replication.
3. Each group is indexed in salted partitions (*lanes*) of bounded size and queried with DivideSkip.

Connected components do not require every edge. The most representative set in a group, the
*pivot*, is replicated to each lane. Sets connected to the pivot within their lane need no further
work, and only the remaining sets (``is_stray``) are queried against all lanes. A group of a
million near-duplicates therefore takes about a million comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.arrays import flatten_lists
from feedtide.llm.corpus import deduplicate_by_doc_id
from feedtide.llm.divide_skip import InvertedIndex
from feedtide.llm.shingles import shingle_sets
from feedtide.llm.workspace import Workspace, materialize_shared, ship_package
from feedtide.operators.forests import connected_components
from feedtide.operators.joins import broadcast_if_small

_TRAVERSAL_SCHEMA = (
    "group long, doc_id long, n_shingles long, root long, is_stray boolean"
)


class SimilarityGraph(NamedTuple):
    """The similarity graph of a corpus, with identical sets collapsed into one class."""

    #: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same non-empty set.
    members: DataFrame
    #: Pairs of similar classes ``a`` < ``b`` and their shingle ``overlap``.
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``n_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than
    ``n_words`` is a single shingle. A null text or one with no words has no shingles and never
    matches. Rows with a null id are dropped; for duplicate ids, only the greatest text is used.
    Shingles are compared by 64-bit hashes. ``lane_sets`` and ``lane_shingles`` limit how much a
    task indexes at once and do not affect the result.
    """

    threshold: Fraction = Fraction(3, 4)
    n_words: int = 5
    lane_sets: int = 100
    lane_shingles: int = 400_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id."""
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            members, classes = self._classes(docs, workspace)
            assignments = self._seats(classes, workspace)
            local_components = workspace.keep(
                self._reached_in_lanes(assignments, classes)
            )
            edges = local_components.select(
                F.col("doc_id").alias("a"), F.col("root").alias("b")
            )
            unresolved = local_components.filter("is_stray").select(
                "group", "doc_id", "n_shingles"
            )
            if not unresolved.isEmpty():
                cross_edges = self._searched(
                    self._tiles(unresolved, assignments, workspace),
                    classes,
                    spanning=True,
                )
                edges = edges.union(cross_edges.select("a", "b"))
            roots = connected_components(
                workspace.keep(edges.filter("a <> b").distinct())
            )
            roots = workspace.keep(roots.toDF("class_id", "root"))
            component = F.coalesce("root", "class_id").alias("component_id")
            joined = members.join(roots, "class_id", "left")
            return materialize_shared(
                joined.select("doc_id", "n_shingles", component), "jaccard-components"
            )

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Return all similar pairs of distinct sets. n near-duplicates produce O(n^2) pairs."""
        with Workspace(docs.sparkSession, "jaccard") as workspace:
            members, classes = self._classes(docs, workspace)
            assignments = self._seats(classes, workspace)
            tiles = self._tiles(
                assignments.select("group", "doc_id", "n_shingles"),
                assignments,
                workspace,
            )
            pairs = self._searched(tiles, classes, spanning=False).distinct()
            return SimilarityGraph(
                materialize_shared(members, "jaccard-members"),
                materialize_shared(pairs, "jaccard-pairs"),
            )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component, unchanged."""
        duplicate_ids = (
            self.components(docs).filter("doc_id <> component_id").select("doc_id")
        )
        return (
            deduplicate_by_doc_id(docs)
            .join(duplicate_ids, "doc_id", "left_anti")
            .to(docs.schema)
        )

    def _classes(
        self, docs: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-class mapping and the candidate classes with their ``shingles``."""
        ship_package(docs.sparkSession)
        sets = workspace.keep(shingle_sets(docs, self.n_words, self.threshold))
        candidates = sets.filter(F.col("digest").isNotNull())
        singletons = sets.filter(F.col("digest").isNull()).select(
            "doc_id", "n_shingles", "doc_id"
        )
        first_aggs = [F.first(name).alias(name) for name in ("n_shingles", "shingles")]
        classes = workspace.keep(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *first_aggs
            )
        )
        class_ids = classes.select("digest", F.col("doc_id").alias("class_id"))
        members = candidates.join(class_ids, "digest").select(
            "doc_id", "n_shingles", "class_id"
        )
        return members.union(singletons), classes

    def _seats(self, classes: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign sets to groups: ``group``, ``doc_id``, ``n_shingles``, ``pivot``, ``n_lanes``."""
        postings = classes.select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("length"), F.min("doc_id").alias("group")
        )
        shingle_stats = workspace.keep(shingle_stats.filter(F.col("length") > 1))
        doc_window = Window.partitionBy("doc_id")
        # A match needs T common shingles, so at least one is outside the T - 1 most frequent.
        cumulative_count = F.sum("count").over(
            doc_window.orderBy(F.desc("length"), "group")
        )
        scaled_min_overlap = F.col("n_shingles") * self.threshold.numerator
        mean_frequency = F.sum(F.col("count") * F.col("length")).over(
            doc_window
        ) / F.col("n_shingles")
        assignments = workspace.keep(
            postings.join(shingle_stats, "shingle")
            .groupBy("doc_id", "n_shingles", "length", "group")
            .count()
            .withColumn(
                "is_rare",
                cumulative_count * self.threshold.denominator >= scaled_min_overlap,
            )
            .withColumn("typicality", mean_frequency)
            .filter("is_rare")
            .select("group", "doc_id", "n_shingles", "typicality")
            .distinct()
        )
        pivot = F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("pivot")
        groups = assignments.groupBy("group").agg(
            F.count("*").alias("size"), pivot, self._n_lanes().alias("n_lanes")
        )
        groups = workspace.keep(groups.filter(F.col("size") > 1))
        return workspace.keep(
            assignments.join(groups, "group").drop("typicality", "size")
        )

    def _n_lanes(self) -> Column:
        n_sets = F.count("*")
        n_partitions = F.greatest(
            n_sets / self.lane_sets, F.sum("n_shingles") / self.lane_shingles
        )
        return F.least(F.ceil(n_partitions), n_sets)

    def _reached_in_lanes(
        self, assignments: DataFrame, classes: DataFrame
    ) -> DataFrame:
        """Compute each assignment's component ``root`` within its lane and its ``is_stray`` flag."""

        def traverse(partition: pa.Table) -> pa.Table:
            return _traverse_partition(partition, self.threshold)

        is_pivot = F.col("doc_id") == F.col("pivot")
        salts = F.when(is_pivot, _all_salts("n_lanes")).otherwise(
            _assigned_salt("n_lanes")
        )
        return (
            _with_shingles(assignments, classes)
            .withColumn("lane", F.explode(salts))
            .groupBy("group", "lane")
            .applyInArrow(traverse, _TRAVERSAL_SCHEMA)
        )

    def _tiles(
        self, queries: DataFrame, assignments: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Split each group's ``queries`` into blocks and pair every block with every lane."""
        block_counts = workspace.keep(
            queries.groupBy("group").agg(self._n_lanes().alias("n_blocks"))
        )
        assignments = assignments.join(block_counts, "group")
        query_side = assignments.join(queries, ["group", "doc_id"], "left_semi").select(
            "group",
            "doc_id",
            F.lit(True),
            _all_salts("n_lanes"),
            _assigned_salt("n_blocks"),
        )
        index_side = assignments.select(
            "group",
            "doc_id",
            F.lit(False),
            _assigned_salt("n_lanes"),
            _all_salts("n_blocks"),
        )
        tiles = query_side.union(index_side).toDF(
            "group", "doc_id", "is_query", "lanes", "blocks"
        )
        return workspace.keep(tiles)

    def _searched(
        self, tiles: DataFrame, classes: DataFrame, spanning: bool
    ) -> DataFrame:
        """Find the queries' edges (``a``, ``b``); if ``spanning``, just enough for connectivity."""

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, self.threshold, spanning)

        return (
            _with_shingles(tiles, classes)
            .withColumn("lane", F.explode("lanes"))
            .withColumn("block", F.explode("blocks"))
            .drop("lanes", "blocks")
            .groupBy("group", "lane", "block")
            .applyInArrow(search, "a long, b long, overlap long")
        )


def _with_shingles(df: DataFrame, classes: DataFrame) -> DataFrame:
    return classes.select("doc_id", "shingles").join(broadcast_if_small(df), "doc_id")


def _assigned_salt(n_salts_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("doc_id"), F.col(n_salts_col)))


def _all_salts(n_salts_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_salts_col) - 1)


def _to_shingle_arrays(table: pa.Table) -> list[np.ndarray]:
    shingles, bounds = flatten_lists(table["shingles"].combine_chunks())
    return np.split(shingles, bounds[1:-1])


def _find_similar_sets(
    index: InvertedIndex,
    query: np.ndarray,
    threshold: Fraction,
    candidate_mask: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Find sets with similarity >= t, i.e. overlap >= (m + n) * t / (1 + t) for sizes m and n."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    return index.search(
        query, -(-(index.sizes + len(query)) * numerator // denominator), candidate_mask
    )


def _traverse_partition(partition: pa.Table, threshold: Fraction) -> pa.Table:
    """Find a lane's connected components, starting at the pivot and skipping visited sets."""
    doc_ids = partition["doc_id"].to_numpy()
    sets = _to_shingle_arrays(partition)
    pivot = partition["pivot"][0].as_py()
    index = InvertedIndex(sets)
    roots = doc_ids.copy()
    unvisited = np.ones(len(sets), bool)
    for root in np.argsort(doc_ids != pivot):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and unvisited.any():
            matches = [
                set_id
                for set_id, _ in _find_similar_sets(
                    index, sets[frontier.pop()], threshold, unvisited
                )
            ]
            roots[matches], unvisited[matches] = doc_ids[root], False
            frontier += matches
    is_unresolved = (roots != pivot) & (partition["n_lanes"][0].as_py() > 1)
    assignments = partition.select(["group", "doc_id", "n_shingles"])
    return assignments.append_column("root", [roots]).append_column(
        "is_stray", [is_unresolved]
    )


def _search_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Run a block of queries against a lane. If ``spanning``, omit redundant edges."""
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    index_side = tile.filter(~is_query)
    edges = []
    if len(index_side):
        doc_ids = index_side["doc_id"].to_numpy()
        index = InvertedIndex(_to_shingle_arrays(index_side))
        component_ids = np.arange(len(index_side))
        for query_id, query in zip(
            queries["doc_id"].to_pylist(), _to_shingle_arrays(queries)
        ):
            candidate_mask = doc_ids != query_id if spanning else doc_ids > query_id
            matches = {
                component_ids[set_id]: (set_id, n)
                for set_id, n in _find_similar_sets(
                    index, query, threshold, candidate_mask
                )
            }
            edges += [
                (query_id, doc_ids[set_id], overlap)
                for set_id, overlap in matches.values()
            ]
            if spanning and matches:
                component_ids[np.isin(component_ids, list(matches))] = min(matches)
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["a", "b", "overlap"]
    )
