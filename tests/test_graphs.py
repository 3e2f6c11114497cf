"""Test graph algorithms against directly computed reference solutions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from feedtide.definitions import with_common_tables
from feedtide.operators import joins, propagation
from feedtide.operators.communities import find_communities
from feedtide.operators.forests import connected_components, find_roots
from feedtide.plans.hashtags.company import hashtag_mood_spread
from feedtide.plans.network.accounts import (
    author_communities,
    detect_communities,
    mention_influence,
    rank_by_mentions,
)
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed
from tests.support.compare import run_sql, collect_sorted_tuples
from tests.support.feeds import make_df, make_post


def read_deduplicated_posts(data_dir, columns):
    table = run_sql(data_dir, with_common_tables(f"SELECT {columns} FROM first_posts"))
    return [tuple(row.values()) for row in table.to_pylist()]


def build_row_normalized_matrix(nodes, weights):
    """Build an adjacency matrix from ``weights``, normalizing each nonzero row to sum to 1."""
    matrix = np.array([[weights[a, b] for b in nodes] for a in nodes], dtype=float)
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def compute_page_rank(edge_weights):
    nodes = sorted({node for edge in edge_weights for node in edge})
    transitions = build_row_normalized_matrix(nodes, edge_weights)
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_finds_roots_of_deep_and_wide_trees(spark):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 257)}
    parents |= {
        node: rng.choice([0, -5, rng.randrange(node)]) for node in range(257, 600)
    }
    paths = {}
    for node, parent in parents.items():
        root, depth = paths.get(parent, (parent, 0))
        paths[node] = (root, depth + 1)
    edges_df = spark.createDataFrame(parents.items(), "node BIGINT, parent BIGINT")
    assert collect_sorted_tuples(find_roots(edges_df)) == [
        (node, *path) for node, path in paths.items()
    ]


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(120), 120)
    paths = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [edge for path in paths for edge in itertools.pairwise(path)]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_sorted_tuples(components_df) == sorted(expected)


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 36) for clique in cliques]
    roots = dict(
        collect_sorted_tuples(
            find_communities(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
        )
    )
    clique_labels = [{roots.get(node, node) for node in clique} for clique in cliques]
    assert all(
        len(labels) == 1 and labels <= set(clique)
        for labels, clique in zip(clique_labels, cliques)
    )


@pytest.mark.parametrize("mean_degree", [30, 100])
def test_detects_planted_communities_in_dense_graphs(spark, mean_degree):
    rng, edges = random.Random(0), set()
    while len(edges) < 1000 * mean_degree:
        a, b = rng.sample(range(2000), 2)
        if a % 10 == b % 10 or rng.random() < 0.012:
            edges.add((min(a, b), max(a, b)))

    def compute_modularity(get_community):
        volumes = Counter(get_community(node) for edge in edges for node in edge)
        internal_fraction = sum(
            get_community(a) == get_community(b) for a, b in edges
        ) / len(edges)
        return internal_fraction - sum(
            (volume / volumes.total()) ** 2 for volume in volumes.values()
        )

    edges_df = checkpointed(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT").coalesce(2)
    )
    communities = dict(collect_sorted_tuples(find_communities(edges_df)))
    assert (
        compute_modularity(communities.get)
        >= compute_modularity(lambda node: node % 10) - 0.02
    )


def test_sample_feed_communities_are_well_separated(spark, medium_data):
    posts = read_deduplicated_posts(
        medium_data, "post_id, user_id, reply_to_id, repost_of_id"
    )
    authors = {post_id: user_id for post_id, user_id, *_ in posts}
    edges = {
        frozenset((user_id, authors[target]))
        for _, user_id, *targets in posts
        for target in targets
        if authors.get(target, user_id) != user_id
    }
    degrees = Counter(user_id for edge in edges for user_id in edge)

    rows = collect_sorted_tuples(author_communities(spark, medium_data))
    communities = {user_id: community_id for user_id, _, community_id, _ in rows}
    sizes = Counter(communities.values())
    assert rows == [
        (u, n, communities[u], sizes[communities[u]])
        for u, n in sorted(degrees.items())
    ]
    assert all(
        communities[root] == root <= user_id for user_id, root in communities.items()
    )

    internal_fraction = sum(communities[a] == communities[b] for a, b in edges) / len(
        edges
    )
    volumes = Counter(communities[user_id] for user_id in degrees.elements())
    assert (
        internal_fraction - sum((n / degrees.total()) ** 2 for n in volumes.values())
        >= 0.3
    )


def test_communities_do_not_depend_on_partitioning(spark, odd_data):
    posts = Tables(spark, odd_data).posts()
    repartitioned = posts.repartition(5)
    assert collect_sorted_tuples(detect_communities(posts)) == collect_sorted_tuples(
        detect_communities(repartitioned)
    )


@pytest.mark.parametrize("rows_per_lane", [2, joins.ROWS_PER_LANE])
def test_influence_matches_page_rank(spark, odd_data, monkeypatch, rows_per_lane):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", rows_per_lane)
    edge_weights = Counter(
        (author, handle)
        for author, handles in read_deduplicated_posts(
            odd_data, "lower(author.screen_name), handles"
        )
        for handle in handles
        if author not in (None, handle)
    )
    rows = collect_sorted_tuples(mention_influence(spark, odd_data))
    assert {handle: rank for handle, _, rank in rows} == pytest.approx(
        compute_page_rank(edge_weights), rel=1e-7
    )
    in_weights = Counter(target for _, target in edge_weights.elements())
    assert all(weight == in_weights[handle] for handle, weight, _ in rows)


def test_influence_converges_on_cyclic_graphs(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "r0")]
    edges += [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)]
    posts = [
        make_post(n, text=f"@{b}", author=(a, 0, False))
        for n, (a, b) in enumerate(edges)
    ]
    ranks = {
        handle: rank
        for handle, _, rank in collect_sorted_tuples(
            rank_by_mentions(make_df(spark, posts))
        )
    }
    assert ranks == pytest.approx(compute_page_rank(Counter(edges)), rel=1e-7)


def test_sentiment_propagation_matches_linear_system_solution(spark, odd_data):
    posts = read_deduplicated_posts(odd_data, "list_distinct(hashtags), sign(score)")
    sign_counts = Counter((tag, sign) for tags, sign in posts for tag in tags)
    cooccurrences = Counter(
        pair for tags, _ in posts for pair in itertools.permutations(tags, 2)
    )
    tags = sorted({tag for tag, _ in sign_counts})
    priors = np.array(
        [
            (sign_counts[tag, 1] + 1) / (sign_counts[tag, 1] + sign_counts[tag, -1] + 2)
            for tag in tags
        ]
    )
    transitions = build_row_normalized_matrix(tags, cooccurrences)
    transitions += np.diag(transitions.sum(axis=1) == 0)
    expected_scores = np.linalg.solve(np.eye(len(tags)) - transitions / 2, priors / 2)

    actual_tags, actual_priors, actual_scores = zip(
        *collect_sorted_tuples(hashtag_mood_spread(spark, odd_data))
    )
    assert list(actual_tags) == tags
    assert actual_priors == pytest.approx(priors)
    assert actual_scores == pytest.approx(expected_scores, rel=1e-7)


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record row counts of broadcast DataFrames, with a size limit that each fits individually."""
    row_counts = []
    original_broadcast = joins.F.broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins.F, "broadcast", broadcast_spy)
    return row_counts


def test_forest_is_not_broadcast_every_iteration(spark, broadcast_rows):
    edges_df = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS parent")
    assert collect_sorted_tuples(find_roots(edges_df)) == [
        (node, 0, node) for node in range(1, 40)
    ]
    assert not broadcast_rows


def test_community_nodes_are_not_broadcast_every_iteration(spark, broadcast_rows):
    edges_df = spark.range(0, 16, 2).selectExpr("id AS a", "id + 1 AS b")
    roots = dict(collect_sorted_tuples(find_communities(edges_df)))
    assert all(
        roots[node] == roots[node + 1] in (node, node + 1) for node in range(0, 16, 2)
    )
    assert max(broadcast_rows, default=0) < 8


def test_values_propagate_in_blocks_with_noncontiguous_node_ids(spark):
    nodes = [
        (partition_id << 33) + 3 * i for partition_id in range(3) for i in range(30)
    ]
    rng = random.Random(0)
    edges = [
        (source, target, 0.1) for source in nodes for target in rng.sample(nodes, 3)
    ]
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        matrix[nodes.index(target), nodes.index(source)] = weight
    base_df = spark.createDataFrame(
        [(node, 1.0) for node in nodes], "node BIGINT, value DOUBLE"
    )
    edges_df = spark.createDataFrame(
        edges, "source BIGINT, target BIGINT, weight DOUBLE"
    )
    row_counts = []
    with propagation.flow_along(checkpointed(edges_df)) as propagate:

        def propagate_spy(values_df):
            row_counts.append(values_df.count())
            return propagate(values_df)

        actual = dict(
            collect_sorted_tuples(propagation.solve_fixed_point(base_df, propagate_spy))
        )
    solution = np.linalg.solve(np.eye(len(nodes)) - matrix, np.ones(len(nodes)))
    assert actual == pytest.approx(dict(zip(nodes, solution)), rel=1e-7)
    assert max(row_counts) == 3
