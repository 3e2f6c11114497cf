import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.divide_skip import InvertedIndex, merge_skip
from feedtide.llm.jaccard_join import JaccardJoin
from feedtide.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    edited,
    make_df,
    connected_components,
    make_edge_case_rows,
    read_rows,
    texts_by_id,
    with_clashing_columns,
    random_words,
)

small_sets = st.sets(st.integers(0, 25), min_size=1)


def build_shingle_sets(rows):
    shingle_sets = {}
    for doc_id, text in texts_by_id(rows).items():
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingle_sets[doc_id] = {tuple(tokens[start : start + 5]) for start in starts}
    return shingle_sets


def brute_force_similar_pairs(sets):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): n
        for a, b, n in overlaps
        if n and 7 * n >= 3 * (len(sets[a]) + len(sets[b]))
    }


def brute_force(rows):
    sets = build_shingle_sets(rows)
    roots = connected_components(sets, brute_force_similar_pairs(sets))
    return sorted((doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets)


@pytest.fixture(scope="module")
def rows():
    """Clusters near the Jaccard threshold, a transitive chain, a shared passage and short texts."""
    rng = random.Random(2)
    original, excluded_original, chain, passage = (
        random_words(rng, n) for n in (120, 120, 400, 80)
    )
    texts = [edited(rng, original, n % 9) for n in range(90)]
    texts += [edited(rng, excluded_original, 2 + n % 3) for n in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [passage + random_words(rng, n) for n in range(0, 60, 2)]
    boundary_words = random_words(rng, 44)
    texts += [boundary_words, boundary_words[:34], boundary_words[11:]]
    texts += [
        ["One", "two"],
        ["one\tTWO"],
        ["one"],
        ["É"],
        ["é"],
        ["a"] * 9,
        ["a"] * 5,
        ["a"] * 4,
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *make_edge_case_rows()]


@settings(deadline=None)
@given(st.lists(small_sets, max_size=12), st.integers(1, 8))
def test_merge_skip_matches_brute_force_counts(sets, threshold):
    posting_lists = [tuple(sorted(values)) for values in sets + sets[:3]]
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(pair for pair in counts.items() if pair[1] >= threshold)
    assert list(merge_skip(Counter(posting_lists), threshold)) == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(small_sets, st.integers(1, 9), st.booleans()), min_size=1),
    small_sets,
)
def test_search_returns_sets_meeting_min_overlap(entries, query):
    sets, min_overlaps, candidate_mask = zip(*entries)
    index = InvertedIndex([np.array(sorted(values)) for values in sets])
    result = index.search(
        np.array(sorted(query)), np.array(min_overlaps), np.array(candidate_mask)
    )
    overlaps = enumerate(len(values & query) for values in sets)
    assert list(result) == [
        (i, n) for i, n in overlaps if candidate_mask[i] and n >= min_overlaps[i]
    ]


def test_components_match_brute_force_when_groups_are_split(spark, rows):
    result = JaccardJoin(lane_sets=12).components(
        with_clashing_columns(make_df(spark, rows))
    )
    assert sorted(map(tuple, result.collect())) == brute_force(rows)


def test_links_returns_all_similar_pairs_of_equivalence_classes(spark, rows):
    members, pairs = JaccardJoin(lane_shingles=3_000).links(make_df(spark, rows))
    sets = build_shingle_sets(rows)
    class_ids = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    assert {row.doc_id: row.class_id for row in members.collect()} == class_ids
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in class_ids.values()}
    )
    assert sorted(map(tuple, pairs.collect())) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_empty_table(spark):
    result = JaccardJoin().components(make_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    expected = brute_force(read_rows(small_data, "documents", "doc_id", "text"))
    assert (
        sorted(map(tuple, near_duplicate_components(spark, small_data).collect()))
        == expected
    )
