import random
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from feedtide.llm.corpus import deduplicate_by_doc_id
from feedtide.llm.line_dedup import LineDedup
from feedtide.llm.queries import deduplicated_lines
from feedtide.llm.workspace import Workspace
from tests.llm.corpora import (
    edit_distance,
    edited,
    make_df,
    connected_components,
    make_edge_case_rows,
    read_rows,
    texts_by_id,
    with_clashing_columns,
    random_words,
)


def brute_force(rows, settings):
    """Return the expected remaining text and removed line numbers for each document ID."""
    doc_lines = {doc_id: text.split("\n") for doc_id, text in texts_by_id(rows).items()}
    line_tokens = {
        (doc_id, line_no): tokens
        for doc_id, lines in doc_lines.items()
        for line_no, line in enumerate(lines)
        if (tokens := tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())))
    }
    bags = {tokens: Counter(tokens) for tokens in line_tokens.values()}

    def is_similar(a, b):
        max_len = max(len(a), len(b))
        max_edits = (1 - settings.min_similarity) * max_len + 1e-9
        if (
            abs(len(a) - len(b)) > max_edits
            or max_len - (bags[a] & bags[b]).total() > max_edits
        ):
            return False
        return a == b or edit_distance(a, b) <= max_edits

    edges = [
        (a, b)
        for a, b in combinations(line_tokens, 2)
        if is_similar(line_tokens[a], line_tokens[b])
    ]
    removed = {
        line
        for line, root in connected_components(line_tokens, edges).items()
        if line != root
    }
    return {
        doc_id: (
            "\n".join(
                line
                for line_no, line in enumerate(lines)
                if (doc_id, line_no) not in removed
            ),
            [line_no for line_no in range(len(lines)) if (doc_id, line_no) in removed],
        )
        for doc_id, lines in doc_lines.items()
    }


def test_near_duplicates_partial_overlaps_and_edge_cases_with_small_lanes(spark):
    rng = random.Random(3)
    originals = [random_words(rng, n) for n in (4, 10, 20, 40)]
    lines = [
        " ".join(edited(rng, rng.choice(originals), n % 7 // 2)) for n in range(150)
    ]
    lines += [" ".join(edited(rng, originals[2], 6)) for _ in range(40)]
    lines += ["", "---", "Read MORE!", "read more", "Read less"] * 2
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)] + make_edge_case_rows()
    settings = LineDedup(lane_lines=4)
    result = settings.dedup(with_clashing_columns(make_df(spark, rows))).collect()
    expected = brute_force(rows, settings)
    assert {
        row.doc_id: (row.text or "", row.removed_lines) for row in result
    } == expected
    assert len(result) == len(expected)
    assert {row.lines for row in result} == {"extra"}
    assert {row.doc_id for row in result if row.text is None} == {-7, -6}


def test_templated_lines_near_edit_distance_threshold(spark):
    rng = random.Random(5)
    template = random_words(rng, 12)
    lines = [template[: 12 - n % 3] + random_words(rng, n % 5) for n in range(120)]
    lines += [["page", "of", "the", "list", str(n)][: 1 + n % 5] for n in range(40)]
    lines += [["page", str(n)] for n in range(20)]
    rows = list(enumerate(map(" ".join, lines)))
    settings = LineDedup(lane_lines=5)
    result = settings.dedup(make_df(spark, rows)).collect()
    assert {row.doc_id: row[1:] for row in result} == brute_force(rows, settings)


@pytest.mark.parametrize("settings", [LineDedup(), LineDedup(0.6), LineDedup(0.4)])
def test_finds_all_duplicates_within_edit_distance_threshold(spark, settings):
    rng = random.Random(7)
    lines = []
    for n_words in (*range(1, 26), 39, 60):
        for step in (2, 3, 4, 5, n_words):
            for n_dropped, n_added in ((1, 1), (1, 0), (0, 1)):
                original = random_words(rng, n_words)
                variant = list(original)
                for pos in reversed(range(step // 2, n_words, step)):
                    variant[pos : pos + n_dropped] = random_words(rng, n_added)
                lines += [original, variant]
    lines += [rng.choices(["ha", "ho", "hi"], k=rng.randint(3, 14)) for _ in range(60)]
    rows = list(enumerate(map(" ".join, lines)))
    result = settings.dedup(make_df(spark, rows)).collect()
    assert {row.doc_id: row[1:] for row in result} == brute_force(rows, settings)


def test_deduplicate_by_doc_id_breaks_ties_deterministically(spark):
    rows = [(1, "same words", source) for source in ("blog", "wiki", "news")]
    for ordered_rows in (rows, rows[::-1]):
        docs = make_df(spark, ordered_rows, "doc_id long, text string, source string")
        assert deduplicate_by_doc_id(docs).collect() == [rows[1]]


def test_drops_documents_when_dedup_removes_all_words(spark):
    rows = [
        (1, "Top\nown words"),
        (2, "TOP\n***"),
        (3, "top\n\nmore\n" + "top\n" * 50_000),
        (4, ""),
    ]
    docs = with_clashing_columns(make_df(spark, rows))
    deduped_df = LineDedup().drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        rows[0],
        (3, "\nmore\n"),
        rows[3],
    ]


def test_empty_table(spark):
    assert LineDedup().dedup(make_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    expected = brute_force(
        read_rows(small_data, "documents", "doc_id", "text"), LineDedup()
    )
    assert sorted(map(tuple, deduplicated_lines(spark, small_data).collect())) == [
        (doc_id, len(removed_lines), text)
        for doc_id, (text, removed_lines) in expected.items()
    ]


def test_prunes_candidate_pairs_sharing_only_a_phrase_or_passage(spark, monkeypatch):
    # Synthetic lines in which every word outside the shared spans is unique.
    def make_words(prefix, n_words):
        return [f"{prefix}w{n}" for n in range(n_words)]

    lines = [make_words(f"a{n}", 20) + make_words("passage", 30) for n in range(40)]
    lines += [
        make_words(f"b{n}", 14) + make_words(f"phrase{n // 2}", 7) for n in range(40)
    ]
    pair_counts = []
    original_verified = LineDedup._verified

    def spy_verified(self, pairs, line_tokens):
        pair_counts.append(pairs.select("id", "partner").distinct().count())
        return original_verified(self, pairs, line_tokens)

    monkeypatch.setattr(LineDedup, "_verified", spy_verified)
    result = (
        LineDedup()
        .dedup(make_df(spark, list(enumerate(map(" ".join, lines)))))
        .collect()
    )
    assert [row.removed_lines for row in result] == [[]] * len(lines)
    assert sum(pair_counts) < 40


def test_does_not_materialize_pairs_below_similarity_threshold(spark, monkeypatch):
    # Synthetic lines: a shared prefix plus a shuffled tail, so sketches cannot distinguish them.
    rng = random.Random(11)
    passage = [f"p{n}" for n in range(12)]
    tail = [f"t{n}" for n in range(12)]
    lines = [passage + rng.sample(tail, len(tail)) for _ in range(150)]
    lines += [line[:14] + line[15:] for line in lines[:20]]
    rows = list(enumerate(map(" ".join, lines)))
    row_counts, original_keep = [], Workspace.keep

    def spy_keep(self, df):
        materialized_df = original_keep(self, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    result = LineDedup().dedup(make_df(spark, rows)).collect()
    assert {row.doc_id: row[1:] for row in result} == brute_force(rows, LineDedup())
    assert max(row_counts) <= sum(map(len, lines))


@pytest.fixture
def table_sizes(monkeypatch):
    """Record the row count of each intermediate table materialized during the test."""
    row_counts, original_keep = [], Workspace.keep

    def spy_keep(self, df):
        materialized_df = original_keep(self, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", spy_keep)
    return row_counts


def test_avoids_quadratic_edges_for_near_duplicates_dissimilar_to_pivot(
    spark, table_sizes
):
    # Synthetic lines: the doubled passage is the pivot, but is too long to match any other line.
    passage = [f"p{n}" for n in range(30)]
    lines = [passage * 2] + [
        passage + [f"v{n}w{k}" for k in range(5)] for n in range(600)
    ]
    result = (
        LineDedup()
        .dedup(make_df(spark, list(enumerate(map(" ".join, lines)))))
        .collect()
    )
    assert sorted(row.doc_id for row in result if not row.removed_lines) == [0, 1]
    assert max(table_sizes) <= sum(map(len, lines))


def test_sketches_distinguish_repetitive_lines_without_edit_distance(
    spark, monkeypatch
):
    # Synthetic lines: mostly one shared word, followed by three repeated words unique to the line.
    lines = [["la"] * 40 + [f"a{n}", f"b{n}", f"c{n}"] * 10 for n in range(60)]
    error_expr = F.raise_error("an edit distance was worked out").cast("boolean")
    monkeypatch.setattr(
        "feedtide.llm.line_dedup._within",
        lambda left, right, _: F.when(left != right, error_expr),
    )
    result = (
        LineDedup()
        .dedup(make_df(spark, list(enumerate(map(" ".join, lines)))))
        .collect()
    )
    assert [row.removed_lines for row in result] == [[]] * len(lines)


def test_truncated_passages_and_repeated_words_across_many_buckets(spark, monkeypatch):
    # Synthetic lines: slices of one passage that match transitively, and runs of repeated words.
    rng = random.Random(13)
    passage = [f"p{n}" for n in range(50)]
    excerpts = [passage[rng.randrange(20) : rng.randint(25, 50)] for _ in range(200)]
    lines = [edited(rng, excerpt, 3) for excerpt in excerpts]
    for _ in range(120):
        lines.append(
            [word for word in rng.sample("abcd", 3) for _ in range(rng.randint(1, 12))]
        )
    rows = list(enumerate(map(" ".join, lines)))
    monkeypatch.setattr("feedtide.llm.line_grams._BUCKET_BITS", 6)
    settings = LineDedup(lane_lines=100)
    original_conf = spark.conf.getAll
    result = settings.dedup(make_df(spark, rows)).collect()
    assert {row.doc_id: row[1:] for row in result} == brute_force(rows, settings)
    assert spark.conf.getAll == original_conf
