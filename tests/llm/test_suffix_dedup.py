import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm import recurring
from feedtide.llm.bucket_pointers import compute_bucket_pointers
from feedtide.llm.queries import repeated_passages
from feedtide.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    edited,
    make_df,
    make_edge_case_rows,
    read_rows,
    texts_by_id,
    with_clashing_columns,
    random_words,
)


def brute_force(rows, window):
    """Return the expected byte length, removed spans and retained bytes for each document ID."""
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}

    def hash_windows(text):
        return (hash(text[pos : pos + window]) for pos in range(len(text) - window + 1))

    counts = Counter(
        window_hash for text in texts.values() for window_hash in hash_windows(text)
    )
    result = {}
    for doc_id, text in texts.items():
        mask = bytearray(len(text))
        for pos, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[pos : pos + window] = b"\x01" * window
        retained = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\x00+", mask)
        )
        result[doc_id] = (
            len(text),
            [run.span() for run in re.finditer(b"\x01+", mask)],
            retained,
        )
    return result


def collect_dedup_results(docs, window):
    rows = remove_duplicate_substrings(docs, window).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        r.doc_id: (r.n_bytes, [tuple(span) for span in r.removed], bytes(r.kept))
        for r in rows
    }


@settings(deadline=None)
@given(st.text("ab\0", max_size=80), st.integers(1, 40))
def test_bucket_pointers_order_suffixes_by_prefix(text, depth):
    pointers = compute_bucket_pointers(
        np.frombuffer(text.encode(), np.uint8), depth
    ).tolist()
    prefixes = [text[pos : pos + depth] for pos in range(len(text) - depth + 1)]
    pairs = sorted(set(zip(prefixes, pointers)))
    assert len(pairs) == len(set(prefixes))
    assert [pointer for _, pointer in pairs] == sorted(
        {pointer for _, pointer in pairs}
    )


def test_matches_brute_force_on_duplicates_boilerplate_and_edge_cases(spark):
    rng = random.Random(1)
    original = random_words(rng, 300)
    boilerplate = random_words(rng, 40)
    texts = [edited(rng, original, n) for n in (0, 0, 1, 3, 10, 40)]
    texts += [
        random_words(rng, 30) + boilerplate[n % 9 :] + random_words(rng, 30)
        for n in range(300)
    ]
    texts += [
        ["a" * 199],
        ["b" * 200],
        ["c" * 201],
        ["de" * 40_000],
        random_words(rng, 50) * 2,
    ]
    rows = [*enumerate(map(" ".join, texts)), *make_edge_case_rows()]
    assert collect_dedup_results(
        with_clashing_columns(make_df(spark, rows)), 200
    ) == brute_force(rows, 200)


@pytest.mark.parametrize("window", [1, 13])
def test_short_windows_on_binary_alphabet_with_multi_hop_routing(
    spark, monkeypatch, window
):
    monkeypatch.setattr(recurring, "FAN_BITS", 3)
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)]
    rows.append((60, "c"))
    assert collect_dedup_results(make_df(spark, rows), window) == brute_force(
        rows, window
    )


def test_empty_table(spark):
    assert collect_dedup_results(make_df(spark, []), 200) == {}


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    rows = read_rows(small_data, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in brute_force(rows, 200).items()
    }
    assert set(map(tuple, repeated_passages(spark, small_data).collect())) == expected
