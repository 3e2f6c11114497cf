import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from feedtide.llm import imatch
from feedtide.llm.corpus import read_table
from feedtide.llm.imatch import IMatch, fingerprint_similarity, term_sets
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
)


def terms(text):
    return set(re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower()))


@pytest.fixture(scope="module")
def in_band(small_data):
    texts = [text for (text,) in read_rows(small_data, "documents", "text")]
    doc_freqs = Counter(term for text in texts for term in terms(text))
    return sorted(
        term
        for term, freq in doc_freqs.items()
        if 0.2 <= math.log(len(texts) / freq, len(texts)) <= 0.8
    )


@pytest.fixture(scope="module")
def fitted(spark, small_data):
    return IMatch.fit(read_table(spark, small_data, "documents"))


def collect_fingerprints(spark, model, texts):
    result = model.fingerprint(
        with_clashing_columns(make_df(spark, list(enumerate(texts))))
    )
    return [
        row.fingerprint
        for row in sorted(result.select("doc_id", "fingerprint").collect())
    ]


def test_lexicon_matches_terms_in_idf_range(fitted, in_band):
    expected, _ = term_sets(pa.array([" ".join(in_band)]))
    assert sorted(row.term for row in fitted.lexicon.collect()) == expected.tolist()


def test_fingerprint_depends_only_on_lexicon_term_set(spark, fitted, in_band):
    sampled_terms = random.Random(6).sample(in_band, 101)
    texts = [
        " ".join(sampled_terms[1:]),
        ", the ".join(sampled_terms[:0:-1] * 2) + " neverseen",
        " ".join(sampled_terms),
    ]
    original, reworded, with_extra_term = collect_fingerprints(spark, fitted, texts)
    assert reworded == original
    hash_matches = [a == b for a, b in zip(original, with_extra_term)]
    assert not hash_matches[0] and sum(hash_matches) > 50


def test_short_and_edge_case_texts(spark, fitted):
    texts = [
        None,
        "",
        "neverseen",
        "unheardof",
        *(text for _, text in make_edge_case_rows()),
    ]
    fingerprints = collect_fingerprints(spark, fitted, texts)
    assert len(fingerprints) == len(texts)
    assert fingerprints[0] == fingerprints[1] == [None] * len(imatch.SHARES)
    assert None is not fingerprints[2][0] != fingerprints[3][0]


def test_joined_and_broadcast_lexicons_give_same_fingerprints(
    spark, fitted, small_data, monkeypatch
):
    texts = [
        None,
        "neverseen",
        *(text for (text,) in read_rows(small_data, "documents", "text")),
    ]
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert collect_fingerprints(
        spark, IMatch(fitted.lexicon), texts
    ) == collect_fingerprints(spark, fitted, texts)


def test_similarity_ignores_subsets_empty_in_both_fingerprints(spark):
    pairs = [([1, 2, None, None], [1, 3, 4, None]), ([None], [None]), ([5], [None])]
    result = make_df(spark, pairs, "a array<long>, b array<long>").select(
        fingerprint_similarity("a", "b")
    )
    assert [value for (value,) in result.collect()] == [1 / 3, 1, 0]


def test_empty_table(spark):
    empty_df = make_df(spark, [])
    assert IMatch.fit(empty_df).fingerprint(empty_df).count() == 0
