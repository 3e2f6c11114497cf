"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from feedtide.llm.pii import detect_pii, redact_spans
from feedtide.llm.queries import personal_data_spans
from feedtide.llm.weak_labels import estimate_reliabilities
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 13 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 9 <= len(extract_digits(phone)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_regex_baseline(spark):
    rng = random.Random(4)
    fragments = [
        *"@.+- (a7🙂\n",
        "ann@mail.example",
        "10.0.0.255",
        "256",
        "0001",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 555-0100", "378282246310005", "9" * 30]
    rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(400)]
    rows += [
        (400, "ann@mail.example"),
        (400, "ann@mail.example"),
        (None, "1.2.3.4"),
        *make_edge_case_rows(),
    ]
    result = detect_pii(with_clashing_columns(make_df(spark, rows))).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [span[:3] for span in row.spans if span.is_base] == find_baseline_spans(
            row.text
        ), row.text


def test_classifier_adds_only_spans_supported_by_labeling_functions(spark):
    cases = {
        "Dear Maria Garcia, hello": "Dear <NAME>, hello",
        "ask Dr. Quill Varnor about it": "ask Dr. <NAME> about it",
        "call me at (415) 555-0142 now": "call me at <PHONE> now",
        "or +1 (415) 555-0142.": "or <PHONE>.",
        "SSN: 219-09-9999": "SSN: <NATIONAL_ID>",
        "she lives at 12 Tinsel Street, upstairs": "she lives at <ADDRESS>, upstairs",
        "ann [at] mail [dot] org or ann@mail.example": "<EMAIL> or <EMAIL>",
    }
    non_pii = [
        "the Apache License",
        "order 415-555-0142-77",
        "in Upper Tinsel",
        "4111111111111112",
    ]
    cases |= {text: text for text in non_pii}
    result_df = detect_pii(make_df(spark, list(enumerate(cases))))
    assert (
        dict(result_df.select("text", redact_spans("text", "spans")).collect()) == cases
    )


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 250_000,
    ]
    texts.append("ann@mail.example " * 20_000)
    result_df = detect_pii(make_df(spark, list(enumerate(texts)))).orderBy("doc_id")
    assert [n for (n,) in result_df.selectExpr("size(spans)").collect()] == [
        0,
        0,
        0,
        1,
        20_000,
    ]


def test_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.9])
    labels = np.where(rng.random(50_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((len(labels), 4)) < accuracies, labels, -labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    priors, estimated, _ = estimate_reliabilities(
        np.ones((len(votes), 1)), votes, counts
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)
    assert priors == pytest.approx([0.3], abs=0.02)


def test_empty_table(spark):
    assert detect_pii(make_df(spark, [])).count() == 0


def test_query_matches_baseline_on_sample_corpus(spark, medium_data):
    result = {
        row.doc_id: row for row in personal_data_spans(spark, medium_data).collect()
    }
    for doc_id, text in read_rows(medium_data, "documents", "doc_id", "text"):
        spans = find_baseline_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS]
        assert result.pop(doc_id) == (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert not result
