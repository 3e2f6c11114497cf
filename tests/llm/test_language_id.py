import pickle
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedtide.llm.corpus import read_table
from feedtide.llm.language_id import LanguageIdentifier, is_held_out
from feedtide.llm.queries import predicted_languages
from feedtide.llm.subword_model import SGDConfig
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def identifier(spark, medium_data):
    return LanguageIdentifier.fit(
        read_table(spark, medium_data, "documents").filter(~is_held_out())
    )


@pytest.fixture(scope="module")
def held_out(medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "lang", "text")
    return {
        row[0]: row[1:] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2
    }


def test_query_is_accurate_on_held_out_documents(
    spark, medium_data, held_out, identifier
):
    result = [
        row for row in predicted_languages(spark, medium_data).collect() if row.held_out
    ]
    assert {row.doc_id for row in result} == held_out.keys()
    assert np.mean([row.lang_pred == held_out[row.doc_id][0] for row in result]) > 0.98
    assert np.mean([row.rejected for row in result]) < 0.02
    assert all(
        row.score == identifier.judge(held_out[row.doc_id][1])[1] for row in result
    )


def test_single_word_scores_are_calibrated(identifier, held_out):
    predictions = [
        (lang, *identifier.judge(text.split()[-1])) for lang, text in held_out.values()
    ]
    correct = np.array([lang == lang_pred for lang, lang_pred, _, _ in predictions])
    scores, rejected = np.array([row[2:] for row in predictions]).T
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.1)
    assert correct[rejected == 0].mean() >= correct.mean()


def test_rejects_unknown_languages(spark, identifier):
    texts = [
        None,
        "",
        "12 + 34",
        "Это придуманное предложение для проверки.",
        "这是一个编造的句子",
    ]
    result = identifier.identify(make_df(spark, list(enumerate(texts)))).collect()
    assert all(row.rejected for row in result)
    assert [(row.lang_pred, row.score) for row in result[:3]] == [("und", 0)] * 3
    assert {row.lang_pred for row in result[3:]} <= set(identifier.languages)


def test_fit_and_identify_handle_edge_case_rows(spark):
    docs = with_clashing_columns(make_df(spark, make_edge_case_rows()))
    docs = docs.withColumn(
        "lang", F.when(F.col("doc_id") < -1, "xx").when(F.col("doc_id") == -1, "en")
    )
    fitted = LanguageIdentifier.fit(docs)
    result = fitted.identify(docs).collect()
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in result
    )
    assert all(
        row.lang_pred == row.lang for row in result if row.doc_id in (-3, -2, -1)
    )
    assert fitted.drop_rejected(docs).count() == sum(not row.rejected for row in result)


def test_empty_training_set(spark):
    empty_df = make_df(spark, [], "doc_id long, text string, lang string")
    fitted = LanguageIdentifier.fit(empty_df)
    assert fitted.identify(empty_df).count() == 0
    assert fitted.judge("some words") == ("und", 0, True)


def test_fit_does_not_collect_training_data_to_driver(spark, monkeypatch):
    # Two synthetic languages, each using half of the alphabet.
    rng = random.Random(1)
    alphabets = {"xa": "abcdefghijklm ", "xn": "nopqrstuvwxyz "}
    rows = [
        (lang, "".join(rng.choices(alphabets[lang], k=3_000)))
        for lang in [*alphabets] * 200
    ]
    docs = make_df(spark, rows, "lang string, text string")
    collected_bytes = []
    original_collect = type(docs).collect

    def spy_collect(self):
        collected = original_collect(self)
        collected_bytes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(type(docs), "collect", spy_collect)
    fitted = LanguageIdentifier.fit(docs, descent=SGDConfig(steps=1_000))
    assert [fitted.judge(text)[0] for text in ("black field", "rusty spoon")] == [
        "xa",
        "xn",
    ]
    assert sum(collected_bytes) < 1.1 * fitted.model.logits.nbytes
