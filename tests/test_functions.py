"""Tests for column expressions: tokenizers, line formatting, timestamps and coordinates."""

import itertools
import random
import re
import string
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedtide.functions import clock, lines, text
from feedtide.functions.geo import grid_cell_columns
from tests.support.compare import collect_sorted_tuples

WORD_CHARACTERS = string.ascii_lowercase + string.digits + "_"


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(
        collect_sorted_tuples(df.select("text", function("text").alias("result")))
    )


def hashtags_by_hand(written):
    return [token for token in written.split(" ") if token[:1] == "#"]


def plain_words_by_hand(written):
    return [
        token
        for token in written.lower().split(" ")
        if token.isascii() and token.isalpha()
    ]


def stripped_words_by_hand(written):
    words = []
    for token in written.lower().split(" "):
        chars = [character for character in token if character not in '.,!?"\n']
        inner_indices = range(1, len(chars) - 1)
        words.append(
            "".join(
                c
                for i, c in enumerate(chars)
                if i in inner_indices or c in WORD_CHARACTERS
            )
        )
    return [word for word in words if word]


def mentions_by_hand(written):
    handles = re.findall(r"(?<!\w)@(\w+)", written, re.ASCII)
    return list(dict.fromkeys(handle.lower() for handle in handles))


@pytest.mark.parametrize(
    ("function", "by_hand"),
    [
        (text.hashtags, hashtags_by_hand),
        (text.plain_words, plain_words_by_hand),
        (text.stripped_words, stripped_words_by_hand),
        (text.mentions, mentions_by_hand),
    ],
)
def test_tokenizers_match_reference_implementations(spark, function, by_hand):
    short_texts = [
        "".join(c) for n in range(6) for c in itertools.product("A #.\n😀@", repeat=n)
    ]
    rng = random.Random(0)
    alphabet = "abZ_9   #@.,!?\"'(\n\r\t\x0b\x85\xa0 　éİḰß語😀"
    long_texts = ["".join(rng.choices(alphabet, k=30)) for _ in range(3000)]
    results = apply_to_texts(spark, function, [None, *short_texts, *long_texts])
    assert [
        raw_text
        for raw_text, actual in results.items()
        if actual != by_hand(raw_text or "")
    ] == []


def test_word_tokenizers_handle_punctuation_differently(spark):
    raw_text = "Good! (good). day a\nb ##a ### éaux a_"
    assert apply_to_texts(spark, text.plain_words, [raw_text])[raw_text] == ["day"]
    stripped = ["good", "good", "day", "ab", "#a", "#", "aux", "a_"]
    assert apply_to_texts(spark, text.stripped_words, [raw_text])[raw_text] == stripped


def test_extracts_hashtag_topic(spark):
    topics = {
        "#Abc": "abc",
        "##abc": "abc",
        "#ABC!x": "abc",
        "#Éá_1-": "éá_1",
        "#!": "",
    }
    assert apply_to_texts(spark, text.hashtag_topic, list(topics)) == topics


def test_only_ascii_whitespace_is_blank(spark):
    expected = {
        None: True,
        "": True,
        " \t\r\n\x0b\f": True,
        "\xa0": False,
        " a\n": False,
    }
    assert apply_to_texts(spark, text.is_blank, list(expected)) == expected


@pytest.mark.parametrize(
    ("score", "written", "line"),
    [
        (3, "hi\nyou", "[ \x1b[32m 3\x1b[0m ] hi..."),
        (-12, "100%s\r", "[ \x1b[31m-12\x1b[0m ] 100%s\r..."),
        (0, "😀" * 81, f"[  0 ] {'😀' * 80}..."),
    ],
)
def test_format_score_line(spark, score, written, line):
    formatted = lines.format_score_line(F.lit(score), F.lit(written))
    assert collect_sorted_tuples(spark.range(1).select(formatted)) == [(line,)]


def test_periods_round_down_before_and_after_epoch(spark):
    micros_df = spark.createDataFrame(
        [(-1,), (0,), (4_999_999,), (5_000_000,)], "micros BIGINT"
    )
    timestamp = F.timestamp_micros("micros")
    epoch = F.timestamp_seconds(F.lit(0))
    result_df = micros_df.select(
        "micros",
        clock.period_start_epoch(timestamp, 5),
        clock.period_end_epoch(timestamp, 5),
        clock.millis_between(epoch, timestamp),
        clock.utc_date(timestamp),
        clock.utc_hour(timestamp),
    )
    assert collect_sorted_tuples(result_df) == [
        (-1, -5, 0, -1, date(1969, 12, 31), 23),
        (0, 0, 5, 0, date(1970, 1, 1), 0),
        (4_999_999, 0, 5, 4999, date(1970, 1, 1), 0),
        (5_000_000, 5, 10, 5000, date(1970, 1, 1), 0),
    ]


def test_grid_cell_is_null_for_invalid_coordinates(spark):
    coordinates = [
        (-0.5, 180.0),
        (0.0, 0.0),
        (90.1, 1.0),
        (float("nan"), 1.0),
        (1.0, None),
        None,
    ]
    df = spark.createDataFrame(zip(coordinates), "geo STRUCT<lat: DOUBLE, lon: DOUBLE>")
    assert collect_sorted_tuples(df.select(grid_cell_columns(F.col("geo")))) == [
        (None, None)
    ] * 5 + [(-1, 180)]
