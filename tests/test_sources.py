"""Tests for reading word lists, raw lines, saved text and stored tables."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedtide.sources.raw_lines import parse_lines, extract_posts
from feedtide.sources.saved_labels import read_saved_labels
from feedtide.sources.tables import Tables
from feedtide.sources.topics import kafka_records_to_lines
from feedtide.sources.word_lists import read_lexicon
from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import append_table_file, at, make_post

VALID_PAYLOAD = '{"post_id":1,"ts":"2024-02-29T23:30:00.000Z","user":{"user_id":2},"text":"caf\\u00e9"}'

# The corrupt payloads are synthetic test cases.
EXPECTED_KIND_BY_PAYLOAD = {
    None: "keep_alive",
    " \t\r\n": "keep_alive",
    "\xa0": "malformed",
    "null": "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed",
    VALID_PAYLOAD + '],"seal":0}': "malformed",
    VALID_PAYLOAD.replace('"caf', '"\x01caf'): "malformed",
    VALID_PAYLOAD.replace(":1,", ":01,"): "malformed",
    VALID_PAYLOAD.replace("}", ",}"): "malformed",
    '{"delete":{},"limit":{}}': "delete",
    '{"delete":null,"limit":false}': "limit",
    VALID_PAYLOAD.replace(":1,", ':"1",'): "bad_id",
    VALID_PAYLOAD.replace(":1,", ":1e0,"): "bad_id",
    VALID_PAYLOAD.replace(":1,", ":9223372036854775808,"): "bad_id",
    VALID_PAYLOAD.replace("post_id", "POST_ID"): "bad_id",
    VALID_PAYLOAD.replace('{"user_id":2}', "[2]"): "bad_user",
    VALID_PAYLOAD.replace("23:30:00", "24:00:00"): "bad_time",
    VALID_PAYLOAD.replace("23:30:00", "23:59:60"): "bad_time",
    VALID_PAYLOAD.replace(".000Z", "Z"): "bad_time",
    VALID_PAYLOAD.replace('"text"', '"body"'): "no_text",
    VALID_PAYLOAD.replace(":1,", ":9223372036854775807,"): "post",
    VALID_PAYLOAD.replace('"text"', '"geo":"nowhere","lang":{},"text"'): "post",
    f" {VALID_PAYLOAD}\r\n": "post",
}


def collect_micro_batches(stream, checkpoint):
    """Return the sorted post IDs of each micro-batch and the set of source folders."""
    batches, folders = [], set()

    def record_batch(batch_df, _):
        rows = collect_sorted_tuples(batch_df)
        batches.append([post_id for post_id, _ in rows])
        folders.update(Path(file.removeprefix("file:")).parent for _, file in rows)

    writer = stream.select("post_id", F.input_file_name()).writeStream.foreachBatch(
        record_batch
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint)
    ).awaitTermination()
    return batches, folders


def test_word_files_are_read_verbatim(spark, tmp_path):
    files = {
        "stop": "the\r\nfine\r\n",
        "positive": "fine\nsick\nsick\n Good\n\n",
        "negative": "sick\nbad",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    lexicon = read_lexicon(spark, *(str(tmp_path / name) for name in files))
    (tmp_path / "negative").write_text("the lists were loaded before this")
    assert collect_sorted_tuples(
        lexicon.entries.select("word", "polarity", "is_plain")
    ) == [
        ("", 1, False),
        (" Good", 1, False),
        ("bad", -1, True),
        ("fine", 0, True),
        ("sick", 1, True),
        ("the", 0, True),
    ]


def test_lines_are_classified_by_first_matching_kind(spark):
    lines = spark.createDataFrame(zip(EXPECTED_KIND_BY_PAYLOAD), "payload STRING")
    assert (
        dict(collect_sorted_tuples(parse_lines(lines).select("payload", "kind")))
        == EXPECTED_KIND_BY_PAYLOAD
    )


def test_kafka_records_are_parsed_into_posts(spark):
    geo_payload = json.dumps(
        json.loads(VALID_PAYLOAD) | {"post_id": 5, "geo": {"lat": 1, "lon": 2.5}}
    )
    records = spark.createDataFrame(
        [
            (value.encode(), 0, offset, at(1))
            for offset, value in enumerate([VALID_PAYLOAD, "oops", geo_payload])
        ],
        "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    posts = extract_posts(kafka_records_to_lines(records))
    assert collect_sorted_tuples(
        posts.select("post_id", "ts", "arrived_at", "user_id", "text", "geo")
    ) == [
        (1, at(0), at(1), 2, "café", None),
        (5, at(0), at(1), 2, "café", {"lat": 1.0, "lon": 2.5}),
    ]


@pytest.mark.parametrize("split_bytes", [9, 1 << 20])
def test_saved_labels_are_parsed_regardless_of_split_size(spark, tmp_path, split_bytes):
    records = [
        ("plain", "Positive"),
        ("", "Neutral"),
        ("(a\n\nb\r\nc\rd\n" * 4, "Negative"),
    ] * 2
    serialized = "".join(f"({text},{label})\n" for text, label in records)
    (tmp_path / "first").write_bytes(f"{serialized}(cut off".encode())
    (tmp_path / "second").write_bytes(b"(x,Positive)\ny,Neutral)\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = [*records, ("x", "Positive"), ("y", "Neutral")]
    assert collect_sorted_tuples(read_saved_labels(session, str(tmp_path))) == sorted(
        (text, label, text.count("\n") + 1) for text, label in expected
    )


@pytest.mark.parametrize("n_files", [1, 3])
def test_playback_emits_batches_in_arrival_order(spark, tmp_path, n_files):
    for file_index in range(n_files):
        append_table_file(
            tmp_path / "posts.parquet",
            [make_post(n, n) for n in range(89 - file_index, -1, -n_files)],
        )
    with Tables(spark, tmp_path).playback(
        "posts", ["post_id", "arrived_at"], 5
    ) as playback:
        batches, has_more = [], True
        while has_more:
            has_more = playback.advance()
            (batch,), (folder,) = collect_micro_batches(
                playback.stream, tmp_path / "checkpoint"
            )
            batches.append(batch)
    assert len(batches) == 5
    assert sum(batches, []) == list(range(90))
    assert not folder.exists()
