"""Batch maintenance of stored tables is resumable and idempotent."""

import pyarrow.parquet as pq
import pytest

from feedtide.definitions import load_sql_definitions
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.word_set import WordSet
from feedtide.plans.feed import compaction
from feedtide.plans.feed.compaction import compact_capture, read_compacted
from feedtide.plans.hashtags.usage import write_index
from feedtide.plans.sentiment.list_upkeep import ScoreTable
from feedtide.plans.sentiment.loads import LabelCountTable
from feedtide.sources.tables import Tables
from feedtide.storage import Location
from feedtide.streaming.job import JobFolders
from feedtide.streaming.upkeep.routing import RoutingJob, compact_routed
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.feeds import append_table_file, at, make_df, make_post

CAPTURED_COLUMNS = ("post_id", "arrived_at", "text")
BATCHES = [
    [make_post(1, 0, "é\r\nb"), make_post(1, 0, "é\r\nb"), make_post(2, 1, None)],
    [make_post(3, 1799, ""), make_post(4, 1800, "x")],
]


@pytest.fixture
def capture(spark, tmp_path):
    for batch_id, rows in enumerate(BATCHES):
        append_table_file(tmp_path / f"capture/batch={batch_id}", rows)
    return Location(spark, tmp_path / "capture")


@pytest.fixture
def table(spark, tmp_path):
    return Location(spark, tmp_path / "table")


def assert_table_matches_posts(table, posts):
    expected = make_df(table.spark, posts).select(*CAPTURED_COLUMNS)
    assert collect_sorted_tuples(
        read_compacted(table).select(*CAPTURED_COLUMNS)
    ) == collect_sorted_tuples(expected)


def test_compaction_preserves_rows_and_reports_hourly_stats(capture, table):
    assert collect_sorted_tuples(compact_capture(capture, table)) == [
        (at(-1800), 4, 3, 1, 10, 2, 1),
        (at(1800), 1, 1, 0, 1, 1, 1),
    ]
    assert_table_matches_posts(table, sum(BATCHES, []))


def test_smaller_target_file_size_produces_more_files(capture, table):
    first_hour, _ = collect_sorted_tuples(
        compact_capture(capture, table, capture.size() // 5)
    )
    assert first_hour[-1] > 1


def test_compaction_resumes_after_failure_and_includes_late_files(
    capture, table, tmp_path, monkeypatch
):
    original_publish = Location.publish_as

    def publish_then_fail(self, target):
        original_publish(self, target)
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "publish_as", publish_then_fail)
        compact_capture(capture, table)
    append_table_file(tmp_path / "capture/batch=2", [make_post(5, 7, "late")])
    for _ in range(2):
        compact_capture(capture, table)
        assert_table_matches_posts(table, [*sum(BATCHES, []), make_post(5, 7, "late")])


def test_hourly_partition_with_missing_rows_is_not_published(
    capture, table, monkeypatch
):
    original_write = compaction._write_hours
    monkeypatch.setattr(
        compaction,
        "_write_hours",
        lambda df, *args: original_write(df.filter("post_id != 2"), *args),
    )
    with pytest.raises(RuntimeError, match="has 4 rows, but 3"):
        compact_capture(capture, table)
    assert_table_matches_posts(table, [])


def test_index_is_sorted_by_hashtag(spark, odd_data, table, tmp_path):
    write_index(Tables(spark, odd_data).posts(), table)
    hashtags = pq.read_table(sorted(tmp_path.glob("table/*.parquet")))[
        "hashtag"
    ].to_pylist()
    assert hashtags and hashtags == sorted(hashtags)


def test_incremental_loads_match_full_aggregation(spark, odd_data, table):
    tables = Tables(spark, odd_data)
    lexicon, posts = tables.lexicon(), tables.posts()
    midnight = int(at(1800).timestamp())
    assert LabelCountTable(table, lexicon).load(posts, through=midnight + 1799) == [
        midnight
    ]
    assert LabelCountTable(table, lexicon).load(posts, max_loads=1) == [midnight + 1800]
    counts = LabelCountTable(table, lexicon)
    assert counts.load(posts, feed_has_ended=True)[0] == midnight + 3600
    assert counts.load(posts, feed_has_ended=True) == []
    expected = run_sql(odd_data, load_sql_definitions()["sentiment_table_merge"])
    assert_same_rows(counts.table.read().toArrow(), expected)


def test_half_hour_interval_is_not_loaded_until_complete(spark, odd_data, table):
    counts = LabelCountTable(table, Tables(spark, odd_data).lexicon())
    posts = [
        make_post(1, 0),
        make_post(2, 600),
        make_post(3, 1700, ts=at(0)),
        make_post(1, 1800),
        make_post(4, 3600),
    ]
    assert counts.load(make_df(spark, posts[:2])) == []
    assert len(counts.load(make_df(spark, posts[:4]))) == 1
    counts.load(make_df(spark, posts))
    assert collect_sorted_tuples(counts.table.read().select("minute_start", "n")) == [
        (at(0), 2),
        (at(600), 1),
    ]


def test_routed_batches_are_compacted_to_one_file_per_track_and_hour(
    spark, table, tmp_path
):
    terms = make_df(
        spark,
        [{"track_name": name, "term": name} for name in ("a", "007")],
        "track_terms",
    )
    job = RoutingJob(
        JobFolders.at(spark, tmp_path / "output", tmp_path / "checkpoint"), terms
    )
    for batch_id in range(6):
        job.write(
            make_df(spark, [make_post(batch_id, 500 * batch_id, "a 007")]), batch_id
        )
    for _ in range(2):
        compacted = compact_routed(job.routed.location, table)
    assert collect_sorted_tuples(
        compacted.select(job.result().columns)
    ) == collect_sorted_tuples(job.result())
    file_partitions = [
        "/".join(file.parts[-4:-1:2])
        for file in sorted(tmp_path.glob("table/**/*.parquet"))
    ]
    assert file_partitions == [
        f"track={name}/hour={hour}" for name in ("007", "a") for hour in (23, 0)
    ]


def test_rescoring_is_idempotent(spark, odd_data, table):
    tables = Tables(spark, odd_data)
    lexicon, posts = tables.lexicon(), tables.posts()
    new_lexicon = lexicon.edited(tables.read("word_edits"))
    scores = ScoreTable(table)
    scores.fill(posts, lexicon)
    assert not scores.rescore(posts, new_lexicon).isEmpty()
    assert scores.rescore(posts, new_lexicon).isEmpty()
    assert scores.table.version() == 1
    assert collect_sorted_tuples(scores.table.read()) == collect_sorted_tuples(
        new_lexicon.scored_posts(posts).drop("arrived_at")
    )


def test_rescoring_by_changed_words_uses_earliest_delivery(spark, table):
    def make_words_df(*words):
        return spark.createDataFrame([(word,) for word in words], "word STRING")

    old_lexicon = Lexicon.from_lists(
        make_words_df(), make_words_df("good"), make_words_df()
    )
    new_lexicon = Lexicon.from_lists(
        make_words_df(), make_words_df("good", "fine"), make_words_df()
    )
    originals = [
        make_post(1, 0, "good FINE"),
        make_post(2, 0, "good"),
        make_post(3, 0, None),
        make_post(4, 0, "fine"),
    ]
    duplicates = [
        make_post(1, 5, None),
        make_post(2, 5, "fine fine"),
        make_post(3, 5, "fine"),
        make_post(4, 0, "fine"),
    ]
    posts = make_df(spark, originals + duplicates)
    scores = ScoreTable(table)
    scores.fill(posts, old_lexicon)
    assert collect_sorted_tuples(
        scores.rescore(posts, new_lexicon, WordSet(make_words_df("fine")))
    ) == [(1, 1, 2), (4, 0, 1)]
