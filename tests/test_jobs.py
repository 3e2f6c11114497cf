"""Tests for streaming jobs: file output, console output and failure handling."""

from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedtide.sinks import keyed_table
from feedtide.sources.schemas import SCHEMAS
from feedtide.sources.streams import read_stream
from feedtide.sources.tables import Tables
from feedtide.storage import Location
from feedtide.streaming.job import JobFolders
from feedtide.streaming.programs.capture import CaptureJob, GappedHashtagsJob
from feedtide.streaming.programs.monitor import MonitorJob
from feedtide.streaming.programs.scores import ConsoleScoresJob
from feedtide.streaming.programs.shared import SharedFeedJob
from feedtide.streaming.programs.trending import TrendingJob
from feedtide.streaming.signals.floods import FloodAlertsJob
from feedtide.streaming.signals.live_scores import LiveScoresJob
from feedtide.streaming.signals.writing_time import ClosedTrendsJob, LateSentimentJob
from feedtide.streaming.upkeep.archive import ArchiveJob, WithdrawalsJob
from feedtide.streaming.upkeep.ingest import IngestJob
from feedtide.streaming.upkeep.redeliveries import RedeliveryFilterJob
from tests.support.compare import read_saved_text, collect_sorted_tuples
from tests.support.feeds import (
    append_table_file,
    at,
    make_df,
    generate_edge_case_tables,
    make_post,
)


def to_epoch_millis(seconds):
    return int(at(seconds).timestamp() * 1000)


@pytest.fixture(scope="module")
def lexicon(spark, odd_data):
    return Tables(spark, odd_data).lexicon()


@pytest.fixture(scope="module")
def terms(spark, odd_data):
    return Tables(spark, odd_data).read("track_terms")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def folders(spark, tmp_path, output):
    return JobFolders.at(spark, output, tmp_path / "checkpoint")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a table directory and reads it as a stream."""

    def append_and_read_stream(rows, table_name="posts"):
        append_table_file(tmp_path / table_name, rows, table_name)
        return read_stream(spark, str(tmp_path / table_name), SCHEMAS[table_name])

    return append_and_read_stream


def test_monitor_writes_labels_immediately_and_counts_on_window_close(
    folders, output, arrive, terms, lexicon
):
    job = MonitorJob(folders, terms, lexicon)
    ignored = [make_post(8, 2, "good"), make_post(9, 2, "cup good", lang="EN")]
    job.catch_up(
        arrive([make_post(1, 0, "Cup good!"), make_post(2, 9.9, "cup\nbad"), *ignored])
    )
    assert (
        read_saved_text(output / "labels")
        == "(Cup good!,Positive)\n(cup\nbad,Neutral)\n"
    )
    assert read_saved_text(output / "counts_10s") == ""

    feed = arrive([make_post(3, 10, "nice cup"), make_post(4, 15, "off the track")])
    job.catch_up(feed)
    first_window = [
        f"{to_epoch_millis(10)}\t(Neutral,1)",
        f"{to_epoch_millis(10)}\t(Positive,1)",
    ]
    assert sorted(read_saved_text(output / "counts_10s").splitlines()) == first_window
    assert read_saved_text(output / "counts_30s") == ""

    job.finish(feed)
    assert read_saved_text(output / "counts_10s").endswith(
        f"{to_epoch_millis(20)}\t(Positive,1)\n"
    )
    long_window = [
        f"{to_epoch_millis(30)}\t(Neutral,1)",
        f"{to_epoch_millis(30)}\t(Positive,2)",
    ]
    assert sorted(read_saved_text(output / "counts_30s").splitlines()) == long_window


def test_trending_prints_report_for_every_window(
    folders, output, arrive, terms, capsys
):
    TrendingJob(folders, terms).finish(
        arrive([make_post(1, 0, "#x"), make_post(2, 2, "CAR #b #a #b")])
    )
    expected = (
        "\nPopular topics in last 60 seconds (0 total):\n"
        "\nPopular topics in last 10 seconds (0 total):\n"
        "\nPopular topics in last 60 seconds (2 total):\n#b (2 tweets)\n#a (1 tweets)\n"
        "\nPopular topics in last 10 seconds (2 total):\n#b (2 tweets)\n#a (1 tweets)\n"
    )
    assert (
        capsys.readouterr().out == read_saved_text(output / "report_text") == expected
    )


def test_console_prints_at_most_ten_lines_per_batch(folders, arrive, lexicon, capsys):
    posts = [make_post(n, n / 10, f"good {n}") for n in range(11)] + [
        make_post(20, 3, "bad"),
        make_post(21, 3),
    ]
    ConsoleScoresJob(folders, lexicon, batch_seconds=3).finish(arrive(posts))
    separator = "-" * 43
    assert capsys.readouterr().out.split("\n") == [
        *(separator, f"Time: {to_epoch_millis(3)} ms", separator),
        *(f"[ \x1b[32m 1\x1b[0m ] good {n}..." for n in range(10)),
        *("...", ""),
        *(separator, f"Time: {to_epoch_millis(6)} ms", separator),
        *("[ \x1b[31m-1\x1b[0m ] bad...", "", ""),
    ]


def test_shared_feed_runs_only_selected_programs(
    folders, output, arrive, terms, lexicon
):
    job = SharedFeedJob(folders, terms, lexicon, programs=["capture", "scores"])
    job.finish(
        arrive([make_post(1, 0, "vote good \né"), make_post(2, 0, "vote", lang="fr")])
    )
    assert sorted(folder.name for folder in output.iterdir()) == [
        "capture",
        "handled",
        "scores",
    ]
    assert read_saved_text(output / "capture/text") == "vote good \né\n"
    assert (
        read_saved_text(output / "scores/text")
        == "[ \x1b[32m 1\x1b[0m ] vote good ...\n"
    )


def test_gapped_windows_are_written_in_rank_order(folders, output, arrive, terms):
    texts = {14.9: "vote #early", 15: "vote #z #a #z", 20: "vote #late"}
    posts = [
        make_post(n, arrival_offset, text)
        for n, (arrival_offset, text) in enumerate(texts.items())
    ]
    GappedHashtagsJob(folders, terms).finish(arrive(posts))
    assert (
        read_saved_text(output / "text")
        == f"{to_epoch_millis(20)}\t(#z,2)\n{to_epoch_millis(20)}\t(#a,1)\n"
    )


def test_rows_behind_watermark_are_logged(folders, arrive, caplog):
    job = ClosedTrendsJob(folders)
    job.catch_up(arrive([make_post(1, 200)]))
    assert not caplog.text
    job.catch_up(arrive([make_post(2, 16, "vote #a")]))
    assert "not in arrival order" in caplog.text


def test_ingest_routes_each_nonblank_line_to_one_output(folders, output, arrive):
    lines = generate_edge_case_tables()["feed_lines"]
    job = IngestJob(folders)
    job.finish(arrive(lines, "feed_lines"))
    outputs = (job.posts, job.notices, job.quarantine)
    ids_per_output = [
        collect_sorted_tuples(table.read().select("line_id")) for table in outputs
    ]
    assert all(ids_per_output)
    nonblank_ids = [
        (line["line_id"],) for line in lines if (line["payload"] or "").strip()
    ]
    assert sorted(sum(ids_per_output, [])) == nonblank_ids
    rejected = collect_sorted_tuples(
        job.quarantine.read().select("line_id", "payload", "reason")
    )
    assert all(
        payload == lines[line_id]["payload"] and reason
        for line_id, payload, reason in rejected
    )
    partitions = {
        "/".join(folder.parts[-2:]) for folder in output.glob("posts/*/*/hour=*")
    }
    assert partitions == {"date=2024-02-29/hour=23", "date=2024-03-01/hour=0"}


def test_deleted_post_text_is_removed_from_current_files(folders, arrive):
    job = WithdrawalsJob(folders, arrive([], "delete_notices"))
    job.catch_up(arrive([make_post(1, 0, "regretted"), make_post(2, 0, "kept")]))
    arrive(
        [{"post_id": n, "user_id": n, "noticed_at": at(5)} for n in (1, 3)],
        "delete_notices",
    )
    job.catch_up(arrive([]))
    job.catch_up(arrive([make_post(1, 9, "regretted"), make_post(3, 9, "too late")]))
    stored_df = job.archive.scan(job.archive.files()).select(
        "post_id", "text", "deleted_at"
    )
    assert collect_sorted_tuples(stored_df) == [
        (1, None, at(5)),
        (2, "kept", None),
        (3, None, at(5)),
    ]


def test_archive_writes_are_idempotent(spark, folders):
    job = ArchiveJob(folders)
    batch = job.prepare(
        make_df(
            spark,
            [make_post(1, 0, "first"), make_post(1, 0, "first"), make_post(1, 5, None)],
        )
    )
    for batch_id in (0, 0, 1):
        job.write(batch, batch_id)
        assert collect_sorted_tuples(job.result()) == [
            (1, at(5), 1, "en", None, at(0), at(5), 2)
        ]


def test_deletes_rewrite_only_recent_files_and_purge_text(
    spark, folders, output, arrive, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SMALL_FILE_BYTES", 0)
    job = WithdrawalsJob(folders, arrive([], "delete_notices"))
    rows_written = []
    for start_id in range(0, 500, 100):
        arrive(
            [{"post_id": start_id - 1, "user_id": 0, "noticed_at": at(0)}],
            "delete_notices",
        )
        files_before = job.archive.files().keys()
        job.catch_up(
            arrive(
                [make_post(n, n, f"text {n}") for n in range(start_id, start_id + 100)]
            )
        )
        rows_written.append(
            job.archive.scan(job.archive.files().keys() - files_before).count()
        )
    assert max(rows_written) <= 201
    stored_texts = (
        pq.read_table(list(output.rglob("*.parquet")))["text"].drop_null().to_pylist()
    )
    assert sorted(stored_texts) == sorted(
        f"text {n}" for n in range(500) if n % 100 < 99 or n == 499
    )


def test_redelivery_filter_evicts_expired_posts_from_state(spark, folders, arrive):
    RedeliveryFilterJob(folders).catch_up(
        arrive([make_post(1, 0), make_post(2, 1), make_post(3, 601)])
    )
    state_df = spark.read.parquet((folders.checkpoint / "seen").path)
    assert collect_sorted_tuples(state_df.select("post_id")) == [(2,), (3,)]


@pytest.mark.parametrize(
    ("kind", "state"), [(RedeliveryFilterJob, "seen"), (FloodAlertsJob, "moments")]
)
def test_state_rows_are_written_once_and_expire(spark, folders, tmp_path, kind, state):
    job = kind(folders)
    for batch_id in range(5):
        posts = [make_post(10 * batch_id + n, 400 * batch_id) for n in range(10)]
        job.write(job.prepare(make_df(spark, posts)), batch_id)
    partition_row_counts = [
        pq.read_table(folder).num_rows
        for folder in tmp_path.glob(f"checkpoint/{state}/batch=*")
    ]
    assert partition_row_counts in ([10] * 2, [10] * 3)


def test_closed_windows_are_evicted_from_state(spark, folders, arrive):
    ClosedTrendsJob(folders).catch_up(
        arrive([make_post(1, 0, "#old"), make_post(2, 500, "#new")])
    )
    state_df = spark.read.format("statestore").load((folders.checkpoint / "panes").path)
    assert collect_sorted_tuples(state_df.select("key.hashtag")) == [("#new",)]


def test_late_posts_are_written_unaggregated_to_late_output(folders, arrive, lexicon):
    job = LateSentimentJob(folders, lexicon)
    job.finish(
        arrive(
            [
                make_post(1, 39.9, "good", ts=at(0)),
                make_post(2, 40, "so good", ts=at(0)),
            ]
        )
    )
    assert collect_sorted_tuples(job.on_time.read()) == [(at(10), "Positive", 1)]
    assert collect_sorted_tuples(job.late.read()) == [
        (at(10), "Positive", 2, at(0), at(40), "so good")
    ]


def test_alert_is_recorded_on_open_and_then_updated(folders, arrive):
    job = FloodAlertsJob(folders, min_pace=3)
    posts = [make_post(n, n, user_id=7) for n in range(5)]
    assert collect_sorted_tuples(job.catch_up(arrive(posts[:3]))) == [
        (7, at(2), at(2), 1, 3)
    ]
    assert collect_sorted_tuples(job.catch_up(arrive(posts[3:]))) == [
        (7, at(2), at(4), 3, 5)
    ]


def test_lexicon_edits_apply_to_running_job(spark, folders, arrive, lexicon, tmp_path):
    arrive([], "word_edits")
    job = LiveScoresJob(folders, lexicon, Location(spark, tmp_path / "word_edits"))
    (query,) = job.start(arrive([make_post(1, 0, "good rain rain")]), interval=0)
    try:
        query.processAllAvailable()
        edit = {
            "edit_id": 1,
            "edited_at": at(5),
            "list_name": "negative",
            "word": "rain",
        }
        arrive([edit | {"edit_kind": "add"}], "word_edits")
        arrive([make_post(2, 4, "good rain rain"), make_post(3, 5, "good rain rain")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result().select("post_id", "score")) == [
        (1, 1),
        (2, 1),
        (3, -1),
    ]


def test_output_is_exactly_once_despite_crash_before_each_publish(
    folders, output, arrive, terms, lexicon, monkeypatch
):
    original_publish = Location.publish_as
    failed_paths = set()

    def fail_first_attempt(self, target):
        if target.path not in failed_paths:
            failed_paths.add(target.path)
            raise OSError("crash")
        original_publish(self, target)

    monkeypatch.setattr(Location, "publish_as", fail_first_attempt)
    feed = arrive([make_post(1, 0, "cup good"), make_post(2, 40, "cup bad")])
    for _ in range(12):
        with suppress(OSError, StreamingQueryException):
            MonitorJob(folders, terms, lexicon).finish(feed)
            break
    expected_dirs = {
        "labels",
        "versions",
        "publications",
        "counts",
        "counts_10s",
        "counts_30s",
    }
    assert {path.split("/")[-2] for path in failed_paths} == expected_dirs
    assert (
        read_saved_text(output / "labels")
        == "(cup good,Positive)\n(cup bad,Negative)\n"
    )
    for name in ("counts_10s", "counts_30s"):
        lines_by_window = sorted(read_saved_text(output / name).splitlines())
        assert [line.split("\t")[1] for line in lines_by_window] == [
            "(Positive,1)",
            "(Negative,1)",
        ]


def test_rejects_unsafe_reuse_of_job_folders(folders, arrive, terms):
    feed = arrive([make_post(1, 0, "vote")])
    for _ in range(2):
        assert CaptureJob(folders, terms).finish(feed).count() == 1
    with pytest.raises(ValueError, match="is finished"):
        CaptureJob(folders, terms).catch_up(feed)
    with pytest.raises(ValueError, match="not written from this checkpoint"):
        CaptureJob(
            JobFolders(folders.output, folders.checkpoint / "new"), terms
        ).catch_up(feed)
