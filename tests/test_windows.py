"""Verify that windows are emitted on schedule and updated by late data without dropping rows."""

import json
import random
import re
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from feedtide.definitions import load_sql_definitions
from feedtide.sources.schemas import SCHEMAS
from feedtide.sources.streams import read_stream
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders
from feedtide.streaming.programs.capture import GappedHashtagsJob
from feedtide.streaming.programs.monitor import MonitorJob
from feedtide.streaming.programs.scores import ConsoleScoresJob
from feedtide.streaming.programs.shared import SharedFeedJob
from feedtide.streaming.programs.trending import TrendingJob
from feedtide.streaming.signals.hashtags import HashtagSessionsJob
from feedtide.streaming.supervision import supervise
from feedtide.streaming.upkeep.raw_counts import RawFeedCountsJob
from tests.support.compare import (
    assert_same_rows,
    run_sql,
    read_saved_text,
    collect_sorted_tuples,
)
from tests.support.feeds import (
    append_table_file,
    at,
    make_df,
    generate_edge_case_tables,
    make_post,
)

LIVE_JOBS = {
    "shared_feed_job": partial(SharedFeedJob, echo=False),
    "gapped_hashtags_job": lambda folders, terms, _: GappedHashtagsJob(
        folders, terms, echo=False
    ),
    "stream_hashtag_sessions": lambda folders, *_: HashtagSessionsJob(folders),
}


@pytest.fixture(scope="module")
def tables(spark, odd_data):
    return Tables(spark, odd_data)


@pytest.fixture
def folders(spark, tmp_path):
    return JobFolders.at(spark, tmp_path / "output", tmp_path / "checkpoint")


def create_post_stream(spark, base_dir, rows):
    append_table_file(base_dir / "feed", rows)
    return read_stream(
        spark, str(base_dir / "feed"), SCHEMAS["posts"], files_per_batch=1
    )


def extract_offset_seconds(text, pattern):
    """Convert the epoch milliseconds matched by ``pattern`` to seconds since the feed start."""
    return [
        int(millis) / 1000 - at(0).timestamp() for millis in re.findall(pattern, text)
    ]


@pytest.fixture(scope="module")
def shuffled_runs(run_ahead, spark, tables, tmp_path_factory):
    """Run each job on out-of-order posts: three backlog files, then three added while it runs."""
    root = tmp_path_factory.mktemp("shuffled")
    rows = generate_edge_case_tables()["posts"]
    random.Random(1).shuffle(rows)

    def run_job(name):
        folders = JobFolders.at(
            spark, root / name / "output", root / name / "checkpoint"
        )
        job = LIVE_JOBS[name](folders, tables.read("track_terms"), tables.lexicon())
        *_, stream = [
            create_post_stream(spark, root / name, rows[part::6]) for part in range(3)
        ]
        queries = job.start(stream, interval=0)
        try:
            for part in range(3, 6):
                create_post_stream(spark, root / name, rows[part::6])
                queries[0].processAllAvailable()
        finally:
            supervise(queries, seconds=0)
        job.finish(stream)
        return job, root / name / "output"

    return run_ahead(test_a_shuffled_live_feed_gives_the_result_of_one_go, run_job)


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_a_shuffled_live_feed_gives_the_result_of_one_go(shuffled_runs, odd_data, name):
    job, output_dir = shuffled_runs[name].result()
    results = {name: job.result()}
    if name == "shared_feed_job":
        monitor, trending, console = (
            job.programs[key] for key in ("monitor", "trending", "console")
        )
        results |= {
            "sentiment_monitor_job": monitor.result(),
            "trending_hashtags_job": trending.result(),
            "trending_report_job": trending.report(),
            "console_scores_job": console.result(),
            "console_transcript_job": console.printouts(),
        }
        saved_rows = re.findall(
            r"(\d+)\t\((\w+),(\d+)\)",
            read_saved_text(output_dir / "monitor/counts_30s"),
        )
        counts_df = monitor.result().filter("window_seconds = 30")
        expected = collect_sorted_tuples(
            counts_df.select(F.unix_millis("window_end"), "sentiment", "n")
        )
        latest_counts = {(int(end), label): int(n) for end, label, n in saved_rows}
        assert latest_counts == {(end, label): n for end, label, n in expected}
        transcript = read_saved_text(output_dir / "console/transcript")
        assert all(
            printout in transcript
            for _, printout in collect_sorted_tuples(console.printouts())
        )
    for query_name, result_df in results.items():
        assert_same_rows(
            result_df.toArrow(), run_sql(odd_data, load_sql_definitions()[query_name])
        )


def test_late_row_republishes_only_affected_windows(spark, tables, folders, tmp_path):
    job = MonitorJob(folders, tables.read("track_terms"), tables.lexicon())
    job.catch_up(
        create_post_stream(
            spark, tmp_path, [make_post(n, 10 * n, "cup") for n in range(4)]
        )
    )
    job.catch_up(create_post_stream(spark, tmp_path, [make_post(9, 1, "cup good")]))
    window_ends = extract_offset_seconds(
        read_saved_text(tmp_path / "output/counts_10s"), r"(\d+)\t"
    )
    assert sorted(window_ends[:2]) + window_ends[2:] == [10, 20, 10, 10]


def test_batch_is_reprinted_only_when_output_changes(
    spark, tables, folders, tmp_path, capsys
):
    job = ConsoleScoresJob(folders, tables.lexicon())
    batches = [
        [*(make_post(n, 1, "good") for n in range(11)), make_post(20, 17)],
        [make_post(21, 4, "bad")],
    ]
    printed_times = []
    for rows in [
        *batches,
        [make_post(22, 0, "bad"), make_post(23, 6, "bad"), make_post(24, 11)],
    ]:
        job.catch_up(create_post_stream(spark, tmp_path, rows))
        printed_times.append(
            extract_offset_seconds(capsys.readouterr().out, r"Time: (\d+) ms")
        )
    assert printed_times == [[5, 10, 15], [], [5, 10]]


def test_gapped_rankings_are_printed_with_timestamp_headers(
    spark, tables, folders, tmp_path, capsys
):
    posts = [
        make_post(1, 16, "vote #z #z " + " ".join(f"#{n}" for n in range(10))),
        make_post(2, 36),
    ]
    GappedHashtagsJob(folders, tables.read("track_terms")).finish(
        create_post_stream(spark, tmp_path, posts)
    )
    stdout = capsys.readouterr().out
    assert extract_offset_seconds(stdout, r"Time: (\d+) ms") == [20, 40]
    assert stdout.splitlines()[3:15] == [
        "(#z,2)",
        *(f"(#{n},1)" for n in range(9)),
        "...",
        "",
    ]


def test_reports_continue_while_stream_is_idle(spark, tables, folders, tmp_path):
    job = TrendingJob(
        folders, tables.read("track_terms"), window_lengths=[4], echo=False
    )
    queries = job.start(
        create_post_stream(spark, tmp_path, [make_post(1, 0, "car #a")]), interval=0
    )
    deadline, report = time.monotonic() + 120, ""
    try:
        while "(0 total)" not in report and time.monotonic() < deadline:
            time.sleep(0.2)
            report = read_saved_text(tmp_path / "output/report_text")
    finally:
        supervise(queries, seconds=0)
    assert re.findall(r"\((\d) total", report)[:3] == ["1", "1", "0"]


def test_delete_event_retracts_counts_and_updates_changelog(spark, folders):
    def make_payload(post_id, user_id, text):
        fields = {"post_id": post_id, "user": {"user_id": user_id}, "text": text}
        return json.dumps(fields | {"ts": "2024-02-29T23:30:00.000Z"})

    job = RawFeedCountsJob(folders)
    batches = [
        [
            make_payload(1, 7, "#a #a #b"),
            make_payload(2, 8, "#a"),
            make_payload(3, 8, ["#a"]),
            "oops",
            " ",
        ],
        ['{"delete":{"post_id":1}}', make_payload(1, 7, "#a")],
    ]
    for batch_id, payloads in enumerate(batches):
        rows = [
            {"line_id": n, "arrived_at": at(n), "payload": text}
            for n, text in enumerate(payloads)
        ]
        job.write(make_df(spark, rows, "feed_lines"), batch_id)
    assert collect_sorted_tuples(job.result()) == [(at(0), "#a", 1, 1)]
    assert collect_sorted_tuples(job.changes.read(1).drop("minute_start")) == [
        ("#a", -2),
        ("#b", -1),
    ]
    assert collect_sorted_tuples(job.quarantine.read().drop("payload")) == [
        (2, "no_text"),
        (3, "malformed"),
    ]
