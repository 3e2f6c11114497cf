"""End-to-end CLI tests, from arguments to output files."""

import inspect
import json
import shlex

import pyarrow.parquet as pq
import pytest

from feedtide.catalog import QUERIES
from feedtide.cli import main
from feedtide.cli.jobs import COMMANDS
from tests.support.compare import read_saved_text
from tests.support.feeds import append_table_file, make_post

FOLDER_ARGS = "--output {tmp}/output --checkpoint {tmp}/checkpoint"
WORD_LIST_ARGS = "--stop-words {tmp}/stop --positive-words {tmp}/positive --negative-words {tmp}/negative"


@pytest.fixture
def run(spark, tmp_path, odd_data, capsys):
    """Return a function that runs a command in the test Spark session and captures stdout."""
    for name, words in {
        "stop": "the\n",
        "positive": "good\n",
        "negative": "bad\n",
    }.items():
        (tmp_path / name).write_text(words)

    def run_command(command):
        main([arg.format(tmp=tmp_path, data=odd_data) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_command_arguments_match_job_signature(name):
    command = COMMANDS[name]
    arguments = [*command.inputs, *(["track"] if command.track else [])]
    inspect.signature(command.job).bind(folders=None, **dict.fromkeys(arguments))


def test_list_prints_all_query_names(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


def test_query_prints_or_saves_results(run, tmp_path):
    assert "top_spelling" in run("query hashtag_spellings --data {data}")
    run("query hashtag_spellings --data {data} --output {tmp}/result")
    assert pq.read_table(tmp_path / "result").num_rows > 0


def test_monitor_labels_json_feed_and_output_can_be_reloaded(run, tmp_path):
    (tmp_path / "feed.json").write_text(
        json.dumps(make_post(1, 0, "Good! Tea\ntime"), default=str)
    )
    feed_args = "--feed {tmp}/feed.json --format json --keywords TEA '#cake'"
    run(f"monitor {feed_args} {WORD_LIST_ARGS} {FOLDER_ARGS} --mode finish")
    assert read_saved_text(tmp_path / "output/counts_30s").endswith("\t(Positive,1)\n")
    run("reload-labels --labels {tmp}/output/labels --output {tmp}/reloaded")
    record = {"text": "Good! Tea\ntime", "sentiment": "Positive", "n_lines": 2}
    assert pq.read_table(tmp_path / "reloaded").to_pylist() == [record]


def test_capture_of_raw_lines_can_be_compacted(run, tmp_path):
    feed_args = "--feed {data}/feed_lines.parquet --raw-lines --terms {data}/track_terms.parquet"
    run(f"capture {feed_args} {FOLDER_ARGS} --mode catch-up")
    run("compact --capture {tmp}/output/posts --table {tmp}/table")
    texts = pq.read_table(tmp_path / "table")["text"].to_pylist()
    assert texts and read_saved_text(tmp_path / "output/text") == "".join(
        f"{t}\n" for t in texts
    )


def test_live_run_processes_feed_until_timeout(spark, run, tmp_path):
    append_table_file(tmp_path / "feed", [make_post(1, 0, "bad tea")])
    run(
        f"scores --feed {{tmp}}/feed --keywords tea {WORD_LIST_ARGS} {FOLDER_ARGS} --interval 1 --stop-after 9"
    )
    assert (
        read_saved_text(tmp_path / "output/text")
        == "[ \x1b[31m-1\x1b[0m ] bad tea...\n"
    )
    assert spark.streams.active == []


def test_keyed_output_can_be_read_and_saved(run, tmp_path):
    append_table_file(tmp_path / "feed", [make_post(1, 0, "#tea #tea")])
    command = f"hashtag-totals --feed {{tmp}}/feed {FOLDER_ARGS}"
    run(f"{command} --mode catch-up --result {{tmp}}/totals")
    assert pq.read_table(tmp_path / "totals")["n"].to_pylist() == [2]
    assert "#tea" in run(f"{command} --mode read")
    assert run("replaced-files --table {tmp}/output/totals") == ""


def test_maintenance_commands(run, tmp_path):
    posts_arg = "--posts {data}/posts.parquet"
    edits_arg = "--edits {data}/word_edits.parquet"
    assert "is_plain" in run(f"word-lists {WORD_LIST_ARGS}")
    assert (
        run(
            f"load-counts {posts_arg} {WORD_LIST_ARGS} --table {{tmp}}/counts --max-loads 1"
        ).count("\n")
        == 1
    )
    assert "new_score" in run(
        f"rescore {posts_arg} {edits_arg} {WORD_LIST_ARGS} --table {{tmp}}/scores"
    )
    run(f"index-hashtags {posts_arg} --table {{tmp}}/index")
    assert pq.read_table(tmp_path / "index").num_rows > 0


def test_train_saves_model_and_report(run, tmp_path):
    assert "suggested" in run("train hashtags --data {data} --model {tmp}/rules")
    assert (tmp_path / "rules/model").is_dir() and (
        tmp_path / "rules/report.json"
    ).is_file()


def test_invalid_arguments_exit_with_usage_error(run):
    with pytest.raises(SystemExit):
        run(f"capture --feed {{tmp}} --keywords tea {FOLDER_ARGS} --interval 0")
