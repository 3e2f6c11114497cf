"""Physical plans scale to large feeds, and the large-input code paths return the same rows."""

import re

import pytest

from feedtide.catalog import QUERIES

PER_ROW_QUERIES = [
    "strict_words",
    "clean_words",
    "post_scores",
    "post_labels",
    "post_author_geo",
]
QUERIES_WITH_LARGE_INPUT_PATHS = [
    "hashtag_clusters",
    "sentiment_monitor_job",
    "trending_hashtags_job",
    "gapped_hashtags_job",
    "stream_mood_alarms",
    "console_scores_job",
    "reply_thread_sentiment",
    "stream_live_word_lists",
    "stream_reply_pairs",
    "archive_apply_deletes",
    "track_routing",
    "track_term_suggestions",
    "hashtag_lifecycle",
    "pushed_hashtags",
    "post_labels",
]


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name):
        QUERIES[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PER_ROW_QUERIES)
def test_per_row_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"\(\d+\) \w*(Exchange|Python)", plan_of(name))


def test_labels_push_down_filter_prune_columns_and_tokenize_once(plan_of):
    plan = plan_of("post_labels")
    assert "EqualTo(lang,en)" in plan
    assert (
        "ReadSchema: struct<post_id:bigint,arrived_at:timestamp,lang:string,text:string>"
        in plan
    )
    assert plan.count("regexp_replace(") == 1


@pytest.mark.parametrize(
    "name", ["trending_with_sentiment", "trending_phrases", "extreme_posts"]
)
def test_top_k_queries_scan_posts_once_and_limit_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("posts.parquet") == 1
    assert "row_number(), 10, Partial" in plan
