"""The models beat their baselines on held-out posts and recover patterns in synthetic data."""

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedtide.definitions import with_common_tables
from feedtide.functions.labels import LABELS, NEUTRAL
from feedtide.plans.hashtags.trends import top_by_uses
from feedtide.plans.learned import suggestions
from feedtide.plans.learned.automation import (
    learned_automated_accounts,
    trending_without_automated,
)
from feedtide.plans.learned.forecast import backtest, learned_track_forecast
from feedtide.plans.learned.reposts import train_and_predict
from feedtide.plans.learned.sentiment import classify, fit_classifier, train_and_label
from feedtide.plans.learned.suggestions import train_and_suggest
from feedtide.plans.learned.topics import (
    UNASSIGNED,
    fit_topics,
    learned_topics,
    train_and_build_timeline,
)
from feedtide.sources.tables import Tables
from feedtide.storage import Location, LineageTruncator, checkpointed
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.feeds import make_df, make_post, write_tables


def read_report(folder):
    return json.loads((folder / "report.json").read_text())


def create_ratings_df(spark, verdicts):
    rows = [
        {"rating_id": n, "post_id": n, "verdict": verdict}
        for n, verdict in verdicts.items()
    ]
    return make_df(spark, rows, "post_ratings")


def test_classifier_is_accurate_on_held_out_posts(spark, medium_data, tmp_path):
    tables = Tables(spark, medium_data)
    ratings = tables.read("post_ratings")
    labelled = train_and_label(tables.posts(), ratings, Location(spark, tmp_path))
    rows = collect_sorted_tuples(labelled)
    english_sql = with_common_tables(
        "SELECT post_id FROM first_posts WHERE lang = 'en'"
    )
    assert [row[0] for row in rows] == sorted(
        run_sql(medium_data, english_sql)[0].to_pylist()
    )
    assert {predicted for *_, predicted in rows} == set(LABELS)
    hits = [
        truth == predicted for _, truth, split, predicted in rows if split == "test"
    ]
    assert sum(hits) / len(hits) >= 0.48
    assert read_report(tmp_path) == {
        "test_accuracy": pytest.approx(sum(hits) / len(hits))
    }


def test_classifier_does_not_train_on_test_posts(spark, tmp_path):
    texts = {
        1: "yay",
        2: "yay",
        3: "ugh",
        4: "ugh",
        5: "yay",
        10: "yay",
        15: "yay",
        16: None,
    }
    verdicts = {n: "Positive" if n < 3 else "Negative" for n in texts if n < 16}
    posts = make_df(spark, [make_post(n, text=text) for n, text in texts.items()])
    rows = collect_sorted_tuples(
        train_and_label(
            posts, create_ratings_df(spark, verdicts), Location(spark, tmp_path)
        )
    )
    assert rows[4:7] == [(n, "Negative", "test", "Positive") for n in (5, 10, 15)]
    assert rows[7][:3] == (16, None, "unrated") and rows[7][3] in LABELS


def test_rare_words_affect_predictions_with_large_vocabulary(spark):
    common_tokens = F.transform(
        F.sequence(F.lit(1), F.lit(1000)),
        lambda n: F.concat_ws("x", n, F.col("id") % 300),
    )
    train_df = spark.range(1200).select(
        "id", common_tokens, F.when(F.col("id") < 600, "Positive").otherwise("Negative")
    )
    rare_rows = [(0, ["yay"], "Positive"), (0, ["ugh"], "Negative")]
    schema = "post_id BIGINT, tokens ARRAY<STRING>, truth STRING"
    model = fit_classifier(spark.createDataFrame(rare_rows * 2, schema).union(train_df))
    assert model.count() > 300_000
    test_df = spark.createDataFrame(
        [(1, *rare_rows[0][1:]), (2, *rare_rows[1][1:])], schema
    )
    assert all(row.predicted == row.truth for row in classify(test_df, model).collect())


def test_classifier_predicts_neutral_without_ratings(spark, tmp_path):
    posts = make_df(spark, [make_post(1, text="yay")])
    labelled = train_and_label(
        posts, create_ratings_df(spark, {}), Location(spark, tmp_path)
    )
    assert collect_sorted_tuples(labelled) == [(1, None, "unrated", NEUTRAL)]


def test_suggestions_beat_popularity_baseline(spark, medium_data, tmp_path):
    posts_sql = with_common_tables(
        "SELECT post_id, hashtags FROM first_posts WHERE text NOT NULL"
    )
    posts = run_sql(medium_data, posts_sql).to_pylist()
    tags_by_post = {row["post_id"]: set(row["hashtags"]) for row in posts}
    train_ids = {
        post_id for post_id, tags in tags_by_post.items() if tags and post_id % 5
    }
    tag_counts = Counter(tag for post_id in train_ids for tag in tags_by_post[post_id])
    top_tags = {tag for tag, _ in tag_counts.most_common(5)}

    rows = collect_sorted_tuples(
        train_and_suggest(Tables(spark, medium_data).posts(), Location(spark, tmp_path))
    )
    assert [row[:2] for row in rows] == [
        (n, bool(tags_by_post[n])) for n in sorted(tags_by_post.keys() - train_ids)
    ]
    assert all(len(tag_counts.keys() & suggested) == 5 for *_, suggested in rows)
    test_pairs = [
        (tags_by_post[post_id], set(suggested))
        for post_id, is_test, suggested in rows
        if is_test
    ]
    hit_rate = sum(bool(tags & suggested) for tags, suggested in test_pairs) / len(
        test_pairs
    )
    assert (
        hit_rate
        >= sum(bool(tags & top_tags) for tags, _ in test_pairs) / len(test_pairs) + 0.05
    )
    assert read_report(tmp_path) == {"test_hit_share": pytest.approx(hit_rate)}


def test_suggestions_ignore_hashtags_in_input_post(spark, tmp_path):
    texts = {1: "goal #cup", 2: "goal #cup", 3: "wet #rain", 4: "wet #rain"}
    texts |= {5: "wet #goal", 6: "wet"}
    posts = make_df(spark, [make_post(n, text=text) for n, text in texts.items()])
    actual = collect_sorted_tuples(train_and_suggest(posts, Location(spark, tmp_path)))
    assert actual == [(5, True, ["#rain", "#cup"]), (6, False, ["#rain", "#cup"])]


def test_suggestion_rules_are_independent_of_tile_size(spark, odd_data, monkeypatch):
    train_df = checkpointed(
        suggestions.split_posts(Tables(spark, odd_data).posts()).filter("is_training")
    )

    def collect_rules(tile_size):
        monkeypatch.setattr(suggestions, "TILE", tile_size)
        return collect_sorted_tuples(
            suggestions.fit_rules(train_df).select("word", F.inline("rules"))
        )

    assert collect_rules(tile_size=3) == collect_rules(tile_size=10_000)


def test_repost_probabilities_beat_base_rate(spark, large_data, tmp_path):
    expected_sql = """
        SELECT
            own.post_id,
            count(*) FILTER (repost.ts < own.ts + INTERVAL 2 MINUTE) AS n_early,
            count(repost.ts) > n_early AS reposted_later,
            own.post_id % 5 = 0 AS is_test
        FROM first_posts AS own
        LEFT JOIN first_posts AS repost ON repost.repost_of_id = own.post_id
        WHERE own.reply_to_id IS NULL AND own.repost_of_id IS NULL
        GROUP BY own.post_id
    """
    predictions = train_and_predict(
        Tables(spark, large_data).posts(), Location(spark, tmp_path)
    ).toArrow()
    assert_same_rows(
        predictions.drop_columns("chance"),
        run_sql(large_data, with_common_tables(expected_sql)),
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["chance"].to_pylist()
    )
    metrics = read_report(tmp_path)
    assert metrics["test_area_under_roc"] >= 0.63
    assert metrics["test_relative_squared_error"] <= 0.96


def test_forecast_beats_naive_baseline(spark, medium_data):
    matches_sql = """
        SELECT track_name, time_bucket(INTERVAL 1 MINUTE, arrived_at)
        FROM posts JOIN track_matches USING (post_id, arrived_at)
    """
    matches = run_sql(medium_data, with_common_tables(matches_sql)).to_pylist()
    counts = Counter(tuple(row.values()) for row in matches)
    rows = collect_sorted_tuples(learned_track_forecast(spark, medium_data))
    assert len(rows) == 60 * len({track for track, _ in counts})
    assert all(
        n == counts[track, minute] and forecast >= 0
        for track, minute, n, _, forecast in rows
    )
    naive_error = sum(abs(n - previous) for *_, n, previous, _ in rows)
    assert sum(abs(n - forecast) for *_, n, _, forecast in rows) < naive_error


def test_forecast_has_no_leakage_from_target_minute(spark, odd_data):
    tracks = Tables(spark, odd_data).tracks()
    steady = [make_post(n, 20 * n, "car") for n in range(90)]
    spike = [make_post(100 + n, 1750, "car") for n in range(50)]
    steady_df, spike_df = (
        backtest(make_df(spark, posts), tracks) for posts in (steady, steady + spike)
    )
    assert collect_sorted_tuples(steady_df.drop("n")) == collect_sorted_tuples(
        spike_df.drop("n")
    )


def test_topic_model_recovers_synthetic_topics(spark, odd_data, tmp_path):
    rng = random.Random(0)
    vocabularies = [[f"{letter}word{n}" for n in range(25)] for letter in "pqrstuvw"]
    posts = [
        make_post(n, n, " ".join(rng.sample(vocabularies[n % 8], 6)) + " good")
        for n in range(1600)
    ]
    lexicon = Tables(spark, odd_data).lexicon()
    timeline = train_and_build_timeline(
        make_df(spark, posts), lexicon, Location(spark, tmp_path)
    )
    topics = collect_sorted_tuples(
        timeline.groupBy("leading_words").agg(F.sum("n_posts"), F.sum("n_positive"))
    )
    assert (
        sum(n for _, n, _ in topics)
        == sum(n_positive for *_, n_positive in topics)
        == 1600
    )
    weighted_purities = [
        n * max(Counter(word[0] for word in words).values()) / 10
        for words, n, _ in topics
    ]
    assert sum(weighted_purities) / 1600 >= 0.8


def test_every_english_post_is_counted_in_a_topic_or_as_unassigned(spark, small_data):
    topic_counts = dict(
        collect_sorted_tuples(
            learned_topics(spark, small_data).groupBy("topic").sum("n_posts")
        )
    )
    english_sql = with_common_tables(
        "SELECT post_id FROM first_posts WHERE lang = 'en'"
    )
    assert (
        sum(topic_counts.values())
        == run_sql(small_data, english_sql).num_rows
        > topic_counts[UNASSIGNED]
        > 0
    )


def test_automation_detection_flags_bot_but_not_active_human(spark, tmp_path):
    rng = random.Random(0)
    bot_id, active_human_id = 1, 2
    posts = [
        make_post(
            n, 10 * n, f"offer {n % 3} #deal https://link.example/buy", user_id=bot_id
        )
        for n in range(100)
    ]
    for n in range(100, 900):
        text = f"thought {n} " + rng.choice(["", "", f"#tag{rng.randrange(20)}"])
        user_id = active_human_id if n < 300 else rng.randrange(3, 100)
        parent_id = rng.choice([None, n - 1])
        posts.append(
            make_post(
                n, rng.uniform(0, 1000), text, user_id=user_id, reply_to_id=parent_id
            )
        )
    data_dir = write_tables(tmp_path, {"posts": posts})
    accounts = learned_automated_accounts(spark, data_dir)
    assert collect_sorted_tuples(accounts.filter("is_automated").select("user_id")) == [
        (bot_id,)
    ]
    human_trends = top_by_uses(make_df(spark, posts[100:]))
    assert collect_sorted_tuples(
        trending_without_automated(spark, data_dir)
    ) == collect_sorted_tuples(human_trends)


def test_topic_fit_iterations_do_not_reshuffle_posts(spark, monkeypatch, capsys):
    original_keep = LineageTruncator.keep

    def explain_and_keep(self, rows):
        rows.explain()
        return original_keep(self, rows)

    monkeypatch.setattr(LineageTruncator, "keep", explain_and_keep)
    rng = random.Random(0)
    documents = [[f"word{n}" for n in rng.sample(range(20), 4)] for _ in range(100)]
    posts = spark.createDataFrame(zip(documents), "words ARRAY<STRING>")
    assert fit_topics(posts, n_topics=2, max_share=1).count() == 20
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "collect_list" not in plans
    assert not re.search(
        r"Exchange hashpartitioning\(post_id.*ENSURE_REQUIREMENTS", plans
    )
