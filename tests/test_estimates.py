"""Test that approximate queries match exact results within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from feedtide.definitions import with_common_tables
from feedtide.functions.labels import LABELS
from feedtide.plans.feed.health import LAG_QUANTILES, approx_lag_quantiles
from feedtide.plans.hashtags.estimates import (
    approx_hashtag_audience,
    approx_window_totals,
    estimate_window_totals,
)
from feedtide.plans.sentiment.samples import SAMPLE_SIZE, approx_label_shares
from feedtide.sources.schemas import SCHEMAS
from feedtide.sources.streams import read_stream
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders
from feedtide.streaming.signals.hashtags import (
    HashtagHeavyHittersJob,
    approx_heavy_hashtags,
)
from tests.support.compare import run_sql, collect_sorted_tuples
from tests.support.feeds import (
    append_table_file,
    at,
    generate_edge_case_tables,
    make_post,
    write_tables,
)


def high_cardinality_posts():
    """Generate 80s of posts across an hour boundary; users and hashtags exceed sketch capacity."""
    rng = random.Random(0)
    posts = []
    for post_id in range(60_000):
        arrival_offset = rng.uniform(1760, 1840)
        sentiment_word = rng.choice(["good", "bad", ""])
        text = f"#t{int(rng.paretovariate(0.8))} #u{post_id} {sentiment_word}"
        event_time = at(arrival_offset + 1 - rng.lognormvariate(0, 1))
        posts.append(
            make_post(
                post_id,
                arrival_offset,
                text,
                ts=event_time,
                user_id=rng.randrange(40_000),
            )
        )
    return posts


@pytest.fixture(scope="module")
def dense_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        generate_edge_case_tables() | {"posts": high_cardinality_posts()},
    )


@pytest.fixture(params=["odd_data", "dense_data"])
def data(request):
    return request.getfixturevalue(request.param)


def compute_exact_rows(data_dir, query):
    rows = run_sql(data_dir, with_common_tables(query)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def assert_mostly_close(estimates, exact_values):
    """Assert that relative error is within 5% for at least 95% of estimates and 15% for all."""
    errors = [
        abs(estimate / exact - 1)
        for estimate, exact in zip(estimates, exact_values, strict=True)
    ]
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def assert_heavy_hashtags(df, data_dir):
    exact_counts = compute_exact_rows(
        data_dir,
        """
        SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start, hashtag, count(*) AS n,
            (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT
        FROM tag_uses GROUP BY 1, 2
        """,
    )
    reported = {
        (hour, hashtag): metrics
        for hour, hashtag, *metrics in collect_sorted_tuples(df)
    }
    for hour, hashtag, n, total in exact_counts:
        if (hour, hashtag) in reported:
            assert reported.pop((hour, hashtag)) == [
                pytest.approx(n, abs=0.001 * total),
                total,
            ]
            assert n >= 0.003 * total
        else:
            assert n < 0.005 * total
    assert not reported


def test_window_totals(spark, data):
    expected = compute_exact_rows(
        data,
        """
        SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) + slide, count(*),
            count(DISTINCT hashtag), count(DISTINCT user_id)
        FROM tag_uses, slides GROUP BY 1
        """,
    )
    actual = collect_sorted_tuples(approx_window_totals(spark, data))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for column in (2, 3):
        assert_mostly_close(
            [row[column] for row in actual], [row[column] for row in expected]
        )


def test_duplicates_do_not_change_window_estimates(spark, dense_data):
    posts = Tables(spark, dense_data).posts()
    with_duplicates = posts.union(posts.filter("user_id < 9000")).repartition(5)
    expected, actual = (
        collect_sorted_tuples(estimate_window_totals(df).drop("n"))
        for df in (posts, with_duplicates)
    )
    assert expected == actual


def test_hashtag_audience(spark, data):
    hourly_authors = compute_exact_rows(
        data,
        "SELECT hashtag, time_bucket(INTERVAL 1 HOUR, ts), list(user_id) "
        "FROM tag_uses GROUP BY ALL",
    )
    audiences = defaultdict(set)
    cumulative_counts = []
    for hashtag, _, authors in hourly_authors:
        audiences[hashtag].update(authors)
        cumulative_counts.append(len(audiences[hashtag]))
    actual = collect_sorted_tuples(approx_hashtag_audience(spark, data))
    assert [row[:2] for row in actual] == [row[:2] for row in hourly_authors]
    assert_mostly_close(
        [row[2] for row in actual], [len(set(row[2])) for row in hourly_authors]
    )
    assert_mostly_close([row[3] for row in actual], cumulative_counts)


def test_heavy_hashtags(spark, data):
    assert_heavy_hashtags(approx_heavy_hashtags(spark, data), data)


def test_heavy_hitters_job_resumes_from_saved_sketches(spark, dense_data, tmp_path):
    folders = JobFolders.at(spark, tmp_path / "output", tmp_path / "checkpoint")
    posts = high_cardinality_posts()
    for batch in (posts[:25_000], posts[25_000:]):
        append_table_file(tmp_path / "feed", batch)
        feed = read_stream(spark, str(tmp_path / "feed"), SCHEMAS["posts"])
        result = HashtagHeavyHittersJob(folders).catch_up(feed)
    assert_heavy_hashtags(result, dense_data)


def test_lag_quantiles(spark, data):
    windows = compute_exact_rows(
        data,
        """
        SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at),
            list_sort(list(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000)::BIGINT))
        FROM posts GROUP BY 1
        """,
    )
    actual = collect_sorted_tuples(approx_lag_quantiles(spark, data))
    for (start, n, *quantiles, max_lag), (window, lags) in zip(
        actual, windows, strict=True
    ):
        assert (start, n, max_lag) == (window, len(lags), lags[-1])
        assert quantiles == sorted(quantiles)
        for probability, lag in zip(LAG_QUANTILES.values(), quantiles):
            ranks = [rank for rank, exact_lag in enumerate(lags, 1) if exact_lag == lag]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.002 * n + 1


def test_label_shares(spark, data):
    label_counts = Counter(
        compute_exact_rows(
            data,
            "SELECT time_bucket(INTERVAL 1 HOUR, arrived_at), sentiment FROM deliveries "
            "WHERE lang = 'en'",
        )
    )
    hourly_counts = Counter(hour for hour, _ in label_counts.elements())
    actual = collect_sorted_tuples(approx_label_shares(spark, data))
    assert [row[:2] for row in actual] == sorted(
        (hour, label) for hour in hourly_counts for label in LABELS
    )
    for hour, label, n_rows, n_sampled, share in actual:
        assert (n_rows, n_sampled) == (
            hourly_counts[hour],
            min(hourly_counts[hour], SAMPLE_SIZE),
        )
        tolerance = 0.05 if n_sampled < n_rows else 1e-12
        assert share == pytest.approx(label_counts[hour, label] / n_rows, abs=tolerance)
