"""Verify that every query with an exact result matches its SQL definition."""

import pytest

from feedtide.catalog import QUERIES
from feedtide.definitions import load_sql_definitions
from tests.support.compare import assert_same_rows, run_sql

DEFINITIONS = load_sql_definitions()
# Streaming jobs run on the edge-case data in test_resuming.py, which also interrupts them.
BATCH_QUERIES = [name for name in DEFINITIONS if ".plans." in QUERIES[name].__module__]


@pytest.fixture(scope="module")
def sample_results(run_ahead, spark, small_data):
    return run_ahead(
        test_sample_feed,
        lambda name: QUERIES[name](spark.newSession(), small_data).toArrow(),
    )


@pytest.fixture(scope="module")
def odd_results(run_ahead, spark, odd_data):
    return run_ahead(
        test_odd_rows, lambda name: QUERIES[name](spark, odd_data).toArrow()
    )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_sample_feed(sample_results, small_data, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(small_data, DEFINITIONS[name])
    )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_odd_rows(odd_results, odd_data, name):
    expected = run_sql(odd_data, DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)
