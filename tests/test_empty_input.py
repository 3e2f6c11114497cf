"""Test that every query handles empty input tables."""

import pytest

from feedtide.catalog import QUERIES
from feedtide.functions.labels import LABELS
from tests.support.feeds import write_tables


@pytest.fixture(scope="module")
def row_counts(run_ahead, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return run_ahead(
        test_empty_tables,
        lambda name: len(QUERIES[name](spark.newSession(), data_dir).collect()),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(row_counts, name):
    assert row_counts[name].result() == (
        len(LABELS) if name == "labels_against_ratings" else 0
    )
