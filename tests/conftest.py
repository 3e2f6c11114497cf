import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.feeds import generate_edge_case_tables, write_tables
from tests.support.session import start_session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_data():
    """A sample feed of about a thousand posts."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """A sample feed of about ten thousand posts."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """A sample feed of about a hundred thousand posts."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """A data directory of edge cases: nulls, duplicates, ties and window boundary timestamps."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def run_ahead(request):
    """Submit ``run_case`` for each selected ``name`` of a parametrized test; return futures by name.

    A small Spark job uses only one core, so the cases run concurrently and each test waits for its
    own future.
    """

    def submit_cases(test_func, run_case):
        selected = [
            item for item in request.session.items if item.function is test_func
        ]
        names = [item.callspec.params["name"] for item in selected]
        return {name: pool.submit(run_case, name) for name in names}

    pool = ThreadPoolExecutor(max_workers=min(os.cpu_count(), 6))
    yield submit_cases
    pool.shutdown(cancel_futures=True)
