"""Helpers for monitoring streaming queries and running Spark actions concurrently."""

import logging
import math
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 1
LATE_ROW_CHECK_SECONDS = 60
STOP_TIMEOUT_SECONDS = 30

_log = logging.getLogger(__name__)


def supervise(queries: Sequence[StreamingQuery], seconds: float = math.inf) -> None:
    """Wait up to ``seconds`` for the queries to terminate, then stop them all.

    Query failures propagate to the caller. Spark silently drops rows behind the watermark, so a
    warning is logged for each micro-batch that dropped any.
    """
    deadline = time.monotonic() + seconds
    last_batch_ids = dict.fromkeys(queries, -1)
    all_terminated = False
    try:
        while not all_terminated and time.monotonic() < deadline:
            all_terminated = _await_queries(
                queries, min(time.monotonic() + LATE_ROW_CHECK_SECONDS, deadline)
            )
            last_batch_ids = {
                query: _warn_of_late_rows(query, batch_id)
                for query, batch_id in last_batch_ids.items()
            }
    finally:
        for query in queries:
            _stop_gracefully(query)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning or raising. Stopping the calling query cancels
    them.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _await_queries(queries: Sequence[StreamingQuery], deadline: float) -> bool:
    """Return whether all queries terminate by ``deadline``, polling each so any failure raises."""
    while time.monotonic() < deadline:
        terminated = [query.awaitTermination(POLL_SECONDS) for query in queries]
        if all(terminated):
            return True
    return False


def _stop_gracefully(query: StreamingQuery) -> None:
    """Stop the query, giving an active micro-batch time to finish so it is not reprocessed."""
    deadline = time.monotonic() + STOP_TIMEOUT_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


def _warn_of_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Log watermark drops after ``last_batch_id`` and return the latest non-empty batch's ID."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            n_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if n_dropped:
                _log.warning(
                    "micro-batch %d left out %d counts whose windows had closed: "
                    "the feed is not in arrival order",
                    progress.batchId,
                    n_dropped,
                )
    return last_batch_id
