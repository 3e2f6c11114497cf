"""Streaming top-k hashtags over sliding windows.

The state store counts hashtags in 2-second panes, which are finalized by the watermark. Sliding
windows are not kept in the state store: that would take 30x the state, and streaming DataFrames do
not support ranking anyway. Instead, windows are aggregated from finalized panes, and the last
minute of panes is retained between micro-batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import scalar
from feedtide.operators.sliding import SLIDE_SECONDS, top_hashtags_between
from feedtide.storage import Location
from feedtide.streaming.carry import BatchStateTable


@dataclass(frozen=True)
class PendingPanes:
    """Panes for the windows that have not been emitted yet. Times are epoch seconds."""

    panes: DataFrame
    #: End time of the first pending window.
    first_end: int
    #: End time of the latest finalized pane. Windows ending at or before it are complete.
    last_end: int

    def top_lists(
        self, window_lengths: Sequence[int], max_window_end: int
    ) -> DataFrame:
        """Return the top hashtags for windows ending in ``[first_end, max_window_end]``."""
        return top_hashtags_between(
            self.panes, window_lengths, self.first_end - 1, max_window_end
        )


class PaneBuffer:
    """Buffers finalized panes for as long as a sliding window needs them."""

    def __init__(self, location: Location, max_window_seconds: int):
        self._carry = BatchStateTable(
            location, "since BIGINT, hashtag STRING, n BIGINT"
        )
        self._longest_window = max_window_seconds

    def advance(self, finalized_panes: DataFrame, batch_id: int) -> PendingPanes | None:
        """Buffer newly finalized panes, given as ``window``, ``hashtag`` and ``n`` columns.

        Returns the pending panes, or None if no pane has ever been finalized. A null hashtag marks
        a pane that had posts, so that periods without hashtags are reported too.
        """
        panes = finalized_panes.select(
            F.unix_seconds("window.end").alias("since"), "hashtag", "n"
        )
        previous_panes = self._carry.before(batch_id)
        previous_end = scalar(previous_panes, F.max("since"))
        if previous_end is not None:
            panes = panes.unionByName(
                previous_panes.filter(
                    F.col("since") > previous_end - self._longest_window
                )
            )
        panes = self._carry.leave(panes, batch_id)
        first_end, last_end = panes.agg(F.min("since"), F.max("since")).first()
        if last_end is None:
            return None
        return PendingPanes(
            panes,
            first_end if previous_end is None else previous_end + SLIDE_SECONDS,
            last_end,
        )
