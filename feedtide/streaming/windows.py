"""Arrival-time windows that are published on a timer and corrected when late data arrives.

A watermark would drop rows read after their window has closed, and it does not advance while the
feed is idle. Instead, each micro-batch appends its partial aggregates to a table, and windows are
computed from that table: once when the clock passes their end, and again whenever a later
micro-batch updates them. A window's final result is independent of input order and batching.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    HOUR,
    period_end_epoch,
    from_epoch_seconds,
    period_start,
    period_start_epoch,
)
from feedtide.operators.frames import union_all
from feedtide.sinks.keyed_table import MergeOnReadTable
from feedtide.storage import Location

#: Delay between a window's end and its publication, to avoid corrections for slightly late rows.
GRACE_SECONDS = 2
#: Up to this many partial aggregate rows, publishing in a single task is faster than shuffling.
MAX_SINGLE_TASK_ROWS = 200_000


@dataclass(frozen=True)
class PublicationProgress:
    """The micro-batches and time range covered by a publication. Times are epoch seconds."""

    #: The last micro-batch included.
    batch_id: int
    #: The earliest and latest arrival times up to that micro-batch.
    earliest: int
    latest: int
    #: Windows that end after ``earliest`` and at or before this time have been published.
    through: int


@dataclass(frozen=True)
class Publication:
    """The windows due between two progress states, and the partial aggregates to compute them."""

    number: int
    before: PublicationProgress
    now: PublicationProgress
    #: Exclusive lower bound on the end times of due windows, in epoch seconds.
    start: int
    feed_has_ended: bool
    is_small: bool
    history: DataFrame

    @property
    def corrects(self) -> bool:
        """Whether late rows have arrived for an already published time range."""
        return self.start < self.before.through

    def tallies(self, window_seconds: int) -> DataFrame:
        """Return the partial aggregates for due windows of this length, with an ``is_new`` flag."""
        in_lookback = F.col("arrived_at") >= from_epoch_seconds(
            self.start + 1 - window_seconds
        )
        aggregates = self.history.filter(
            in_lookback & (F.col("arrived_at") < from_epoch_seconds(self.now.through))
        )
        return self.sized(
            aggregates.withColumn("is_new", F.col("batch_id") > self.before.batch_id)
        )

    def span(self, window_seconds: int, slide_seconds: int) -> DataFrame:
        """Return ``window_seconds`` and ``window_end`` for all windows after ``start``, due or not."""
        last_end = self.now.through
        if self.feed_has_ended:
            last_end = self.now.latest + window_seconds
        first_end = self.start - self.start % slide_seconds + slide_seconds
        window_ends = self.history.sparkSession.range(
            first_end, max(last_end + 1, first_end), slide_seconds
        )
        window_columns = F.lit(window_seconds).alias(
            "window_seconds"
        ), from_epoch_seconds("id").alias("window_end")
        return self.sized(window_ends.select(*window_columns))

    def due(self, window_seconds: int, slide_seconds: int) -> DataFrame:
        """Return the new or updated windows in :meth:`span`, including empty windows."""
        windows = self.span(window_seconds, slide_seconds)
        if not self.corrects:
            return windows
        new_aggregates = self.tallies(window_seconds).filter(
            F.col("is_new") & (F.col("n") > 0)
        )
        arrival_seconds = new_aggregates.select(
            period_start("arrived_at", 1).alias("at")
        ).distinct()
        last_end = F.unix_seconds("at") + window_seconds
        window_ends = F.explode(
            F.sequence(
                period_end_epoch("at", slide_seconds), last_end, F.lit(slide_seconds)
            )
        ).alias("end")
        affected_windows = arrival_seconds.select(window_ends).select(
            from_epoch_seconds("end").alias("window_end")
        )
        corrections = windows.filter(self.was_out()).join(
            affected_windows, "window_end", "left_semi"
        )
        return union_all(windows.filter(~self.was_out()), corrections)

    def was_out(self, window_end: str = "window_end") -> Column:
        """Whether the window has been published before."""
        return F.unix_seconds(window_end).between(
            self.before.earliest + 1, self.before.through
        )

    def sized(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` to one partition if the publication is small, to avoid shuffles."""
        return df.coalesce(1) if self.is_small else df


class WindowPublisher:
    """Stores a job's partial aggregates and tracks which windows have been published.

    Aggregates have ``arrived_at``, a count ``n`` and the job's ``columns``. Rows with a count of 0
    are heartbeats that only advance time. ``on_publish`` must be idempotent per publication number:
    each publication is logged before it is emitted, and the last one is replayed after a restart.
    """

    def __init__(
        self,
        location: Location,
        columns: str,
        slide_seconds: int,
        max_window_seconds: int,
        on_publish: Callable[[Publication], None],
    ):
        schema = f"batch_id BIGINT, arrived_at TIMESTAMP, n BIGINT, {columns}"
        self._tallies = MergeOnReadTable(location / "tallies", schema, lambda df: df)
        self._records = location / "publications"
        self._step = slide_seconds
        self._longest_window = max_window_seconds
        self._put_out = on_publish
        self._has_recovered = False
        self._own_record: Location | None = None
        self._last_input = time.monotonic()

    def add(self, aggregates: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's partial aggregates. The write does not count as idle time."""
        self._last_input = float("inf")
        try:
            self._tallies.merge(
                aggregates.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
        finally:
            self._last_input = time.monotonic()

    def added(self, batch_id: int) -> DataFrame:
        """Return the partial aggregates of one micro-batch."""
        return self._tallies.read().filter(F.col("batch_id") == batch_id)

    def latest_arrival(self) -> Column:
        """Return the latest published arrival time in epoch seconds, or null if there is none."""
        last = self._last()
        return F.lit(last and last.now.latest).cast("long")

    def tick(self, patience: float) -> None:
        """Publish on a live feed, advancing by wall-clock time after ``patience`` idle seconds.

        Time advances from the last arrival, so replaying old data does not emit years of windows.
        """
        self.publish(
            silent_seconds=int(max(time.monotonic() - self._last_input - patience, 0))
        )

    def publish(self, feed_has_ended: bool = False, silent_seconds: int = 0) -> None:
        """Emit closed or updated windows, and flush open windows if the feed has ended."""
        last = self._last()
        if last and not self._has_recovered:
            self._carry_out(last)
        self._has_recovered = False
        next_publication = self._following(last, feed_has_ended, silent_seconds)
        if next_publication:
            self._record(next_publication)
            self._carry_out(next_publication)
        self._has_recovered = True

    def _carry_out(self, publication: Publication) -> None:
        if publication.start // self._step < publication.now.through // self._step:
            self._put_out(publication)

    def _following(
        self, last: Publication | None, feed_has_ended: bool, idle_seconds: int
    ) -> Publication | None:
        """Plan the next publication. Return None if there is no new data and no window has closed."""
        batch_id = self._tallies.version()
        if batch_id is None or last and last.feed_has_ended:
            return None
        offset_seconds = (
            self._longest_window + self._step
            if feed_has_ended
            else idle_seconds - GRACE_SECONDS
        )
        is_idle = last and last.now.batch_id == batch_id and not feed_has_ended
        if is_idle and last.now.latest + offset_seconds < last.now.through + self._step:
            return None
        history = self._history(batch_id)
        stats = self._news(history, last and last.now)
        if not last and stats.earliest is None:
            return None
        previous = (
            last.now
            if last
            else PublicationProgress(-1, stats.earliest, stats.latest, stats.earliest)
        )
        earliest = min(_drop_none(stats.earliest, previous.earliest))
        latest = max(_drop_none(stats.latest, previous.latest))
        through = max(
            (latest + offset_seconds) // self._step * self._step, previous.through
        )
        start = min(_drop_none(stats.first_counted, previous.through))
        if earliest < previous.earliest:
            start = earliest
        is_small = (
            start == previous.through
            and through - start <= HOUR
            and stats.n <= MAX_SINGLE_TASK_ROWS
        )
        number = last.number + 1 if last else 0
        current = PublicationProgress(batch_id, earliest, latest, through)
        return Publication(
            number, previous, current, start, feed_has_ended, is_small, history
        )

    def _news(self, history: DataFrame, progress: PublicationProgress | None) -> Row:
        """Return the time range of new aggregates and the count ``n`` of new and recent rows."""
        is_new = F.col("batch_id") > (progress.batch_id if progress else -1)
        if progress:
            is_recent = F.col("arrived_at") >= from_epoch_seconds(
                progress.through - self._longest_window
            )
            history = history.filter(is_new | is_recent)
        arrival_epoch = F.when(is_new, F.unix_seconds("arrived_at"))
        return history.agg(
            F.min(arrival_epoch).alias("earliest"),
            F.max(arrival_epoch).alias("latest"),
            F.min(F.when(F.col("n") > 0, arrival_epoch)).alias("first_counted"),
            F.count("*").alias("n"),
        ).first()

    def _history(self, batch_id: int) -> DataFrame:
        return self._tallies.read().filter(F.col("batch_id") <= batch_id)

    def _last(self) -> Publication | None:
        number = max(map(int, self._records.names()), default=None)
        if number is None:
            return None
        previous, current, *rest = json.loads((self._records / str(number)).read_text())
        return Publication(
            number,
            PublicationProgress(*previous),
            PublicationProgress(*current),
            *rest,
            self._history(current[0]),
        )

    def _record(self, publication: Publication) -> None:
        states = astuple(publication.before), astuple(publication.now)
        fields = [
            *states,
            publication.start,
            publication.feed_has_ended,
            publication.is_small,
        ]
        staging_path = self._records.fresh("_unfinished")
        record_path = self._records / str(publication.number)
        staging_path.write_text(json.dumps(fields))
        staging_path.publish_as(record_path)
        if self._own_record is not None:
            self._own_record.discard()
        self._own_record = record_path


def sum_counts_by_period(
    df: DataFrame, period_seconds: int, key: str, count_columns: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum ``count_columns`` by ``key`` and time period, keeping the latest ``arrived_at``."""
    return df.groupBy(period_start_epoch("arrived_at", period_seconds), key).agg(
        F.max("arrived_at").alias("arrived_at"),
        *(F.sum(name).alias(name) for name in count_columns),
    )


def _drop_none(*values: int | None) -> list[int]:
    return [value for value in values if value is not None]
