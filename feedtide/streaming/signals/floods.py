"""Detect accounts that post fast enough to skew the counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MICROS_PER_SECOND, MINUTE
from feedtide.operators.frames import scalar, union_all
from feedtide.operators.joins import broadcast_if_small
from feedtide.operators.running import sum_before, with_running
from feedtide.sinks.keyed_table import CopyOnWriteTable
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed
from feedtide.streaming.carry import BatchStateTable
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.slices import TimeSliceStore

_ALERT_SCHEMA = """
    user_id BIGINT, first_arrived_at TIMESTAMP, last_arrived_at TIMESTAMP, n_rows BIGINT,
    peak_pace BIGINT
"""
_ARRIVAL_COUNTS_SCHEMA = "user_id BIGINT, at BIGINT, n BIGINT"
_MIN_TIMESTAMP = -(1 << 62)


class FloodAlertsJob(StreamJob):
    """Maintains one row in ``alerts`` for each run of consecutive high-pace rows from an account.

    A row's pace is its account's rolling row count over the ``span_seconds`` up to and including
    its arrival. An alert is inserted as soon as the pace reaches ``min_pace`` and updated as the
    run continues. The feed must be ordered by arrival time. Even a flooding account's rows (a hot
    key) are distributed across many tasks.
    """

    interval = 30
    columns = ("user_id", "arrived_at")

    def __init__(
        self, folders: JobFolders, min_pace: int = 10, span_seconds: int = 10 * MINUTE
    ):
        super().__init__(folders)
        self._min_pace = min_pace
        self._span = span_seconds * MICROS_PER_SECOND
        self._moments = TimeSliceStore(
            folders.checkpoint / "moments", _ARRIVAL_COUNTS_SCHEMA
        )
        self._open = BatchStateTable(folders.checkpoint / "open", _ALERT_SCHEMA)
        self.alerts = CopyOnWriteTable(
            folders.output / "alerts",
            _ALERT_SCHEMA,
            keys=["first_arrived_at", "user_id"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "user_id", F.unix_micros("arrived_at").alias("at"), F.lit(1).alias("n")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the alerts for a micro-batch.

        More rows with the latest timestamp may still arrive and raise its pace. That timestamp is
        reflected in the alerts immediately, but is excluded from the open-alert state and
        re-evaluated in the next micro-batch.
        """
        batch_counts = self._moments.add(_sum_arrival_counts(batch), batch_id)
        latest_arrival = scalar(batch_counts, F.max("at"))
        if latest_arrival is None:
            return
        recompute_from = self._moments.newest_before(batch_id)
        recompute_from = _MIN_TIMESTAMP if recompute_from is None else recompute_from
        recent_counts = union_all(
            batch_counts, self._moments.before(batch_id, recompute_from - self._span)
        )
        candidate_users = broadcast_if_small(
            self._suspects(recent_counts, recompute_from, batch_id)
        )
        arrival_counts = _sum_arrival_counts(
            recent_counts.join(candidate_users, "user_id", "left_semi")
        )
        segments = union_all(
            self._paced(arrival_counts, recompute_from), self._open.before(batch_id)
        )
        is_below_threshold = F.col("peak_pace") < self._min_pace
        # The run ID is the number of preceding below-threshold timestamps, so the timestamp that
        # ends a run has the same ID as that run.
        runs = with_running(
            segments,
            ["user_id"],
            ["first_arrived_at"],
            run=sum_before(is_below_threshold.cast("int")),
        )
        confirmed_runs = _aggregate_runs(
            runs.filter(F.unix_micros("last_arrived_at") < latest_arrival)
        )
        self._open.leave(
            confirmed_runs.filter(F.col("least_pace") >= self._min_pace), batch_id
        )
        self.alerts.merge(_aggregate_runs(runs.filter(~is_below_threshold)), batch_id)

    def _suspects(
        self, recent_counts: DataFrame, since: int, batch_id: int
    ) -> DataFrame:
        """Return accounts active from ``since`` on that can reach ``min_pace`` or have an open alert."""
        alerted_users = self._open.before(batch_id).select(
            "user_id", F.lit(self._min_pace).alias("n")
        )
        active_users = broadcast_if_small(
            recent_counts.filter(F.col("at") >= since).select("user_id")
        )
        active_counts = union_all(recent_counts, alerted_users).join(
            active_users, "user_id", "left_semi"
        )
        user_totals = active_counts.groupBy("user_id").agg(F.sum("n").alias("n"))
        return checkpointed(
            user_totals.filter(F.col("n") >= self._min_pace).select("user_id")
        )

    def _paced(self, arrival_counts: DataFrame, since: int) -> DataFrame:
        """Compute the pace for each account and timestamp from ``since`` onward.

        Rows use the alert schema, with the pace in ``peak_pace``. The pace is a running sum of
        arrival counts, each of which is subtracted again when it expires ``span_seconds`` later.
        """
        expiries = arrival_counts.select(
            "user_id", F.col("at") + self._span, -F.col("n")
        )
        deltas = with_running(
            arrival_counts.union(expiries),
            ["user_id"],
            ["at", "n"],
            before=sum_before(F.col("n")),
        )
        return deltas.filter((F.col("n") > 0) & (F.col("at") >= since)).select(
            "user_id",
            F.timestamp_micros("at").alias("first_arrived_at"),
            F.timestamp_micros("at").alias("last_arrived_at"),
            F.col("n").alias("n_rows"),
            (F.col("before") + F.col("n")).alias("peak_pace"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _sum_arrival_counts(arrival_counts: DataFrame) -> DataFrame:
    return arrival_counts.groupBy("user_id", "at").agg(F.sum("n").alias("n"))


def _aggregate_runs(segments: DataFrame) -> DataFrame:
    return segments.groupBy("user_id", "run").agg(
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        F.sum("n_rows").alias("n_rows"),
        F.max("peak_pace").alias("peak_pace"),
        F.min("peak_pace").alias("least_pace"),
    )


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through :class:`FloodAlertsJob` and return its alerts."""
    return FloodAlertsJob(JobFolders.in_scratch(spark)).replay(Tables(spark, data_dir))
