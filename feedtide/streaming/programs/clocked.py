"""Produce all windowed outputs from a single read of the feed, with a publication log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    period_end_epoch,
    from_epoch_seconds,
    millis_between,
)
from feedtide.functions.text import hashtags, is_english
from feedtide.operators.frames import scalar, union_all
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.running import max_before, with_running
from feedtide.operators.sliding import (
    LONG_WINDOW_SECONDS,
    SHORT_WINDOW_SECONDS,
    SLIDE_SECONDS,
)
from feedtide.operators.tracks import Tracks
from feedtide.sinks.batch_folders import PublicationLog
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.programs import capture, monitor, trending
from feedtide.streaming.programs.program import ProgramGroup
from feedtide.streaming.windows import (
    Publication,
    WindowPublisher,
    sum_counts_by_period,
)


class WindowSeries(NamedTuple):
    """A series of fixed-length windows on one track."""

    track: str
    window_seconds: int
    step: int


WINDOW_SERIES = (
    WindowSeries(monitor.TRACK, monitor.SHORT_SECONDS, monitor.SHORT_SECONDS),
    WindowSeries(monitor.TRACK, monitor.LONG_SECONDS, monitor.LONG_SECONDS),
    WindowSeries(trending.TRACK, SHORT_WINDOW_SECONDS, SLIDE_SECONDS),
    WindowSeries(trending.TRACK, LONG_WINDOW_SECONDS, SLIDE_SECONDS),
    WindowSeries(capture.TRACK, capture.GAPPED_SECONDS, capture.GAPPED_EVERY_SECONDS),
)

_WINDOW_KEYS = ["track_name", "window_seconds", "window_end"]
_MAX_WINDOW_SECONDS = max(series.window_seconds for series in WINDOW_SERIES)


class WindowLogJob(StreamJob):
    """Logs each window in ``WINDOW_SERIES`` with its count and the feed's idle time at its end.

    ``n`` counts English posts for the monitor track and hashtags for the other tracks.
    ``silent_ms`` distinguishes an empty window on a healthy feed from one during an outage.
    """

    columns = ("arrived_at", "lang", "text")

    def __init__(self, folders: JobFolders, terms: DataFrame):
        super().__init__(folders)
        self._tracks = Tracks(
            terms.filter(F.col("track_name").isin([s.track for s in WINDOW_SERIES]))
        )
        self._windows = WindowPublisher(
            folders.checkpoint,
            "track_name STRING",
            SLIDE_SECONDS,
            _MAX_WINDOW_SECONDS,
            self._put_out,
        )
        self.log = PublicationLog(
            folders.output,
            """
            track_name STRING, window_seconds INT, window_end TIMESTAMP, n BIGINT, silent_ms BIGINT
            """,
            keys=_WINDOW_KEYS,
        )

    def windows(self) -> list[WindowPublisher]:
        return [self._windows]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add per-track counts. Each row also counts under a null track, as it resets idle time."""
        track = F.col("track_name")
        n = F.when(track == monitor.TRACK, 1).otherwise(F.size(hashtags("text")))
        tracked = self._tracks.route(self._tracks.find_terms(batch))
        tracked = tracked.filter((track == trending.TRACK) | is_english()).withColumn(
            "n", n
        )
        rows = union_all(tracked, batch.select("arrived_at", F.lit(1).alias("n")))
        self._windows.add(sum_counts_by_period(rows, 1, "track_name"), batch_id)

    def _put_out(self, publication: Publication) -> None:
        windows = union_all(
            *(_compute_window_counts(publication, series) for series in WINDOW_SERIES)
        )
        events = union_all(windows, _last_arrival_per_second(publication))
        # A window sorts before an arrival whose timestamp equals the window end.
        order_by = [F.coalesce("window_end", "arrived_at"), "arrived_at", *_WINDOW_KEYS]
        entries = (
            with_running(events, [], order_by, heard=max_before(F.col("arrived_at")))
            .filter(F.col("window_end").isNotNull())
            .select(
                *_WINDOW_KEYS,
                "n",
                millis_between("heard", "window_end").alias("silent_ms")
            )
        )
        if publication.corrects:
            logged = self.log.latest().filter(
                F.col("window_end") > from_epoch_seconds(publication.start)
            )
            entries = entries.join(logged, entries.columns, "left_anti")
        self.log.write(entries, publication.number)

    def result(self) -> DataFrame:
        window_start = F.unix_seconds("window_end") - F.col("window_seconds")
        return self.log.latest().filter(window_start <= self._windows.latest_arrival())


def _compute_window_counts(publication: Publication, series: WindowSeries) -> DataFrame:
    """Return the count ``n`` for each window in the series from the publication's start onward."""
    first_end = period_end_epoch("arrived_at", series.step)
    max_end = F.unix_seconds("arrived_at") + series.window_seconds
    counts = (
        publication.tallies(series.window_seconds)
        .filter((F.col("track_name") == series.track) & (first_end <= max_end))
        .withColumn(
            "end", F.explode(F.sequence(first_end, max_end, F.lit(series.step)))
        )
        .groupBy(from_epoch_seconds("end").alias("window_end"))
        .agg(F.sum("n").alias("n"))
    )
    windows = publication.span(series.window_seconds, series.step).join(
        counts, "window_end", "left"
    )
    return windows.withColumns(
        {"track_name": F.lit(series.track), "n": F.zeroifnull("n")}
    )


def _last_arrival_per_second(publication: Publication) -> DataFrame:
    """Return each second's last arrival, starting at the last one before ``publication.start``."""
    is_before_start = F.col("arrived_at") < from_epoch_seconds(publication.start)
    arrival_micros = F.unix_micros("arrived_at")
    previous_arrival = scalar(
        publication.tallies(_MAX_WINDOW_SECONDS).filter(is_before_start),
        F.max(arrival_micros),
    )
    if previous_arrival is None:
        previous_arrival = scalar(
            publication.history.filter(is_before_start), F.max(arrival_micros)
        )
    lower_bound = (
        from_epoch_seconds(publication.start)
        if previous_arrival is None
        else F.timestamp_micros(F.lit(previous_arrival))
    )
    is_recent_feed_row = F.col("track_name").isNull() & (
        F.col("arrived_at") >= lower_bound
    )
    return publication.history.filter(is_recent_feed_row).select("arrived_at")


class ClockedWindowsJob(ProgramGroup):
    """Publishes label counts, trending reports and the gapped ranking, even on an idle feed.

    Each program writes its usual outputs to a folder named after its track, and ``log`` records
    every publication of a window.
    """

    columns = ("arrived_at", "lang", "text")

    def __init__(
        self, folders: JobFolders, terms: DataFrame, lexicon: Lexicon, echo: bool = True
    ):
        programs = {
            "monitor": monitor.MonitorJob(folders / "monitor", terms, lexicon),
            "trending": trending.TrendingJob(
                folders / "trending", terms, echo=echo, run_out=True
            ),
            "capture": capture.GappedHashtagsJob(folders / "capture", terms, echo=echo),
            "log": WindowLogJob(folders / "log", terms),
        }
        super().__init__(folders, programs)

    def result(self) -> DataFrame:
        return self.programs["log"].result()


def clocked_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :class:`ClockedWindowsJob` on the stored feed and return each window's latest entry."""
    tables = Tables(spark, data_dir)
    folders = JobFolders.in_scratch(spark)
    job = ClockedWindowsJob(
        folders, tables.read("track_terms"), tables.lexicon(), echo=False
    )
    return job.finish(tables.stream("posts"))
