"""A track's top hashtags over 60-second and 10-second sliding windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.lines import format_report_entry, format_report_header
from feedtide.operators.frames import union_all
from feedtide.operators.hashtags import explode_hashtags_with_heartbeats
from feedtide.operators.sliding import (
    LONG_WINDOW_SECONDS,
    SHORT_WINDOW_SECONDS,
    SLIDE_SECONDS,
    first_window_end,
    top_hashtags_between,
)
from feedtide.operators.tracks import Track
from feedtide.sinks.batch_folders import PublicationLog, TextFolderSink
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders
from feedtide.streaming.programs.program import Program
from feedtide.streaming.windows import (
    Publication,
    WindowPublisher,
    sum_counts_by_period,
)

TRACK = "trending"

_WINDOW_KEYS = ["window_seconds", "window_end"]


class TrendingJob(Program):
    """Publishes a track's top ten hashtags over arrival-time windows that slide every 2 seconds.

    ``top_lists`` has one row per publication of a non-empty window. If ``report`` is set, empty
    windows are published too, and each window's header and entries are written to ``report_text``
    (and printed if ``echo`` is set). A window is republished if late hashtags arrive for it. When
    the feed ends, the report stops at the window of the last arrival; with ``run_out``, it
    continues until that arrival has expired from all windows.
    """

    columns = ("arrived_at", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        track: str = TRACK,
        window_lengths: Sequence[int] = (LONG_WINDOW_SECONDS, SHORT_WINDOW_SECONDS),
        report: bool = True,
        echo: bool = True,
        run_out: bool = False,
    ):
        super().__init__(folders)
        if any(length <= 0 or length % SLIDE_SECONDS for length in window_lengths):
            raise ValueError(
                f"window lengths must be multiples of {SLIDE_SECONDS} seconds"
            )
        self._track = Track(terms, track)
        self._lengths = list(window_lengths)
        self._reports = report
        self._echo = echo
        self._runs_out = run_out
        self._windows = WindowPublisher(
            folders.checkpoint,
            "hashtag STRING",
            SLIDE_SECONDS,
            max(window_lengths),
            self._put_out,
        )
        self.top_lists = PublicationLog(
            folders.output / "top_lists",
            """
            window_seconds INT, window_end TIMESTAMP, total_tags BIGINT,
            top ARRAY<STRUCT<place: INT, hashtag: STRING, n: BIGINT>>
            """,
            keys=_WINDOW_KEYS,
        )
        self.report_text = TextFolderSink(folders.output / "report_text")

    def windows(self) -> list[WindowPublisher]:
        return [self._windows]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        occurrences = explode_hashtags_with_heartbeats(
            self._track.blanking_others(batch), "arrived_at"
        )
        self._windows.add(
            sum_counts_by_period(occurrences, SLIDE_SECONDS, "hashtag"), batch_id
        )

    def _put_out(self, publication: Publication) -> None:
        panes = publication.tallies(max(self._lengths)).select(
            first_window_end("arrived_at"), "hashtag", "n"
        )
        entries = top_hashtags_between(
            panes, self._lengths, publication.start, publication.now.through
        )
        is_entry = F.col("place").isNotNull()
        # Add an unranked placeholder row for each due window so that empty windows are included.
        due_windows = (
            publication.due(length, SLIDE_SECONDS) for length in self._lengths
        )
        top_entries = F.sort_array(
            F.collect_list(F.when(is_entry, F.struct("place", "hashtag", "n")))
        )
        rankings = (
            publication.sized(union_all(entries, *due_windows))
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.zeroifnull(F.max("total_tags")).alias("total_tags"),
                top_entries.alias("top"),
                F.bool_or(~is_entry).alias("is_due"),
            )
            .filter("is_due" if self._reports else "is_due AND total_tags > 0")
        )
        self.top_lists.write(rankings, publication.number)
        if self._reports:
            self._print(publication)

    def _print(self, publication: Publication) -> None:
        windows = publication.sized(self.top_lists.read(publication.number))
        if publication.feed_has_ended and not self._runs_out:
            windows = windows.filter(
                publication.was_out() | _is_window_due(F.lit(publication.now.latest))
            )
        text = F.concat_ws("\n", F.lit(""), _format_report_lines())
        order_by = ["window_end", F.desc("window_seconds")]
        self.report_text.write_lines(
            windows, text, publication.number, order_by, self._echo
        )

    def result(self) -> DataFrame:
        return self.top_lists.latest().select(
            *_WINDOW_KEYS, F.inline("top"), "total_tags"
        )

    def report(self) -> DataFrame:
        """Return each window's latest report lines, up to the window of the last arrival."""
        windows = self.top_lists.latest().filter(
            _is_window_due(self._windows.latest_arrival())
        )
        return windows.select(
            *_WINDOW_KEYS, F.posexplode(_format_report_lines()).alias("line_no", "line")
        )

    def handled(self, batch_id: int) -> DataFrame:
        return self._windows.added(batch_id).select("arrived_at", "n")


def _format_report_lines() -> Column:
    entries = F.transform(
        "top", lambda entry: format_report_entry(entry.hashtag, entry.n)
    )
    return F.array_prepend(
        entries, format_report_header("window_seconds", "total_tags")
    )


def _is_window_due(arrival_second: Column) -> Column:
    return F.unix_seconds("window_end") <= arrival_second + SLIDE_SECONDS


def trending_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`TrendingJob` and return its hashtag rankings."""
    tables = Tables(spark, data_dir)
    job = TrendingJob(
        JobFolders.in_scratch(spark), tables.read("track_terms"), report=False
    )
    return job.finish(tables.stream("posts"))


def trending_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`TrendingJob` and return the lines of its report."""
    tables = Tables(spark, data_dir)
    job = TrendingJob(
        JobFolders.in_scratch(spark), tables.read("track_terms"), echo=False
    )
    job.finish(tables.stream("posts"))
    return job.report()
