"""Jobs that capture the text of a track's English posts and sample their hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import period_end, add_seconds
from feedtide.functions.lines import (
    MAX_DISPLAY_LINES,
    format_batch_output,
    format_pair_line,
    prefix_with_timestamp,
)
from feedtide.functions.text import english_text, is_english
from feedtide.operators.hashtags import explode_hashtags_with_heartbeats
from feedtide.operators.joins import broadcast_if_small
from feedtide.operators.ranking import order_by_count_desc, rank_within_groups
from feedtide.operators.tracks import Track
from feedtide.sinks.batch_folders import BatchFolderSink, PublicationLog, TextFolderSink
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.programs.program import BATCH_SECONDS, Program
from feedtide.streaming.windows import (
    Publication,
    WindowPublisher,
    sum_counts_by_period,
)

TRACK = "capture"
GAPPED_SECONDS = 5
GAPPED_EVERY_SECONDS = 20


class CaptureJob(Program):
    """Writes a track's English posts to ``text`` as plain text and to ``posts`` with their IDs."""

    columns = ("post_id", "arrived_at", "lang", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        track: str = TRACK,
        batch_seconds: int = BATCH_SECONDS,
    ):
        super().__init__(folders)
        self.interval = batch_seconds
        self._track = Track(terms, track)
        self.text = TextFolderSink(folders.output / "text")
        self.posts = BatchFolderSink(
            folders.output / "posts",
            "batch_end TIMESTAMP, post_id BIGINT, arrived_at TIMESTAMP, text STRING",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return super().prepare(feed).filter(is_english())

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch_end = period_end("arrived_at", self.interval)
        self.posts.write(
            self._track.matching(batch).withColumn("batch_end", batch_end), batch_id
        )
        self.text.write_lines(self.posts.read(batch_id), "text", batch_id)

    def result(self) -> DataFrame:
        return self.posts.read().drop("arrived_at")

    def handled(self, batch_id: int) -> DataFrame:
        return self.posts.read(batch_id).select("arrived_at", F.lit(1).alias("n"))


class GappedHashtagsJob(StreamJob):
    """Ranks all hashtags in a track's English posts over short, non-contiguous windows.

    A window of ``window_seconds`` ends every ``every_seconds``; posts between windows are not
    counted. The ranking is written to ``counts`` as a table and to ``text`` as ``(hashtag,n)``
    lines in rank order. The top ten are written to ``transcript`` under the window's timestamp, and
    printed if ``echo`` is set. A window is republished if late hashtags arrive for it.
    """

    interval = BATCH_SECONDS
    columns = ("arrived_at", "lang", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        track: str = TRACK,
        window_seconds: int = GAPPED_SECONDS,
        every_seconds: int = GAPPED_EVERY_SECONDS,
        echo: bool = True,
    ):
        super().__init__(folders)
        if not 0 < window_seconds <= every_seconds:
            raise ValueError("windows must not be longer than their spacing")
        self._track = Track(terms, track)
        self._window_seconds = window_seconds
        self._every_seconds = every_seconds
        self._echo = echo
        self._windows = WindowPublisher(
            folders.checkpoint,
            "hashtag STRING",
            every_seconds,
            window_seconds,
            self._put_out,
        )
        self.text = TextFolderSink(folders.output / "text")
        self.transcript = TextFolderSink(folders.output / "transcript")
        self.counts = PublicationLog(
            folders.output / "counts",
            "window_end TIMESTAMP, hashtag STRING, n BIGINT, place BIGINT",
            keys=["window_end", "hashtag"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        window_start = add_seconds(
            period_end("arrived_at", self._every_seconds), -self._window_seconds
        )
        text = F.when(F.col("arrived_at") >= window_start, english_text())
        return feed.select("arrived_at", text.alias("text"))

    def windows(self) -> list[WindowPublisher]:
        return [self._windows]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        occurrences = explode_hashtags_with_heartbeats(
            self._track.blanking_others(batch), "arrived_at"
        )
        self._windows.add(
            sum_counts_by_period(occurrences, self._every_seconds, "hashtag"), batch_id
        )

    def _put_out(self, publication: Publication) -> None:
        due_windows = publication.due(self._window_seconds, self._every_seconds)
        counts = (
            publication.tallies(self._window_seconds)
            .filter(F.col("n") > 0)
            .groupBy(
                period_end("arrived_at", self._every_seconds).alias("window_end"),
                "hashtag",
            )
            .agg(F.sum("n").alias("n"))
            .join(broadcast_if_small(due_windows), "window_end", "left_semi")
        )
        self.counts.write(
            rank_within_groups(
                counts, ["window_end"], order_by_count_desc("n", "hashtag")
            ),
            publication.number,
        )
        ranked = publication.sized(self.counts.read(publication.number))
        ranked = ranked.withColumn("line", format_pair_line("hashtag", "n"))
        line = prefix_with_timestamp("window_end", F.col("line"))
        self.text.write_lines(ranked, line, publication.number, ["window_end", "place"])

        lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"].alias(
            "lines"
        )
        top_lines = (
            ranked.filter(F.col("place") <= MAX_DISPLAY_LINES + 1)
            .groupBy("window_end")
            .agg(lines)
        )
        output_text = format_batch_output("window_end", F.col("lines"))
        window_lines = due_windows.join(top_lines, "window_end", "left")
        self.transcript.write_lines(
            window_lines, output_text, publication.number, ["window_end"], self._echo
        )

    def result(self) -> DataFrame:
        return self.counts.latest()


def english_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`CaptureJob` and return the posts it saved."""
    tables = Tables(spark, data_dir)
    job = CaptureJob(JobFolders.in_scratch(spark), tables.read("track_terms"))
    return job.finish(tables.stream("posts"))


def gapped_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`GappedHashtagsJob` and return its rankings."""
    tables = Tables(spark, data_dir)
    job = GappedHashtagsJob(
        JobFolders.in_scratch(spark), tables.read("track_terms"), echo=False
    )
    return job.finish(tables.stream("posts"))
