"""The main program: sentiment labels and windowed label counts for a track's English posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import period_end
from feedtide.functions.lines import format_pair_line, prefix_with_timestamp
from feedtide.functions.text import is_english
from feedtide.operators.frames import union_all
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.tracks import Track
from feedtide.sinks.batch_folders import PublicationLog, TextFolderSink
from feedtide.sources.tables import Tables
from feedtide.storage import cached
from feedtide.streaming.job import JobFolders
from feedtide.streaming.programs.program import Program
from feedtide.streaming.windows import (
    Publication,
    WindowPublisher,
    sum_counts_by_period,
)

TRACK = "monitor"
SHORT_SECONDS = 10
LONG_SECONDS = 30


class MonitorJob(Program):
    """Labels a track's English posts by sentiment and counts the labels in short and long windows.

    Each post is written to ``labels`` as a ``(text,Label)`` record. As the tumbling windows close,
    ``(Label,n)`` lines are written to ``counts_10s`` and ``counts_30s``; ``counts`` stores both as
    a table. If late posts arrive for a window, it is republished in full to a later folder.
    """

    columns = ("arrived_at", "lang", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        lexicon: Lexicon,
        track: str = TRACK,
        short_seconds: int = SHORT_SECONDS,
        long_seconds: int = LONG_SECONDS,
    ):
        super().__init__(folders)
        if long_seconds <= short_seconds or long_seconds % short_seconds:
            raise ValueError("a long window must consist of several short ones")
        self._track = Track(terms, track)
        self._lexicon = lexicon
        self._short = short_seconds
        self._long = long_seconds
        self._windows = WindowPublisher(
            folders.checkpoint,
            "sentiment STRING",
            short_seconds,
            long_seconds,
            self._put_out,
        )
        self.labels = TextFolderSink(folders.output / "labels")
        self.counts = PublicationLog(
            folders.output / "counts",
            "window_seconds INT, window_end TIMESTAMP, sentiment STRING, n BIGINT",
            keys=["window_seconds", "window_end", "sentiment"],
        )
        self.count_lines = {
            seconds: TextFolderSink(folders.output / f"counts_{seconds}s")
            for seconds in (short_seconds, long_seconds)
        }

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_english()).select("arrived_at", "text")

    def windows(self) -> list[WindowPublisher]:
        return [self._windows]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        heartbeat = batch.agg(
            F.max("arrived_at").alias("arrived_at"), F.lit(0).alias("n")
        ).dropna()
        with cached(self._lexicon.label(self._track.matching(batch))) as labelled:
            self.labels.write_lines(
                labelled, format_pair_line("text", "sentiment"), batch_id
            )
            counts = sum_counts_by_period(
                labelled.withColumn("n", F.lit(1)), self._short, "sentiment"
            )
            self._windows.add(union_all(counts, heartbeat), batch_id)

    def _put_out(self, publication: Publication) -> None:
        window_keys = ["window_seconds", "window_end"]
        has_new_rows = F.bool_or("is_new").over(Window.partitionBy(*window_keys))
        counts = (
            publication.tallies(self._long)
            .filter(F.col("n") > 0)
            .withColumn("window_seconds", F.explode(F.lit(list(self.count_lines))))
            .withColumn("window_end", period_end("arrived_at", F.col("window_seconds")))
            .filter(
                F.unix_seconds("window_end").between(
                    publication.start + 1, publication.now.through
                )
            )
            .groupBy(*window_keys, "sentiment")
            .agg(F.sum("n").alias("n"), F.bool_or("is_new").alias("is_new"))
        )
        if publication.corrects:
            counts = counts.withColumn(
                "is_due", has_new_rows | ~publication.was_out()
            ).filter("is_due")
        self.counts.write(counts, publication.number)
        line = prefix_with_timestamp("window_end", format_pair_line("sentiment", "n"))
        for seconds, sink in self.count_lines.items():
            window_counts = self.counts.read(publication.number).filter(
                F.col("window_seconds") == seconds
            )
            sink.write_lines(window_counts, line, publication.number)

    def result(self) -> DataFrame:
        return self.counts.latest()

    def handled(self, batch_id: int) -> DataFrame:
        return self._windows.added(batch_id).select("arrived_at", "n")


def sentiment_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`MonitorJob` and return its label counts."""
    tables = Tables(spark, data_dir)
    job = MonitorJob(
        JobFolders.in_scratch(spark), tables.read("track_terms"), tables.lexicon()
    )
    return job.finish(tables.stream("posts"))
