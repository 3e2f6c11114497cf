"""Jobs that write scored posts as human-readable lines to files or the console."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import period_end
from feedtide.functions.lines import (
    MAX_DISPLAY_LINES,
    format_batch_output,
    text_preview,
    format_score_line,
)
from feedtide.operators.frames import union_all
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ranking import top_k
from feedtide.operators.tracks import Track
from feedtide.sinks.batch_folders import BatchFolderSink, PublicationLog, TextFolderSink
from feedtide.sources.tables import Tables
from feedtide.storage import cached
from feedtide.streaming.job import JobFolders
from feedtide.streaming.programs.program import BATCH_SECONDS, Program
from feedtide.streaming.windows import Publication, WindowPublisher

TRACK = "scores"


def score_posts_by_batch(
    posts: DataFrame, lexicon: Lexicon, batch_seconds: int
) -> DataFrame:
    """Assign each post to a batch and score its full text.

    ``opening`` holds a preview of the text, or null if the score is 0.
    """
    return lexicon.score(posts).select(
        period_end("arrived_at", batch_seconds).alias("batch_end"),
        "arrived_at",
        "post_id",
        "score",
        F.when(F.col("score") != 0, text_preview("text")).alias("opening"),
    )


class TrackedScoresJob(Program):
    """Writes a track's non-neutral posts to ``text`` as lines and to ``scores`` as rows."""

    columns = ("post_id", "arrived_at", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        lexicon: Lexicon,
        track: str = TRACK,
        batch_seconds: int = BATCH_SECONDS,
    ):
        super().__init__(folders)
        self.interval = batch_seconds
        self._track = Track(terms, track)
        self._lexicon = lexicon
        self.text = TextFolderSink(folders.output / "text")
        self.scores = BatchFolderSink(
            folders.output / "scores",
            "batch_end TIMESTAMP, post_id BIGINT, arrived_at TIMESTAMP, score INT, line STRING",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_posts_by_batch(
            self._track.matching(batch), self._lexicon, self.interval
        )
        self.scores.write(
            scored.filter(F.col("score") != 0).withColumn("line", _format_score_line()),
            batch_id,
        )
        self.text.write_lines(self.scores.read(batch_id), "line", batch_id)

    def result(self) -> DataFrame:
        return self.scores.read().drop("arrived_at")

    def handled(self, batch_id: int) -> DataFrame:
        return self.scores.read(batch_id).select("arrived_at", F.lit(1).alias("n"))


class ConsoleScoresJob(Program):
    """Prints the first ten non-neutral posts in each batch interval of the unfiltered feed.

    Each batch is printed under its timestamp when it ends, even if empty, and ``...`` marks
    truncated output. The output is also written to ``transcript`` as text and to ``shown`` as a
    table. A batch is reprinted if late posts change its output.
    """

    columns = ("post_id", "arrived_at", "text")

    def __init__(
        self,
        folders: JobFolders,
        lexicon: Lexicon,
        batch_seconds: int = BATCH_SECONDS,
        echo: bool = True,
    ):
        super().__init__(folders)
        self.interval = batch_seconds
        self._lexicon = lexicon
        self._echo = echo
        post_schema = "post_id BIGINT, score INT, line STRING"
        self._windows = WindowPublisher(
            folders.checkpoint, post_schema, batch_seconds, batch_seconds, self._put_out
        )
        self.shown = PublicationLog(
            folders.output / "shown",
            f"""
            batch_end TIMESTAMP, posts ARRAY<STRUCT<arrived_at TIMESTAMP, {post_schema}>>, printed STRING
            """,
            keys=["batch_end"],
        )
        self.transcript = TextFolderSink(folders.output / "transcript")

    def windows(self) -> list[WindowPublisher]:
        return [self._windows]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Record each batch's non-neutral count and first posts, up to the display limit + 1."""
        is_non_neutral = F.col("score") != 0
        with cached(
            score_posts_by_batch(batch, self._lexicon, self.interval)
        ) as scored:
            order_by = ["arrived_at", "post_id"]
            first_posts = top_k(
                scored.filter(is_non_neutral),
                ["batch_end"],
                order_by,
                MAX_DISPLAY_LINES + 1,
            )
            batch_counts = scored.groupBy("batch_end").agg(
                F.max("arrived_at").alias("arrived_at"),
                F.count_if(is_non_neutral).alias("n"),
            )
            first_posts = first_posts.withColumns(
                {"line": _format_score_line(), "n": F.lit(0)}
            )
            self._windows.add(union_all(first_posts, batch_counts), batch_id)

    def _put_out(self, publication: Publication) -> None:
        post = F.when(
            F.col("line").isNotNull(),
            F.struct("arrived_at", "post_id", "score", "line"),
        )

        def collect_earliest(posts: Column) -> Column:
            return F.slice(
                F.sort_array(F.collect_list(posts)), 1, MAX_DISPLAY_LINES + 1
            )

        output_text = format_batch_output("batch_end", F.col("posts.line"))
        posts_by_batch = (
            publication.tallies(self.interval)
            .groupBy(period_end("arrived_at", self.interval).alias("batch_end"))
            .agg(
                collect_earliest(post).alias("posts"),
                collect_earliest(F.when(~F.col("is_new"), post)).alias("earlier"),
            )
        )
        batches = (
            publication.span(self.interval, self.interval)
            .withColumnRenamed("window_end", "batch_end")
            .join(posts_by_batch, "batch_end", "left")
            .filter(
                ~publication.was_out("batch_end")
                | (_batch_preview("posts") != _batch_preview("earlier"))
            )
            .withColumn("printed", F.concat(output_text, F.lit("\n")))
        )
        self.shown.write(batches, publication.number)
        published_batches = publication.sized(self.shown.read(publication.number))
        self.transcript.write_lines(
            published_batches,
            output_text,
            publication.number,
            ["batch_end"],
            self._echo,
        )

    def result(self) -> DataFrame:
        has_more = (F.size("posts") > MAX_DISPLAY_LINES).alias("has_more")
        displayed_posts = F.posexplode(F.slice("posts", 1, MAX_DISPLAY_LINES)).alias(
            "index", "post"
        )
        position = (F.col("index") + 1).alias("place")
        posts = self.shown.latest().select("batch_end", has_more, displayed_posts)
        return posts.select(
            "batch_end", position, "post.post_id", "post.score", "post.line", "has_more"
        )

    def printouts(self) -> DataFrame:
        """Return each batch's latest ``printed`` text, up to the batch of the last arrival."""
        has_started = (
            F.unix_seconds("batch_end") - self.interval
            <= self._windows.latest_arrival()
        )
        return self.shown.latest().filter(has_started).select("batch_end", "printed")

    def handled(self, batch_id: int) -> DataFrame:
        return self._windows.added(batch_id).select("arrived_at", "n")


def _format_score_line() -> Column:
    return format_score_line(F.col("score"), F.col("opening")).alias("line")


def _batch_preview(posts_col: str) -> Column:
    """Return a struct of a batch's displayed posts and whether the list was truncated."""
    return F.struct(
        F.slice(posts_col, 1, MAX_DISPLAY_LINES), F.size(posts_col) > MAX_DISPLAY_LINES
    )


def tracked_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`TrackedScoresJob` and return the saved scores."""
    tables = Tables(spark, data_dir)
    folders = JobFolders.in_scratch(spark)
    job = TrackedScoresJob(folders, tables.read("track_terms"), tables.lexicon())
    return job.finish(tables.stream("posts"))


def console_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`ConsoleScoresJob` and return the displayed rows."""
    return _build_transcript_only_job(Tables(spark, data_dir)).result()


def console_transcript_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`ConsoleScoresJob` and return each batch as printed."""
    return _build_transcript_only_job(Tables(spark, data_dir)).printouts()


def _build_transcript_only_job(tables: Tables) -> ConsoleScoresJob:
    """Build and run the job with echo disabled, since hours of batches would flood a terminal."""
    job = ConsoleScoresJob(
        JobFolders.in_scratch(tables.spark), tables.lexicon(), echo=False
    )
    job.finish(tables.stream("posts"))
    return job
