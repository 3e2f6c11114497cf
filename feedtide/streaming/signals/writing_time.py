"""Event-time windows over posts that may arrive late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    period_end,
    add_seconds,
)
from feedtide.functions.text import is_english
from feedtide.operators.deliveries import mask_text_unless
from feedtide.operators.frames import union_all
from feedtide.operators.hashtags import explode_hashtags_with_heartbeats
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.sliding import LONG_WINDOW_SECONDS, SLIDE_SECONDS
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sinks.keyed_table import CopyOnWriteTable
from feedtide.sources.tables import Tables
from feedtide.storage import cached
from feedtide.streaming.job import (
    FINAL_BATCH_ID,
    JobFolders,
    Stage,
    StreamJob,
    build_windowed_stage,
)
from feedtide.streaming.panes import PaneBuffer


class LateSentimentJob(StreamJob):
    """Counts English posts by sentiment and event-time window, with a side output for late posts.

    A post is late if it arrives ``allowed_lateness_seconds`` or more after its window ends.
    Lateness is computed per row, whereas a watermark would depend on other rows and drop the post
    silently. ``on_time`` holds the counts and ``late`` holds the posts excluded from them.
    """

    interval = 10
    columns = ("post_id", "ts", "arrived_at", "lang", "text")

    def __init__(
        self,
        folders: JobFolders,
        lexicon: Lexicon,
        window_seconds: int = 10,
        allowed_lateness_seconds: int = 30,
    ):
        super().__init__(folders)
        self._lexicon = lexicon
        self._window_seconds = window_seconds
        self._limit_seconds = allowed_lateness_seconds
        key_schema = "window_end TIMESTAMP, sentiment STRING"
        self.on_time = CopyOnWriteTable(
            folders.output / "on_time",
            f"{key_schema}, n BIGINT",
            ["window_end", "sentiment"],
            _sum_label_counts,
        )
        self.late = BatchFolderSink(
            folders.output / "late",
            f"{key_schema}, post_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, text STRING",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        window_end = period_end("ts", self._window_seconds)
        is_late = F.col("arrived_at") >= add_seconds(window_end, self._limit_seconds)
        english_posts = super().prepare(feed).filter(is_english())
        return english_posts.withColumns({"window_end": window_end, "is_late": is_late})

    def write(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("is_late")
        with cached(
            mask_text_unless(self._lexicon.label(batch), is_late)
        ) as labelled_posts:
            self.late.write(labelled_posts.filter(is_late), batch_id)
            self.on_time.merge(
                labelled_posts.filter(~is_late).withColumn("n", F.lit(1)), batch_id
            )

    def result(self) -> DataFrame:
        return (
            union_all(self.on_time.read(), self.late.read())
            .groupBy("window_end", "sentiment")
            .agg(
                F.zeroifnull(F.sum("n")).alias("n_on_time"),
                F.count("post_id").alias("n_late"),
            )
        )


def _sum_label_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_end", "sentiment").agg(F.sum("n").alias("n"))


class ClosedTrendsJob(StreamJob):
    """Appends the final top ten hashtags of each sliding event-time window to ``top_lists``.

    Posts whose arrival time and event time differ by more than ``max_lag_seconds`` are dropped. If
    the feed is in arrival order, the remaining posts are out of order by at most twice that, so a
    watermark with that delay closes windows without losing rows. Windows still open when the feed
    ends are not emitted.
    """

    columns = ("ts", "arrived_at", "text")

    def __init__(
        self,
        folders: JobFolders,
        window_seconds: int = LONG_WINDOW_SECONDS,
        max_lag_seconds: int = 30,
    ):
        super().__init__(folders)
        self._window_seconds = window_seconds
        self._max_lag_seconds = max_lag_seconds
        self._recent = PaneBuffer(folders.checkpoint / "recent", window_seconds)
        self.top_lists = BatchFolderSink(
            folders.output / "top_lists",
            "window_end TIMESTAMP, place INT, hashtag STRING, n BIGINT, total_tags BIGINT",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        within_max_lag = (
            F.abs(micros_between("ts", "arrived_at"))
            <= self._max_lag_seconds * MICROS_PER_SECOND
        )
        return explode_hashtags_with_heartbeats(feed.filter(within_max_lag), "ts")

    def stages(self, feed: DataFrame) -> list[Stage]:
        panes = (
            self.prepare(feed)
            .withWatermark("ts", f"{2 * self._max_lag_seconds} seconds")
            .groupBy(F.window("ts", f"{SLIDE_SECONDS} seconds"), "hashtag")
            .agg(F.sum("n").alias("n"))
        )
        return [build_windowed_stage("panes", panes, self.write)]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        pane_update = self._recent.advance(batch, batch_id)
        if pane_update is None:
            return
        max_window_end = pane_update.last_end
        if batch_id == FINAL_BATCH_ID:
            # The final batch holds the open panes. Derive the watermark from the latest one to
            # find the windows that closed during a gap in the input.
            max_window_end -= 2 * self._max_lag_seconds + SLIDE_SECONDS
        if max_window_end >= pane_update.first_end:
            self.top_lists.write(
                pane_update.top_lists([self._window_seconds], max_window_end), batch_id
            )

    def result(self) -> DataFrame:
        return self.top_lists.read()


def stream_late_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`LateSentimentJob`; return on-time and late counts."""
    tables = Tables(spark, data_dir)
    job = LateSentimentJob(JobFolders.in_scratch(spark), tables.lexicon())
    return job.finish(tables.stream("posts"))


def stream_closed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed through :class:`ClosedTrendsJob` and return its hashtag rankings."""
    return ClosedTrendsJob(JobFolders.in_scratch(spark)).replay(Tables(spark, data_dir))
