"""Negative sentiment alarms per track."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start
from feedtide.functions.text import is_english
from feedtide.operators.frames import union_all
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.tracks import Tracks
from feedtide.sinks.keyed_table import CopyOnWriteTable
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.windows import (
    Publication,
    WindowPublisher,
    sum_counts_by_period,
)

_log = logging.getLogger(__name__)


class SentimentAlarmsJob(StreamJob):
    """Records a row in ``alarms`` each time sentiment in a track's English posts turns negative.

    Only minutes with at least ``min_posts`` posts for the track are evaluated. An alarm is raised
    when the share of negative scores reaches ``raise_threshold`` and cleared when it falls to
    ``clear_threshold``. This hysteresis prevents flapping. Alarms are never retracted, so a backlog
    may be in any order but a live feed must be in arrival order.
    """

    interval = 10
    columns = ("arrived_at", "lang", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        lexicon: Lexicon,
        min_posts: int = 5,
        raise_threshold: float = 0.5,
        clear_threshold: float = 0.25,
    ):
        super().__init__(folders)
        if clear_threshold >= raise_threshold:
            raise ValueError(
                "an alarm must clear at a lower share than it is raised at"
            )
        self._tracks = Tracks(terms)
        self._lexicon = lexicon
        self._min_posts = min_posts
        self._raise_share = raise_threshold
        self._clear_share = clear_threshold
        self._minutes = WindowPublisher(
            folders.checkpoint,
            "track_name STRING, n_negative BIGINT",
            MINUTE,
            MINUTE,
            self._judge,
        )
        self.alarms = CopyOnWriteTable(
            folders.output / "alarms",
            "track_name STRING, raised_minute TIMESTAMP, cleared_minute TIMESTAMP",
            keys=["raised_minute", "track_name"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return super().prepare(feed).filter(is_english())

    def windows(self) -> list[WindowPublisher]:
        return [self._minutes]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        tracked_posts = self._tracks.find_terms(batch).filter(F.size("found") > 0)
        matches = self._tracks.route(self._lexicon.score(tracked_posts))
        count_cols = {"n": F.lit(1), "n_negative": (F.col("score") < 0).cast("int")}
        minute_counts = sum_counts_by_period(
            matches.withColumns(count_cols), MINUTE, "track_name", list(count_cols)
        )
        self._minutes.add(minute_counts, batch_id)

    def _judge(self, publication: Publication) -> None:
        """Evaluate newly closed minutes against the thresholds and upsert alarm state changes."""
        if publication.corrects:
            _log.warning(
                "posts came for minutes that have been judged: the feed is not in order"
            )
        minute_counts = (
            publication.tallies(MINUTE)
            .groupBy("track_name", period_start("arrived_at", MINUTE).alias("minute"))
            .agg(F.sum("n").alias("n"), F.sum("n_negative").alias("n_negative"))
            .filter(F.unix_seconds("minute") + MINUTE > publication.before.through)
        )
        negative_share = F.col("n_negative") / F.col("n")
        alarm_state = F.when(negative_share >= self._raise_share, True).when(
            negative_share <= self._clear_share, False
        )
        minute_states = (
            minute_counts.filter(F.col("n") >= self._min_posts)
            .select("track_name", "minute", alarm_state.alias("raises"))
            .dropna()
        )
        active_alarms = (
            self.alarms.read()
            .filter(F.col("cleared_minute").isNull())
            .select("track_name", F.col("raised_minute").alias("minute"))
            .withColumn("raises", F.lit(True))
        )
        track_window = Window.partitionBy("track_name").orderBy("minute")
        alarms = (
            union_all(active_alarms, minute_states)
            .withColumn("was_raised", F.lag("raises", default=False).over(track_window))
            .filter(F.col("raises") != F.col("was_raised"))
            .withColumn("cleared_minute", F.lead("minute").over(track_window))
            .filter("raises")
            .withColumnRenamed("minute", "raised_minute")
        )
        self.alarms.merge(alarms, publication.number)

    def result(self) -> DataFrame:
        return self.alarms.read()


def stream_mood_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`SentimentAlarmsJob` and return its alarms."""
    tables = Tables(spark, data_dir)
    job = SentimentAlarmsJob(
        JobFolders.in_scratch(spark), tables.read("track_terms"), tables.lexicon()
    )
    return job.finish(tables.stream("posts"))
