"""Base class and run modes for streaming jobs.

A job consists of one or more Structured Streaming queries (stages) that share an output directory
and a checkpoint directory. It accepts any streaming DataFrame with the required columns and has
three run modes:

* :meth:`StreamJob.start` processes a live feed until stopped.
* :meth:`StreamJob.catch_up` processes all available data and stops. Open windows remain in the
  checkpoint for the next run.
* :meth:`StreamJob.finish` does the same for a feed that has ended, and also flushes the windows
  that are still open.

Every mode resumes from the checkpoint. Spark retries an interrupted micro-batch with the same ID,
and every sink is idempotent per batch ID, which gives exactly-once output.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedtide.session import stream_settings
from feedtide.sources.streams import TableReplay
from feedtide.sources.tables import Tables
from feedtide.storage import Location, cached, new_scratch_location
from feedtide.streaming.supervision import run_concurrently, supervise
from feedtide.streaming.windows import WindowPublisher

# Batch ID used to flush the remaining state when a job finishes. Sorts after all real batch IDs.
FINAL_BATCH_ID = 999_999_999_999

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class JobFolders:
    """A job's output and checkpoint directories."""

    output: Location
    checkpoint: Location

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str, checkpoint_dir: str
    ) -> JobFolders:
        return cls(Location(spark, output_dir), Location(spark, checkpoint_dir))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> JobFolders:
        """Return new paths in shared scratch space, for a run whose result is read immediately."""
        root = new_scratch_location(spark, "job")
        return cls(root / "output", root / "checkpoint")

    def __truediv__(self, name: str) -> JobFolders:
        return JobFolders(self.output / name, self.checkpoint / name)


@dataclass(frozen=True)
class Stage:
    """One streaming query. ``close`` is called with its checkpoint location when the feed ends."""

    name: str
    rows: DataFrame
    write: BatchWriter
    mode: str = "append"
    close: Callable[[Location], None] | None = None


def wrap_stateful_writer(write: BatchWriter) -> BatchWriter:
    """Wrap a stateful query's writer to fully evaluate each micro-batch and skip empty ones.

    Spark only commits state while evaluating the micro-batch, so it must be evaluated in full even
    if the writer skips it as already written.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                write(batch_df, batch_id)

    return materialize_and_write


def build_windowed_stage(
    name: str, windowed_df: DataFrame, write: BatchWriter
) -> Stage:
    """Build a stage that passes each finalized row of a windowed aggregation to ``write`` once.

    The watermark closes windows while the feed runs. Windows still open when it ends are read from
    the state store, so each aggregate's state must equal its final value (count, sum, min or max).
    """

    def flush_open_windows(checkpoint: Location) -> None:
        if (checkpoint / "state").exists():
            write(_read_open_windows(checkpoint, windowed_df.schema), FINAL_BATCH_ID)

    return Stage(
        name, windowed_df, wrap_stateful_writer(write), close=flush_open_windows
    )


class StreamJob(ABC):
    """Base class for all streaming jobs."""

    #: Default trigger interval in seconds for a live feed. Can be overridden in ``start``.
    interval: float = 2
    #: The feed columns that the job reads.
    columns: tuple[str, ...]

    def __init__(self, folders: JobFolders):
        self.folders = folders

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the transformations that are planned with the source and can be pushed down."""
        return feed_df.select(*self.columns)

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent per ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the results written so far from the job's output directory."""

    def stages(self, feed_df: DataFrame) -> list[Stage]:
        """Return the job's stages, one per streaming query."""
        return [Stage("feed", self.prepare(feed_df), self.write)]

    def windows(self) -> list[WindowPublisher]:
        """Return the job's timer-driven window publishers."""
        return []

    def start(
        self, feed_df: DataFrame, interval: float | None = None
    ) -> list[StreamingQuery]:
        """Process ``feed_df`` until the returned queries are stopped.

        A job with window publishers processes its backlog first, to avoid publishing incomplete
        windows.
        """
        seconds = self.interval if interval is None else interval
        self._claim_folders()
        if self.windows():
            self.catch_up(feed_df)
        queries = [
            self._start(stage, processingTime=f"{seconds} seconds")
            for stage in self.stages(feed_df)
        ]
        return queries + [
            _start_heartbeat_query(feed_df.sparkSession, publisher, seconds)
            for publisher in self.windows()
        ]

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data and return :meth:`result`."""
        self._drain(self.stages(feed_df))
        run_concurrently(
            feed_df.sparkSession, [publisher.publish for publisher in self.windows()]
        )
        return self.result()

    def finish(self, feed_df: DataFrame) -> DataFrame:
        """Drain a feed that has ended, flush any open windows and return :meth:`result`."""
        stages = self.stages(feed_df)
        if not self._ended.exists():
            self._drain(stages)
            self._ended.write_text("")
        finalizers = [
            partial(stage.close, self.folders.checkpoint / stage.name)
            for stage in stages
            if stage.close is not None
        ]
        finalizers += [
            partial(publisher.publish, feed_has_ended=True)
            for publisher in self.windows()
        ]
        run_concurrently(feed_df.sparkSession, finalizers)
        return self.result()

    def replay(self, tables: Tables, min_chunks: int = 1) -> DataFrame:
        """Replay the stored ``posts`` table in arrival order and :meth:`finish` the job."""
        with tables.playback("posts", self.columns, min_chunks) as feed_replay:
            return self.play(feed_replay)

    def play(self, feed_replay: TableReplay, *other_replays: TableReplay) -> DataFrame:
        """Process one chunk from each replay at a time, calling :meth:`finish` on the last."""
        while any([replay.advance() for replay in (feed_replay, *other_replays)]):
            self._drain(self.stages(feed_replay.stream))
        return self.finish(feed_replay.stream)

    @property
    def _ended(self) -> Location:
        return self.folders.checkpoint / "ended"

    def _drain(self, stages: list[Stage]) -> None:
        self._claim_folders()
        for stage in stages:
            supervise([self._start(stage, availableNow=True)])

    def _claim_folders(self) -> None:
        """Validate the job's directories and mark the checkpoint as started.

        Reusing a finished checkpoint, or output from another checkpoint, would silently produce
        incorrect results.
        """
        if self._ended.exists():
            raise ValueError(f"the job at {self.folders.checkpoint.path} is finished")
        start_marker = self.folders.checkpoint / "started"
        if not start_marker.exists():
            if self.folders.output.names():
                raise ValueError(
                    f"{self.folders.output.path} was not written from this checkpoint"
                )
            start_marker.write_text(self.folders.output.path)

    def _start(self, stage: Stage, **trigger_options) -> StreamingQuery:
        with stream_settings(stage.rows.sparkSession):
            return (
                stage.rows.writeStream.outputMode(stage.mode)
                .foreachBatch(stage.write)
                .option(
                    "checkpointLocation", (self.folders.checkpoint / stage.name).path
                )
                .trigger(**trigger_options)
                .start()
            )


def _start_heartbeat_query(
    spark: SparkSession, publisher: WindowPublisher, interval: float
) -> StreamingQuery:
    """Start a query that triggers ``publisher`` once per second, even when the feed is idle."""
    ticks_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    with stream_settings(spark):
        return (
            ticks_df.writeStream.foreachBatch(
                lambda *_: publisher.tick(patience=interval)
            )
            .option("checkpointLocation", new_scratch_location(spark, "clock").path)
            .trigger(processingTime="250 milliseconds")
            .start()
        )


def _read_open_windows(checkpoint: Location, schema: StructType) -> DataFrame:
    """Read an aggregation's rows from the state store, using its output column names."""
    state_df = checkpoint.spark.read.format("statestore").load(checkpoint.path)
    # State value fields have no usable names, so map them by position to the last output columns.
    value_schema = schema.toNullable()[-len(state_df.schema["value"].dataType) :]
    key_columns = schema.names[: len(schema) - len(value_schema)]
    renamed_df = state_df.withColumn("value", F.col("value").cast(value_schema))
    return renamed_df.select(*(f"key.{name}" for name in key_columns), "value.*")
