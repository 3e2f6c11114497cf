"""Run multiple programs on a single read of the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, period_start
from feedtide.operators.frames import union_all
from feedtide.operators.lexicon import Lexicon
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.tables import Tables
from feedtide.streaming.job import JobFolders
from feedtide.streaming.programs.capture import CaptureJob
from feedtide.streaming.programs.monitor import MonitorJob
from feedtide.streaming.programs.program import ProgramGroup
from feedtide.streaming.programs.scores import ConsoleScoresJob, TrackedScoresJob
from feedtide.streaming.programs.trending import TrendingJob

PROGRAMS = ("monitor", "trending", "scores", "console", "capture")


class SharedFeedJob(ProgramGroup):
    """Runs one or more of the five programs on a single read of the feed.

    Each program writes its usual outputs to a folder named after it. ``handled`` stores processed
    record counts by program and arrival minute.
    """

    columns = ("post_id", "arrived_at", "lang", "text")

    def __init__(
        self,
        folders: JobFolders,
        terms: DataFrame,
        lexicon: Lexicon,
        programs: Sequence[str] = PROGRAMS,
        echo: bool = True,
    ):
        builders = {
            "monitor": lambda job_folders: MonitorJob(job_folders, terms, lexicon),
            "trending": lambda job_folders: TrendingJob(job_folders, terms, echo=echo),
            "scores": lambda job_folders: TrackedScoresJob(job_folders, terms, lexicon),
            "console": lambda job_folders: ConsoleScoresJob(
                job_folders, lexicon, echo=echo
            ),
            "capture": lambda job_folders: CaptureJob(job_folders, terms),
        }
        if not programs or set(programs) - set(builders):
            raise ValueError(f"choose one or more of {', '.join(PROGRAMS)}")
        super().__init__(
            folders, {name: builders[name](folders / name) for name in programs}
        )
        self.handled = BatchFolderSink(
            folders.output / "handled",
            "program STRING, minute_start TIMESTAMP, n BIGINT",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(batch, batch_id)
        minute = period_start("arrived_at", MINUTE)
        program_counts = [
            program.handled(batch_id).withColumns(
                {"program": F.lit(name), "minute_start": minute}
            )
            for name, program in self.programs.items()
        ]
        self.handled.write(
            _sum_per_minute(union_all(*program_counts).filter(F.col("n") > 0)), batch_id
        )

    def result(self) -> DataFrame:
        return _sum_per_minute(self.handled.read())


def _sum_per_minute(counts: DataFrame) -> DataFrame:
    return counts.groupBy("program", "minute_start").agg(F.sum("n").alias("n"))


def shared_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through all five programs and return their processed record counts."""
    tables = Tables(spark, data_dir)
    folders = JobFolders.in_scratch(spark)
    job = SharedFeedJob(
        folders, tables.read("track_terms"), tables.lexicon(), echo=False
    )
    return job.finish(tables.stream("posts"))
