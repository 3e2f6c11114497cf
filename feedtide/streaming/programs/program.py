"""Base classes for the five core programs."""

from abc import abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from feedtide.storage import cached
from feedtide.streaming.job import JobFolders, StreamJob
from feedtide.streaming.supervision import run_concurrently
from feedtide.streaming.windows import WindowPublisher

# Batch interval, in seconds of arrival time, for the programs that list posts.
BATCH_SECONDS = 5


class Program(StreamJob):
    """A job that can run standalone or share a single read of the feed with other programs."""

    @abstractmethod
    def handled(self, batch_id: int) -> DataFrame:
        """Return counts ``n`` of the records processed in the micro-batch.

        Each count has an ``arrived_at`` within the minute in which its records arrived.
        """


class ProgramGroup(StreamJob):
    """Reads each micro-batch once and fans it out to multiple ``programs``.

    A single checkpoint tracks the source offsets, so all programs resume from the same position
    after a restart.
    """

    def __init__(self, folders: JobFolders, programs: Mapping[str, StreamJob]):
        super().__init__(folders)
        self.programs = dict(programs)

    def windows(self) -> list[WindowPublisher]:
        return [
            publisher
            for program in self.programs.values()
            for publisher in program.windows()
        ]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write_tasks = [
                partial(program.write, program.prepare(batch), batch_id)
                for program in self.programs.values()
            ]
            run_concurrently(batch.sparkSession, write_tasks)
