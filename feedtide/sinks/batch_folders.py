"""Append-only sinks that write one folder per micro-batch."""

from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import conformed, empty_dataframe
from feedtide.storage import Location

_BATCH_PREFIX = "batch="


class BatchFolderSink:
    """A table stored as one ``batch=<id>`` folder per micro-batch.

    Each micro-batch is written to a hidden staging folder and then renamed, so readers never see a
    partial write. If Spark replays a micro-batch after a failure, the existing folder is kept.
    """

    file_format = "parquet"

    def __init__(
        self, location: Location, schema: str, partition_by: Sequence[str] = ()
    ):
        self.location = location
        self.schema = schema
        self._partition_by = list(partition_by)
        self._own_ids: deque[int] = deque()

    def folder(self, batch_id: int) -> Location:
        return self.location / f"{_BATCH_PREFIX}{batch_id:012d}"

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed micro-batches, in order."""
        return [int(name.removeprefix(_BATCH_PREFIX)) for name in self.location.names()]

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the micro-batch unless it already exists. Return True if it was written."""
        target = self.folder(batch_id)
        if target.exists():
            return False
        df = conformed(df, self.schema)
        if self._partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *self._partition_by)
        staging = self.location.fresh("_unfinished")
        df.write.format(self.file_format).partitionBy(self._partition_by).save(
            staging.path
        )
        staging.publish_as(target)
        self._own_ids.append(batch_id)
        return True

    def discard_own(self, before: int) -> None:
        """Delete the micro-batches written by this instance whose ID is less than ``before``."""
        while self._own_ids and self._own_ids[0] < before:
            self.folder(self._own_ids.popleft()).discard()

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one micro-batch, or all of them if ``batch_id`` is None."""
        source = self.location if batch_id is None else self.folder(batch_id)
        return self._scan([source] if source.exists() else [])

    def read_many(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given micro-batches, which must already be committed."""
        return self._scan([self.folder(batch_id) for batch_id in batch_ids])

    def _scan(self, sources: list[Location]) -> DataFrame:
        spark = self.location.spark
        if not sources:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.format(self.file_format).schema(self.schema)
        reader = reader.options(lineSep="\n", basePath=self.location.path)
        return conformed(reader.load([source.path for source in sources]), self.schema)


class PublicationLog(BatchFolderSink):
    """A sink that allows republishing a key. The row with the highest ``publication`` is current."""

    def __init__(self, location: Location, schema: str, keys: Sequence[str]):
        super().__init__(location, f"{schema}, publication BIGINT")
        self._keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        return super().write(df.withColumn("publication", F.lit(batch_id)), batch_id)

    def latest(self) -> DataFrame:
        """Return the latest published row for each key."""
        df = self.read()
        value_cols = [name for name in df.columns[:-1] if name not in self._keys]
        latest_values = [
            F.max_by(name, "publication").alias(name) for name in value_cols
        ]
        return df.groupBy(*self._keys).agg(*latest_values).select(*df.columns[:-1])


class TextFolderSink(BatchFolderSink):
    """A batch folder sink for UTF-8 text, with each record terminated by a line feed."""

    file_format = "text"

    def __init__(self, location: Location):
        super().__init__(location, "value STRING")

    def write_lines(
        self,
        df: DataFrame,
        line: Column | str,
        batch_id: int,
        order_by: Sequence[Column | str] = (),
        echo: bool = False,
    ) -> None:
        """Write ``line`` for each row. With ``order_by``, file names follow that sort order.

        ``echo`` also prints each file in turn. It is intended for reports whose size depends on the
        time range they cover rather than on the number of posts.
        """
        ordered = df.orderBy(*order_by) if order_by else df
        lines = ordered.select(F.coalesce(line, F.lit("")).alias("value"))
        if self.write(lines, batch_id) and echo:
            for name in self.folder(batch_id).names():
                print((self.folder(batch_id) / name).read_text(), end="", flush=True)
