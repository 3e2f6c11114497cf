"""Recent history of an ordered feed. Each micro-batch is written once and evicted as a unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import scalar
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.storage import Location


class TimeSliceStore:
    """Stores one slice of rows per micro-batch, timestamped by ``at`` in epoch microseconds."""

    def __init__(self, location: Location, schema: str):
        self._saved = BatchFolderSink(location, schema)
        self._newest: dict[int, int | None] = {}

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as this micro-batch's slice and return it as read back from storage."""
        self._saved.write(df, batch_id)
        return self._saved.read(batch_id)

    def newest_before(self, batch_id: int) -> int | None:
        """Return the latest timestamp in earlier micro-batches, or None if there is none."""
        max_timestamps = map(self._newest_of, self._earlier(batch_id))
        return next((max_ts for max_ts in max_timestamps if max_ts is not None), None)

    def before(self, batch_id: int, since: int) -> DataFrame:
        """Return rows of earlier micro-batches at or after ``since``, and evict older slices."""
        retained_ids = []
        for previous_id in self._earlier(batch_id):
            max_ts = self._newest_of(previous_id)
            if max_ts is not None and max_ts < since:
                break
            retained_ids.append(previous_id)
        self._saved.discard_own(before=min(retained_ids, default=batch_id))
        self._newest = {
            previous_id: self._newest[previous_id] for previous_id in retained_ids
        }
        return self._saved.read_many(retained_ids).filter(F.col("at") >= since)

    def _earlier(self, batch_id: int) -> list[int]:
        return [
            saved_id
            for saved_id in reversed(self._saved.batch_ids())
            if saved_id < batch_id
        ]

    def _newest_of(self, batch_id: int) -> int | None:
        if batch_id not in self._newest:
            self._newest[batch_id] = scalar(self._saved.read(batch_id), F.max("at"))
        return self._newest[batch_id]
