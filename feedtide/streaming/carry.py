"""Table-backed state carried between micro-batches.

Spark's state store works well for aggregations, but its other stateful operators send all rows for
a key to one task, which stalls on hot keys such as a spamming account or a viral post. Jobs that
rank or scan rows in order keep their state in a table instead, and process it with the same
operators as a batch query.
"""

from pyspark.sql import DataFrame

from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.storage import Location


class BatchStateTable:
    """State snapshots keyed by batch ID, so that a retried batch starts from the same state."""

    def __init__(self, location: Location, schema: str):
        self._saved = BatchFolderSink(location, schema)

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest state saved before ``batch_id``."""
        return self._saved.read(self._previous(batch_id))

    def leave(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Save ``state_df`` for the next micro-batch and return the saved snapshot.

        Only the latest micro-batch can be retried, so snapshots before the previous one can be
        deleted.
        """
        self._saved.write(state_df, batch_id)
        self._saved.discard_own(before=self._previous(batch_id))
        return self._saved.read(batch_id)

    def _previous(self, batch_id: int) -> int:
        return max(
            (saved_id for saved_id in self._saved.batch_ids() if saved_id < batch_id),
            default=-1,
        )
