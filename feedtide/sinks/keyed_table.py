"""Upserts into plain Parquet, using either copy-on-write or merge-on-read.

Merges are versioned, and a table skips any merge at or below its current version. This makes them
idempotent when Spark retries a micro-batch after a failure.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import conformed, scalar, union_all
from feedtide.operators.joins import broadcast_if_small
from feedtide.sinks.versioned_files import VersionedFiles
from feedtide.storage import Location, cached

SMALL_FILE_BYTES = 1 << 20
COMPACTED_FILE_BYTES = 32 << 20
# A layer is compacted once the newer layers total this many times its size.
COMPACTION_RATIO = 3

# Reduces the union of existing and incoming rows to one row per key.
CombineFn = Callable[[DataFrame], DataFrame]


class CopyOnWriteTable(VersionedFiles):
    """Copy-on-write table: a merge rewrites only small files and files containing a changed key.

    The current files contain exactly one row per key and no superseded rows, and each covers a
    bounded key range. This suits tables whose updates mostly affect recent keys, and tables whose
    content must be physically deleted.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        combine: CombineFn | None = None,
    ):
        """Without ``combine``, updates must be unique per key and overwrite the existing rows."""
        super().__init__(location, schema)
        self._keys = list(keys)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.scan(self.files())

    def merge(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df``, unless the table is already at ``version`` or later."""
        if self.has_reached(version):
            return
        file_sizes = self.files()
        # Always rewrite small files so that they do not accumulate.
        small_files = {
            name for name, size in file_sizes.items() if size < SMALL_FILE_BYTES
        }
        with cached(conformed(updates_df, self.schema)) as updates_df:
            touched_files = self._files_with(
                updates_df, file_sizes.keys() - small_files
            )
            target_df = self.scan(small_files | touched_files)
            if self._combine is None:
                merged_df = target_df.join(
                    updates_df, self._keys, "left_anti"
                ).unionByName(updates_df)
            else:
                merged_df = self._combine(target_df.unionByName(updates_df))
            self.replace(
                small_files | touched_files,
                self._laid_out(merged_df, touched_files),
                version,
            )

    def _laid_out(self, df: DataFrame, touched_files: set[str]) -> DataFrame:
        """Range-partition and sort by key. Keys above those in ``touched_files`` get new files."""
        parts = [df]
        if touched_files:
            leading_key = F.col(self._keys[0])
            is_above_max = (
                leading_key > scalar(self.scan(touched_files), F.max(leading_key))
            ).eqNullSafe(True)
            parts = [df.filter(~is_above_max), df.filter(is_above_max)]
        partitioned = (part.repartitionByRange(*self._keys) for part in parts)
        return union_all(
            *(part.sortWithinPartitions(*self._keys) for part in partitioned)
        )

    def _files_with(self, updates_df: DataFrame, files: set[str]) -> set[str]:
        """Return the subset of ``files`` that contain a key from ``updates_df``."""
        paths_by_name = {basename(path): path for path in files}
        if not paths_by_name:
            return set()
        changed_keys_df = updates_df.select(*self._keys).distinct()
        # The lower bound is pushed down to the scan, which skips files with only older keys.
        leading_key = F.col(self._keys[0])
        touched_files_df = (
            self.scan(paths_by_name.values())
            .filter(leading_key >= updates_df.agg(F.min(leading_key)).scalar())
            .select(*self._keys, F.col("_metadata.file_name"))
            .join(broadcast_if_small(changed_keys_df), self._keys, "left_semi")
            .select("file_name")
            .distinct()
        )
        return {paths_by_name[file_name] for (file_name,) in touched_files_df.collect()}


class MergeOnReadTable(VersionedFiles):
    """Merge-on-read table: a merge appends only the changed keys, as a new layer of files.

    When updates are spread across the key space, copy-on-write would rewrite the whole table on
    every merge. Here, layers are compacted only once newer layers outgrow them. Both the layer
    count and the write amplification grow logarithmically with table size.
    """

    def __init__(self, location: Location, schema: str, combine: CombineFn):
        """``combine`` must give the same result whether applied in one pass or incrementally."""
        super().__init__(location, schema)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the current snapshot, one row per key. Key filters are pushed down to the scan."""
        file_sizes = self.files()
        df = self.scan(file_sizes)
        return (
            conformed(self._combine(df), self.schema)
            if len(_group_files_by_layer(file_sizes)) > 1
            else df
        )

    def merge(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df``, unless the table is already at ``version`` or later."""
        if self.has_reached(version):
            return
        file_sizes = self.files()
        files_to_compact = _select_files_to_compact(file_sizes)
        n_partitions = (
            sum(file_sizes[name] for name in files_to_compact) // COMPACTED_FILE_BYTES
            + 1
        )
        df = (
            self.scan(files_to_compact)
            .coalesce(n_partitions)
            .unionByName(conformed(updates_df, self.schema))
        )
        self.replace(files_to_compact, self._combine(df), version)


def _group_files_by_layer(file_sizes: dict[str, int]) -> list[list[str]]:
    """Group files by the merge that wrote them, oldest first."""
    return [list(names) for _, names in groupby(file_sizes, dirname)]


def _select_files_to_compact(file_sizes: dict[str, int]) -> set[str]:
    """Return the files in the oldest layer due for compaction and in all newer layers."""
    candidates = set(file_sizes)
    newer_bytes = sum(file_sizes.values())
    for layer in _group_files_by_layer(file_sizes):
        layer_bytes = sum(file_sizes[name] for name in layer)
        newer_bytes -= layer_bytes
        if newer_bytes >= COMPACTION_RATIO * layer_bytes:
            break
        candidates -= set(layer)
    return candidates
