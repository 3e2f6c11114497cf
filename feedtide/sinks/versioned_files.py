"""A set of Parquet files updated through atomic, versioned commits."""

import json
import time
from collections import deque
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from feedtide.operators.frames import conformed, empty_dataframe
from feedtide.storage import Location

RETENTION_SECONDS = 30 * 60
ROWS_PER_FILE = 2_000_000


class VersionedFiles:
    """Manages the data files of a single-writer table.

    The manifest ``versions/<n>`` lists the files under ``data`` that make up version ``n``. A
    version is committed by renaming its manifest into place, so readers never see a partial write.

    Files that this instance wrote and later replaced are deleted after ``RETENTION_SECONDS``, which
    gives active readers time to finish. Files from earlier runs are never deleted;
    :meth:`replaced_files` lists them for external cleanup.
    """

    def __init__(self, location: Location, schema: str):
        self.schema = schema
        self._spark = location.spark
        self._data = location / "data"
        self._versions = location / "versions"
        self._own_paths: set[str] = set()
        self._replaced: deque[tuple[float, Location]] = deque()

    def version(self) -> int | None:
        """Return the latest committed version, or None for a new table."""
        return max(map(int, self._versions.names()), default=None)

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        current = self.version()
        return current is not None and current >= version

    def files(self) -> dict[str, int]:
        """Return the current file sizes, oldest first, keyed by path relative to ``data``."""
        current = self.version()
        return (
            {}
            if current is None
            else json.loads((self._versions / str(current)).read_text())
        )

    def scan(self, names: Iterable[str]) -> DataFrame:
        """Read the given data files without merging their rows."""
        paths = [(self._data / name).path for name in names]
        if not paths:
            return empty_dataframe(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def replace(self, old_files: Collection[str], df: DataFrame, version: int) -> None:
        """Commit ``version``, replacing ``old_files`` with new files written from ``df``."""
        previous_manifest = self._versions / str(self.version())
        retained_files = {
            name: size for name, size in self.files().items() if name not in old_files
        }
        self._commit(version, retained_files | self._write(df))
        self._retire([previous_manifest, *(self._data / name for name in old_files)])

    def purge(self) -> None:
        """Immediately delete replaced files this instance wrote. Queries reading them will fail."""
        self._discard_replaced(older_than=0)

    def replaced_files(self) -> list[str]:
        """Return the paths of existing data files that the current version does not reference."""
        all_files = (
            f"{subdir}/{name}"
            for subdir in self._data.names()
            for name in (self._data / subdir).names()
        )
        return [
            (self._data / name).path for name in sorted(all_files - self.files().keys())
        ]

    def _write(self, df: DataFrame) -> dict[str, int]:
        output_dir = self._data.fresh("step")
        writer = conformed(df, self.schema).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.parquet(output_dir.path)
        sizes = {
            (output_dir / name).path: size for name, size in output_dir.sizes().items()
        }
        self._own_paths.update(sizes)
        return {
            path.removeprefix(f"{self._data.path}/"): size
            for path, size in sizes.items()
        }

    def _commit(self, version: int, file_sizes: dict[str, int]) -> None:
        temp_manifest = self._versions.fresh("_unfinished")
        manifest = self._versions / str(version)
        temp_manifest.write_text(json.dumps(file_sizes))
        temp_manifest.publish_as(manifest)
        self._own_paths.add(manifest.path)

    def _retire(self, old_files: Iterable[Location]) -> None:
        now = time.monotonic()
        self._replaced.extend(
            (now, file) for file in old_files if file.path in self._own_paths
        )
        self._discard_replaced(older_than=RETENTION_SECONDS)

    def _discard_replaced(self, older_than: float) -> None:
        while self._replaced and time.monotonic() - self._replaced[0][0] >= older_than:
            _, file = self._replaced.popleft()
            self._own_paths.remove(file.path)
            file.discard()
