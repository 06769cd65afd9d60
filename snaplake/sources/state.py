"""Keyed state tables that are updated incrementally from their previous contents."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake.sources import files
from snaplake.sources.inputs import create_empty_df

_SLOTS = ("blue", "green")
_VERSION_MARKER_PREFIX = "_version-"
_COMPACTED_SIZE_PREFIX = "_size-"


@dataclass(frozen=True)
class StateTable:
    """A Parquet table stored in two alternating (blue/green) folders.

    Each write goes to the inactive folder and is committed atomically with a version marker file.
    An interrupted write leaves either the old rows or the new ones, never a mix.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def folder(self) -> str | None:
        """Return the active folder, or None before the first write."""
        slot = self._live()[1]
        return slot and f"{self.root}/{slot}"

    def version(self) -> int:
        """Return the current version, or 0 before the first write."""
        return self._live()[0]

    def read(self) -> DataFrame:
        """Read the current version. The result is valid during the next write, but not beyond."""
        folder = self.folder()
        if folder is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df`` as ``version``, which defaults to the next version."""
        current_version, active_slot = self._live()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(f"Version {version} is not newer than {current_version}")
        inactive_folder = next(
            f"{self.root}/{slot}" for slot in _SLOTS if slot != active_slot
        )
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            inactive_folder
        )
        files.touch(self.spark, f"{inactive_folder}/{_VERSION_MARKER_PREFIX}{version}")

    def _live(self) -> tuple[int, str | None]:
        committed_versions = [
            (int(name.removeprefix(_VERSION_MARKER_PREFIX)), slot)
            for slot in _SLOTS
            for name in files.list_folder(self.spark, f"{self.root}/{slot}")
            if name.startswith(_VERSION_MARKER_PREFIX)
        ]
        return max(committed_versions, default=(0, None))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table that appends each batch and merges rows by key at read time.

    ``fold`` reduces rows to one per key. It must be insensitive to row order and duplicates, which
    makes an interrupted batch safe to retry. The table is compacted once it has doubled in size or
    accumulated too many files, so the amortized cost of a batch is proportional to its own size.
    """

    spark: SparkSession
    root: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    min_bytes: int = 2**26
    max_files: int = 10_000

    def add(self, batch_df: DataFrame) -> None:
        table = self._table
        folder = table.folder()
        if folder is None:
            return self._store(batch_df)
        self.fold(batch_df).select(*self.schema.names).write.mode("append").parquet(
            folder
        )
        size_markers = [
            name
            for name in files.list_folder(self.spark, folder)
            if name.startswith(_COMPACTED_SIZE_PREFIX)
        ]
        compacted_bytes, compacted_files = (
            map(int, size_markers[0].split("-")[1:]) if size_markers else (0, 0)
        )
        total_bytes, file_count = files.get_folder_size(self.spark, folder)
        if (
            total_bytes > max(2 * compacted_bytes, self.min_bytes)
            or file_count > compacted_files + self.max_files
        ):
            self._store(table.read())

    def read(self) -> DataFrame:
        return self.fold(self._table.read())

    def _store(self, df: DataFrame) -> None:
        self._table.write(self.fold(df))
        folder = self._table.folder()
        total_bytes, file_count = files.get_folder_size(self.spark, folder)
        files.touch(
            self.spark, f"{folder}/{_COMPACTED_SIZE_PREFIX}{total_bytes}-{file_count}"
        )

    @property
    def _table(self) -> StateTable:
        return StateTable(self.spark, self.root, self.schema)
