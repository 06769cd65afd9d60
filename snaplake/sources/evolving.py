"""Schema evolution for snapshots whose records have any number of extra (undeclared) keys.

Extra keys are stored as JSON text to avoid type conflicts between dates. A registry under
``_columns`` permanently assigns the first keys a Parquet column across all partitions. The rest
are stored in the ``further_keys`` map, since files with thousands of columns are slow to write
and open. This is transparent to readers: every key is read in the same way.
"""

import dataclasses
import json
import threading
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaplake.functions.columns import named
from snaplake.functions.json import JSON_OBJECT_TYPE, build_string_schema
from snaplake.sources import files
from snaplake.sources.dated import DatedTable, Dates

EXTRA_KEYS_COLUMN = "further_keys"
# Column metadata entry that records the source JSON key of an extra column.
SOURCE_KEY_METADATA = "source_key"

_RENAME_LOCK = threading.Lock()


@dataclasses.dataclass(frozen=True)
class EvolvingTable(DatedTable):
    """A date-partitioned table whose ``read`` returns only the declared fields by default."""

    def read(
        self, dates: Dates | None = None, *, all_columns: bool = False
    ) -> DataFrame:
        """Read ``dates``; ``all_columns`` adds a column for each extra key, null where absent.

        If that would make the schema too wide, use :meth:`read_keys` or :meth:`read_key_map`.
        """
        if not all_columns:
            return super().read(dates)
        stored_df = self.read_as_stored(dates)
        keys = list(_map_keys_to_columns(stored_df))
        if EXTRA_KEYS_COLUMN in stored_df.columns:
            map_key_rows = (
                stored_df.select(F.explode(F.map_keys(EXTRA_KEYS_COLUMN)))
                .distinct()
                .collect()
            )
            keys += sorted({key for (key,) in map_key_rows}.difference(keys))
        return self._with_keys(stored_df, keys)

    def read_keys(self, keys: Sequence[str], dates: Dates | None = None) -> DataFrame:
        """Read the declared fields plus one column for each requested extra key."""
        return self._with_keys(self.read_as_stored(dates), list(dict.fromkeys(keys)))

    def read_key_map(self, dates: Dates | None = None) -> DataFrame:
        """Read the declared fields plus all extra keys in ``further_keys``; values may be null."""
        stored_df = self.read_as_stored(dates)
        columns_by_key = _map_keys_to_columns(stored_df)
        map_args = [
            expr
            for key in columns_by_key
            for expr in (F.lit(key), _extra_key_value(stored_df, key))
        ]
        merged_map = F.create_map(*map_args).cast(JSON_OBJECT_TYPE)
        if EXTRA_KEYS_COLUMN in stored_df.columns:
            overflow_map = F.map_filter(
                EXTRA_KEYS_COLUMN, lambda key, _: ~key.isin(list(columns_by_key))
            )
            merged_map = F.coalesce(F.map_concat(merged_map, overflow_map), merged_map)
        return stored_df.withColumn(EXTRA_KEYS_COLUMN, merged_map).drop(
            *map(named, columns_by_key.values())
        )

    def _with_keys(self, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        columns_by_key = _map_keys_to_columns(stored_df)
        registered_columns = ColumnRegistry(self.spark, self.root).columns()
        declared_columns = [
            name
            for name in stored_df.columns
            if name not in (EXTRA_KEYS_COLUMN, *columns_by_key.values())
        ]
        output_names = registered_columns | columns_by_key
        output_names |= column_names(
            set(keys) - output_names.keys(),
            [*stored_df.columns, *output_names.values()],
        )
        extra_columns = [
            _extra_key_value(stored_df, key).alias(
                output_names[key], metadata={SOURCE_KEY_METADATA: key}
            )
            for key in keys
            if key in columns_by_key
        ]
        if overflow_keys := [key for key in keys if key not in columns_by_key]:
            fields = [
                StructField(
                    output_names[key], StringType(), True, {SOURCE_KEY_METADATA: key}
                )
                for key in overflow_keys
            ]
            map_json = (
                F.to_json(EXTRA_KEYS_COLUMN)
                if EXTRA_KEYS_COLUMN in stored_df.columns
                else F.lit("{}")
            )
            # Extract all keys in a single pass over the map; the cast renames fields by position.
            parsed_struct = F.from_json(
                map_json, build_string_schema(overflow_keys)
            ).cast(StructType(fields))
            extra_columns.append(F.inline(F.array(parsed_struct)))
        return stored_df.select(*map(named, declared_columns), *extra_columns)


@dataclasses.dataclass(frozen=True)
class ColumnRegistry:
    """Append-only registry of the extra keys that have a column in the table at ``root``."""

    spark: SparkSession
    root: str

    def columns(self) -> dict[str, str]:
        """Map each registered key to its column name."""
        return self._newest()[1]

    def admit(
        self, keys: Sequence[str], reserved_names: Iterable[str], limit: int
    ) -> dict[str, str]:
        """Register columns for ``keys`` in order, up to ``limit`` in total; return all columns.

        Uses optimistic concurrency: a new version is committed by a single rename. If two jobs
        commit the same version, one succeeds and the other retries on top of it. Across separate
        applications, this requires a file system with atomic renames.
        """
        while True:
            version, columns_by_key = self._newest()
            new_keys = [key for key in keys if key not in columns_by_key][
                : max(limit - len(columns_by_key), 0)
            ]
            if not new_keys:
                return columns_by_key
            columns_by_key |= column_names(
                new_keys, [*reserved_names, *columns_by_key.values()]
            )
            staging_dir = files.ManagedFolder(
                self.spark, f"{self.root}/_columns", "draft"
            )
            files.write_text(
                self.spark, f"{staging_dir.path}/keys.json", json.dumps(columns_by_key)
            )
            try:
                with _RENAME_LOCK:
                    files.move(
                        self.spark,
                        staging_dir.path,
                        f"{self.root}/_columns/{version + 1}",
                    )
            except FileExistsError:
                staging_dir.remove()

    def _newest(self) -> tuple[int, dict[str, str]]:
        names = files.list_folder(self.spark, f"{self.root}/_columns")
        version = max((int(name) for name in names if name.isdecimal()), default=0)
        path = f"{self.root}/_columns/{version}/keys.json"
        return version, json.loads(files.read_text(self.spark, path)) if version else {}


def column_names(keys: Iterable[str], reserved_names: Iterable[str]) -> dict[str, str]:
    """Assign a column name to each extra key.

    A key is used as is unless it is empty or collides (case-insensitively, as in Spark) with one
    of ``reserved_names`` or with another key. In that case, its CRC32 hash is added as a suffix.
    """
    used_names = {name.lower() for name in [*reserved_names, ""]}
    columns_by_key = {}
    for key in sorted(keys):
        columns_by_key[key] = (
            f"{key}_{zlib.crc32(key.encode()):08x}"
            if key.lower() in used_names
            else key
        )
        used_names.add(columns_by_key[key].lower())
    return columns_by_key


def _map_keys_to_columns(stored_df: DataFrame) -> dict[str, str]:
    return {
        field.metadata[SOURCE_KEY_METADATA]: field.name
        for field in stored_df.schema
        if SOURCE_KEY_METADATA in field.metadata
    }


def _extra_key_value(stored_df: DataFrame, key: str) -> Column:
    """Read a key's column, falling back to the map for partitions written with a lower limit."""
    value = named(_map_keys_to_columns(stored_df)[key])
    return (
        F.coalesce(value, F.col(EXTRA_KEYS_COLUMN)[key])
        if EXTRA_KEYS_COLUMN in stored_df.columns
        else value
    )
