"""Snapshot table maintenance: compaction, retention and partitioning by location."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaplake.functions.columns import ceil_div, floor_div, named
from snaplake.functions.text import folder_key, null_if_empty
from snaplake.operators.snapshots import PROCESS_DATE, with_retention_action
from snaplake.sources import files
from snaplake.sources.dated import DatedTable
from snaplake.sources.inputs import create_small_df
from snaplake.sources.state import StateTable

MAX_ROWS_PER_FILE = 1_000_000


def count_rows_per_file(df: DataFrame, date_column: str = PROCESS_DATE) -> DataFrame:
    """Return the row count (``rows``) per date and input ``_file`` of a file-based DataFrame."""
    with_file_df = df.select(date_column, F.input_file_name().alias("_file"))
    return with_file_df.groupBy(date_column, "_file").agg(F.count("*").alias("rows"))


def compact(
    table: DatedTable,
    max_rows: int = MAX_ROWS_PER_FILE,
    dates: Iterable[date] | None = None,
) -> None:
    """Compact each partition into the fewest files of at most ``max_rows`` rows each.

    ``dates`` defaults to all partitions; those already compacted are skipped. Rows are numbered
    by file offset and row index, which avoids a sort. Equal-sized ranges of row numbers are then
    distributed across tasks, so a large partition is written in parallel.

    Concurrent writes are safe. If another job modifies a partition that is being compacted, the
    compaction fails and no rows are lost.
    """
    dates = None if dates is None else list(dates)
    table.settle(*(table.dates() if dates is None else dates))
    date_column = table.date_column
    min_file_count = ceil_div(F.sum("rows"), max_rows)
    needs_compaction = (F.count("*") > min_file_count) | (F.max("rows") > max_rows)
    partitions_df = (
        count_rows_per_file(table.read(dates), date_column)
        .groupBy(date_column)
        .agg(needs_compaction.alias("due"))
    )
    dates_to_compact = [
        row[date_column] for row in partitions_df.filter("due").collect()
    ]
    if not dates_to_compact:
        return

    base_listing = table.listing(dates_to_compact)
    stored_df = table.read_as_stored(dates_to_compact)
    file_window = Window.partitionBy(date_column).orderBy("_file")
    file_offset = F.sum("rows").over(file_window) - F.col("rows")
    offsets_df = count_rows_per_file(stored_df, date_column).select(
        date_column, "_file", file_offset.alias("_offset")
    )
    metadata_columns = {
        "_file": F.input_file_name(),
        "_row": F.col("_metadata.row_index"),
    }
    target_file_index = floor_div(F.col("_offset") + F.col("_row"), max_rows)
    indexed_df = stored_df.withColumns(metadata_columns).join(
        files.staged(offsets_df), [date_column, "_file"]
    )
    compacted_df = indexed_df.repartition(date_column, target_file_index).drop(
        "_file", "_row", "_offset"
    )
    table.replace(
        compacted_df,
        dates_to_compact,
        based_on=base_listing,
        maxRecordsPerFile=max_rows,
    )


def apply_retention(
    table: DatedTable, archive_path: str, recent_days: int = 7
) -> DataFrame:
    """Retain recent snapshots and the last one of each earlier week, and archive the rest.

    Dropped partitions are moved under ``archive_path``, so a wrong policy can be reverted;
    expiring the archive is left to the storage layer. Archiving a date that is already in the
    archive raises an error. Retained partitions are not modified.

    Returns each snapshot's ``action`` and its ``rows_before``.
    """
    table.recover()
    row_counts_df = (
        table.read().groupBy(PROCESS_DATE).agg(F.count("*").alias("rows_before"))
    )
    plan_df = with_retention_action(row_counts_df, recent_days)
    plan_rows = plan_df.collect()
    archive_table = DatedTable(table.spark, archive_path)
    for day in (row[PROCESS_DATE] for row in plan_rows if row.action == "drop"):
        files.move(table.spark, table.folder(day), archive_table.folder(day))
    return create_small_df(table.spark, plan_rows, plan_df.schema)


def diff_reruns(table: DatedTable) -> DataFrame:
    """Count the rows kept, removed and added by the latest rerun of each overwritten partition.

    Rows are compared on all columns, and duplicates are counted. Partitions without a previous
    version are not read.
    """
    date_column = table.date_column
    previous_versions = {
        day: version for day in table.dates() if (version := table.earlier_version(day))
    }
    new_df = table.read(previous_versions)
    old_df = reduce(
        DataFrame.union,
        (previous_versions[day].read([day]) for day in previous_versions),
        table.read([]),
    )
    combined_df = old_df.withColumn("_is_old", F.lit(True)).union(
        new_df.withColumn("_is_old", F.lit(False))
    )
    occurrences_df = combined_df.groupBy(*map(named, new_df.columns)).agg(
        F.count_if("_is_old").alias("_old"), F.count_if(~F.col("_is_old")).alias("_new")
    )
    unchanged_count = F.sum(F.least("_old", "_new"))
    return occurrences_df.groupBy(date_column).agg(
        unchanged_count.alias("rows_kept"),
        (F.sum("_old") - unchanged_count).alias("rows_removed"),
        (F.sum("_new") - unchanged_count).alias("rows_added"),
    )


def roll_back(table: DatedTable, day: date | str) -> None:
    """Restore a Silver or Gold partition's previous version. A second call undoes the rollback."""
    table.settle(day)
    base_listing = table.listing([day])
    previous_version = table.earlier_version(day)
    if previous_version is None:
        raise FileNotFoundError(f"No earlier version of {table.folder(day)} is kept")
    table.replace(previous_version.read_as_stored([day]), [day], based_on=base_listing)


@dataclass(frozen=True)
class LocationPartitionedTable:
    """A single snapshot partitioned by ``column``.

    Raw values can be too long for a directory name or differ only in case, so the partition key
    is derived and the original value stays in the data files. Empty values are stored as null.
    """

    spark: SparkSession
    root: str
    schema: StructType
    column: str = "country"

    @property
    def _key(self) -> str:
        return f"{self.column}_key"

    def write(self, snapshot_df: DataFrame) -> None:
        """Overwrite the table. Readers see the previous version until the write completes.

        The rebalance hint splits a skewed partition across several tasks.
        """
        df = snapshot_df.withColumn(self.column, null_if_empty(F.col(self.column)))
        df = df.withColumn(self._key, folder_key(F.col(self.column)))
        self._table.write(df.hint("rebalance", self._key))

    def read(self) -> DataFrame:
        return self._table.read().drop(self._key)

    def read_one(self, value: str | None) -> DataFrame:
        """Return the rows for ``value``, scanning only its partition."""
        partition_key = folder_key(F.lit(value or None).cast("string"))
        return (
            self._table.read().filter(F.col(self._key) == partition_key).drop(self._key)
        )

    @property
    def _table(self) -> StateTable:
        schema = StructType([*self.schema, StructField(self._key, StringType())])
        return StateTable(self.spark, self.root, schema, partition_by=(self._key,))
