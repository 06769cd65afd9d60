"""Date-partitioned tables, the storage layout of Bronze, Silver and Gold.

Every change goes through :mod:`snaplake.sources.commits`. Rows are written once and writes are
atomic: after an interruption, readers see either the old or the new state of all affected dates.
"""

import dataclasses
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from snaplake.functions.dates import as_date, date_literal
from snaplake.sources import commits, files
from snaplake.sources.commits import Write
from snaplake.sources.inputs import create_empty_df

Dates = Iterable[date | str]
# File names per partition, used by a later write to detect concurrent modifications.
PartitionListing = dict[date, set[str]]
# Only Spark's DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclasses.dataclass(frozen=True)
class DatedTable:
    """A table partitioned as ``<root>/<date_column>=yyyy-mm-dd/``; the files omit the date.

    With a ``schema`` (the date column is implied), reads skip schema inference and a table without
    partitions reads as empty. Tables that must commit atomically together set ``commit_root`` to a
    common parent directory.
    """

    spark: SparkSession
    root: str
    date_column: str = "process_date"
    schema: StructType | None = None
    file_format: str = "parquet"
    commit_root: str | None = None

    def folder(self, day: date | str) -> str:
        return f"{self.root}/{self.date_column}={as_date(day)}"

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, including empty partitions."""
        return self._dates(self._unfinished())

    def contents(self, day: date | str) -> dict[str, str]:
        """Map each file name in a partition to its path."""
        return commits.contents(self.spark, self.folder(day), self._unfinished())

    def listing(self, dates: Dates) -> PartitionListing:
        """List the files in these partitions. Call before reading the rows a write is based on."""
        pending_writes = self._unfinished()
        return {
            day: set(commits.contents(self.spark, self.folder(day), pending_writes))
            for day in map(as_date, dates)
        }

    def read(
        self, dates: Dates | None = None, *, all_columns: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the ``dates`` partitions without listing any others.

        ``all_columns`` merges the schemas of all files instead of relying on a single schema.
        """
        return (
            self.read_as_stored(dates)
            if all_columns
            else self._scan(dates, self.schema)
        )

    def read_as_stored(self, dates: Dates | None = None) -> DataFrame:
        """Read with the merged physical schema of the files, for jobs that rewrite them."""
        return self._scan(dates, None, mergeSchema=True)

    def row_counts(self) -> DataFrame:
        """Return each non-empty partition's ``row_count``. For Parquet, only footers are read."""
        table = dataclasses.replace(
            self, spark=_clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)
        )
        counts_df = (
            table.read().groupBy(self.date_column).agg(F.count("*").alias("row_count"))
        )
        return counts_df.filter(F.col("row_count") > 0)

    def latest_date(
        self, as_of: date | str | None = None, matching: Column | None = None
    ) -> date | None:
        """Return the latest date up to ``as_of`` with a row that satisfies ``matching``, if given.

        Partitions are checked newest first, so those older than the result are never listed.
        """
        max_date = date.max if as_of is None else as_date(as_of)
        for day in reversed(self.dates()):
            if day <= max_date and self._probe(day, matching):
                return day
        return None

    def latest(self, as_of: date | str | None = None) -> DataFrame:
        """Read all rows of the :meth:`latest_date` partition."""
        latest_date = self.latest_date(as_of)
        return self.read([] if latest_date is None else [latest_date])

    def earlier_version(self, day: date | str) -> "DatedTable | None":
        """Return a table of the files replaced by a partition's last overwrite, if retained."""
        commit_root = self.commit_root or self.root
        folder = self.folder(day)
        for version in reversed(
            files.list_folder(self.spark, f"{commit_root}/{commits.REPLACED}")
        ):
            write = Write(self.spark, commit_root, version, {}, version=version)
            if files.exists(self.spark, write.old(folder)):
                return dataclasses.replace(
                    self, root=write.old(self.root), commit_root=None
                )
        return None

    def append(self, df: DataFrame, **options) -> None:
        """Append rows. ``options`` are passed to the ``DataFrameWriter``."""
        with self.writing() as write:
            self._save(df, write.new(self.root), **options)
            for day in self._dates_under(write.new(self.root)):
                write.swap(self.folder(day), [])

    def replace(
        self,
        df: DataFrame,
        dates: Dates = (),
        *,
        based_on: PartitionListing | None = None,
        **options,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``dates``.

        ``df`` may be derived from the partitions it overwrites. Pass their :meth:`listing` as
        ``based_on`` to raise ``ConflictError`` instead of overwriting a concurrent write.
        """
        dates = list(map(as_date, dates))
        with self.writing() as write:
            self._save(df, write.new(self.root), **options)
            self.supersede(write, dates, df.schema)
            for day, file_names in (based_on or {}).items():
                write.rely_on(self.folder(day), file_names)

    def replace_date(self, df: DataFrame, day: date | str) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty."""
        self.replace(df.withColumn(self.date_column, date_literal(day)), [day])

    def writing(self) -> AbstractContextManager[Write]:
        return commits.writing(self.spark, self.commit_root or self.root)

    def supersede(
        self, write: Write, dates: Iterable[date], schema: StructType
    ) -> None:
        """Mark the partitions staged in ``write`` for overwrite; truncate the other ``dates``."""
        staged_dates = set(self._dates_under(write.new(self.root)))
        empty_dates = set(dates) - staged_dates
        for day in staged_dates | (
            empty_dates and empty_dates.intersection(self.dates())
        ):
            if day not in staged_dates:
                self._save_nothing(schema, write.new(self.folder(day)))
            write.take_over(self.folder(day))

    def recover(self) -> None:
        """Complete interrupted writes. Requires exclusive access to the table."""
        commits.recover(self.spark, self.commit_root or self.root)

    def settle(self, *dates: date | str) -> None:
        """Like :meth:`recover`, but limited to ``dates`` and safe alongside concurrent writes."""
        commits.settle(
            self.spark, self.commit_root or self.root, list(map(self.folder, dates))
        )

    def _unfinished(self) -> list[Write]:
        return commits.unfinished(self.spark, self.commit_root or self.root)

    def _dates(self, pending_writes: list[Write]) -> list[date]:
        roots = [*(write.new(self.root) for write in pending_writes), self.root]
        return sorted({day for root in roots for day in self._dates_under(root)})

    def _dates_under(self, root: str) -> list[date]:
        prefix = f"{self.date_column}="
        names = files.list_folder(self.spark, root)
        return [
            as_date(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def _scan(
        self, dates: Dates | None, schema: StructType | None, **options
    ) -> DataFrame:
        pending_writes = self._unfinished()
        partition_dates, paths_by_root = set(self._dates(pending_writes)), {}
        pending_folders = {
            folder for write in pending_writes for folder in write.folders()
        }
        for day in sorted(
            partition_dates
            if dates is None
            else partition_dates.intersection(map(as_date, dates))
        ):
            folder = self.folder(day)
            if folder not in pending_folders:
                paths_by_root.setdefault(self.root, []).append(folder)
                continue
            for name, path in commits.contents(
                self.spark, folder, pending_writes
            ).items():
                if not files.is_hidden(name):
                    base_path = path.rsplit("/", 2)[0]
                    paths_by_root.setdefault(base_path, []).append(
                        files.escape_glob(path)
                    )
        if not paths_by_root:
            return self._empty()
        if dates is None and not pending_writes:
            # A streaming sink's commit log is honoured only when its root is read.
            paths_by_root = {self.root: [self.root]}

        def read_root(root: str) -> DataFrame:
            reader = self.spark.read.format(self.file_format).options(
                basePath=root, **options
            )
            if schema is not None:
                reader = reader.schema(self._dated(schema))
            return reader.load(paths_by_root[root])

        dfs = map(read_root, paths_by_root)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _probe(self, day: date, matching: Column | None) -> bool:
        """Check if a partition has a matching row. Unfiltered, one Parquet footer usually suffices."""
        if matching is not None:
            return not self.read([day]).filter(matching).isEmpty()
        partition_df = self._scan([day], StructType())
        if self.file_format != "parquet":
            return not partition_df.isEmpty()
        return any(
            files.has_parquet_rows(self.spark, uri) for uri in partition_df.inputFiles()
        )

    def _save(self, df: DataFrame, root: str, **options) -> None:
        dated_df = df.filter(F.col(self.date_column).isNotNull())
        writer = dated_df.write.options(**files.NO_SUCCESS_MARKER_OPTIONS, **options)
        writer.save(root, self.file_format, "append", self.date_column)

    def _save_nothing(self, schema: StructType, folder: str) -> None:
        """Write a zero-row file so that readers can still infer the schema."""
        create_empty_df(self.spark, schema).drop(self.date_column).write.save(
            folder, self.file_format
        )

    def _dated(self, schema: StructType) -> StructType:
        data_fields = [field for field in schema if field.name != self.date_column]
        return StructType([*data_fields, StructField(self.date_column, DateType())])

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(
                f"No {self.date_column} folder to read under {self.root}"
            )
        return create_empty_df(self.spark, self._dated(self.schema))


def write_dated_table(
    df: DataFrame, root: str, date_column: str = "process_date"
) -> DatedTable:
    """Write ``df`` as a date-partitioned Parquet table, dropping rows with a null date.

    The write does not shuffle, which suits input that is roughly ordered by date. Otherwise pass
    ``df.hint("rebalance", date_column)``, or every task writes a small file to every partition.
    """
    table = DatedTable(df.sparkSession, root, date_column, df.schema)
    table.replace(df)
    return table


def _clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides that must not affect jobs in other threads."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | conf_overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
