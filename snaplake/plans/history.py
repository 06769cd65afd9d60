"""Tables maintained incrementally by merging snapshots into them."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.operators import changes
from snaplake.operators.snapshots import PROCESS_DATE, filter_by_date, distinct_dates
from snaplake.sources.dated import DatedTable
from snaplake.sources.files import staged_briefly
from snaplake.sources.state import MergeOnReadTable, StateTable


def _add_date_fields(schema: StructType, *names: str) -> StructType:
    return StructType([*schema, *[StructField(name, DateType()) for name in names]])


@dataclass(frozen=True)
class VersionHistory:
    """An SCD Type 2 table with every version of every listing and its validity period.

    Closed versions are immutable and partitioned by ``valid_to``. A merge rewrites only the open
    versions, so its cost scales with the size of the snapshot rather than the history.
    """

    spark: SparkSession
    root: str
    collection: Collection = BREWERIES

    @property
    def _open(self) -> StateTable:
        schema = _add_date_fields(self.collection.schema, "valid_from")
        return StateTable(self.spark, f"{self.root}/open", schema)

    @property
    def _closed(self) -> DatedTable:
        return DatedTable(
            self.spark, f"{self.root}/closed", "valid_to", self._open.schema
        )

    def merged_through(self) -> date | None:
        """Return the date of the latest merged snapshot, or None if none has been merged."""
        version = self._open.version()
        return date.fromordinal(version) if version else None

    def merge(self, snapshots: DataFrame) -> None:
        """Merge the snapshots newer than :meth:`merged_through` and ignore the rest.

        The initial load into an empty table processes all snapshots in one pass.
        """
        fields = self.collection.fields
        key = self.collection.id_field
        watermark = self.merged_through()
        new_dates = [
            day
            for day in distinct_dates(snapshots)
            if watermark is None or day > watermark
        ]
        if new_dates and watermark is None:
            self._store(changes.build_scd2_versions(snapshots, fields, key), new_dates)
            return
        for day in new_dates:
            open_versions = self._open.read()
            snapshot = filter_by_date(snapshots, day)
            self._store(
                changes.merge_scd2_snapshot(open_versions, snapshot, day, fields, key),
                [day],
            )

    def read(self) -> DataFrame:
        watermark = self.merged_through() or date.min
        closed_versions = self._closed.read(
            day for day in self._closed.dates() if day <= watermark
        )
        versions = closed_versions.unionByName(
            self._open.read(), allowMissingColumns=True
        )
        return versions.withColumn("is_current", F.col("valid_to").isNull())

    def _store(self, versions: DataFrame, dates: list[date]) -> None:
        # Readers ignore the newly closed versions until the open versions are also committed.
        with staged_briefly(versions) as staged_versions:
            self._closed.replace(staged_versions, dates)
            self._open.write(
                staged_versions.filter(F.col("valid_to").isNull()),
                dates[-1].toordinal(),
            )


@dataclass(frozen=True)
class CurrentListings:
    """The last known state of every id seen in any snapshot. Ids are never deleted."""

    spark: SparkSession
    root: str
    collection: Collection = BREWERIES

    @property
    def _table(self) -> MergeOnReadTable:
        schema = _add_date_fields(self.collection.schema, "first_seen", "last_seen")
        fields = self.collection.fields
        key = self.collection.id_field
        merge_fn = partial(changes.last_known, fields=fields, key=key)
        return MergeOnReadTable(self.spark, self.root, schema, merge_fn)

    def upsert(self, snapshots: DataFrame) -> None:
        """Upsert snapshots into the table. The operation is idempotent and order-independent."""
        fields = self.collection.fields
        process_date = F.col(PROCESS_DATE)
        self._table.add(
            snapshots.select(
                *fields,
                process_date.alias("first_seen"),
                process_date.alias("last_seen"),
            )
        )

    def read(self) -> DataFrame:
        return changes.flag_active(self._table.read(), self.collection.id_field)
