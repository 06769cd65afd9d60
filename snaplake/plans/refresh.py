"""The daily refresh: API responses to Bronze, Bronze to Silver, Silver to Gold."""

import logging
import re
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.collection import BREWERIES, Collection
from snaplake.concurrency import run_concurrently
from snaplake.functions import json
from snaplake.functions.dates import EXTRACT_LAG, as_date
from snaplake.operators.column_check import MissingColumnsError
from snaplake.operators.snapshots import PROCESS_DATE, distinct_dates
from snaplake.plans.bronze import land_pages
from snaplake.plans.gold import gold_table, silver_to_gold
from snaplake.plans.silver import SilverLoader, silver_table
from snaplake.sources import commits, files
from snaplake.sources.dated import DatedTable
from snaplake.sources.evolving import EvolvingTable
from snaplake.sources.raw import BronzeTable

log = logging.getLogger(__name__)


class _Abandoned(BaseException):
    """Raised when an earlier date has failed, so retrying the current date cannot succeed."""


@dataclass(frozen=True)
class Lake:
    """The Bronze, Silver and Gold layers of one collection under a root path.

    By default, the layers are stored in ``bronze``, ``silver`` and ``gold``. Setting ``name`` lets
    several collections share the root, using ``Bronze/<name>``, ``Silver/<name>/<table>`` and
    ``Gold/<name>/<table>``; ``table`` defaults to ``<name>_main``.
    """

    spark: SparkSession
    root: str
    collection: Collection = BREWERIES
    name: str | None = None
    table: str | None = None

    def __post_init__(self) -> None:
        if self.table is not None and self.name is None:
            raise ValueError("A table needs the name of its collection")
        for name in (self.name, self.table):
            if name is not None:
                _validate_folder_name(name)

    @property
    def bronze(self) -> BronzeTable:
        folder = f"Bronze/{self.name}" if self.name else "bronze"
        return BronzeTable(self.spark, f"{self.root}/{folder}")

    @property
    def silver(self) -> EvolvingTable:
        return silver_table(self.spark, self._table_folder("Silver"), self.collection)

    @property
    def gold(self) -> DatedTable:
        return gold_table(self.spark, self._table_folder("Gold"), self.collection)

    @property
    def runs(self) -> str:
        """The directory where refresh runs store their stage completion markers."""
        return self._table_folder("_runs")

    def load_silver(self, extract_date: date, process_date: date) -> None:
        loader = SilverLoader(self.silver, self.collection)
        loader.load_extract(self.bronze, extract_date, process_date)

    def publish_gold(self, process_date: date) -> None:
        silver_to_gold(
            self.spark, self.silver.root, self.gold.root, process_date, self.collection
        )

    def refresh_from_lines(
        self, lines_df: DataFrame, extract_date: date | str, process_date: date | str
    ) -> None:
        """Write an extract to Bronze, one page per ``line``, then load Silver and Gold.

        An extract that lacks a required column raises ``MissingColumnsError`` and stays in Bronze.
        """
        extract_date = as_date(extract_date)
        process_date = as_date(process_date)
        self.bronze.replace_date(lines_df.select("line"), extract_date)
        self.load_silver(extract_date, process_date)
        self.publish_gold(process_date)

    def folders(self) -> DataFrame:
        """List each non-empty partition ``folder`` with its row count (record count for Bronze)."""

        def label_partitions(
            layer: str, table: DatedTable, counts_df: DataFrame
        ) -> DataFrame:
            prefix = f"{table.root.removeprefix(f'{self.root}/')}/{table.date_column}="
            folder = F.concat(F.lit(prefix), F.col(table.date_column).cast("string"))
            return counts_df.select(
                F.lit(layer).alias("layer"), folder.alias("folder"), "row_count"
            )

        record_count = F.sum(
            F.array_size(json.page(F.col("line"), json.build_string_schema([])))
        )
        bronze_counts_df = (
            self.bronze.read()
            .groupBy("extract_date")
            .agg(record_count.alias("row_count"))
        )
        return (
            label_partitions(
                "Bronze", self.bronze, bronze_counts_df.filter(F.col("row_count") > 0)
            )
            .unionByName(
                label_partitions("Silver", self.silver, self.silver.row_counts())
            )
            .unionByName(label_partitions("Gold", self.gold, self.gold.row_counts()))
        )

    def inventory(self) -> DataFrame:
        """Count the stored rows and the source records they represent, per layer and partition."""

        def summarize_layer(
            layer: str, table: DatedTable, records_per_row: Column
        ) -> DataFrame:
            group_keys = F.lit(layer).alias("layer"), F.col(table.date_column).alias(
                "folder_date"
            )
            aggregates = F.count("*").alias("row_count"), F.sum(records_per_row).alias(
                "record_count"
            )
            return table.read().groupBy(*group_keys).agg(*aggregates)

        silver_counts_df = self.silver.row_counts().select(
            F.lit("silver").alias("layer"),
            F.col(PROCESS_DATE).alias("folder_date"),
            "row_count",
            F.col("row_count").alias("record_count"),
        )
        return (
            summarize_layer("bronze", self.bronze, F.json_array_length("line"))
            .unionByName(silver_counts_df)
            .unionByName(summarize_layer("gold", self.gold, F.col("count")))
        )

    def _table_folder(self, layer: str) -> str:
        if self.name is None:
            return f"{self.root}/{layer.lower()}"
        return f"{self.root}/{layer}/{self.name}/{self.table or f'{self.name}_main'}"


@dataclass(frozen=True)
class Refresh:
    """A refresh run that can be interrupted at any point and resumed.

    Each completed stage writes a marker under ``_runs/<run_id>``. Restarting with the same
    ``run_id`` resumes at the first stage without one; a new ``run_id`` reprocesses the date.
    Stages are idempotent because each overwrites its whole date partition, so an interrupted
    stage is safe to rerun.

    A failing stage is retried up to ``retries`` times, after which downstream stages do not run.
    Validation errors are not retried, since the same input would be rejected again.
    """

    lake: Lake
    meta: DataFrame
    responses: DataFrame
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    land: Callable[..., DataFrame] = land_pages
    retries: int = 2
    retry_delay_s: float = 60.0

    def __post_init__(self) -> None:
        _validate_folder_name(self.run_id)

    def run_day(
        self, extract_date: date | str, process_date: date | str | None = None
    ) -> None:
        """Refresh all layers for one extract; ``process_date`` defaults to the day before."""
        extract_date = as_date(extract_date)
        snapshot_date = (
            extract_date - EXTRACT_LAG
            if process_date is None
            else as_date(process_date)
        )
        self._run(self._bronze, extract_date)
        self._run(self._silver, extract_date, snapshot_date)
        self._run(self._gold, extract_date, snapshot_date)

    def run_all_days(
        self, extract_dates: Iterable[date] | None = None
    ) -> dict[date, MissingColumnsError]:
        """Refresh every extract date in the logs, oldest first, and return the rejected dates.

        Dates are ingested and transformed concurrently. A snapshot is committed only after all
        earlier dates have finished, so the Gold counts match those of a sequential run.

        Pass ``extract_dates`` if they are already known, to avoid a scan of the logs.
        """
        extract_dates = (
            distinct_dates(self.meta, "extract_date")
            if extract_dates is None
            else sorted(set(extract_dates))
        )
        rejected = {}
        # Future i resolves to whether every date before date i was either loaded or rejected.
        upstream_ok = [Future() for _ in range(len(extract_dates) + 1)]
        upstream_ok[0].set_result(True)

        def refresh_date(index: int) -> None:
            def wait_for_upstream() -> None:
                if not upstream_ok[index].result():
                    raise _Abandoned

            completed = False
            try:
                self._run(self._bronze, extract_dates[index])
                with commits.held_back(wait_for_upstream):
                    self.run_day(extract_dates[index])
                completed = True
            except MissingColumnsError as error:
                rejected[extract_dates[index]], completed = error, True
            finally:
                upstream_ok[index + 1].set_result(
                    completed and upstream_ok[index].result()
                )

        run_concurrently(self.lake.spark, range(len(extract_dates)), refresh_date)
        return rejected

    def _bronze(self, extract_date: date) -> None:
        lake = self.lake
        self.land(
            self.meta, self.responses, lake.bronze.root, extract_date, lake.collection
        )

    def _silver(self, extract_date: date, process_date: date) -> None:
        self.lake.load_silver(extract_date, process_date)

    def _gold(self, _: date, process_date: date) -> None:
        self.lake.publish_gold(process_date)

    def _run(self, stage: Callable[..., None], *dates: date) -> None:
        stage_name = "_".join(map(str, dates)) + stage.__name__
        marker_path = f"{self.lake.runs}/{self.run_id}/{stage_name}"
        retries_left = self.retries
        while not files.exists(self.lake.spark, marker_path):
            try:
                with files.scratch_scope():
                    stage(*dates)
                files.touch(self.lake.spark, marker_path)
            except Exception as error:
                if isinstance(error, ValueError) or not retries_left:
                    raise
                retries_left -= 1
                log.warning(
                    "Stage %s failed and will be tried again: %s", stage_name, error
                )
                time.sleep(self.retry_delay_s)


def _validate_folder_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(f"Not usable as a folder name: {name!r}")
