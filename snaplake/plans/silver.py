"""Bronze to Silver: one typed Parquet snapshot per process date.

Declared fields have the same types in every partition. Extra keys are preserved through schema
evolution, as described in :mod:`snaplake.sources.evolving`.
"""

import dataclasses
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.concurrency import run_concurrently
from snaplake.functions.dates import EXTRACT_LAG, as_date, date_literal, parse_iso_date
from snaplake.operators.column_check import MissingColumnsError, require_names
from snaplake.operators.lines import LINE_KEYS, find_invalid_lines
from snaplake.operators.ranking import top_n_per_group, with_position
from snaplake.operators.records import records
from snaplake.operators.shapes import ExtractProfile, profile_extracts, line_summaries
from snaplake.operators.snapshots import PROCESS_DATE, distinct_dates
from snaplake.sources.dated import DatedTable
from snaplake.sources.evolving import EXTRA_KEYS_COLUMN, ColumnRegistry, EvolvingTable
from snaplake.sources.files import staged
from snaplake.sources.inputs import create_small_df
from snaplake.sources.raw import (
    BronzeTable,
    resolve_extract_path,
    read_standalone_lines,
)

log = logging.getLogger(__name__)

_POSITION, _TARGET = "_position", "_target_date"
_RESERVED_COLUMNS = (
    PROCESS_DATE,
    "extract_date",
    EXTRA_KEYS_COLUMN,
    _POSITION,
    _TARGET,
)


class CorruptLinesError(ValueError):
    """Raised when an extract contains corrupt lines and ``corrupt_lines="fail"`` is set."""


@dataclasses.dataclass(frozen=True)
class SilverLoader:
    """Loads extracts into the ``silver`` table as snapshots.

    A non-blank line that is not a valid page becomes one all-null row (``corrupt_lines="keep"``),
    is dropped (``"skip"``) or causes its date to be rejected (``"fail"``). ``stamp`` adds an
    ``extract_date`` column set to the process date. The table's first ``key_columns`` extra keys
    are stored as columns and the rest in a map column, which is transparent to readers.
    """

    silver: DatedTable
    collection: Collection = BREWERIES
    check_columns: bool = True
    corrupt_lines: Literal["keep", "skip", "fail"] = "keep"
    stamp: bool = False
    key_columns: int = 200

    def load(self, lines_df: DataFrame, extract_date: date, process_date: date) -> None:
        """Overwrite one snapshot, or raise its validation error before writing anything."""
        _raise_first_rejection(self.load_all(lines_df, {process_date: extract_date}))

    def load_extract(
        self, bronze: BronzeTable, extract_date: date, process_date: date
    ) -> None:
        """Like :meth:`load`, but parse lines only once if the Bronze manifest lists their keys."""
        lines_df = bronze.read([extract_date])
        profiles = None
        if not bronze.unlisted(extract_date):
            manifest_df = bronze.manifest([extract_date]).withColumn(
                "corrupt", F.lit(False)
            )
            profiles = self._profiles(manifest_df, [extract_date])
        _raise_first_rejection(
            self.load_all(lines_df, {process_date: extract_date}, profiles)
        )

    def load_all(
        self,
        lines_df: DataFrame,
        runs: Mapping[date, date],
        profiles: Mapping[date, ExtractProfile] | None = None,
    ) -> dict[date, ValueError]:
        """Load each process date in ``runs`` from its extract date; return the rejected dates."""
        if profiles is None:
            profiles = self.profile(lines_df, sorted(set(runs.values())))
        errors = {
            day: self.problem_with(profiles[extract_date])
            for day, extract_date in runs.items()
        }
        rejected = {day: error for day, error in errors.items() if error is not None}
        for day, error in rejected.items():
            log.warning("The extract of %s is rejected. %s", runs[day], error)
        accepted = {
            day: profiles[runs[day]] for day in sorted(runs.keys() - rejected.keys())
        }

        # Batch dates with the same schema into a single write job.
        column_mapping = self._admit_keys(accepted.values())
        batches = {}
        for day, profile in accepted.items():
            batches.setdefault(self._layout(profile, column_mapping), {})[day] = runs[
                day
            ]
        run_concurrently(
            self.silver.spark,
            batches,
            lambda layout: self._write(lines_df, batches[layout], *layout),
        )
        return rejected

    def profile(
        self, lines_df: DataFrame, dates: Sequence[date]
    ) -> dict[date, ExtractProfile]:
        return self._profiles(line_summaries(lines_df), dates)

    def problem_with(self, profile: ExtractProfile) -> ValueError | None:
        """Return the extract's validation error, or ``None`` if it is valid."""
        try:
            require_names(
                profile.keys, self.collection.fields if self.check_columns else []
            )
        except MissingColumnsError as error:
            return error
        if self.corrupt_lines == "fail" and profile.corrupt_lines:
            return CorruptLinesError(
                f"{profile.corrupt_lines} lines are not JSON pages"
            )
        return None

    @property
    def _registry(self) -> ColumnRegistry:
        return ColumnRegistry(self.silver.spark, self.silver.root)

    def _profiles(
        self, summaries_df: DataFrame, dates: Sequence[date]
    ) -> dict[date, ExtractProfile]:
        known_keys = [*self.collection.fields, *self._registry.columns()]
        return profile_extracts(summaries_df, dates, known_keys, self.key_columns)

    def _further_keys(self, profile: ExtractProfile) -> list[str]:
        return [key for key in profile.keys if key not in self.collection.fields]

    def _admit_keys(self, profiles: Iterable[ExtractProfile]) -> dict[str, str]:
        """Register extra keys one date at a time, so column names do not depend on batching."""
        reserved_names = [*self.collection.fields, *_RESERVED_COLUMNS]
        column_mapping = {}
        for profile in profiles:
            column_mapping = self._registry.admit(
                self._further_keys(profile), reserved_names, self.key_columns
            )
        return column_mapping

    def _layout(
        self, profile: ExtractProfile, column_mapping: Mapping[str, str]
    ) -> tuple[tuple, bool]:
        """Return a date's (key, column) pairs and whether it also needs the map column."""
        extra_keys = set(self._further_keys(profile))
        needs_map = profile.has_more_keys or not extra_keys <= column_mapping.keys()
        return (
            tuple(
                pair
                for pair in column_mapping.items()
                if needs_map or pair[0] in extra_keys
            ),
            needs_map,
        )

    def _write(
        self,
        lines_df: DataFrame,
        runs: Mapping[date, date],
        column_pairs: tuple,
        needs_map: bool,
    ) -> None:
        source_date = F.col("extract_date")
        target_dates = [
            F.when(source_date == date_literal(runs[day]), date_literal(day))
            for day in runs
        ]
        batch_df = lines_df.filter(
            source_date.isin([*map(date_literal, runs.values())])
        )
        records_df = records(
            batch_df.select(
                "line",
                F.explode(F.array_compact(F.array(*target_dates))).alias(_TARGET),
            ),
            self.collection.schema,
            dict(column_pairs),
            keep_corrupt=self.corrupt_lines == "keep",
            position=_POSITION,
            other_keys=EXTRA_KEYS_COLUMN if needs_map else None,
        )
        date_columns = ["extract_date"] * self.stamp + [self.silver.date_column]
        records_df = records_df.withColumns(dict.fromkeys(date_columns, F.col(_TARGET)))
        self.silver.replace(records_df.drop(_POSITION, _TARGET), runs)


def silver_table(
    spark: SparkSession, root: str, collection: Collection = BREWERIES
) -> EvolvingTable:
    """Return the Silver table with its declared schema; use ``all_columns`` to read extra ones."""
    return EvolvingTable(spark, root, PROCESS_DATE, collection.schema)


def map_process_to_extract_dates(extract_dates: Iterable[date]) -> dict[date, date]:
    """Return a mapping from each process date to the extract date that covers it."""
    return {day - EXTRACT_LAG: day for day in extract_dates}


def bronze_to_silver(
    spark: SparkSession,
    source: str,
    destination: str,
    process_date: date | str,
    extract_date: date | str | None = None,
    collection: Collection = BREWERIES,
    **options,
) -> None:
    """Validate an extract's columns and write it as the snapshot for ``process_date``.

    ``source`` is either a single extract's directory or the Bronze root. For the root, the
    ``extract_date`` partition is read, which defaults to the day after ``process_date``.
    ``options`` are passed to :class:`SilverLoader`.
    """
    process_date = as_date(process_date)
    extract_date = (
        process_date + EXTRACT_LAG if extract_date is None else as_date(extract_date)
    )
    loader = SilverLoader(
        silver_table(spark, destination, collection), collection, **options
    )
    if extract := resolve_extract_path(spark, source, extract_date):
        loader.load_extract(*extract, process_date)
    else:
        loader.load(
            read_standalone_lines(spark, source, extract_date),
            extract_date,
            process_date,
        )


def backfill(loader: SilverLoader, lines_df: DataFrame) -> dict[date, str]:
    """Load the missing snapshots and return each date's status: kept, added or rejected.

    Snapshots are written atomically, so a restart only loads the dates that are still missing.
    """
    existing_dates = distinct_dates(loader.silver.read())
    runs = map_process_to_extract_dates(distinct_dates(lines_df, "extract_date"))
    missing_runs = {
        day: extract_date
        for day, extract_date in runs.items()
        if day not in existing_dates
    }
    rejected = loader.load_all(lines_df, missing_runs)
    actions = dict.fromkeys(existing_dates, "kept") | dict.fromkeys(
        missing_runs, "added"
    )
    return actions | dict.fromkeys(rejected, "rejected")


def process_run_requests(
    loader: SilverLoader, lines_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Process run requests in order of ``requested_at`` and ``run_id``.

    Each extract is profiled once, however many runs request it. Runs for the same process date
    execute sequentially, while different dates are written concurrently. The queue stays in
    Spark, and the driver collects only one run per date at a time.

    Returns each run's ``outcome``, ``rows_written`` (counted from the written snapshot) and
    ``is_live`` flag.
    """
    spark = requests_df.sparkSession
    parsed_requests_df = requests_df.withColumn(
        "day", parse_iso_date(F.col(PROCESS_DATE))
    )
    profiles = loader.profile(
        lines_df,
        distinct_dates(parsed_requests_df.dropna(subset="day"), "extract_date"),
    )
    validation_df = create_small_df(
        spark,
        [
            (
                day,
                profile.records + profile.corrupt_lines,
                loader.problem_with(profile) is None,
            )
            for day, profile in profiles.items()
        ],
        "extract_date date, row_count bigint, accepted boolean",
    )
    outcome = (
        F.when(F.col("day").isNull(), "bad_date")
        .when(F.coalesce("row_count", F.lit(0)) == 0, "no_input")
        .when(~F.col("accepted"), "missing_columns")
        .otherwise("written")
    )
    runs_df = parsed_requests_df.join(
        F.broadcast(validation_df), "extract_date", "left"
    ).withColumn("outcome", outcome)

    accepted_df = runs_df.filter(F.col("outcome") == "written")
    queue_df = with_position(accepted_df, ["day", "requested_at", "run_id"])
    position_bounds = (
        queue_df.groupBy("day").agg(F.min("position"), F.max("position")).collect()
    )
    row_counts = {}
    for offset in range(
        max((last - first + 1 for _, first, last in position_bounds), default=0)
    ):
        is_in_batch = F.col("position").isin(
            [
                first + offset
                for _, first, last in position_bounds
                if first + offset <= last
            ]
        )
        batch_runs = dict(
            queue_df.filter(is_in_batch).select("day", "extract_date").collect()
        )
        loader.load_all(lines_df, batch_runs, profiles)
        batch_counts = (
            loader.silver.read(batch_runs).groupBy(PROCESS_DATE).count().collect()
        )
        row_counts |= {(day, batch_runs[day]): count for day, count in batch_counts}

    row_counts_df = create_small_df(
        spark,
        [(*dates, count) for dates, count in row_counts.items()],
        "day date, extract_date date, rows_written bigint",
    )
    is_live = (
        F.col("position")
        .isin([last for _, _, last in position_bounds])
        .alias("is_live")
    )
    processed_df = queue_df.join(row_counts_df, ["day", "extract_date"], "left")
    processed_df = processed_df.select("run_id", "rows_written", is_live)
    report_df = runs_df.select("run_id", "outcome").join(processed_df, "run_id", "left")
    return report_df.fillna({"rows_written": 0, "is_live": False})


def load_with_quarantine(
    loader: SilverLoader, lines_df: DataFrame, quarantine: str
) -> DatedTable:
    """Load valid lines and quarantine invalid ones with their raw text and a ``reason``.

    Both outputs are overwritten for every date in ``lines_df``, even if one of them is empty.
    """
    dates = distinct_dates(lines_df, "extract_date")
    invalid_df = staged(find_invalid_lines(lines_df))
    quarantined_df = lines_df.join(invalid_df, LINE_KEYS)
    quarantine_table = DatedTable(
        lines_df.sparkSession, quarantine, "extract_date", quarantined_df.schema
    )
    quarantine_table.replace(quarantined_df, dates)
    # Invalid lines have no keys that the valid ones lack, so profiling can skip the anti join.
    valid_df = lines_df.join(invalid_df, LINE_KEYS, "anti")
    profiles = loader.profile(lines_df, dates)
    lenient_loader = dataclasses.replace(loader, corrupt_lines="skip")
    _raise_first_rejection(
        lenient_loader.load_all(valid_df, map_process_to_extract_dates(dates), profiles)
    )
    return quarantine_table


def count_extra_column_usage(
    silver: EvolvingTable, declared_schema: StructType
) -> DataFrame:
    """Count non-null values per snapshot for every extra key seen in any snapshot."""
    history_df = silver.read_key_map()
    values_df = history_df.select(
        PROCESS_DATE, F.explode(EXTRA_KEYS_COLUMN).alias("column_name", "value")
    )
    extra_values_df = values_df.filter(
        ~F.lower("column_name").isin([name.lower() for name in declared_schema.names])
    )
    non_null_counts_df = staged(
        extra_values_df.groupBy(PROCESS_DATE, "column_name").agg(
            F.count("value").alias("filled")
        )
    )

    row_counts_df = history_df.groupBy(PROCESS_DATE).agg(
        F.count("*").alias("row_count")
    )
    all_date_counts = row_counts_df.agg(
        F.collect_list(F.struct(PROCESS_DATE, "row_count"))
    ).scalar()
    column_dates_df = (
        non_null_counts_df.select("column_name")
        .distinct()
        .withColumn("dates", all_date_counts)
    )
    return (
        column_dates_df.select("column_name", F.inline("dates"))
        .join(non_null_counts_df, [PROCESS_DATE, "column_name"], "left")
        .select(
            PROCESS_DATE,
            "column_name",
            "row_count",
            F.coalesce("filled", F.lit(0)).alias("filled_count"),
        )
    )


def get_latest_attributes(silver: EvolvingTable, id_field: str = "id") -> DataFrame:
    """Return the latest ``value`` and its snapshot date per id and extra key (``attribute``).

    Null ids and values are ignored. Ties within a snapshot resolve to the smallest value.
    """
    entries = F.explode(EXTRA_KEYS_COLUMN).alias("attribute", "value")
    values_df = silver.read_key_map().select(id_field, entries, PROCESS_DATE).dropna()
    latest_first = [F.desc(PROCESS_DATE), F.asc("value")]
    return top_n_per_group(values_df, [id_field, "attribute"], latest_first, 1).drop(
        "position"
    )


def _raise_first_rejection(rejected: Mapping[date, ValueError]) -> None:
    if rejected:
        raise rejected[min(rejected)]
