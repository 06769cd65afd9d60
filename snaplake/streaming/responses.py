"""Streaming jobs that consume the API response logs.

A request may be logged twice, arbitrarily far apart. Deduplicating in Spark's state store would
require unbounded state, so these jobs keep their state in date-partitioned Parquet tables. Each
micro-batch only appends files, and recomputes only the affected windows or extracts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.functions.columns import ceil_div
from snaplake.operators import pagination, traffic
from snaplake.operators.pagination import EXTRACT_KEYS, PAGE_KEYS, REQUEST_KEYS
from snaplake.operators.ranking import top_n_per_group
from snaplake.operators.snapshots import distinct_dates
from snaplake.plans.bronze import page_table
from snaplake.plans.maintenance import compact
from snaplake.sources.dated import DatedTable
from snaplake.sources.files import list_folder, staged_briefly
from snaplake.sources.state import MergeOnReadTable

MAX_LOG_FILES = 1000
_ROWS_PER_LOG_FILE = 20_000_000


@dataclass(frozen=True)
class PageLanding:
    """Stores each page's valid response with the lowest attempt, partitioned by extract date.

    Writes are append-only. A page superseded by a lower attempt is filtered out by
    :meth:`read`, but stays in storage until :meth:`drop_overtaken` is run for its date.
    """

    spark: SparkSession
    root: str

    def writers(self, responses: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pages": responses.writeStream.foreachBatch(
                lambda batch, _: self.apply(batch)
            )
        }

    def apply(self, responses: DataFrame) -> None:
        table = page_table(responses.sparkSession, self.root)
        stored_df = table.read(distinct_dates(responses, "extract_date"))
        valid_df = pagination.with_record_summary(responses).filter(
            F.col("record_count") > 0
        )
        candidates_df = valid_df.groupBy(*PAGE_KEYS).agg(
            F.min("attempt").alias("attempt")
        )
        matched_df = candidates_df.join(
            stored_df.select(*PAGE_KEYS, F.col("attempt").alias("stored")), PAGE_KEYS
        )
        redundant_df = matched_df.filter(F.col("stored") <= F.col("attempt"))
        with staged_briefly(
            candidates_df.join(redundant_df, PAGE_KEYS, "anti")
        ) as inserts_df:
            table.append(pagination.with_line(inserts_df, responses))

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        pages = page_table(self.spark, self.root).read(dates)
        attempts = pages.groupBy(*PAGE_KEYS).agg(
            F.array_sort(F.collect_set("attempt")).alias("all")
        )
        superseded_attempt = F.explode(F.slice("all", 2, F.size("all"))).alias(
            "attempt"
        )
        return pages.join(
            attempts.select(*PAGE_KEYS, superseded_attempt), REQUEST_KEYS, "anti"
        ).select(*pages.columns)

    def drop_overtaken(self, dates: Iterable[date]) -> None:
        """Rewrite the given date partitions with one row per page. The stream must be stopped."""
        dates = list(dates)
        page_table(self.spark, self.root).replace(self.read(dates), dates)


@dataclass(frozen=True)
class ExtractProgressTracker:
    """Tracks how many of each extract's expected pages have arrived, and when it completed."""

    spark: SparkSession
    root: str
    collection: Collection = BREWERIES

    def writers(
        self, meta: DataFrame, responses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        totals = pagination.with_total(meta).dropna(subset="total")
        pages = pagination.with_record_summary(responses).dropna(subset="record_count")
        arrivals = totals.select(
            *EXTRACT_KEYS, "attempt", "logged_at", "total"
        ).unionByName(
            pages.select(*EXTRACT_KEYS, "attempt", "logged_at", "page"),
            allowMissingColumns=True,
        )
        return {
            "progress": arrivals.writeStream.foreachBatch(
                lambda batch, _: self.apply(batch)
            )
        }

    def apply(self, arrivals: DataFrame) -> None:
        with staged_briefly(arrivals) as batch:
            self._update(
                _append_and_read_matching(
                    batch, f"{self.root}/_arrivals", "extract_date", "feed_id"
                )
            )

    def _update(self, history_df: DataFrame) -> None:
        expected_pages = ceil_div(
            F.min_by("total", "attempt"), self.collection.page_size
        )
        totals = (
            history_df.dropna(subset="total")
            .groupBy(*EXTRACT_KEYS)
            .agg(
                expected_pages.alias("due_pages"),
                F.min_by("logged_at", "attempt").alias("sized_at"),
                F.min("attempt").alias("sized_by"),
            )
        )
        pages = (
            history_df.dropna(subset="page")
            .groupBy(*PAGE_KEYS)
            .agg(F.min("logged_at").alias("arrival"))
        )
        arrival_stats = (
            pagination.filter_expected_pages(pages, totals)
            .groupBy(*EXTRACT_KEYS)
            .agg(
                F.count("*").alias("arrived_pages"),
                F.max("arrival").alias("last_arrival"),
            )
        )
        is_complete = F.col("arrived_pages") == F.col("due_pages")
        progress = totals.join(arrival_stats, EXTRACT_KEYS, "left").select(
            *EXTRACT_KEYS,
            "sized_by",
            "due_pages",
            F.coalesce("arrived_pages", F.lit(0)).alias("arrived_pages"),
            F.when(is_complete, F.greatest("sized_at", "last_arrival")).alias(
                "completed_at"
            ),
        )
        self._table.add(progress)

    def read(self) -> DataFrame:
        progress = self._table.read().filter(F.col("due_pages") > 0)
        return progress.select(
            "feed_id", "due_pages", "arrived_pages", "completed_at", "extract_date"
        )

    @property
    def _table(self) -> MergeOnReadTable:
        """State table that resolves to the latest progress row per extract.

        New data can only lower ``sized_by``, add pages, or make ``completed_at`` earlier, so
        these columns identify the latest row.
        """
        schema = StructType.fromDDL(
            "extract_date date, feed_id bigint, sized_by bigint, due_pages bigint, "
            "arrived_pages bigint, completed_at timestamp_ntz"
        )
        latest_first = [
            F.asc("sized_by"),
            F.desc("arrived_pages"),
            F.asc("completed_at"),
        ]
        merge_fn = partial(_first_per_group, keys=EXTRACT_KEYS, order_by=latest_first)
        return MergeOnReadTable(self.spark, self.root, schema, merge_fn)


@dataclass(frozen=True)
class ErrorRateMonitor:
    """Tracks failure rates in tumbling windows of request time, updating them for late data."""

    spark: SparkSession
    root: str
    minutes: int = 10

    def writers(self, responses: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "windows": responses.writeStream.foreachBatch(
                lambda batch, _: self.apply(batch)
            )
        }

    def apply(self, responses: DataFrame) -> None:
        requests = traffic.get_request_outcomes(responses, "requested_at")
        window_start = F.window("requested_at", f"{self.minutes} minutes")["start"]
        requests = requests.withColumns(
            {"slot": window_start, "day": F.col("requested_at").cast("date")}
        )
        with staged_briefly(requests) as batch:
            history_df = _append_and_read_matching(
                batch, f"{self.root}/_requests", "day", "slot"
            )
            self._table.add(
                traffic.count_errors_by_window(
                    history_df.drop("slot").distinct(), self.minutes
                )
            )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> MergeOnReadTable:
        """State table that resolves to the latest row per window.

        A window's request count never decreases, so the row with the highest count is the latest.
        """
        ddl = "window_start timestamp_ntz, requests bigint, failures bigint, alert boolean"
        merge_fn = partial(
            _first_per_group, keys=["window_start"], order_by=[F.desc("requests")]
        )
        return MergeOnReadTable(
            self.spark, self.root, StructType.fromDDL(ddl), merge_fn
        )


def _first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_n_per_group(rows, keys, order_by, 1).drop("position")


def _append_and_read_matching(
    batch: DataFrame, root: str, date_column: str, key: str
) -> DataFrame:
    """Append a batch to a log table and return all log rows matching it on date and ``key``.

    Files are sorted by the key, so Parquet min/max statistics can skip data outside the batch's
    key range. Every batch adds small files, so partitions with too many files are compacted.
    """
    log_table = DatedTable(batch.sparkSession, root, date_column, batch.schema)
    log_table.append(batch.sortWithinPartitions(date_column, key))
    key_ranges = batch.groupBy(date_column).agg(
        *(agg_fn(key).cast("string") for agg_fn in (F.min, F.max))
    )
    key_ranges = key_ranges.collect()
    dates = [day for day, _, _ in key_ranges]
    dates_to_compact = [
        day
        for day in dates
        if len(list_folder(log_table.spark, log_table.folder(day))) > MAX_LOG_FILES
    ]
    if dates_to_compact:
        compact(log_table, _ROWS_PER_LOG_FILE, dates_to_compact)

    def read_key_range(day: date, *bounds: str) -> DataFrame:
        low, high = (F.lit(bound).cast(batch.schema[key].dataType) for bound in bounds)
        return log_table.read([day]).filter(F.col(key).between(low, high))

    candidates_df = reduce(
        DataFrame.unionByName, starmap(read_key_range, key_ranges), log_table.read([])
    )
    return candidates_df.join(
        batch.select(date_column, key), [date_column, key], "semi"
    )
