"""Load API responses into Bronze, partitioned by extract date with one JSON page per line.

Response bodies are parsed once and stored once. A rerun rewrites only the files that contain the
feeds being replaced.
"""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.concurrency import run_concurrently
from snaplake.functions import json
from snaplake.functions.dates import as_date
from snaplake.operators import pagination
from snaplake.operators.pagination import (
    CONTENT_STATS_COLUMNS,
    EXTRACT_KEYS,
    HTTP_OK,
    PAGE_KEYS,
    REQUEST_KEYS,
)
from snaplake.operators.records import with_parsed_page
from snaplake.operators.skew import lookup_join
from snaplake.operators.snapshots import filter_by_date, distinct_dates
from snaplake.sources.dated import DatedTable, PartitionListing
from snaplake.sources.files import staged
from snaplake.sources.raw import BronzeTable

# How a load handles existing lines in a partition whose feed is unknown.
UntrackedLinesPolicy = Literal["refuse", "keep", "replace"]


class UnlistedLinesError(ValueError):
    """Raised when a partition has lines of unknown origin that a load could duplicate or lose."""


def page_table(spark: SparkSession, root: str) -> DatedTable:
    """Return the Parquet table of raw pages, which stores each line with its request keys."""
    schema = StructType.fromDDL(
        "feed_id bigint, page bigint, attempt bigint, line string"
    )
    return DatedTable(spark, root, "extract_date", schema)


def land_pages(
    meta: DataFrame,
    responses: DataFrame,
    destination: str,
    extract_date: date | str | None = None,
    collection: Collection = BREWERIES,
    *,
    skip_failed: bool = False,
    unlisted: UntrackedLinesPolicy = "refuse",
) -> DataFrame:
    """Land each feed's pages, stopping at the first missing, failed or empty page.

    Only the first attempt of each page is used. With ``skip_failed``, valid pages after a gap are
    also landed. All dates in the logs are landed unless ``extract_date`` is given. A rerun
    replaces a feed's extract unless it is truncated and has fewer pages than the stored one.
    ``unlisted`` sets the policy for untracked lines, which were written by other means; by
    default they raise :class:`UnlistedLinesError`.

    Returns one row per landed line, with its ``record_count``, ``first_id`` and ``last_id``.
    """
    meta = _filter_by_extract_date(meta, extract_date)
    responses = _filter_by_extract_date(responses, extract_date)
    totals = pagination.get_extract_totals(meta, collection.page_size)
    attempts = pagination.with_page_stats(responses, collection.id_field)
    selected_attempts = staged(
        pagination.select_page_attempts(attempts, *CONTENT_STATS_COLUMNS, retries=False)
    )
    progress = pagination.compute_pagination_progress(totals, selected_attempts)
    if skip_failed:
        pages = pagination.filter_expected_pages(
            selected_attempts.filter(F.col("record_count") > 0), totals
        )
    else:
        pages = pagination.filter_reached_pages(progress, selected_attempts)
    pages = staged(pages)

    bronze = BronzeTable(meta.sparkSession, destination)
    extracts_to_replace = pages.select(*EXTRACT_KEYS)
    if stored_partitions := _list_stored_dates(bronze, meta):
        extracts_to_replace = staged(
            _filter_non_regressing_extracts(
                progress, pages, bronze.manifest(stored_partitions)
            )
        )
        pages = staged(lookup_join(pages, extracts_to_replace, EXTRACT_KEYS))
    _replace_extracts(
        bronze, stored_partitions, extracts_to_replace, pages, responses, unlisted
    )
    return pages.select(*PAGE_KEYS, "record_count", "first_id", "last_id")


def publish_complete_extracts(
    meta: DataFrame,
    responses: DataFrame,
    destination: str,
    extract_date: date | str | None = None,
    collection: Collection = BREWERIES,
    *,
    unlisted: UntrackedLinesPolicy = "refuse",
) -> DataFrame:
    """Land only the extracts in which every page succeeded, on any attempt.

    A feed whose extract fails keeps its previously published data. See :func:`land_pages` for
    ``unlisted``.

    Returns each extract's ``outcome``, ``failed_page``, ``pages_landed`` and ``records_landed``.
    """
    meta = _filter_by_extract_date(meta, extract_date)
    responses = _filter_by_extract_date(responses, extract_date)
    outcomes, pages = _find_complete_extracts(meta, responses, collection)
    published = outcomes.filter(F.col("outcome") == "published").select(*EXTRACT_KEYS)
    bronze = BronzeTable(meta.sparkSession, destination)
    stored_partitions = _list_stored_dates(bronze, published)
    _replace_extracts(bronze, stored_partitions, published, pages, responses, unlisted)

    record_counts = pages.groupBy(*EXTRACT_KEYS).agg(
        F.sum("record_count").alias("records_landed")
    )
    return (
        outcomes.withColumnRenamed("last_page", "pages_landed")
        .join(record_counts, EXTRACT_KEYS, "left")
        .fillna(0, "records_landed")
    )


def repair_extracts(
    meta: DataFrame,
    responses: DataFrame,
    destination: str,
    extract_date: date | str | None = None,
    collection: Collection = BREWERIES,
    *,
    unlisted: UntrackedLinesPolicy = "refuse",
) -> DataFrame:
    """Reload extracts that are truncated or missing a file in Bronze but complete in the logs.

    Other feeds are unchanged, and files that contain only those feeds are not rewritten. The
    repair is idempotent. Returns each repaired extract with its ``pages_gained`` count.
    """
    meta = _filter_by_extract_date(meta, extract_date)
    responses = _filter_by_extract_date(responses, extract_date)
    bronze = BronzeTable(meta.sparkSession, destination)
    _, pages = _find_complete_extracts(meta, responses, collection)
    page_deltas = _count_pages_gained(
        pages, bronze.manifest(_list_stored_dates(bronze, pages))
    )
    repaired = staged(page_deltas.filter(F.col("pages_gained") > 0))
    pages = staged(lookup_join(pages, repaired.select(*EXTRACT_KEYS), EXTRACT_KEYS))
    stored_partitions = _list_stored_dates(bronze, repaired)
    _replace_extracts(
        bronze,
        stored_partitions,
        repaired.select(*EXTRACT_KEYS),
        pages,
        responses,
        unlisted,
    )
    return repaired


def archive_extracts(
    bronze: BronzeTable, before: date | str | None = None
) -> dict[date, int]:
    """Gzip the partitions older than ``before``, which defaults to the latest non-empty date.

    Each partition is committed separately, so a restart resumes with the uncompressed ones and
    archiving is idempotent. Returns the number of files rewritten per date.
    """
    cutoff_date = (
        (bronze.latest_date() or date.min) if before is None else as_date(before)
    )
    dates_to_archive = [day for day in bronze.dates() if day < cutoff_date]
    return dict(
        zip(
            dates_to_archive,
            run_concurrently(bronze.spark, dates_to_archive, bronze.compress),
        )
    )


def build_storage_report(bronze: BronzeTable, id_field: str = "id") -> DataFrame:
    """Count lines, uncompressed bytes, records and distinct ids per date and ``compression``."""
    extension = F.substring_index(F.input_file_name(), ".", -1)
    compression = (
        F.when(extension == "json", "plain")
        .when(extension == "gz", "gzip")
        .otherwise(extension)
    )
    lines = bronze.read().withColumn("compression", compression)
    group_cols = ["extract_date", "compression"]
    records = with_parsed_page(lines, json.build_string_schema([id_field])).select(
        *group_cols,
        F.octet_length("line").alias("bytes"),
        F.posexplode_outer(F.col("objects")[id_field]).alias("pos", "id"),
    )
    is_first_in_line = F.coalesce("pos", F.lit(0)) == 0
    per_id = records.groupBy(*group_cols, "id").agg(
        F.count_if(is_first_in_line).alias("line_count"),
        F.sum(F.when(is_first_in_line, F.col("bytes"))).alias("text_bytes"),
        F.count("pos").alias("record_count"),
    )
    totals = [
        F.sum(name).alias(name) for name in ("line_count", "text_bytes", "record_count")
    ]
    return per_id.groupBy(*group_cols).agg(*totals, F.count("id").alias("id_count"))


def _find_complete_extracts(
    meta: DataFrame, responses: DataFrame, collection: Collection
) -> tuple[DataFrame, DataFrame]:
    """Return each extract's outcome, including retries, and the pages of the complete extracts."""
    attempts = pagination.with_page_stats(responses, collection.id_field)
    selected_attempts = staged(
        pagination.select_page_attempts(attempts, *CONTENT_STATS_COLUMNS, retries=True)
    )
    progress = pagination.compute_pagination_progress(
        pagination.get_extract_totals(meta, collection.page_size), selected_attempts
    )
    stop_reason = F.col("stop_reason")
    last_page = F.col("last_page")
    is_failed = stop_reason.isin("missing", "failed")
    outcome = (
        F.when(stop_reason == "no_total", "no_total")
        .when(is_failed, "failed")
        .otherwise("published")
    )
    outcomes = staged(
        progress.select(
            *EXTRACT_KEYS,
            outcome.alias("outcome"),
            F.when(is_failed, last_page + 1).alias("failed_page"),
            F.when(is_failed, 0).otherwise(last_page).alias("last_page"),
        )
    )
    return outcomes, staged(
        pagination.filter_reached_pages(outcomes, selected_attempts)
    )


def _list_stored_dates(bronze: BronzeTable, df: DataFrame) -> PartitionListing:
    """List the contents of the existing Bronze partitions for the extract dates in ``df``."""
    if not (stored_dates := set(bronze.dates())):
        return {}
    return bronze.listing(
        sorted(stored_dates.intersection(distinct_dates(df, "extract_date")))
    )


def _count_pages_gained(pages: DataFrame, stored_pages: DataFrame) -> DataFrame:
    deltas = pages.select(*EXTRACT_KEYS, F.lit(1).alias("n")).union(
        stored_pages.select(*EXTRACT_KEYS, F.lit(-1))
    )
    return deltas.groupBy(*EXTRACT_KEYS).agg(F.sum("n").alias("pages_gained"))


def _filter_non_regressing_extracts(
    progress: DataFrame, pages: DataFrame, stored_pages: DataFrame
) -> DataFrame:
    """Return the extracts that are complete or have at least as many pages as already stored."""
    is_complete = F.col("stop_reason").isin("none", "empty")
    progress_with_deltas = progress.join(
        _count_pages_gained(pages, stored_pages), EXTRACT_KEYS
    )
    return progress_with_deltas.filter(
        is_complete | (F.col("pages_gained") >= 0)
    ).select(*EXTRACT_KEYS)


def _replace_extracts(
    bronze: BronzeTable,
    stored_partitions: PartitionListing,
    extracts: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    unlisted: UntrackedLinesPolicy,
) -> None:
    """Overwrite ``extracts`` with ``pages``, preserving other feeds in ``stored_partitions``."""
    bodies = responses.filter(F.col("status") == HTTP_OK).select(*REQUEST_KEYS, "body")
    files_to_remove = {}
    for day in stored_partitions if unlisted != "keep" else []:
        files_to_remove[day] = bronze.unlisted(day)
        if files_to_remove[day] and unlisted != "replace":
            raise UnlistedLinesError(
                f"{bronze.folder(day)} holds lines of unknown feeds; say whether to keep or "
                "replace them"
            )

    stale_pages = (
        lookup_join(bronze.manifest(stored_partitions), extracts, EXTRACT_KEYS)
        if stored_partitions
        else None
    )
    for day, file_names in (
        bronze.files_holding(stale_pages) if stored_partitions else {}
    ).items():
        # Rewrite the remaining pages of these files. A null attempt keeps them from matching
        # logged responses to the same requests.
        retained_pages = staged(
            bronze.pages_in(day, file_names).join(stale_pages, PAGE_KEYS, "anti")
        )
        retained_pages = retained_pages.withColumn("attempt", F.lit(None))
        pages = pages.unionByName(retained_pages.select(pages.columns))
        bodies = bodies.union(retained_pages.select(*REQUEST_KEYS, "line"))
        files_to_remove[day] = files_to_remove.get(day, []) + file_names
    for day, file_names in (
        bronze.lost_files_of(extracts, list(stored_partitions))
        if stored_partitions
        else {}
    ).items():
        files_to_remove[day] = files_to_remove.get(day, []) + file_names
    bronze.land(pages, bodies, files_to_remove, based_on=stored_partitions)


def _filter_by_extract_date(
    df: DataFrame, extract_date: date | str | None
) -> DataFrame:
    return (
        df if extract_date is None else filter_by_date(df, extract_date, "extract_date")
    )
