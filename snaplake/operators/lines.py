"""Reports on raw lines, keyed by feed, extract date and ``line_no``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import json
from snaplake.operators.pagination import EXTRACT_KEYS
from snaplake.operators.records import records, with_parsed_page
from snaplake.sources.files import staged

LINE_KEYS = [*EXTRACT_KEYS, "line_no"]
_EMPTY_RECORD_TYPE = json.build_string_schema([])
_EMPTY_LINE_PATTERN = r"\A[ \t\r\n]*(\[[ \t\r\n]*\][ \t\r\n]*)?\z"


def has_content() -> Column:
    """Check that ``line`` is neither blank nor an empty array, without parsing it."""
    return ~F.col("line").rlike(_EMPTY_LINE_PATTERN)


def filter_non_empty_pages(lines: DataFrame) -> DataFrame:
    """Keep the lines that are non-empty pages and add their ``record_count``."""
    pages = with_parsed_page(lines, _EMPTY_RECORD_TYPE).withColumn(
        "record_count", F.array_size("objects")
    )
    return pages.filter(F.col("record_count") > 0).drop("objects")


def compute_extract_sizes(lines: DataFrame) -> DataFrame:
    """Count feeds, pages and records per non-empty extract date, flagging the last as ``is_latest``."""
    daily_counts = (
        filter_non_empty_pages(lines)
        .groupBy("extract_date")
        .agg(
            F.count_distinct("feed_id").alias("feed_count"),
            F.count("*").alias("page_count"),
            F.sum("record_count").alias("record_total"),
        )
    )
    # The unpartitioned window has only one row per date, and avoids reparsing to find the max date.
    recency_rank = F.row_number().over(Window.orderBy(F.desc("extract_date")))
    return daily_counts.withColumn("is_latest", recency_rank == 1)


def preview_extracts(lines: DataFrame, fields: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` records of each extract's first page as strings, in source order."""
    pages = with_parsed_page(lines, json.build_string_schema(fields)).filter(
        F.size("objects") > 0
    )
    previews = pages.groupBy(*EXTRACT_KEYS).agg(
        F.min_by(F.slice("objects", 1, n), "line_no").alias("head")
    )
    return previews.select(
        *EXTRACT_KEYS, F.posexplode("head").alias("pos", "record")
    ).select(*EXTRACT_KEYS, "pos", "record.*")


def find_duplicate_ids(lines: DataFrame, key: str = "id") -> DataFrame:
    """Find ids duplicated within an extract date, along with the first line containing each."""
    ids = records(lines, json.build_string_schema([key])).dropna(subset=key)
    counts_per_line = ids.groupBy(*LINE_KEYS, key).count()
    return (
        counts_per_line.groupBy("extract_date", key)
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("line_count"),
            F.min("feed_id").alias("first_feed_id"),
            F.min(F.struct("feed_id", "line_no"))["line_no"].alias("first_line_no"),
        )
        .filter(F.col("occurrences") >= 2)
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the key and rejection ``reason`` of every line that must not be loaded.

    Duplicates are detected by digest, so the line text is never shuffled.
    """
    line, objects = F.col("line"), F.col("objects")
    reason = (
        F.when(F.size(objects) > 0, F.lit(None))
        .when(objects.isNotNull(), "empty_page")
        .when(json.is_blank_line(line), "blank")
        .when(json.is_json(line), "not_a_page")
        .otherwise("invalid_json")
    )
    digest = F.unhex(F.sha2(line, 256))
    classified = staged(
        with_parsed_page(lines, _EMPTY_RECORD_TYPE).select(
            *LINE_KEYS, reason.alias("reason"), digest.alias("digest")
        )
    )
    first_occurrences = (
        classified.filter(F.col("reason").isNull())
        .groupBy(*EXTRACT_KEYS, "digest")
        .agg(F.min("line_no").alias("line_no"))
    )
    return classified.join(first_occurrences, LINE_KEYS, "anti").select(
        *LINE_KEYS, F.coalesce("reason", F.lit("repeated_page")).alias("reason")
    )
