"""Queries that replay tables through streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import build_string_schema
from snaplake.operators.records import with_parsed_page
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.queries.tables import (
    FIELDS,
    GOLD_KEYS,
    page_responses,
    read_bronze_lines,
    read_response_logs,
    read_silver_history,
)
from snaplake.sources.files import scratch_folder
from snaplake.streaming.listings import GoldUpdater, ListingRegistry, SilverAppender
from snaplake.streaming.responses import (
    ErrorRateMonitor,
    ExtractProgressTracker,
    PageLanding,
)
from snaplake.streaming.runner import replay_tables


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses as they arrive, deduplicating to one valid response per page."""
    job = PageLanding(spark, scratch_folder(spark, "bronze"))
    pages_df = with_parsed_page(
        replay_tables(job, page_responses(spark, data_dir)), build_string_schema(["id"])
    )
    return pages_df.select(
        "feed_id",
        "extract_date",
        "page",
        "attempt",
        F.size("objects").alias("record_count"),
        F.get("objects", 0)["id"].alias("first_id"),
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into Silver as files arrive, with exactly-once semantics."""
    lake_dir = scratch_folder(spark, "lake")
    job = SilverAppender(spark, f"{lake_dir}/silver", f"{lake_dir}/quarantine")
    silver_df = replay_tables(job, read_bronze_lines(spark, data_dir))
    return silver_df.select(PROCESS_DATE, "feed_id", "line_no", "pos", *FIELDS)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each snapshot's counts incrementally as rows arrive, flagging the latest snapshot."""
    job = GoldUpdater(spark, scratch_folder(spark, "gold"))
    gold_df = replay_tables(
        job, read_silver_history(spark, data_dir).select(PROCESS_DATE, *GOLD_KEYS)
    )
    return gold_df.select(PROCESS_DATE, *GOLD_KEYS, "count", "is_latest")


def stream_extract_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each extract has received all its pages so that downstream stages can start."""
    job = ExtractProgressTracker(spark, scratch_folder(spark, "progress"))
    progress_df = replay_tables(job, *read_response_logs(spark, data_dir))
    return progress_df.select(
        "feed_id", "extract_date", "due_pages", "arrived_pages", "completed_at"
    )


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the error rate of page requests in ten-minute windows."""
    job = ErrorRateMonitor(spark, scratch_folder(spark, "windows"))
    return replay_tables(job, page_responses(spark, data_dir))


def stream_listing_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live registry of every listing in the raw pages, ahead of the daily batch run."""
    job = ListingRegistry(spark, scratch_folder(spark, "registry"))
    return replay_tables(job, read_bronze_lines(spark, data_dir))
