"""Queries that ingest paginated collections and audit the resulting extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.collection import BREWERIES
from snaplake.functions.json import build_string_schema
from snaplake.operators import pagination, traffic
from snaplake.operators.records import records, with_parsed_page
from snaplake.operators.skew import lookup_join
from snaplake.plans import bronze
from snaplake.queries.tables import page_responses, read_response_logs
from snaplake.sources.files import scratch_folder, staged
from snaplake.sources.inputs import read_table
from snaplake.sources.raw import BronzeTable


def api_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed into Bronze up to its first failed page; return a row per written line."""
    return bronze.land_pages(
        *read_response_logs(spark, data_dir), scratch_folder(spark, "bronze")
    )


def api_to_bronze_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only complete extracts, so that a partial extract never becomes a snapshot."""
    logs = read_response_logs(spark, data_dir)
    destination = scratch_folder(spark, "bronze")
    return _move_feed_id_first(bronze.publish_complete_extracts(*logs, destination))


def bronze_feed_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest first attempts, then repair feeds completed by retries; return a row per stored line."""
    logs = read_response_logs(spark, data_dir)
    destination = scratch_folder(spark, "bronze")
    bronze.land_pages(*logs, destination)
    repaired_df = bronze.repair_extracts(*logs, destination)
    lines_df = with_parsed_page(
        BronzeTable(spark, destination).pages(), build_string_schema(["id"])
    ).select(
        *pagination.PAGE_KEYS,
        F.size("objects").alias("record_count"),
        F.get("objects", 0)["id"].alias("first_id"),
    )
    joined_df = lookup_join(
        staged(lines_df), repaired_df, pagination.EXTRACT_KEYS, "left"
    )
    return joined_df.withColumn("is_repaired", F.isnotnull("pages_gained")).drop(
        "pages_gained"
    )


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page requests needed to cover each extract's reported total."""
    feeds_df = read_table(spark, data_dir, "feeds")
    return _move_feed_id_first(
        pagination.build_page_manifest(_totals(spark, data_dir), feeds_df, BREWERIES)
    )


def paged_scan_skip_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records with their page and position, skipping failed pages."""
    responses_df = page_responses(spark, data_dir)
    lines_df = pagination.scan_skipping_failures(_totals(spark, data_dir), responses_df)
    return _move_feed_id_first(records(lines_df, BREWERIES.schema))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that still need to be fetched after an interrupted extract."""
    responses_df = page_responses(spark, data_dir)
    return _move_feed_id_first(
        pagination.build_refetch_plan(_totals(spark, data_dir), responses_df)
    )


def extract_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's reported total with what is fetched without retries; explain gaps."""
    responses_df = page_responses(spark, data_dir)
    return _move_feed_id_first(
        pagination.audit_completeness(_totals(spark, data_dir), responses_df)
    )


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's failures, recoveries by retry and p95 latency."""
    return traffic.summarize_feed_health(page_responses(spark, data_dir))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract paused half a second between requests, and report any throttling."""
    return _move_feed_id_first(
        traffic.audit_request_pauses(page_responses(spark, data_dir))
    )


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    meta_df = read_table(spark, data_dir, "meta_responses")
    return pagination.get_extract_totals(meta_df, BREWERIES.page_size)


def _move_feed_id_first(df: DataFrame) -> DataFrame:
    return df.select("feed_id", *[name for name in df.columns if name != "feed_id"])
