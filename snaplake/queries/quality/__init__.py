"""Data cleaning and data quality queries for Silver."""

from pyspark.sql import DataFrame, SparkSession

from snaplake.collection import BREWERIES
from snaplake.operators import quality, snapshots
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.plans import curation
from snaplake.queries.tables import (
    FIELDS,
    read_latest_snapshot,
    read_bronze_lines,
    read_silver_history,
)
from snaplake.sources.files import scratch_folder


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot with normalised text, types, phone numbers and coordinates."""
    snapshot_df = read_latest_snapshot(spark, data_dir)
    destination = scratch_folder(spark, "clean")
    return curation.publish_cleaned_snapshots(snapshot_df, destination).read()


def listing_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every snapshot and return the quarantined rows with their violations."""
    history_df = read_silver_history(spark, data_dir)
    destination = scratch_folder(spark, "gate")
    _, quarantine = curation.quality_gate(history_df, destination)
    return quarantine.read().select(PROCESS_DATE, "id", "name", "violations")


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot by id, reporting the number of copies and versions per id."""
    return snapshots.deduplicate_with_counts(
        read_silver_history(spark, data_dir), FIELDS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per snapshot: null, blank and distinct counts and maximum length."""
    return quality.profile_columns(
        read_silver_history(spark, data_dir), BREWERIES.schema
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract date with its corresponding Silver snapshot by rows and ids."""
    return quality.reconcile_extracts(
        read_bronze_lines(spark, data_dir), read_silver_history(spark, data_dir)
    )
