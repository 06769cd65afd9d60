"""Queries that track how listings change across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import changes
from snaplake.operators.snapshots import PROCESS_DATE, distinct_dates
from snaplake.plans.history import CurrentListings, VersionHistory
from snaplake.queries.tables import FIELDS, read_silver_history
from snaplake.sources.files import scratch_folder


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed in each snapshot."""
    return changes.build_change_feed(read_silver_history(spark, data_dir), FIELDS)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history from earlier snapshots, then merge the latest as a daily run would."""
    history_df = read_silver_history(spark, data_dir)
    table = VersionHistory(spark, scratch_folder(spark, "history"))
    dates = distinct_dates(history_df)
    for batch_dates in (dates[:-1], dates[-1:]):
        table.merge(history_df.filter(F.col(PROCESS_DATE).isin(batch_dates)))
    return table.read()


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots by id in three batches, with the oldest snapshot arriving late."""
    history_df = read_silver_history(spark, data_dir)
    table = CurrentListings(spark, scratch_folder(spark, "current"))
    dates = distinct_dates(history_df)
    late_dates, on_time_dates = dates[:1], dates[1:]
    for batch_dates in (on_time_dates[:-1], on_time_dates[-1:], late_dates):
        table.upsert(history_df.filter(F.col(PROCESS_DATE).isin(batch_dates)))
    return table.read()


def listing_presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that disappear and reappear, which suggests missing pages, not closures."""
    return changes.find_presence_gaps(read_silver_history(spark, data_dir))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between listing types, such as from planning to micro."""
    return changes.count_type_transitions(read_silver_history(spark, data_dir))


def country_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's change between snapshots into additions, removals and moves."""
    return changes.compute_churn(read_silver_history(spark, data_dir))


def relisted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match removed listings to those that replaced them under a new id."""
    return changes.find_relistings(read_silver_history(spark, data_dir), FIELDS)
