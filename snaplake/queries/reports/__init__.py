"""Reporting aggregations that supplement the daily Gold counts."""

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import counts
from snaplake.queries.tables import (
    GOLD_KEYS,
    read_latest_listings,
    read_latest_snapshot,
    read_silver_history,
)


def gold_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each count with the previous snapshot, including added and removed groups."""
    return counts.compare_with_previous_counts(
        read_silver_history(spark, data_dir), GOLD_KEYS
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest snapshot's counts by type at global, country, state and city level."""
    return counts.rollup_by_location(read_latest_snapshot(spark, data_dir))


def gold_standardised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings by standardised type and country, with shares per country."""
    return counts.compute_standardised_counts(read_latest_listings(spark, data_dir))


def country_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts for a dashboard: one row per snapshot and country, one column per main type."""
    return counts.pivot_type_counts(read_silver_history(spark, data_dir))


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the most listings in each country."""
    return counts.get_top_cities(read_latest_snapshot(spark, data_dir))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find website hosts used by multiple listings, which indicate chains or shared platforms."""
    return counts.count_shared_hosts(read_latest_snapshot(spark, data_dir))


def count_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each count, robust to a truncated snapshot, and forecast one week ahead."""
    return counts.forecast_count_trends(read_silver_history(spark, data_dir), GOLD_KEYS)
