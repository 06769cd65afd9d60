"""Queries based on sketches, sampling and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import estimates, learning
from snaplake.queries.tables import (
    read_latest_listings,
    read_latest_snapshot,
    page_responses,
    read_silver_history,
)
from snaplake.sources.dated import write_dated_table
from snaplake.sources.files import scratch_folder
from snaplake.sources.inputs import read_table

PROFILED_COLUMNS = ("name", "phone", "website_url", "postal_code", "city", "country")


def approx_weekly_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time distinct listings per country from stored daily sketches."""
    sketches_df = estimates.build_id_sketches(read_silver_history(spark, data_dir))
    sketch_table = write_dated_table(
        sketches_df.hint("rebalance", "process_date"), scratch_folder(spark, "sketches")
    )
    return estimates.estimate_weekly_distinct_ids(sketch_table.read())


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the listing overlap of each snapshot pair to detect partial or unrelated extracts."""
    return estimates.estimate_snapshot_overlap(read_silver_history(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency for each extract date."""
    return estimates.estimate_latency_quantiles(page_responses(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's heavy hitters, such as placeholder phone numbers or hot locations."""
    return estimates.find_frequent_values(
        read_silver_history(spark, data_dir), PROFILED_COLUMNS
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased sample of five listings per country for manual review."""
    return estimates.stratified_sample(read_latest_snapshot(spark, data_dir))


def brewery_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's type from the others, to impute missing types and flag suspect ones."""
    return learning.predict_types(read_latest_listings(spark, data_dir))


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing pair's match probability, training on the other pairs' verdicts."""
    reviews_df = read_table(spark, data_dir, "match_reviews")
    return learning.score_reviews(reviews_df, read_silver_history(spark, data_dir))
