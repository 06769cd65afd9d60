"""Query input tables, exposed as DataFrames and as layers of a temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from snaplake.collection import BREWERIES
from snaplake.operators import snapshots
from snaplake.sources.dated import DatedTable, write_dated_table
from snaplake.sources.files import scratch_folder
from snaplake.sources.inputs import read_table
from snaplake.sources.raw import BronzeTable, write_bronze_lines

FIELDS = BREWERIES.fields
GOLD_KEYS = BREWERIES.count_by


def read_response_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the logged responses to metadata requests and page requests."""
    return read_table(spark, data_dir, "meta_responses"), page_responses(
        spark, data_dir
    )


def page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_responses")


def read_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_lines")


def read_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_listings")


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the latest snapshot."""
    return snapshots.latest(read_silver_history(spark, data_dir))


def read_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot, deduplicated by id."""
    return snapshots.deduplicate_by_id(read_latest_snapshot(spark, data_dir), FIELDS)


def build_bronze_layer(spark: SparkSession, data_dir: str) -> BronzeTable:
    """Write the raw lines to a temporary date-partitioned JSON table."""
    return write_bronze_lines(
        read_bronze_lines(spark, data_dir), scratch_folder(spark, "bronze")
    )


def build_silver_layer(spark: SparkSession, data_dir: str) -> DatedTable:
    """Write the snapshots to a temporary date-partitioned Parquet table."""
    return write_dated_table(
        read_silver_history(spark, data_dir), scratch_folder(spark, "silver")
    )
