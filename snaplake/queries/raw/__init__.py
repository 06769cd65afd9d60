"""Queries that read and inspect raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.collection import BREWERIES
from snaplake.functions.dates import to_process_date
from snaplake.operators import lines, shapes, snapshots
from snaplake.operators.records import records
from snaplake.queries.tables import FIELDS, build_bronze_layer, read_bronze_lines


def bronze_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw extracts into records with their partition date, flagging corrupt lines."""
    records_df = records(
        build_bronze_layer(spark, data_dir).read(), BREWERIES.schema, keep_corrupt=True
    )
    return records_df.select(
        *FIELDS, "extract_date", F.col("pos").isNull().alias("is_corrupt")
    )


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each extract date from all of its records."""
    return shapes.infer_schema(read_bronze_lines(spark, data_dir))


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's missing required columns and extra columns."""
    report_df = shapes.check_required_columns(
        read_bronze_lines(spark, data_dir), FIELDS
    )
    return report_df.select(
        "feed_id",
        "extract_date",
        "record_count",
        "passed",
        "missing_columns",
        "extra_columns",
    )


def conform_and_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the latest extract to the declared schema and add its process date."""
    latest_df = snapshots.latest(read_bronze_lines(spark, data_dir), "extract_date")
    process_date_col = to_process_date("extract_date").alias("extract_date")
    records_df = records(latest_df, BREWERIES.schema, flag_bad_values=True)
    return records_df.select(
        "feed_id", "line_no", "pos", *FIELDS, process_date_col, "bad_fields"
    )


def extract_dates_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each non-empty extract date, flagging the latest."""
    return lines.compute_extract_sizes(read_bronze_lines(spark, data_dir))


def extract_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of every extract as a sanity check on each feed."""
    preview_columns = ["id", "name", "brewery_type", "country"]
    preview_df = lines.preview_extracts(
        read_bronze_lines(spark, data_dir), preview_columns
    )
    return preview_df.select("feed_id", "extract_date", "pos", *preview_columns)


def page_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings duplicated within a daily extract, e.g. when pages shift during pagination."""
    return lines.find_duplicate_ids(read_bronze_lines(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that are added, removed or change JSON type between a feed's extracts."""
    return shapes.detect_schema_drift(read_bronze_lines(spark, data_dir))


def type_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each required field's source types and how many of its values fail to cast."""
    return shapes.build_conformance_report(
        read_bronze_lines(spark, data_dir), BREWERIES.schema
    )
