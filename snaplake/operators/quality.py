"""Clean, validate and profile snapshots, and reconcile them against their raw extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from snaplake.functions.columns import join_matching_names
from snaplake.functions.dates import to_process_date
from snaplake.functions.geo import is_valid_position
from snaplake.functions.text import (
    normalize_nfc,
    extract_digits,
    is_blank,
    null_if_empty,
    normalize_whitespace,
)
from snaplake.operators.records import records
from snaplake.operators.skew import lookup_join
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.sources.files import staged

REQUIRED_TEXT_RULES = {
    "no_id": "id",
    "no_name": "name",
    "no_type": "brewery_type",
    "no_country": "country",
}


def clean_listings(df: DataFrame, untouched: Sequence[str] = ()) -> DataFrame:
    """Normalize each row's text, brewery type, phone number and coordinates. Idempotent."""
    text_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in untouched
    ]
    text_exprs = {
        name: normalize_whitespace(normalize_nfc(F.col(name))) for name in text_columns
    }
    # Lowercasing can make a letter composable with a combining accent, so NFC is reapplied.
    text_exprs |= {
        "brewery_type": F.lower(text_exprs["brewery_type"]),
        "phone": extract_digits("phone"),
    }
    normalized = df.withColumns(text_exprs).withColumn(
        "brewery_type", normalize_nfc(F.col("brewery_type"))
    )
    has_valid_coords = is_valid_position(F.col("latitude"), F.col("longitude"))
    return normalized.withColumns(
        {name: null_if_empty(F.col(name)) for name in text_columns}
        | {
            name: F.when(has_valid_coords, F.col(name))
            for name in ("latitude", "longitude")
        }
    )


def with_violations(history: DataFrame) -> DataFrame:
    """Add ``violations``, a comma-separated list of failed rules that is empty for valid rows."""
    key = [PROCESS_DATE, "id"]
    duplicate_keys = (
        history.dropna(subset="id").groupBy(*key).count().filter(F.col("count") > 1)
    )
    joined = lookup_join(
        history, staged(duplicate_keys.toDF(*key, "_copies")), key, "left"
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_no_coords = latitude.isNull() & longitude.isNull()
    rules = {rule: is_blank(F.col(name)) for rule, name in REQUIRED_TEXT_RULES.items()}
    rules["bad_coordinates"] = ~has_no_coords & ~is_valid_position(latitude, longitude)
    rules["repeated_id"] = F.col("_copies").isNotNull()
    return joined.select(
        *history.columns, join_matching_names(rules.items()).alias("violations")
    )


def profile_columns(history: DataFrame, schema: StructType) -> DataFrame:
    """Compute null, blank and exact distinct counts and max text length per snapshot and column."""

    def cast_to_string(field: StructField) -> Column:
        value = F.col(field.name)
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0 if isinstance(field.dataType, NumericType) else value
        return value.cast("string").alias(field.name)

    value_counts = (
        history.select(PROCESS_DATE, *[cast_to_string(field) for field in schema])
        .unpivot(PROCESS_DATE, schema.names, "column_name", "value")
        .groupBy(PROCESS_DATE, "column_name", "value")
        .count()
    )
    text_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    text_value = F.when(F.col("column_name").isin(text_columns), F.col("value"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy(PROCESS_DATE, "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(F.col("value").isNull()).alias("null_count"),
        count_rows_where(F.trim(text_value) == "").alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length(text_value)).alias("max_length"),
    )


def build_date_inventory(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each date in the data's range as stored (Silver), pending (Bronze) or missing."""
    silver_counts = history.groupBy(PROCESS_DATE).agg(F.count("*").alias("silver_rows"))
    bronze_counts = lines.groupBy(
        to_process_date("extract_date").alias(PROCESS_DATE)
    ).agg(F.count("*").alias("bronze_line_count"))
    layer_counts = silver_counts.unionByName(bronze_counts, allowMissingColumns=True)
    date_range = layer_counts.agg(
        F.sequence(F.min(PROCESS_DATE), F.max(PROCESS_DATE)).alias("days")
    )
    count_columns = ["silver_rows", "bronze_line_count"]
    status = (
        F.when(F.col("silver_rows") > 0, "stored")
        .when(F.col("bronze_line_count") > 0, "pending")
        .otherwise("missing")
    )
    return (
        date_range.select(F.explode("days").alias(PROCESS_DATE))
        .unionByName(layer_counts, allowMissingColumns=True)
        .groupBy(PROCESS_DATE)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns])
        .withColumn("day_status", status)
    )


def reconcile_extracts(
    lines: DataFrame, history: DataFrame, key: str = "id"
) -> DataFrame:
    """Compare each extract date's Bronze row count and ids with those of its Silver snapshot."""
    dates = lines.select("extract_date").distinct()
    id_schema = StructType([StructField(key, StringType())])
    bronze = records(lines.select("extract_date", "line"), id_schema, keep_corrupt=True)
    date_mapping = dates.withColumn(PROCESS_DATE, to_process_date("extract_date"))
    silver = history.join(F.broadcast(date_mapping), PROCESS_DATE)

    def select_layer_ids(df: DataFrame, layer: str) -> DataFrame:
        return df.select(
            "extract_date", F.col(key).cast("string"), F.lit(layer).alias("layer")
        )

    id_counts = (
        select_layer_ids(bronze, "bronze")
        .unionByName(select_layer_ids(silver, "silver"))
        .unionByName(dates, allowMissingColumns=True)
        .groupBy("extract_date", key)
        .agg(
            *[
                F.count_if(F.col("layer") == layer).alias(layer)
                for layer in ("bronze", "silver")
            ]
        )
    )
    has_id = F.col(key).isNotNull()
    in_bronze = F.col("bronze") > 0
    in_silver = F.col("silver") > 0
    totals = id_counts.groupBy("extract_date").agg(
        F.sum("bronze").alias("bronze_rows"),
        F.sum("silver").alias("silver_rows"),
        F.count_if(has_id & in_bronze & in_silver).alias("ids_in_both"),
        F.count_if(has_id & ~in_silver).alias("ids_only_bronze"),
        F.count_if(has_id & ~in_bronze).alias("ids_only_silver"),
    )
    ids_match = F.col("ids_only_bronze") + F.col("ids_only_silver") == 0
    return totals.withColumn(
        "in_sync", ids_match & (F.col("bronze_rows") == F.col("silver_rows"))
    )
