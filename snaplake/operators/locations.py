"""Extraction, grid aggregation and imputation of listing coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.geo import COORDINATE_COLUMNS, is_valid_position
from snaplake.operators.ranking import lower_median
from snaplake.operators.skew import lookup_join
from snaplake.sources.files import staged


def points(snapshot: DataFrame) -> DataFrame:
    """Return one valid position per id, choosing the lowest by latitude, then longitude."""
    valid_rows = snapshot.filter(
        F.col("id").isNotNull() & is_valid_position(*map(F.col, COORDINATE_COLUMNS))
    )
    min_positions = valid_rows.groupBy("id").agg(
        F.min(F.struct(*COORDINATE_COLUMNS)).alias("position")
    )
    return min_positions.select("id", "position.*")


def count_by_grid_cell(positions: DataFrame) -> DataFrame:
    """Count points per one-degree cell. Latitude 90 is clamped to 89; longitude 180 wraps to -180."""
    latitude, longitude = map(F.col, COORDINATE_COLUMNS)
    return positions.groupBy(
        F.least(F.floor(latitude), F.lit(89)).cast("int").alias("lat_cell"),
        F.when(longitude == 180, -180)
        .otherwise(F.floor(longitude))
        .cast("int")
        .alias("lon_cell"),
    ).agg(F.count("*").alias("id_count"))


def impute_coordinates(listings: DataFrame) -> DataFrame:
    """Replace missing or invalid coordinates with city medians, recording the source in ``origin``."""
    city_keys = ["country", "city"]
    is_valid = is_valid_position(*map(F.col, COORDINATE_COLUMNS))
    listings = staged(listings.select("id", *city_keys, *COORDINATE_COLUMNS))
    valid_rows = listings.filter(is_valid).dropna(subset=city_keys)
    axis_values = valid_rows.unpivot(
        ["id", *city_keys], COORDINATE_COLUMNS, "axis", "value"
    )
    axis_medians = lower_median(axis_values, [*city_keys, "axis"], "value", "id")
    city_medians = (
        axis_medians.groupBy(*city_keys).pivot("axis", COORDINATE_COLUMNS).max("value")
    )
    imputed = lookup_join(
        listings.filter(~is_valid).drop(*COORDINATE_COLUMNS),
        city_medians,
        city_keys,
        "left",
    )
    origin = F.when(F.col("latitude").isNotNull(), "city").otherwise("none")
    return (
        listings.filter(is_valid)
        .select("id", *COORDINATE_COLUMNS, F.lit("source").alias("origin"))
        .unionByName(imputed.select("id", *COORDINATE_COLUMNS, origin.alias("origin")))
    )
