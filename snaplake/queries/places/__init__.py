"""Geospatial and entity resolution queries over listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import locations, matching, proximity, regions
from snaplake.plans.places import publish_places
from snaplake.queries.tables import (
    read_latest_listings,
    read_latest_snapshot,
    read_silver_history,
)
from snaplake.sources.dated import DatedTable
from snaplake.sources.files import scratch_folder
from snaplake.sources.inputs import read_table

MIN_DISTRICT_SIZE = 3


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per one-degree grid cell for a density map."""
    return locations.count_by_grid_cell(_read_latest_points(spark, data_dir))


def nearest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geocoded listing's nearest neighbour and count its neighbours within 2 km."""
    return proximity.find_nearest_neighbours(
        _read_latest_points(spark, data_dir), radius_km=2.0
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates with the centre of the listing's city."""
    return locations.impute_coordinates(read_latest_listings(spark, data_dir))


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of at least three listings, linking any two within 500 metres of each other."""
    clusters_df = proximity.cluster_by_distance(
        _read_latest_points(spark, data_dir), radius_km=0.5
    )
    districts_df = clusters_df.filter(F.col("cluster_size") >= MIN_DISTRICT_SIZE)
    return districts_df.toDF("id", "district_id", "district_size")


def service_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geocoded listings into 32 compact regions, ignoring administrative boundaries."""
    return regions.cluster_into_regions(_read_latest_points(spark, data_dir), count=32)


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: listings in the same city with a name edit distance of at most 2."""
    return matching.find_similar_names(read_latest_listings(spark, data_dir))


def approx_similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate listings across all locations by name, street and city."""
    text = F.lower(F.concat_ws(" ", "name", "street", "city"))
    named_df = read_latest_listings(spark, data_dir).dropna(subset="name")
    return matching.find_similar_texts(named_df.select("id", text.alias("text")))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids from all snapshots into places by shared phone numbers and addresses."""
    return matching.cluster_by_contact(read_silver_history(spark, data_dir))


def merged_place_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot's listings into places, recompute Gold and return the places."""
    places_table, _ = _publish_places(spark, data_dir)
    return places_table.read()


def gold_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold counts of the places from :func:`merged_place_records`, by type and country."""
    _, gold_table = _publish_places(spark, data_dir)
    return gold_table.read()


def _read_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.points(read_latest_snapshot(spark, data_dir))


def _publish_places(
    spark: SparkSession, data_dir: str
) -> tuple[DatedTable, DatedTable]:
    reviews_df = read_table(spark, data_dir, "match_reviews")
    output_dir = scratch_folder(spark, "places")
    snapshot_df = read_latest_snapshot(spark, data_dir)
    return publish_places(
        snapshot_df, reviews_df, f"{output_dir}/places", f"{output_dir}/gold"
    )
