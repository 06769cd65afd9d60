"""Count aggregations over snapshots. Row counts include duplicates, and null is its own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.text import (
    trim_and_lower,
    extract_host,
    null_if_empty,
    normalize_whitespace,
)
from snaplake.operators.ranking import median, top_n_per_group
from snaplake.operators.skew import lookup_join, force_repartition
from snaplake.operators.snapshots import (
    PROCESS_DATE,
    explode_snapshot_comparisons,
    distinct_dates,
    with_snapshot_calendar,
)
from snaplake.sources.files import staged

LOCATION_LEVELS = {
    "world": [],
    "country": ["country"],
    "state": ["country", "state_province"],
    "city": ["country", "state_province", "city"],
}
MAIN_TYPES = ("micro", "brewpub", "planning", "nano", "regional", "closed")


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per combination of ``keys``. Partial aggregation handles skewed groups."""
    return df.groupBy(*keys).count()


def report_sort_order(keys: Sequence[str]) -> list[Column]:
    """Return the sort order: last key descending, then the others ascending, all nulls last."""
    return [F.desc_nulls_last(keys[-1]), *[F.asc_nulls_last(key) for key in keys[:-1]]]


def forward_fill_daily_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill counts to every calendar day, recording the source as ``snapshot_date``."""
    counts = with_snapshot_calendar(count_by(history, [PROCESS_DATE, *keys]), history)
    last_day = F.coalesce(F.date_sub("next_date", 1), PROCESS_DATE)
    return counts.select(
        F.explode(F.sequence(PROCESS_DATE, last_day)).alias(PROCESS_DATE),
        *keys,
        "count",
        F.col(PROCESS_DATE).alias("snapshot_date"),
    )


def validate_snapshot_sizes(
    history: DataFrame, lookback: int = 3, min_percent: int = 90
) -> DataFrame:
    """Check each snapshot's row count against the maximum of the previous ``lookback`` snapshots.

    ``source_date`` is the latest snapshot that ``passed``, up to and including this one. The
    unpartitioned windows run over only one row per snapshot.
    """
    date_window = Window.orderBy(PROCESS_DATE)
    baseline = F.col("baseline")
    meets_threshold = 100 * F.col("row_count") >= min_percent * baseline
    date_if_passed = F.when(F.col("passed"), F.col(PROCESS_DATE))
    return (
        history.groupBy(PROCESS_DATE)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "baseline", F.max("row_count").over(date_window.rowsBetween(-lookback, -1))
        )
        .withColumn("passed", baseline.isNull() | meets_threshold)
        .withColumn("source_date", F.max(date_if_passed).over(date_window))
    )


def compare_with_previous_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each group's count with the previous snapshot's, treating a missing group as 0."""
    comparisons = explode_snapshot_comparisons(
        count_by(history, [PROCESS_DATE, *keys]), history
    )
    is_previous = F.col("is_previous")
    count = F.col("count")
    return (
        comparisons.groupBy(PROCESS_DATE, *keys, "previous_date")
        .agg(
            F.sum(F.when(is_previous, 0).otherwise(count)).alias("count"),
            F.sum(F.when(is_previous, count).otherwise(0)).alias("previous_count"),
        )
        .withColumn("delta", count - F.col("previous_count"))
    )


def rollup_by_location(snapshot: DataFrame) -> DataFrame:
    """Count by type at each of ``LOCATION_LEVELS``, rolling up pre-aggregated city counts."""
    location_cols = LOCATION_LEVELS["city"]
    city_counts = count_by(snapshot, [*location_cols, "brewery_type"])
    grouping_sets = [[*columns, "brewery_type"] for columns in LOCATION_LEVELS.values()]
    depth = sum(1 - F.grouping(name) for name in location_cols)
    return (
        city_counts.groupingSets(grouping_sets, *location_cols, "brewery_type")
        .agg(
            F.get(F.lit(list(LOCATION_LEVELS)), depth).alias("location_level"),
            F.sum("count").alias("count"),
        )
        .select("location_level", *location_cols, "brewery_type", "count")
    )


def compute_standardised_counts(listings: DataFrame) -> DataFrame:
    """Count listings by type and country, ignoring case and spacing, and add ``country_share``."""
    keys = [
        null_if_empty(F.lower(normalize_whitespace(name))).alias(name)
        for name in ("brewery_type", "country")
    ]
    counts = staged(listings.groupBy(*keys).agg(F.count("*").alias("id_count")))
    keyed_counts = counts.withColumn("place", F.coalesce("country", F.lit("")))
    totals = keyed_counts.groupBy("place").agg(F.sum("id_count").alias("total"))
    return lookup_join(keyed_counts, totals, ["place"]).select(
        *counts.columns, (F.col("id_count") / F.col("total")).alias("country_share")
    )


def pivot_type_counts(
    history: DataFrame, types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Pivot to one row per snapshot and country, with a count column for each of ``types``."""
    brewery_type = F.col("kind")
    conditions = {name: brewery_type == name for name in types}
    conditions |= {
        "other_type": ~brewery_type.isin(*types),
        "no_type": brewery_type.isNull(),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        history.withColumn("kind", null_if_empty(trim_and_lower("brewery_type")))
        .groupBy(PROCESS_DATE, "country")
        .agg(*counts, F.count("*").alias("total"))
    )


def get_top_cities(snapshot: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` cities per country by distinct id count, breaking ties by name."""
    city_counts = (
        snapshot.dropna(subset=["id", "country", "city"])
        .groupBy("country", "city")
        .agg(F.count_distinct("id").alias("id_count"))
    )
    top_cities = top_n_per_group(
        city_counts, ["country"], [F.desc("id_count"), F.asc("city")], n
    )
    return top_cities.select("country", "position", "city", "id_count")


def count_shared_hosts(snapshot: DataFrame) -> DataFrame:
    """Count distinct ids and countries for each website host shared by at least two ids."""
    return (
        snapshot.select("id", "country", extract_host("website_url").alias("host"))
        .dropna(subset=["id", "host"])
        .groupBy("host")
        .agg(
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("country").alias("country_count"),
        )
        .filter(F.col("id_count") >= 2)
    )


def forecast_count_trends(
    history: DataFrame, keys: Sequence[str], horizon_days: int = 7
) -> DataFrame:
    """Fit a Theil-Sen regression to each group's counts and forecast ``horizon_days`` ahead.

    Medians make the fit robust to a truncated snapshot. Each series has one point per snapshot,
    so its size grows with the number of snapshots rather than the data volume. The pairwise
    slopes are exploded into rows so they can be sorted in parallel.
    """
    dates = distinct_dates(history)
    max_date = max(dates, default=None)
    day_offsets = F.lit([(day - max_date).days for day in dates]).cast("array<int>")
    day_offset = F.datediff(PROCESS_DATE, F.lit(max_date).cast("date"))
    counts_by_offset = F.map_from_entries(F.collect_list(F.struct(day_offset, "count")))
    group_key = F.struct(*keys).alias("group")
    series = (
        count_by(history, [PROCESS_DATE, *keys])
        .groupBy(group_key)
        .agg(counts_by_offset.alias("observed"))
    )

    def build_point(x: Column) -> Column:
        return F.struct(
            x.alias("x"), F.coalesce(F.col("observed")[x], F.lit(0)).alias("y")
        )

    series = staged(
        series.select("group", F.transform(day_offsets, build_point).alias("points"))
    )
    end_points = force_repartition(
        series.select("*", F.posexplode("points").alias("index", "end")),
        "group",
        "index",
    )
    pairs = end_points.withColumn(
        "start", F.explode(F.slice("points", 1, F.col("index")))
    )
    start, end = F.col("start"), F.col("end")
    slopes = pairs.select(
        "group", ((end.y - start.y) / (end.x - start.x)).alias("slope"), "index"
    )

    projections = F.transform(
        "points", lambda point: point.y + F.col("slope") * (horizon_days - point.x)
    )
    forecast = _median(F.col("ahead"))
    return (
        series.join(median(slopes, ["group"], "slope", "index"), "group", "left")
        .fillna(0.0, "slope")
        .withColumn("ahead", F.sort_array(projections))
        .select(
            "group.*",
            "slope",
            F.when(F.abs(forecast) < 1e-9, 0.0).otherwise(forecast).alias("forecast"),
            F.date_add(F.lit(max_date).cast("date"), horizon_days).alias(
                "forecast_date"
            ),
        )
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    lower = F.shiftright(size - 1, 1)
    upper = F.shiftright(size, 1)
    return (F.get(sorted_values, lower) + F.get(sorted_values, upper)) / 2
