"""Compare estimates with exact results, on inputs large enough for the sketches to be lossy."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from snaplake.operators import estimates
from snaplake.queries import estimates as queries
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, to_multiset
from tests.compare import assert_tables_equal, run_sql

SUNDAY = date(2025, 7, 6)


def ids(spark, start: int, end: int, day: date, parts: int = 4):
    return spark.range(start, end, 1, parts).select(
        F.col("id").cast("string"),
        F.lit(day).alias("process_date"),
        F.when(F.col("id") >= 10, "Ay").alias("country"),
    )


def test_weekly_distinct_ids(spark):
    monday = SUNDAY + timedelta(days=1)
    history = ids(spark, 0, 200_000, DAY_1).union(ids(spark, 100_000, 300_000, SUNDAY))
    history = history.union(ids(spark, 250_000, 400_000, monday))
    actual = estimates.estimate_weekly_distinct_ids(
        estimates.build_id_sketches(history)
    ).collect()
    exact = {
        ("Ay", date(2025, 6, 30)): 299_990,
        ("Ay", monday): 150_000,
        ("Ay", None): 399_990,
    }
    exact |= {(None, date(2025, 6, 30)): 10, (None, None): 10}
    assert {row[:2]: row.id_estimate for row in actual} == pytest.approx(
        exact, rel=0.03
    )


def test_overlap_is_within_tolerance_and_exactly_one_for_equal_sets(spark):
    history = ids(spark, 0, 200_000, DAY_1).union(
        ids(spark, 0, 200_000, DAY_2, parts=7)
    )
    history = history.union(ids(spark, 100_000, 300_000, DAY_3))
    history = history.union(ids(spark, 0, 5, DAY_4).withColumn("id", F.lit(None)))
    actual = {
        row[:2]: row.overlap
        for row in estimates.estimate_snapshot_overlap(history).collect()
    }
    assert actual.pop((DAY_1, DAY_2)) == 1
    assert actual == pytest.approx(
        {(DAY_1, DAY_3): 1 / 3, (DAY_2, DAY_3): 1 / 3}, abs=0.02
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 3 == 0, F.lit(None))
        .when(id_col % 300 == 1, "too rare")
        .when(id_col % 150 == 2, "")
        .when(id_col % 300 == 4, "")
        .when(id_col % 30 == 5, "common")
        .otherwise(id_col.cast("string"))
    )
    result_df = estimates.find_frequent_values(
        spark.range(0, 300_000, 1, 6).select(value.alias("v")), ["v"]
    )
    assert {
        row.value: row.row_estimate for row in result_df.collect()
    } == pytest.approx({"": 3000, "common": 10_000}, abs=600)


def test_sketches_are_exact_on_small_edge_case_dataset(spark, awkward_dir):
    weekly_sql = """
        SELECT country, CAST(date_trunc('week', process_date) AS DATE) AS week_start,
               count(DISTINCT id) AS id_estimate
        FROM silver_listings WHERE id IS NOT NULL
        GROUP BY GROUPING SETS ((country, week_start), (country))
    """
    overlap_sql = """
        WITH ids AS (SELECT process_date, list(DISTINCT id) AS ids
                     FROM silver_listings WHERE id IS NOT NULL GROUP BY ALL)
        SELECT a.process_date AS date_a, b.process_date AS date_b,
               len(list_intersect(a.ids, b.ids)) / list_unique(a.ids || b.ids) AS overlap
        FROM ids a JOIN ids b ON a.process_date < b.process_date
    """
    frequent_sql = f"""
        SELECT column_name, value, count(*) AS row_estimate
        FROM silver_listings UNPIVOT (value FOR column_name IN {queries.PROFILED_COLUMNS})
        GROUP BY ALL HAVING count(*) >= 0.0075 * (SELECT count(*) FROM silver_listings)
    """
    for query, reference_sql in (
        (queries.approx_weekly_distinct_listings, weekly_sql),
        (queries.approx_snapshot_overlap, overlap_sql),
        (queries.approx_frequent_values, frequent_sql),
    ):
        assert_tables_equal(
            query(spark, awkward_dir).toArrow(), run_sql(reference_sql, awkward_dir)
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_latency_quantiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    exact = run_sql(
        "SELECT extract_date, list(elapsed_ms ORDER BY elapsed_ms) AS times "
        "FROM (SELECT DISTINCT * FROM page_responses) WHERE elapsed_ms IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    latencies = {row["extract_date"]: row["times"] for row in exact.to_pylist()}
    actual = queries.approx_latency_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * len(latencies)
    for day, percentile, request_count, elapsed_ms in actual:
        min_rank = max(1, (percentile - 1) * request_count // 100)
        max_rank = math.ceil((percentile + 1) * request_count / 100)
        assert request_count == len(latencies[day])
        assert elapsed_ms in latencies[day][min_rank - 1 : max_rank]


def test_stratified_sample_is_unbiased_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(4003).select(
        F.format_string("%04d", "id").alias("id"),
        F.when(F.col("id") < 4000, F.floor(F.col("id") / 20))
        .cast("string")
        .alias("country"),
    )
    sample = to_multiset(estimates.stratified_sample(df))
    duplicated_df = df.union(df.filter(F.col("id").cast("int") % 20 < 5)).repartition(7)
    assert to_multiset(estimates.stratified_sample(duplicated_df)) == sample
    assert sorted(size for _, _, size in sample) == [3] * 3 + [20] * 1000
    ranks = [(int(key) % 20 + 0.5) / 20 for _, key, size in sample if size == 20]
    assert sum(ranks) / len(ranks) == pytest.approx(0.5, abs=0.04)
