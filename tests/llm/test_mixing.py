import random

import pytest
from pyspark.sql import functions as F

from snaplake.llm.mixing import mix, plan_mixture
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import sort_rows, settings

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"
WEIGHT_SCHEMA = "source string, weight double"


def make_token_count_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["big"] * 3000 + ["mid"] * 400 + ["small"] * 150 + ["tiny"] * 5 + [None] * 300
    )
    rows = [(n, source, rng.randint(1, 200)) for n, source in enumerate(sources)]
    return rows + [
        (-1, "big", None),
        (-2, "void", 0),
        (None, "mid", 9),
        rows[0],
        (-3, "unweighted", 7),
    ]


def reference_targets(sizes: dict, weights: dict, max_epochs: float) -> dict:
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            source: min(max_epochs * size, level * weights.get(source, 0))
            for source, size in sizes.items()
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


def collect_mixture_plan(spark, rows, weights, tasks=3, **options):
    docs = create_small_df(spark, rows, TOKEN_COUNT_SCHEMA).repartition(tasks)
    weights_df = create_small_df(spark, weights.items(), WEIGHT_SCHEMA)
    return plan_mixture(docs, weights_df, F.col("tokens"), **options).collect()


def test_plan_meets_water_filling_targets(spark):
    weights = {
        "big": 1,
        "mid": 1,
        "small": 0.5,
        "tiny": 3,
        None: 0.4,
        "void": 2,
        "absent": 5,
    }
    rows, sizes = make_token_count_rows(), {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    plan = collect_mixture_plan(spark, rows, weights)
    assert len(plan) == len(rows)
    for source, target in reference_targets(sizes, weights, 3).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 300
        copies = {row.copies for row in source_rows}
        assert max(copies) <= 3 and max(copies) - min(copies) <= 1


def test_sample_depends_on_seed_not_partitioning(spark):
    weights = {"big": 2, "mid": 1}
    rows = make_token_count_rows()
    baseline = sort_rows(collect_mixture_plan(spark, rows, weights, tasks=1))
    assert baseline == sort_rows(
        collect_mixture_plan(spark, rows[::-1], weights, tasks=7)
    )
    assert baseline != sort_rows(collect_mixture_plan(spark, rows, weights, seed=1))


def test_plan_is_unchanged_without_broadcast_joins(spark):
    weights = {"big": 2, "mid": 1, None: 1}
    rows = make_token_count_rows()
    with settings(spark, autoBroadcastJoinThreshold=-1):
        no_broadcast_plan = collect_mixture_plan(spark, rows, weights)
    assert sort_rows(no_broadcast_plan) == sort_rows(
        collect_mixture_plan(spark, rows, weights)
    )


def test_skewed_source_among_many_stays_distributed_across_partitions(spark):
    doc_id = F.col("doc_id")
    source = F.when(doc_id % 3 > 0, (doc_id % 2000).cast("string"))
    docs = spark.range(0, 150_000, 1, 6).toDF("doc_id").withColumn("source", source)
    weights = docs.select("source", F.lit(1).alias("weight"))
    with settings(spark, autoBroadcastJoinThreshold=-1):
        plan_df = plan_mixture(docs, weights, F.lit(1)).withColumn(
            "task", F.spark_partition_id()
        )
        partition_totals = (
            plan_df.filter("source IS NULL").groupBy("task").sum("copies").collect()
        )
    assert (
        len(partition_totals) == 6
        and sum(copies for _, copies in partition_totals) == 50_000
    )


def test_oversized_budget_repeats_every_source_for_max_epochs(spark):
    docs = create_small_df(spark, [(1, "a", 5), (2, None, 1)], TOKEN_COUNT_SCHEMA)
    weights = create_small_df(spark, [("a", 1), (None, 1), (None, None)], WEIGHT_SCHEMA)
    mixed_df = mix(docs, weights, F.col("tokens"), budget_share=10, max_epochs=2)
    assert sorted(map(tuple, mixed_df.select("doc_id", "epoch").collect())) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
