"""Test that skew-handling code paths return the same rows as their standard equivalents."""

import random
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from snaplake.operators import ranking, skew, traffic
from snaplake.sources.inputs import create_small_df
from tests.builders import DAY_1, NOON, to_multiset, table


@contextmanager
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def rows(spark):
    keys = [0] * 100 + [None] * 50 + [*range(1, 51)] * 3
    return create_small_df(
        spark, zip(keys, [7] * 60 + [*range(240)]), "key int, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, rows, how):
    lookup_df = create_small_df(
        spark, [(key, -key) for key in range(0, 99, 2)], "key int, found int"
    )
    joined_df = skew.lookup_join(rows, lookup_df, ["key"], how, hot_rows=10)
    assert to_multiset(joined_df) == to_multiset(rows.join(lookup_df, "key", how))


def test_lookup_join_supports_hot_keys_of_any_type(rows):
    join_keys = {
        "cell": F.struct(F.col("key").alias("x")),
        "digest": F.col("key").cast("string").cast("binary"),
        "day": F.date_add(F.lit(DAY_1), "key"),
        "degrees": F.when(F.col("key") == 0, float("nan")).otherwise(F.col("key") / 3),
    }
    keyed_df = rows.withColumns(join_keys).drop("key")
    counts_df = keyed_df.groupBy(*join_keys).count()
    joined_df = skew.lookup_join(keyed_df, counts_df, list(join_keys), hot_rows=10)
    assert to_multiset(joined_df, "count") == {100: 100, 3: 150}


def test_salted_join_spreads_hot_key_across_partitions(rows):
    right_df = rows.toDF("key", "other")
    joined_df = skew.salted_join(rows, right_df, ["key"], hot_rows=10)
    assert to_multiset(joined_df) == to_multiset(rows.join(right_df, "key"))
    assert (
        len(
            to_multiset(
                joined_df.select(F.spark_partition_id().alias("task"), "key").filter(
                    "key = 0"
                )
            )
        )
        > 4
    )


def test_salted_join_splits_many_hot_keys(spark):
    df = spark.range(6 * 1200).select((F.col("id") % 1200).alias("key"), "id")
    joined_df = skew.salted_join(df, df.toDF("key", "other"), ["key"], hot_rows=2)
    partition_ids_df = joined_df.select("key", F.spark_partition_id().alias("task"))
    key_stats_df = partition_ids_df.groupBy("key").agg(
        F.count("*").alias("pairs"), F.count_distinct("task").alias("tasks")
    )
    assert to_multiset(key_stats_df, "pairs") == {36: 1200}
    assert key_stats_df.filter("tasks > 1").count() > 1150


def test_explode_sequence_spans_multiple_blocks(spark):
    max_size = 2 * skew.SEQUENCE_BLOCK_SIZE + 1
    sizes_df = create_small_df(
        spark, [(max_size,), (1,), (0,), (-1,), (None,)], "size bigint"
    )
    exploded_df = skew.explode_sequence(sizes_df, F.col("size"), "n")
    agg_exprs = [agg_fn("n") for agg_fn in (F.count, F.count_distinct, F.min, F.max)]
    summary_df = exploded_df.groupBy("size").agg(*agg_exprs)
    assert to_multiset(summary_df) == {
        (max_size, max_size, max_size, 1, max_size): 1,
        (1, 1, 1, 1, 1): 1,
    }


def test_positions_are_consecutive_across_partitions(spark):
    with many_partitions(spark):
        numbered_df = ranking.with_position(spark.range(1000), [F.desc("id")])
    assert to_multiset(numbered_df) == {
        (value, 1000 - value): 1 for value in range(1000)
    }


def test_lower_median_of_groups_that_span_partitions(spark):
    rng = random.Random(0)
    groups = {
        0: [rng.randrange(9) for _ in range(500)],
        1: [4, 3],
        2: [5],
        3: [9, 1, 7],
    }
    data = [
        (key, value, rng.random()) for key, group in groups.items() for value in group
    ]
    df = create_small_df(spark, data, "key int, value int, tie double")
    with many_partitions(spark):
        medians_df = ranking.lower_median(df, ["key"], "value", "tie")
    assert dict(medians_df.collect()) == {
        key: sorted(group)[(len(group) - 1) // 2] for key, group in groups.items()
    }


def test_request_pauses_are_measured_across_partitions(spark):
    rng = random.Random(0)
    requests = sorted(
        (rng.randrange(200) * 500, page, rng.randrange(400)) for page in range(300)
    )
    responses = [
        {
            "feed_id": 1,
            "extract_date": DAY_1,
            "page": page,
            "attempt": 1,
            "elapsed_ms": elapsed_ms,
        }
        | {"requested_at": NOON + timedelta(milliseconds=start_ms)}
        for start_ms, page, elapsed_ms in requests
    ]
    pauses_ms = [
        curr[0] - prev[0] - prev[2] for prev, curr in zip(requests, requests[1:])
    ]
    with many_partitions(spark):
        audit = traffic.audit_request_pauses(
            table(spark, "page_responses", responses * 2)
        ).first()
    assert audit.requests == 300
    assert audit.hasty_requests == sum(pause_ms < 500 for pause_ms in pauses_ms)
    assert audit.min_pause_us == 1000 * min(pauses_ms)
