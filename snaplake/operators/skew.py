"""Skew-aware joins and explodes for data in which one key holds a large share of the rows.

Adaptive execution cannot split a skewed join whose other side is an aggregate over the same
key, which is the usual case here, so hot keys are detected and handled explicitly.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import ceil_div
from snaplake.sources.files import staged
from snaplake.sources.inputs import create_small_df

# Limits the broadcast size of a lookup join. A key outside the top 1,000 holds under 0.1% of the
# rows, which a regular join can handle.
MAX_HOT_KEYS = 1000
HOT_KEY_MIN_ROWS = 20_000
PAIR_JOIN_HOT_KEY_MIN_ROWS = 500
SEQUENCE_BLOCK_SIZE = 10_000
_SAMPLES_PER_HOT_KEY = 40


def force_repartition(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism before a step that is expensive relative to its input size.

    The partition count is explicit to stop adaptive execution from coalescing small partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` keys with more than about ``min_rows`` rows, or None if none do.

    Counts are estimated from a small sample. The estimate only affects how a row is routed,
    never whether it appears in a result.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    hot_keys = key_counts.filter(F.col("_rows") > min_rows * fraction)
    top_keys = hot_keys.orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS).drop("_rows")
    rows = top_keys.collect()
    return create_small_df(df.sparkSession, rows, top_keys.schema) if rows else None


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` that has at most one row per key.

    Rows with hot keys use a broadcast join and are never shuffled; the rest use a regular join.
    The key columns of ``df`` are scanned once to detect hot keys.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    hot_lookup = F.broadcast(_filter_by_hot_keys(lookup, hot_keys, "semi"))
    return (
        _filter_by_hot_keys(df, hot_keys, "semi")
        .join(hot_lookup, keys, how)
        .unionByName(_filter_by_hot_keys(df, hot_keys, "anti").join(lookup, keys, how))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_rows: int = PAIR_JOIN_HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread them across tasks.

    On each side, a key's rows are split into salt buckets of about ``hot_rows`` rows, and each
    pair of buckets is joined separately. Bucket counts are estimated from a sample and staged in
    a table, so the number of hot keys is not limited. The salt is a hash of the row, which keeps
    it deterministic across task retries.
    """
    keys, salt_cols = list(keys), ["_left_band", "_right_band"]
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    tagged_keys = left.select(*keys, F.lit(0).alias("_side")).union(
        right.select(*keys, F.lit(1))
    )
    bucket_count_exprs = [
        F.greatest(
            F.round(F.count_if(F.col("_side") == side) / fraction / hot_rows), F.lit(1)
        )
        .cast("int")
        .alias(f"{salt_col}s")
        for side, salt_col in enumerate(salt_cols)
    ]
    bucket_counts = (
        tagged_keys.dropna()
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(*bucket_count_exprs)
    )
    hot_keys = staged(
        bucket_counts.filter(F.greatest("_left_bands", "_right_bands") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)

    def add_salt(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        hashed = df.withColumn(own_salt, F.hash("*")).join(hot_keys, keys, "left")
        hashed = hashed.fillna(1, [f"{salt_col}s" for salt_col in salt_cols])
        salted = hashed.withColumn(own_salt, F.pmod(own_salt, f"{own_salt}s"))
        replicated = salted.withColumn(
            other_salt, F.explode(F.sequence(F.lit(0), F.col(f"{other_salt}s") - 1))
        )
        return force_repartition(
            replicated.drop("_left_bands", "_right_bands"), *keys, *salt_cols
        )

    joined = (
        add_salt(left, *salt_cols)
        .hint("merge")
        .join(add_salt(right, *salt_cols[::-1]), keys + salt_cols)
    )
    return joined.drop(*salt_cols)


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 to ``stop`` inclusive, in blocks spread across tasks."""
    rows = df.withColumn("_last", stop.cast("long")).filter(F.col("_last") > 0)
    block_ids = F.sequence(F.lit(1), ceil_div(F.col("_last"), SEQUENCE_BLOCK_SIZE))
    blocks = rows.withColumn("_block", F.explode(block_ids))
    block_end = F.col("_block") * SEQUENCE_BLOCK_SIZE
    numbers = F.sequence(
        block_end - SEQUENCE_BLOCK_SIZE + 1, F.least(block_end, F.col("_last"))
    )
    return force_repartition(blocks, *blocks.columns).select(
        *df.columns, F.explode(numbers).alias(output_col)
    )


def _filter_by_hot_keys(df: DataFrame, hot_keys: DataFrame, how: str) -> DataFrame:
    renamed = hot_keys.toDF(*[f"_hot_{key}" for key in hot_keys.columns])
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in hot_keys.columns
    ]
    return df.join(F.broadcast(renamed), reduce(operator.and_, join_conditions), how)
