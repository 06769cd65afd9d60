"""Ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import ceil_div
from snaplake.sources.files import staged

# Spark only applies the window group limit before the shuffle up to this threshold.
MAX_TOP_N = 1000
# The low bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    if not 1 <= n <= MAX_TOP_N:
        raise ValueError(f"n must lie between 1 and {MAX_TOP_N}, not {n}")
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def min_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's minimum row by ``columns`` (nulls last), regardless of input order."""
    order_by = [F.asc_nulls_last(name) for name in columns if name not in keys]
    return top_n_per_group(df, keys, order_by or [F.asc(keys[0])], 1).drop("position")


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global, 1-based row number as ``position``.

    Rows are range-partitioned, sorted in parallel and counted per partition. Only those counts,
    one row per partition, go through a single task to compute the offsets, which are broadcast.
    """
    sorted_df = staged(
        df.orderBy(*order_by).withColumn("_serial", F.monotonically_increasing_id())
    )
    indexed_df = sorted_df.withColumn("_slice", F.shiftright("_serial", _ROW_BITS))
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        indexed_df.groupBy("_slice")
        .count()
        .select(
            "_slice",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    position = F.col("_offset") + F.col("_serial").bitwiseAND(2**_ROW_BITS - 1) + 1
    return (
        indexed_df.join(F.broadcast(offsets), "_slice")
        .withColumn("position", position)
        .drop("_slice", "_serial", "_offset")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Return each group's exact lower median, the ``value_col`` at rank ceil(n/2).

    All rows are numbered in one parallel sort, which puts each median at a known position.
    ``tiebreak_col`` should vary within a group so that equal values can also span partitions.
    """
    return _select_at_ranks(
        df, keys, value_col, tiebreak_col, [ceil_div(F.count("*"), 2)]
    )


def median(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Like :func:`lower_median`, but average the two middle values of an even-sized group."""
    ranks = [ceil_div(F.count("*"), 2), ceil_div(F.count("*") + 1, 2)]
    return (
        _select_at_ranks(df, keys, value_col, tiebreak_col, ranks)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(value_col))
    )


def _select_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    ranks: Sequence[Column],
) -> DataFrame:
    ranked_df = with_position(
        df.select(*keys, value_col, tiebreak_col), [*keys, value_col, tiebreak_col]
    )
    positions = F.array(*[F.min("position") - 1 + rank for rank in ranks]).alias(
        "positions"
    )
    target_positions = (
        ranked_df.groupBy(*keys)
        .agg(positions)
        .select(F.explode("positions").alias("position"))
    )
    return ranked_df.join(target_positions, "position", "semi").select(*keys, value_col)
