"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.operators.skew import lookup_join

DeriveColumns = Callable[[Column], dict[str, Column]]

# Maximum size of the broadcast Bloom filter bitmap, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**21


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash. Unlike the id alone, it is null-safe."""
    return F.struct(named(id_col).alias("id"), F.hash(named(text_col)).alias("check"))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the ``key`` and ``text`` of each row."""
    return docs.select(
        row_key(id_col, text_col).alias("key"), named(text_col).alias("text")
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: DeriveColumns
) -> DataFrame:
    """Add the columns that ``derive`` builds from ``value``, evaluating ``value`` only once."""
    temp_col = get_unused_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    derive: DeriveColumns,
    *,
    skewed: bool = False
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from each row's result.

    ``derive`` receives the result as a struct, which is null for unmatched rows. ``results`` must
    have one row per ``key``. The key is computed before the join, so the text column is not
    shuffled unless it is selected downstream. With ``skewed`` set, rows with hot keys are not
    shuffled either.
    """
    key_col = get_unused_column_name(df, "_key")
    result_col = get_unused_column_name(df, "_result")
    result_structs = results.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    )
    keyed = df.withColumn(key_col, key)
    if skewed:
        joined = lookup_join(keyed, result_structs, [key_col], "left")
    else:
        joined = keyed.join(result_structs, key_col, "left")
    return joined.withColumns(derive(F.col(result_col))).drop(key_col, result_col)


def sieved(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may occur in ``keys`` and rows where it cannot.

    Uses a fixed-size broadcast Bloom filter, so ``df`` is not shuffled. The false positive rate
    degrades beyond about 50 million keys.
    """
    index_col = get_unused_column_name(df, "_slot")
    bits_col = get_unused_column_name(df, "_bits")
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, _BLOOM_FILTER_WORDS)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 50)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bitmap = keys.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    joined = df.withColumn(index_col, word_index).join(
        F.broadcast(bitmap), index_col, "left"
    )
    might_contain = F.col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(might_contain).drop(index_col, bits_col), joined.filter(
        ~might_contain
    ).drop(index_col, bits_col)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_col: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group_col`` to about ``batch_size`` rows, keeping groups intact."""
    buffer = None
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            chunk = batch.slice(offset, batch_size)
            buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
            last_group_start = pc.index(
                buffer[group_col], buffer[group_col][-1]
            ).as_py()
            if last_group_start:
                yield buffer.slice(0, last_group_start)
                buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer
