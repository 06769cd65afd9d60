"""Helpers for building small tables of synthetic embeddings."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.inputs import create_small_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def edge_case_vectors(count: int, dim: int) -> list[tuple]:
    """Return random vectors (a third identical), plus invalid, short, large and duplicate ones."""
    matrix = np.random.default_rng(count).normal(0, 0.2, (count, dim))
    matrix[::3] = matrix[0]
    rows = [(n - 5, vector) for n, vector in enumerate(matrix.tolist())]
    invalid_vectors = [
        [value, *[0.1] * (dim + 3)] for value in (None, math.nan, math.inf, -math.inf)
    ]
    edge_cases = [
        None,
        *invalid_vectors,
        [],
        [0.3, -0.3],
        [0.0] * dim,
        [-1e-9] * dim,
        [9e4] * dim,
    ]
    return (
        rows + list(enumerate(edge_cases, start=count)) + [rows[7], (None, [0.5] * dim)]
    )


def make_embeddings(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, EMBEDDING_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = "id vector serial block shard score rank cell total _value a.b".split()
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def reference_quantize(vector: list | None, scale: int, dim: int) -> list[int] | None:
    if vector is None or not all(x is not None and math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector] + [0] * (dim - len(vector))
