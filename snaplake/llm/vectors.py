"""Convert embedding vectors to integer matrices for exact, deterministic arithmetic.

A vector is valid unless it is null or contains a null or non-finite component. Shorter vectors,
including empty ones, are zero-padded.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import named

# Below this squared norm, all inner products and squared distances fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**60


def is_valid_vector(vector: Column) -> Column:
    return F.forall(
        vector, lambda component: (F.abs(component) < math.inf).eqNullSafe(True)
    )


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the ``id`` and ``vector`` columns of the rows with a valid vector."""
    vectors = df.select(named(id_col).alias("id"), named(vector_col).alias("vector"))
    return vectors.filter(is_valid_vector(F.col("vector")))


def get_max_dimension(vectors: DataFrame) -> int:
    """Return the length of the longest ``vector``, with a minimum of 1."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def to_integer_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, scale: float
) -> np.ndarray:
    """Quantize each vector to a row of ``floor(scale * x)``. Null vectors become rows of zeros."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A vector has {lengths.max()} components, where {width} are expected"
        )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    matrix = np.floor(matrix * scale)
    if np.einsum("ij,ij->i", matrix, matrix).max(initial=0) >= _MAX_SQUARED_NORM:
        raise OverflowError(
            f"At a scale of {scale}, a vector is too long for 64-bit arithmetic"
        )
    return matrix.astype(np.int64)
