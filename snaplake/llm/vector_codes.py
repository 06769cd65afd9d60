"""Integer product quantization, which compresses vectors to one byte per subvector.

Each iteration of Lloyd's algorithm (k-means) is one pass over all vectors. A task assigns its
batches to centroids with a dual-tree traversal and emits only a partial sum and count per centroid,
so vectors are never shuffled and duplicate vectors cannot cause skew.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.llm.dual_tree import Assignment, NearestCentroidAssigner, squared_norms
from snaplake.llm.frames import with_derived_columns
from snaplake.llm.vectors import (
    get_max_dimension,
    to_integer_matrix,
    is_valid_vector,
    select_valid_vectors,
)
from snaplake.sources import files

# Codes use one byte per subvector. This also caps the number of vectors collected and broadcast.
MAX_CODEBOOK_SIZE = 256
_COMPONENTS_PER_TREE = 2**17


@dataclass(frozen=True)
class Codebooks:
    """Centroids per subspace: ``entries[part, index]`` is an integer subvector.

    Components are in units of ``1 / scale``.
    """

    entries: np.ndarray
    scale: float

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of all components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def vectors_of(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct an integer vector from each row of centroid indexes."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(
            len(codes), self.width
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new JSON file, which is needed to decode stored codes later."""
        shape = self.entries.shape
        components = self.entries.ravel().tolist()
        metadata = {"scale": self.scale, "shape": shape, "sha256": self.digest()}
        files.write_text(spark, path, json.dumps(metadata | {"components": components}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by :meth:`save`. Raises ``ValueError`` on a checksum mismatch."""
        if (text := files.read_text(spark, path)) is None:
            raise FileNotFoundError(path)
        data = json.loads(text)
        entries = np.array(data["components"], np.int64).reshape(data["shape"])
        codebooks = cls(entries, data["scale"])
        if codebooks.digest() != data["sha256"]:
            raise ValueError(f"The codebooks in {path} differ from their digest")
        return codebooks


def train_codebooks(
    df: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal-length subvectors, using all valid vectors.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized from the
    ``entries`` vectors with the smallest ids. Each iteration moves every centroid to the floored
    mean of its assigned subvectors; the centroid of an empty cluster is left unchanged.

    Null vectors and vectors with null or non-finite components are skipped. Vectors are zero-padded
    to a common length divisible by ``parts``. Null ids sort last, duplicate ids are ordered by
    vector, and duplicate rows each count. With fewer than ``entries`` vectors the codebooks are
    smaller, and empty input produces empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"There must be at least one part, and 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    vectors = select_valid_vectors(df, id_col, vector_col)
    subvector_dim = -(-get_max_dimension(vectors) // parts)
    seed_vectors = (
        vectors.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    seeds = to_integer_matrix(seed_vectors, parts * subvector_dim, scale)
    codebooks = Codebooks(np.stack(np.hsplit(seeds, parts)), scale)
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_codebooks(codebooks, vectors.select("vector"))
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, *, vector_col: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` and its squared reconstruction ``error``.

    A code has one byte per subvector: the index of the nearest centroid, with ties broken by the
    lower index. Both columns are null if the vector is invalid or the codebooks are empty. A vector
    longer than the codebooks' width raises an error. Duplicate rows get the same result, existing
    columns with these names are overwritten, and empty input produces empty output.
    """
    if not codebooks.entries.size:
        null = F.lit(None)
        return df.withColumns({"code": null.cast("binary"), "error": null.cast("long")})

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assigner = _BatchAssigner(codebooks)
        for vectors in batches:
            codes, errors = [], []
            for matrix, assignments in assigner(vectors):
                nearest = np.column_stack(
                    [assignment.nearest for assignment in assignments]
                )
                codes += map(bytes, nearest.tolist())
                errors += squared_norms(matrix - codebooks.vectors_of(nearest)).tolist()
            columns = pa.array(codes, pa.binary()), pa.array(errors, pa.int64())
            yield pa.StructArray.from_arrays(
                columns, ["code", "error"], mask=vectors.is_null()
            )

    vector = F.when(is_valid_vector(named(vector_col)), named(vector_col))
    encoded = F.arrow_udf(encode, "code binary, error long")(vector)
    return with_derived_columns(
        df, encoded, lambda result: {"code": result["code"], "error": result["error"]}
    )


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, *, code_col: str = "code"
) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from each code, or null if the code is null."""

    def decode(codes: pa.Array) -> pa.Array:
        indexes = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
        vectors = codebooks.vectors_of(indexes.reshape(-1, len(codebooks.entries)))
        end_offsets = (
            np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False)) * codebooks.width
        )
        # Components were floored, so the midpoint of the quantization step is the best estimate.
        components = (vectors.ravel() + 0.5) / codebooks.scale
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), components, mask=codes.is_null()
        )

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "array<double>")(named(code_col))
    )


class _BatchAssigner:
    """Splits vectors into bounded batches and assigns each subvector to its nearest centroid."""

    def __init__(self, codebooks: Codebooks):
        self._codebooks = codebooks
        self._parts = [
            NearestCentroidAssigner(centroids) for centroids in codebooks.entries
        ]
        self._rows = max(1, _COMPONENTS_PER_TREE // codebooks.entries.shape[2])

    def __call__(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, list[Assignment]]]:
        width = self._codebooks.width
        scale = self._codebooks.scale
        for start in range(0, len(vectors), self._rows):
            matrix = to_integer_matrix(vectors.slice(start, self._rows), width, scale)
            submatrices = np.hsplit(matrix, len(self._parts))
            yield matrix, [
                assigner.assign(submatrix)
                for assigner, submatrix in zip(self._parts, submatrices)
            ]


def _update_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm and return the updated codebooks."""
    num_subvectors, num_centroids, subvector_dim = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compute each centroid's component-wise sums, followed by its subvector count."""
        assigner = _BatchAssigner(codebooks)
        totals = np.zeros((num_subvectors, num_centroids, subvector_dim + 1), np.int64)
        for batch in batches:
            for _, assignments in assigner(batch["vector"]):
                totals += [
                    np.column_stack([assignment.sums, assignment.counts])
                    for assignment in assignments
                ]
        nonzero_indexes = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indexes, "total": totals.ravel()[nonzero_indexes]}
        )

    partial_sums = vectors.mapInArrow(aggregate_partition, "cell long, total long")
    global_sums = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((num_subvectors, num_centroids, subvector_dim + 1), np.int64)
    totals.ravel()[global_sums["cell"].to_numpy()] = global_sums["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return Codebooks(means, codebooks.scale)
