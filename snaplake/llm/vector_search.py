"""Exact top-k inner product search over vector-approximation files (VA-files).

Vectors are indexed within their input partition, without a shuffle. A search partitions the files
into shards and the queries into blocks, both of bounded size, and processes each block-shard pair
in one task. That task emits only the local top k per query, and these are merged across shards.
Blocks are processed in small batches, which bounds the number of index copies on disk to the batch
size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snaplake.llm.approximation_file import (
    NO_SCORE,
    ApproximationFile,
    TopKSearch,
    build_approximation_file,
)
from snaplake.llm.vectors import (
    get_max_dimension,
    to_integer_matrix,
    select_valid_vectors,
)
from snaplake.operators.ranking import MAX_TOP_N, top_n_per_group
from snaplake.sources.files import staged, staging

_COMPONENTS_PER_FILE = 2**19
_BLOCKS_PER_BATCH = 4
_MAX_TASKS = 2**17
_INDEX_FILE_SCHEMA = pa.schema(
    {
        "turn": pa.int64(),
        "rows": pa.int64(),
        "ids": pa.binary(),
        "bits": pa.int32(),
        "cells": pa.binary(),
        "limits": pa.binary(),
        "item_bytes": pa.int32(),
        "vectors": pa.binary(),
        "lesser_copies": pa.binary(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """An index whose ``files`` has one self-contained VA-file per row, each with its own cells."""

    files: DataFrame
    width: int
    scale: float

    def save(self, path: str) -> None:
        """Write the index to a new Parquet table, storing width and scale as schema metadata."""
        metadata = {"width": self.width, "scale": self.scale}
        self.files.withMetadata("vectors", metadata).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        files = spark.read.parquet(path)
        return cls(files, **files.schema["vectors"].metadata)


def build_index(
    df: DataFrame,
    *,
    scale: float = 64,
    bits: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index vectors by integer id, quantizing each component ``x`` to ``floor(scale * x)``.

    Using more ``bits`` per component (up to 8) reduces exact vector reads without changing results.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded, and duplicate rows are indexed separately. Other columns are ignored,
    and empty input produces an empty index.
    """
    vectors = _select_vectors_with_long_ids(df, id_col, vector_col)
    width = get_max_dimension(vectors)
    return VectorIndex(_build_index_files(vectors, width, scale, bits), width, scale)


def extend_index(
    index: VectorIndex,
    df: DataFrame,
    *,
    bits: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Return the index with files appended for ``df``, which is handled as in :func:`build_index`.

    Existing files are unchanged, and searches remain exact even if the new vectors have a different
    distribution. A vector longer than the index's ``width`` raises an error unless the index is
    empty.
    """
    vectors = _select_vectors_with_long_ids(df, id_col, vector_col)
    width = get_max_dimension(vectors) if index.files.isEmpty() else index.width
    files = index.files.union(_build_index_files(vectors, width, index.scale, bits))
    return VectorIndex(files, width, index.scale)


def search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int = 20,
    skip_own_id: bool = True,
    block_components: int = 2**22,
    shard_components: int = 2**25,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the ``k`` indexed vectors with the highest inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ranks start at 1, and
    ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.
    Each task holds about ``block_components`` query components and ``shard_components`` indexed
    vector components; neither setting affects the result.

    Queries are quantized and filtered in the same way as indexed rows. Duplicate queries produce
    duplicate results. The output is empty if there are no queries or the index is empty.
    """
    if not 1 <= k <= MAX_TOP_N:
        raise ValueError(f"k must lie between 1 and {MAX_TOP_N}, not {k}")
    valid_queries = _select_vectors_with_long_ids(
        queries, id_col, vector_col
    ).withColumns(
        {
            "vector": F.slice("vector", 1, index.width),
            "serial": F.monotonically_increasing_id(),
        }
    )
    with staging(queries.sparkSession) as stage:
        valid_queries = stage(valid_queries)
        num_files, num_vectors = index.files.agg(F.count("*"), F.sum("rows")).first()
        num_blocks = (
            math.ceil(valid_queries.count() * max(index.width, k) / block_components)
            or 1
        )
        # Use enough shards to keep all cores busy, even for a small search.
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        min_shards = min(
            num_files, math.ceil(num_cores / min(num_blocks, _BLOCKS_PER_BATCH))
        )
        num_shards = max(
            math.ceil((num_vectors or 1) * index.width / shard_components), min_shards
        )

        results = []
        for first_block in range(0, num_blocks, _BLOCKS_PER_BATCH):
            blocks_in_batch = min(_BLOCKS_PER_BATCH, num_blocks - first_block)
            batch = valid_queries.withColumn(
                "block", F.pmod(F.xxhash64("serial"), num_blocks) - first_block
            )
            batch = batch.where(F.col("block").between(0, blocks_in_batch - 1))
            results.append(
                staged(
                    _search_and_rank(
                        index, batch, blocks_in_batch, num_shards, k, skip_own_id
                    )
                )
            )
    return reduce(DataFrame.union, results)


def _build_index_files(
    vectors: DataFrame, width: int, scale: float, bits: int
) -> DataFrame:
    if not 1 <= bits <= 8:
        raise ValueError(f"bits must lie between 1 and 8, not {bits}")
    rows_per_file = max(1, _COMPONENTS_PER_FILE // width)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        round_robin_counter = count(TaskContext.get().partitionId())
        for batch in batches:
            for start in range(0, len(batch), rows_per_file):
                chunk = batch.slice(start, rows_per_file)
                matrix = to_integer_matrix(chunk["vector"], width, scale)
                file = build_approximation_file(chunk["id"].to_numpy(), matrix, bits)
                row = {
                    "turn": next(round_robin_counter),
                    "rows": len(chunk),
                    **file._asdict(),
                }
                yield pa.RecordBatch.from_pylist([row], _INDEX_FILE_SCHEMA)

    return staged(
        vectors.mapInArrow(index_partition, from_arrow_schema(_INDEX_FILE_SCHEMA))
    )


def _search_and_rank(
    index: VectorIndex,
    queries: DataFrame,
    num_blocks: int,
    num_shards: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Return the ranked top ``k`` for queries whose ``block`` is in ``range(num_blocks)``."""
    width = index.width
    scale = index.scale
    num_tasks = min(num_blocks * num_shards, _MAX_TASKS)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        excluded_ids = block["id"].to_numpy() if skip_own_id else None
        top_k = TopKSearch(
            to_integer_matrix(block["vector"], width, scale), k, excluded_ids
        )
        for file_batch in shard.select(ApproximationFile._fields).to_batches(
            max_chunksize=1
        ):
            top_k.scan(ApproximationFile(**file_batch.to_pylist()[0]))
        has_score = top_k.scores > NO_SCORE
        query_keys = block.select(["serial", "id"]).take(np.nonzero(has_score)[0])
        columns = [*query_keys.columns, top_k.ids[has_score], top_k.scores[has_score]]
        return pa.table(columns, ["serial", "query_id", "vec_id", "score"])

    def group_by_tile(
        df: DataFrame, first_tile: Column, num_copies: int, step: int
    ) -> GroupedData:
        """Replicate rows to tiles (``block * num_shards + shard``), spread round-robin on tasks."""
        tiles = F.sequence(
            first_tile, first_tile + (num_copies - 1) * step, F.lit(step)
        )
        replicated = df.withColumn("tile", F.explode(tiles))
        replicated = replicated.withColumn(
            "task", (F.col("tile") % num_tasks).cast("int")
        )
        return replicated.repartitionById(num_tasks, F.col("task")).groupBy(
            "task", "tile"
        )

    query_tiles = group_by_tile(
        queries, F.col("block") * num_shards, num_shards, step=1
    )
    file_tiles = group_by_tile(
        index.files, F.col("turn") % num_shards, num_blocks, step=num_shards
    )
    candidates = query_tiles.cogroup(file_tiles).applyInArrow(
        search_tile, "serial long, query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(
        candidates, ["serial"], [F.desc("score"), F.asc("vec_id")], k
    )
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _select_vectors_with_long_ids(
    df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    vectors = select_valid_vectors(df, id_col, vector_col).dropna(subset="id")
    return vectors.withColumn("id", F.col("id").cast("long"))
