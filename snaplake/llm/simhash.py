"""Near-duplicate detection using SimHash and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their bytes.
Fingerprints are indexed in posting lists keyed by their byte values at given positions. Pairs
within a posting list become candidates if they have the guaranteed minimum of matching bytes,
and candidates are then verified by Hamming distance.

With single-byte keys, each posting list would hold 1/256 of the corpus, so the index key spans
several bytes. This causes no false negatives: if m of 8 positions match, the first k of them lie
within the first 8 - m + k positions, and every combination of k of those positions is indexed.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import ceil_div
from snaplake.llm.frames import (
    select_keyed_texts,
    row_key,
    get_unused_column_name,
    rebatch_by_group,
    join_results,
)
from snaplake.llm.words import Words, text_udf
from snaplake.operators.components import assign_clusters, find_component_roots
from snaplake.operators.skew import force_repartition
from snaplake.sources.files import Stage, staged, staging

_FINGERPRINT_BYTES = 8
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Posting list sizes only affect partitioning, so estimate them from this many samples per block.
_SAMPLES_PER_BLOCK = 16
_POSTINGS_PER_BATCH = 10_000


class SimHashConfig(NamedTuple):
    """Settings for near-duplicate detection.

    ``key_bytes`` and ``block_size`` affect performance only, not the result. At about a billion
    documents or more, 4 key bytes are cheaper than 3.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_bytes: int = 3
    block_size: int = 512


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text's ASCII-lowercased word shingles as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes, so a tie gives 0. A text
    shorter than ``shingle_words`` is a single shingle. A text that is null or has no words has
    fingerprint 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
        window_starts = words.windows(shingle_words)
        starts = np.concatenate([window_starts, words.first[short_rows]])
        hashes = words.hashes(
            starts,
            np.concatenate(
                [window_starts + shingle_words, words.first[short_rows + 1]]
            ),
        )
        return pa.array(_bitwise_majority(hashes, words.owner[starts], len(texts)))

    return text_udf(simhash, "long")(text)


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings: int
) -> DataFrame:
    """Add ``fingerprint``, ``component_id``, ``component_size`` and ``is_representative``.

    Documents whose fingerprints are within Hamming distance ``max_distance`` are linked and
    grouped into connected components. A component's representative is the document with the
    smallest id, nulls first. Texts that are null or have no words are linked like any other. Rows
    with the same id and text count as one document and get the same result. Empty input gives
    empty output.

    ``settings`` are the fields of :class:`SimHashConfig`.
    """
    return join_results(
        docs,
        row_key(id_col, text_col),
        _find_components(
            select_keyed_texts(docs, id_col, text_col), SimHashConfig(**settings)
        ),
        lambda result: {
            "fingerprint": result["node"],
            "component_id": result["least"]["id"],
            "component_size": result["cluster_size"],
            "is_representative": result["least"] == result["key"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings: int
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicates` component, even with duplicate rows."""
    key_col = get_unused_column_name(docs, "_key")
    components = _find_components(
        select_keyed_texts(docs, id_col, text_col), SimHashConfig(**settings)
    )
    representatives = components.filter(F.col("least") == F.col("key")).select(
        F.col("key").alias(key_col)
    )
    # Match the join key types exactly so that deduplication reuses the join's shuffle.
    keyed_docs = docs.withColumn(
        key_col,
        row_key(id_col, text_col).cast(representatives.schema[key_col].dataType),
    )
    return (
        keyed_docs.join(representatives, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _find_components(texts: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each ``key`` with its fingerprint (``node``) and connected component.

    The component is described by its minimum key (``least``) and its ``cluster_size``.
    """
    with staging(texts.sparkSession) as stage:
        node = fingerprint(F.col("text"), config.shingle_words).alias("node")
        fingerprints = stage(texts.select("key", node).distinct())
        distinct_fingerprints = stage(
            fingerprints.select(F.col("node").alias("bits")).distinct()
        )
        edges = _find_edges(
            distinct_fingerprints,
            config.max_distance,
            config.key_bytes,
            config.block_size,
            stage,
        )
        clusters = assign_clusters(
            fingerprints.select(F.struct("key", "node").alias("id"), "node"), edges
        )
        return staged(
            clusters.select(
                "id.*", F.col("cluster_id.key").alias("least"), "cluster_size"
            )
        )


def _bitwise_majority(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    octets = hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    histograms = [
        np.bincount(text_indices * 256 + octet, minlength=n_texts * 256)
        for octet in octets.T
    ]
    bit_counts = np.hstack(
        [
            hist.reshape(n_texts, 256) @ _BYTE_TO_BITS.astype(float)
            for hist in histograms
        ]
    )
    is_majority = 2 * bit_counts > np.bincount(text_indices, minlength=n_texts)[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view(np.int64).ravel()


def _find_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_bytes: int,
    block_size: int,
    stage: Stage,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching pairs.

    ``fingerprints`` must be distinct. Long posting lists are hash-partitioned into blocks, and
    each pair of blocks forms a tile that is processed by a single task.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    key_bytes = min(key_bytes, _FINGERPRINT_BYTES - max_distance)

    sample_interval = max(1, block_size // _SAMPLES_PER_BLOCK)
    sample = fingerprints.filter(
        F.pmod(F.xxhash64("bits"), F.lit(sample_interval)) == 0
    )
    sampled_lists = _build_postings(sample, max_distance, key_bytes).groupBy(
        "positions", "values"
    )
    n_blocks = (
        ceil_div(F.count("*") * sample_interval, block_size).cast("int").alias("blocks")
    )
    long_lists = stage(sampled_lists.agg(n_blocks).filter(F.col("blocks") > 1))

    postings = _build_postings(fingerprints, max_distance, key_bytes)
    postings = postings.join(long_lists, ["positions", "values"], "left").fillna(
        1, "blocks"
    )
    block = F.pmod(F.hash("bits"), "blocks")
    other_block = F.col("other")
    tile_id = F.xxhash64(
        "positions",
        "values",
        F.least(block, other_block),
        F.greatest(block, other_block),
    )
    tiled = postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled = tiled.select(tile_id.alias("tile"), "positions", "bits")

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile", _POSTINGS_PER_BATCH):
            yield _find_spanning_edges(tiles, max_distance)

    return (
        force_repartition(tiled, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "a long, b long")
    )


def _build_postings(
    fingerprints: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    """Explode each fingerprint into one posting per combination of key bytes.

    ``positions`` is a bitmask of the selected bytes, and ``values`` is the fingerprint masked to
    those bytes.
    """
    key_masks = []
    for key_positions in combinations(range(max_distance + key_bytes), key_bytes):
        mask = bytes(
            0xFF if position in key_positions else 0
            for position in range(_FINGERPRINT_BYTES)
        )
        key_masks.append(
            F.struct(
                F.lit(sum(1 << position for position in key_positions)).alias(
                    "positions"
                ),
                F.lit(int.from_bytes(mask, "little", signed=True))
                .cast("long")
                .alias("mask"),
            )
        )
    exploded = fingerprints.select("bits", F.inline(F.array(*key_masks)))
    return exploded.select(
        "bits", "positions", F.col("bits").bitwiseAND(F.col("mask")).alias("values")
    )


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per posting, to the first posting of its component in the tile.

    A pair can occur in several posting lists, so it is only handled in the list keyed by its
    first matching byte positions.
    """
    tile_ids, positions, bits = (
        tiles[name].to_numpy() for name in ("tile", "positions", "bits")
    )
    prefix_mask = (1 << np.frexp(positions)[1]) - 1
    roots = left = np.arange(len(bits))
    for offset in range(1, len(bits)):
        left = left[left + offset < len(bits)]
        left = left[tile_ids[left] == tile_ids[left + offset]]
        if not len(left):
            break
        diff_bits = (bits[left] ^ bits[left + offset]).view(np.uint64)
        matching_bytes = np.packbits(diff_bits.view(np.uint8) == 0, bitorder="little")
        has_min_matches = (
            np.bitwise_count(matching_bytes) >= _FINGERPRINT_BYTES - max_distance
        )
        candidates = np.flatnonzero(
            has_min_matches & (matching_bytes & prefix_mask[left] == positions[left])
        )
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        matches = matches[roots[matches] != roots[matches + offset]]
        if len(matches):
            roots = find_component_roots(
                len(bits), roots[matches], roots[matches + offset]
            )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(bits)))
    return pa.record_batch({"a": bits[roots[non_roots]], "b": bits[non_roots]})
