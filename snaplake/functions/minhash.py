"""MinHash sketches of character trigrams, computed on Arrow batches."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BANDS = 40
HASHES_PER_BAND = 8
_NUM_HASHES = NUM_BANDS * HASHES_PER_BAND
_SIGNATURE_BITS = 128
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=_NUM_HASHES, dtype=np.uint64) | 1
)


def compute_sketch(text: Column | str) -> Column:
    """Compute the ``trigrams``, ``bands`` and ``bits`` of a text of at least three code points.

    Trigrams are deduplicated and packed losslessly into longs. Texts that share an LSH band are
    candidate pairs, and ``bits`` is the signature used by :func:`may_reach_similarity`.
    """
    schema = "trigrams array<bigint>, bands array<bigint>, bits struct<low: bigint, high: bigint>"
    return F.arrow_udf(_compute_sketches, schema)(text)


def may_reach_similarity(bits: Column, other_bits: Column, threshold: float) -> Column:
    """Cheaply prefilter pairs by the Hamming distance between their signatures.

    The false negative rate at the similarity threshold is about 1 in 10,000. Each bit differs with
    probability (1 - threshold) / 2 (Li and Koenig, "b-Bit minwise hashing", 2010), and the cutoff
    allows four standard deviations.
    """
    diff_prob = (1 - threshold) / 2
    max_distance = _SIGNATURE_BITS * diff_prob + 4 * math.sqrt(
        _SIGNATURE_BITS * diff_prob * (1 - diff_prob)
    )
    low, high = (
        F.bit_count(bits[word].bitwiseXOR(other_bits[word])) for word in ("low", "high")
    )
    return low + high <= max_distance


def _compute_sketches(texts: pa.Array) -> pa.Array:
    trigram_sets = [_encode_trigrams(text) for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, trigram_sets)])
    trigrams = np.concatenate(trigram_sets)
    hashes = _mix_bits(trigrams)
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    bands = minhashes.reshape(-1, HASHES_PER_BAND).sum(axis=1).view(np.int64)
    signatures = np.packbits(
        (minhashes[:, :_SIGNATURE_BITS] >> 32).astype(np.uint8) & 1, axis=1
    ).view(np.int64)
    columns = {
        "trigrams": pa.ListArray.from_arrays(offsets, trigrams.view(np.int64)),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(trigram_sets) + 1) * NUM_BANDS, bands
        ),
        "bits": pa.StructArray.from_arrays(list(signatures.T), ["low", "high"]),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _encode_trigrams(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return np.unique(code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply xorshift-multiply mixing, as multiplication alone keeps similar trigrams close."""
    for multiplier in _HASH_MULTIPLIERS[:3]:
        values = (values ^ values >> 31) * multiplier
    return values
