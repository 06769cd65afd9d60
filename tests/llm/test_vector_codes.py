from pathlib import Path

import numpy as np
import pytest

from snaplake.llm.dual_tree import NearestCentroidAssigner
from snaplake.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.llm.corpus import sort_rows
from tests.llm.embeddings import (
    make_embeddings,
    edge_case_vectors,
    reference_quantize,
    with_conflicting_columns,
)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def reference_codes(
    rows: list[tuple], width: int, parts: int, entries: int
) -> tuple[list, list]:
    """Return codebooks and encoded rows from four brute-force k-means iterations per subspace."""
    quantized = [
        (vec_id, reference_quantize(vector, 1024, width)) for vec_id, vector in rows
    ]
    valid_rows = [row for row in quantized if row[1] is not None]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(np.array([vector for _, vector in valid_rows]), parts):
        centroids = points[:entries].copy()
        for _ in range(4):
            labels = squared_distances(points, centroids).argmin(axis=1)
            for label in set(labels):
                centroids[label] = (
                    points[labels == label].sum(axis=0) // (labels == label).sum()
                )
        codebooks.append(centroids.tolist())
        codes.append(squared_distances(points, centroids).argmin(axis=1).tolist())
        errors += squared_distances(points, centroids).min(axis=1)
    encoded = zip(
        [vec_id for vec_id, _ in valid_rows], map(bytes, zip(*codes)), errors.tolist()
    )
    return codebooks, [
        *encoded,
        *((vec_id, None, None) for vec_id, vector in quantized if vector is None),
    ]


@pytest.mark.parametrize("seed", range(60))
def test_dual_tree_assignment_matches_brute_force_including_ties(seed):
    rng = np.random.default_rng(seed)
    width = rng.choice([1, 2, 3, 16])
    span = rng.choice([1, 3, 100, 10**8])
    points = rng.integers(-span, span, (rng.choice([1, 2, 33, 700, 3000]), width))
    centroids = rng.integers(-span, span, (rng.choice([1, 2, 5, 100, 256]), width))
    actual = NearestCentroidAssigner(centroids).assign(points)
    expected = squared_distances(points, centroids).argmin(1)
    membership = expected == np.arange(len(centroids))[:, None]
    assert actual.nearest.tolist() == expected.tolist()
    assert actual.counts.tolist() == membership.sum(axis=1).tolist()
    assert actual.sums.tolist() == (membership @ points).tolist()


def test_prunes_most_distance_computations_and_all_for_identical_points():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (20_000, 3))
    assigner = NearestCentroidAssigner(points[:256])
    assert assigner.assign(points).distances_computed < 0.1 * 256 * len(points)
    duplicates_result = assigner.assign(np.repeat(points[300:301], 5000, axis=0))
    assert duplicates_result.distances_computed == 0
    assert duplicates_result.sums.sum(axis=0).tolist() == (5000 * points[300]).tolist()


@pytest.mark.parametrize(
    "count, width, parts, entries", [(900, 8, 4, 256), (9, 7, 3, 256)]
)
def test_codes_match_brute_force(spark, count, width, parts, entries):
    rows = edge_case_vectors(count, width)
    vectors_df = with_conflicting_columns(make_embeddings(spark, rows))
    codebooks = train_codebooks(vectors_df, parts=parts, entries=entries)
    encoded_df = encode_vectors(vectors_df, codebooks)
    expected_codebooks, expected_rows = reference_codes(
        rows, -(-width // parts) * parts, parts, entries
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert sort_rows(
        encoded_df.select("vec_id", "code", "error").collect()
    ) == sort_rows(expected_rows)
    assert encoded_df.columns == [*vectors_df.columns, "code", "error"]


def test_error_column_equals_squared_reconstruction_error(spark):
    vectors_df = make_embeddings(spark, edge_case_vectors(60, 4))
    codebooks = train_codebooks(vectors_df, parts=2, entries=8, rounds=1)
    for row in decode_vectors(
        encode_vectors(vectors_df, codebooks), codebooks
    ).collect():
        original, decoded = (
            reference_quantize(vector, 1024, 4)
            for vector in (row.embedding, row.decoded)
        )
        assert (original is None) == (decoded is None)
        assert row.error == (
            original and sum((a - b) ** 2 for a, b in zip(original, decoded))
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_produces_no_codes_without_valid_vectors(spark, rows):
    codebooks = train_codebooks(make_embeddings(spark, rows))
    decoded_df = decode_vectors(
        encode_vectors(make_embeddings(spark, rows), codebooks), codebooks
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (*row, None, None, None) for row in rows
    ]


@pytest.mark.parametrize("rows", [[], edge_case_vectors(30, 4)])
def test_codebooks_round_trip_and_reject_digest_mismatch(spark, root, rows):
    codebooks = train_codebooks(
        make_embeddings(spark, rows), parts=2, rounds=1, scale=0.1 * 3
    )
    codebooks.save(spark, f"{root}/codebooks.json")
    loaded = Codebooks.load(spark, f"{root}/codebooks.json")
    assert (
        np.array_equal(loaded.entries, codebooks.entries)
        and loaded.scale == codebooks.scale
    )

    saved_json = Path(root, "codebooks.json").read_text()
    Path(root, "edited.json").write_text(
        saved_json.replace(codebooks.digest(), "0" * 64)
    )
    with pytest.raises(ValueError, match="differ from their digest"):
        Codebooks.load(spark, f"{root}/edited.json")


def test_rejects_vector_that_would_overflow(spark):
    with pytest.raises(OverflowError, match="too long for 64-bit"):
        train_codebooks(make_embeddings(spark, [(1, [1e30] * 4)]))
