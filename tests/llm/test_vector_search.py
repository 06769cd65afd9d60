import numpy as np
import pytest

from snaplake.llm.approximation_file import (
    NO_SCORE,
    TopKSearch,
    build_approximation_file,
)
from snaplake.llm.vector_search import (
    VectorIndex,
    build_index,
    extend_index,
    search_top_k,
)
from tests.llm.corpus import sort_rows
from tests.llm.embeddings import (
    make_embeddings,
    edge_case_vectors,
    reference_quantize,
    with_conflicting_columns,
)


def reference_search(
    rows: list[tuple], queries: list[tuple], k: int, skip_own_id: bool
) -> list[tuple]:
    def quantize_valid_rows(input_rows: list[tuple]) -> list[tuple]:
        quantized = [
            (vec_id, reference_quantize(vector, 64, 0)) for vec_id, vector in input_rows
        ]
        return [row for row in quantized if None not in row]

    results = []
    candidates = quantize_valid_rows(rows)
    for query_id, query in quantize_valid_rows(queries):
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranking[:k], start=1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("seed", range(60))
def test_ranking_is_exact_for_any_quantization_bit_width(seed):
    rng = np.random.default_rng(seed)
    width = rng.choice([1, 2, 9, 64])
    span = rng.choice([1, 3, 128, 10**8])
    count = rng.choice([3, 40, 600])
    k = int(rng.choice([1, 5, 50]))
    bits = seed % 8 + 1
    # With a large offset, score differences are too small to resolve in single precision.
    vectors = rng.integers(-span, span + 1, (count, width)) + rng.choice([0, 0, 10**7])
    ids = rng.integers(-count, count, count)
    search = TopKSearch(vectors[:25], k, own_ids=ids[:25])
    for shard_indices in np.array_split(np.arange(count), 3):
        search.scan(
            build_approximation_file(ids[shard_indices], vectors[shard_indices], bits)
        )
    for query, query_id, scores, neighbor_ids in zip(
        vectors, ids, search.scores, search.ids
    ):
        expected = sorted(
            zip(-(vectors @ query)[ids != query_id], ids[ids != query_id])
        )[:k]
        assert [*zip(-scores[scores > NO_SCORE], neighbor_ids)] == expected


def test_reads_few_exact_vectors_despite_duplicates_and_ties():
    vectors = np.random.default_rng(0).normal(0, 8, (9000, 64)).astype(np.int64)
    vectors[::3], vectors[1] = vectors[0], 0
    search = TopKSearch(vectors[:90], 20)
    search.scan(build_approximation_file(np.arange(len(vectors)), vectors, bits=5))
    assert search.ids[:2].tolist() == [[*range(0, 60, 3)], [*range(20)]]
    assert search.vectors_read < 0.01 * 90 * len(vectors)


@pytest.mark.parametrize(
    "k, skip_own_id, components", [(20, True, 2**22), (400, False, 500)]
)
def test_search_matches_brute_force_for_any_tile_size(
    spark, k, skip_own_id, components
):
    rows = edge_case_vectors(300, 8)
    queries = [*rows[:12], *rows[300:], (7000, [0.25] * 12)]
    index = build_index(with_conflicting_columns(make_embeddings(spark, rows)))
    tile_sizes = {"block_components": 2 * components, "shard_components": components}
    result_df = search_top_k(
        index,
        with_conflicting_columns(make_embeddings(spark, queries)),
        k=k,
        skip_own_id=skip_own_id,
        **tile_sizes,
    )
    assert sort_rows(result_df.collect()) == reference_search(
        rows, queries, k, skip_own_id
    )


@pytest.mark.parametrize("stored_rows", [0, 60])
def test_saved_index_stays_exact_when_extended_with_outliers(spark, root, stored_rows):
    rows = [*edge_case_vectors(100, 8), (8000, [-900.0] * 8), (8001, [900.0] * 3)]
    build_index(make_embeddings(spark, rows[:stored_rows])).save(f"{root}/index")
    loaded_index = VectorIndex.load(spark, f"{root}/index")
    extend_index(loaded_index, make_embeddings(spark, rows[stored_rows:]), bits=2).save(
        f"{root}/grown"
    )
    result_df = search_top_k(
        VectorIndex.load(spark, f"{root}/grown"), make_embeddings(spark, rows[::5]), k=7
    )
    assert sort_rows(result_df.collect()) == reference_search(
        rows, rows[::5], 7, skip_own_id=True
    )


def test_returns_no_rows_for_empty_queries_empty_index_or_only_self_match(spark):
    single_row_df = make_embeddings(spark, [(1, [0.5])])
    empty_df = make_embeddings(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert search_top_k(build_index(vectors_df), queries_df).collect() == []
