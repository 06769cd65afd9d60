import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snaplake.llm import simhash
from snaplake.operators.components import connected_components
from snaplake.sources.files import staged
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    sort_rows,
    edge_case_texts,
    generate_text,
    split,
    texts,
)


def reference_fingerprint(text: str | None) -> int:
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def make_near_duplicates() -> list[tuple[int, str]]:
    rows = []
    for cluster in range(6):
        words = generate_text(cluster, 300).split()
        for variant in range(12):
            words[random.Random(variant).randrange(300)] = f"edit{variant}"
            rows.append((100 * cluster + 50 - variant, " ".join(words)))
    return [*rows, (700, rows[0][1].upper()), (701, "a b c d e"), (702, "A\tb  c\nd e")]


def test_fingerprints_and_components_match_brute_force(spark):
    rows = make_near_duplicates() + edge_case_texts()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(set(fingerprints), 4)
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (doc_id, fingerprint, None if None in member_ids else min(member_ids))
        )
    results = simhash.near_duplicates(texts(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert max(map(len, components.values())) > 3


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    hashes_df = texts(spark, [(1, "wörter sind wörter")]).select(
        simhash.fingerprint(F.col("text")), F.xxhash64("text")
    )
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize(
    ("max_distance", "key_bytes", "block_size"),
    [(4, 3, 512), (4, 1, 16), (4, 4, 16), (7, 3, 64)],
)
def test_dense_buckets_preserve_connected_components(
    spark, max_distance, key_bytes, block_size
):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 7)))
            )
    for positions in combinations(range(8), 4):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << 8 * position for position in positions),
        }
    signed_rows = [
        (fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints
    ]
    fingerprints_df = create_small_df(spark, signed_rows, "bits long")
    edges_df = simhash._find_edges(
        fingerprints_df, max_distance, key_bytes, block_size, staged
    )
    members = {}
    for node, component in connected_components(edges_df).collect():
        members.setdefault(component, set()).add(node % 2**64)
    expected = {
        group
        for group in reference_components(fingerprints, max_distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, members.values())) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    a, b = generate_text(1, 80), generate_text(2, 80)
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (4, a.upper()),
        (7, b),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduplicated = simhash.drop_near_duplicates(texts(spark, rows)).collect()
    assert sort_rows(deduplicated) == sort_rows(
        [(3, a), (7, b), (8, None), (None, "alone")]
    )
