import hashlib

import pytest
from pyspark.sql import functions as F

from snaplake.llm import merkle
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, sort_rows, edge_case_texts
from tests.llm.test_any_rows import CONFLICTING_COLUMNS, with_conflicting_columns

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = [doc[name] for name in COLUMNS]
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Build the tree level by level and return its root and each leaf's inclusion proof."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            sibling_index = leaf_index >> level ^ 1
            proof.append(
                (
                    "".join(nodes[sibling_index : sibling_index + 1]),
                    sibling_index % 2 == 0,
                )
            )
        nodes, level = [
            sha256_hex(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(docs: list[dict]) -> list[tuple]:
    groups = {}
    for doc in sorted(
        docs, key=lambda row: (row["lang"] is not None, (row["lang"] or "").encode())
    ):
        groups.setdefault(doc["lang"], []).append(
            (doc["doc_id"], reference_leaf_hash(doc))
        )
    for members in groups.values():
        members.sort(
            key=lambda member: (member[0] is not None, member[0] or 0, member[1])
        )
    trees = [
        reference_merkle_tree([leaf for _, leaf in members])
        for members in groups.values()
    ]
    root, upper_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (doc_id, lang, position, leaf, subroot, root, proofs[position] + upper_proof)
        for (lang, members), (subroot, proofs), upper_proof in zip(
            groups.items(), trees, upper_proofs
        )
        for position, (doc_id, leaf) in enumerate(members)
    ]


def collect_manifest(manifest) -> list[tuple]:
    return sort_rows(
        (*row[:-1], [(step.sibling.hex(), step.is_left) for step in row.witness])
        for row in manifest.collect()
    )


@pytest.mark.parametrize("size", [*range(1, 20), 64, 65])
def test_incremental_witnesses_match_reference_tree(size):
    leaves = [sha256_hex(str(n)) for n in range(size)]
    accumulator = merkle.MerkleAccumulator()
    witnesses = [accumulator.append(bytes.fromhex(leaf)) for leaf in leaves]
    assert len(witnesses[0]) == size.bit_length() - 1
    root = accumulator.close().hex()
    hex_witnesses = [
        [(sibling.hex(), is_left) for sibling, is_left in steps] for steps in witnesses
    ]
    assert (root, hex_witnesses) == reference_merkle_tree(leaves)


@pytest.mark.parametrize("block_bits", [2, 10])
def test_manifest_matches_brute_force_for_any_block_size(spark, block_bits):
    sizes = {None: 5, "": 1, "-": 2, "Z": 4, "a": 16, "é": 17, "￿": 3, "😀": 70}
    rows = [
        (n * 7 - 9, "é", lang, None, n)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    docs = create_small_df(spark, rows, DOCUMENT_SCHEMA).union(
        make_documents(spark, edge_case_texts())
    )
    docs = docs.union(docs.filter("lang = 'Z'")).repartition(3)
    manifest = merkle.build_manifest(docs, COLUMNS, block_bits=block_bits)
    assert collect_manifest(manifest) == sort_rows(
        reference_manifest(docs.toArrow().to_pylist())
    )
    results = merkle.verify_rows(docs, manifest, COLUMNS).select("verified").collect()
    assert [row.verified for row in results] == [True] * docs.count()


def test_single_row_root_equals_leaf_hash(spark):
    docs = make_documents(spark, [(1, "alone")])
    [row] = merkle.build_manifest(docs, COLUMNS).collect()
    assert (row.subroot, row.root, row.witness) == (row.leaf, row.leaf, [])


def test_modified_unlisted_and_forged_rows_fail_verification(spark):
    docs = make_documents(spark, [(n, f"text {n}") for n in range(9)])
    manifest = merkle.build_manifest(docs, COLUMNS)
    root = manifest.first().root
    tampered_docs = make_documents(
        spark, [(n, None if n == 3 else f"text {n}") for n in range(10)]
    )
    failed_rows = (
        merkle.verify_rows(tampered_docs, manifest, COLUMNS)
        .filter("NOT verified")
        .collect()
    )
    assert {row.doc_id: row.folded_root is None for row in failed_rows} == {
        3: False,
        9: True,
    }

    forged_manifest = merkle.build_manifest(tampered_docs, COLUMNS)
    result_df = merkle.verify_rows(
        tampered_docs, forged_manifest, COLUMNS, trusted_root=root
    )
    assert result_df.filter("verified").isEmpty()


def test_extends_stored_manifest_without_original_rows(spark, root):
    old_docs = make_documents(
        spark, [*edge_case_texts(), *((n, f"text {n}") for n in range(0, 22, 2))]
    )
    rows = [
        (n, "new", lang, None, n) for n in (None, 3, 99) for lang in (None, "en", "zz")
    ]
    new_docs = create_small_df(spark, rows, DOCUMENT_SCHEMA).union(
        old_docs.filter("doc_id = 4")
    )
    merkle.build_manifest(old_docs, COLUMNS).write.parquet(f"{root}/manifest")
    stored_manifest = spark.read.parquet(f"{root}/manifest")
    extended_manifest = merkle.extend_manifest(
        stored_manifest, new_docs, COLUMNS, trusted_root=stored_manifest.first().root
    )
    assert collect_manifest(extended_manifest) == sort_rows(
        reference_manifest(old_docs.union(new_docs).toArrow().to_pylist())
    )


@pytest.mark.parametrize("kept", ["id != 3", "false"])
def test_extend_rejects_manifest_with_missing_leaves(spark, kept):
    docs = make_documents(spark, [(n, f"text {n}") for n in range(5)])
    manifest = merkle.build_manifest(docs, COLUMNS)
    root = manifest.first().root
    with pytest.raises(ValueError, match="do not give the root"):
        merkle.extend_manifest(manifest.filter(kept), docs, COLUMNS, trusted_root=root)


def test_handles_empty_input_and_conflicting_columns(spark):
    def build_and_verify(docs):
        return merkle.verify_rows(docs, merkle.build_manifest(docs, COLUMNS), COLUMNS)

    assert build_and_verify(make_documents(spark, [])).collect() == []
    docs = make_documents(spark, edge_case_texts())
    internal_names = (
        "id group digest tree index position leaf root witness _leaf _entry".split()
    )
    conflicting_df = with_conflicting_columns(docs).withColumns(
        dict.fromkeys([*internal_names, "entry"], F.lit("mine"))
    )
    baseline_df, conflicting_df = build_and_verify(docs), build_and_verify(
        conflicting_df
    )
    assert sort_rows(conflicting_df.select(baseline_df.columns).collect()) == sort_rows(
        baseline_df.collect()
    )
    assert {
        row[name]
        for row in conflicting_df.collect()
        for name in CONFLICTING_COLUMNS + internal_names
    } == {"mine"}
