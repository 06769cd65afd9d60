"""Build a table's Merkle manifest: a root hash and an inclusion proof (witness) for each row.

Leaves are appended one at a time to a stack of pending subtrees, each holding the partial
witnesses of its leaves. Once a subtree's sibling is complete, the two are merged and each side's
witnesses are extended with the other side's digest. An aligned block of leaves forms a subtree
independently of earlier leaves, so blocks are processed in parallel. Block roots are then combined
recursively in the same way, and each block's witness is appended to those of its leaves.

A node is the SHA-256 of its children's hex-encoded digests. If the last node of a level has no
sibling, it is hashed alone.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StructType

from snaplake.functions.columns import named
from snaplake.llm.frames import (
    get_unused_column_name,
    with_derived_columns,
    join_results,
)
from snaplake.operators.ranking import top_n_per_group, with_position
from snaplake.operators.skew import lookup_join
from snaplake.sources.files import Stage, scratch_scope, staged, staging

# One entry per level, from leaf to root: the sibling digest (empty if none) and its side.
_WITNESS_TYPE = pa.list_(pa.struct({"sibling": pa.binary(), "is_left": pa.bool_()}))


def build_manifest(
    df: DataFrame,
    columns: Sequence[str],
    *,
    id_col: str = "doc_id",
    group_col: str = "lang",
    block_bits: int = 10,
) -> DataFrame:
    """Build a Merkle manifest with one entry per input row.

    The output columns are ``id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and
    ``witness``. Each leaf is the :func:`leaf_digest` of ``columns``, without truncation. A group's
    leaves, sorted by id and numbered from 0, are hashed into its subroot, and the subroots, sorted
    by group, into the root. A single node is its own root. Each task processes ``2 ** block_bits``
    leaves at a time; the block size does not affect the result.

    Null ids and groups sort first. Rows with the same id are ordered by leaf, and duplicate rows
    each get a leaf. Other columns are ignored, whatever their names. Empty input gives empty
    output.
    """
    return _build_manifest_from_leaves(
        _hash_leaves(df, columns, id_col, group_col), block_bits
    )


def extend_manifest(
    manifest: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    *,
    trusted_root: str | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
    block_bits: int = 10,
) -> DataFrame:
    """Append rows to a manifest, giving the same result as :func:`build_manifest` on all rows.

    Only ``new_df`` is read and hashed; existing rows reuse their stored leaves. New rows may have
    any id and group, and a row that is already in the manifest gets a second leaf.

    If ``trusted_root`` is given, the existing leaves must hash to it or ``ValueError`` is raised.
    This keeps the new root from authenticating leaves that were modified, added or removed since.
    """
    existing_leaves = manifest.select("id", "group", F.unhex("leaf").alias("digest"))
    if trusted_root is not None:
        with scratch_scope():
            if _build_manifest_from_leaves(existing_leaves, block_bits).select(
                "root"
            ).first() != (trusted_root,):
                raise ValueError(
                    f"The manifest's leaves do not give the root {trusted_root}"
                )
    return _build_manifest_from_leaves(
        existing_leaves.union(_hash_leaves(new_df, columns, id_col, group_col)),
        block_bits,
    )


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    columns: Sequence[str],
    *,
    trusted_root: str | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify rows against a manifest, adding ``entry``, ``folded_root`` and ``verified``.

    Each leaf is recomputed from the row's current values and combined with the witness stored for
    its id. The row is verified if the result equals ``trusted_root``, which defaults to the
    manifest's root. If several entries share an id, the first with a matching leaf is used,
    falling back to the first with the smallest leaf.

    Ids are matched null-safely. A row whose id is not in the manifest gets a null entry and folded
    root, and is not verified. Duplicate rows get the same result, existing output columns are
    overwritten, and empty input gives empty output.
    """
    versions = manifest.select("id", "leaf")
    extra_versions = versions.subtract(versions.groupBy("id").agg(F.min("leaf")))
    extra_versions = staged(extra_versions.select(F.struct("id", "leaf").alias("key")))

    def add_join_key(
        input_df: DataFrame, output_col: str, row_id: Column, leaf: Column
    ) -> DataFrame:
        """Add an (id, leaf) join key, with a null leaf if it is the id's smallest or unknown."""
        row_id = row_id.alias("id")
        return join_results(
            input_df,
            F.struct(row_id, leaf.alias("leaf")),
            extra_versions,
            lambda result: {
                output_col: F.struct(row_id, result["key"]["leaf"].alias("leaf"))
            },
        )

    entries = add_join_key(manifest, "key", F.col("id"), F.col("leaf"))
    entries = entries.select("key", F.struct(*manifest.columns).alias("entry"))
    entries = top_n_per_group(
        entries, ["key"], [F.asc("entry.group"), F.asc("entry.position")], 1
    )

    leaf_col = get_unused_column_name(df, "_leaf")
    key_col = get_unused_column_name(df, "_entry")
    df = add_join_key(
        df.withColumn(leaf_col, leaf_digest(columns)),
        key_col,
        named(id_col),
        F.col(leaf_col),
    )
    df = join_results(
        df, F.col(key_col), entries, lambda result: {"entry": result["entry"]}
    )
    expected_root = F.col("entry.root") if trusted_root is None else F.lit(trusted_root)
    return with_derived_columns(
        df,
        folded_root(F.col(leaf_col), F.col("entry.witness")),
        lambda root: {
            "folded_root": root,
            "verified": F.coalesce(root == expected_root, F.lit(False)),
        },
    ).drop(leaf_col, key_col)


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash the columns with SHA-256, encoding each as ``<UTF-8 length>:<text>``, null as ``-``."""
    return F.sha2(
        F.concat(*(_encode_length_prefixed(named(name)) for name in columns)), 256
    )


def folded_root(leaf: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a leaf and its witness."""

    def hash_parent(node: Column, step: Column) -> Column:
        sibling = _to_hex(step["sibling"])
        pair = F.when(step["is_left"], F.concat(sibling, node)).otherwise(
            F.concat(node, sibling)
        )
        return F.sha2(pair, 256)

    return F.aggregate(witness, leaf, hash_parent)


def witness_digest(witness: Column) -> Column:
    """Return the SHA-256 of a witness's sibling digests, in leaf-to-root order."""
    return F.sha2(F.array_join(F.transform(witness["sibling"], _to_hex), ""), 256)


class _Subtree(NamedTuple):
    height: int
    digest: bytes
    witnesses: list[list[tuple[bytes, bool]]]


class MerkleAccumulator:
    """Streaming Merkle tree builder that stacks pending subtrees, tallest first, with witnesses."""

    def __init__(self) -> None:
        self._open: list[_Subtree] = []

    def append(self, digest: bytes) -> list[tuple[bytes, bool]]:
        """Add a node and return its witness, which later appends extend in place."""
        witness = []
        self._push(_Subtree(0, digest, [witness]))
        return witness

    def close(self, min_height: int = 0) -> bytes:
        """Pad the pending subtrees with empty siblings and return the root digest."""
        while len(self._open) > 1 or self._open[-1].height < min_height:
            self._push(_Subtree(self._open[-1].height, b"", []))
        return self._open[0].digest

    def _push(self, right: _Subtree) -> None:
        while self._open and self._open[-1].height == right.height:
            left = self._open.pop()
            for subtree, step in (
                (left, (right.digest, False)),
                (right, (left.digest, True)),
            ):
                for witness in subtree.witnesses:
                    witness.append(step)
            digest = hashlib.sha256(
                (left.digest + right.digest).hex().encode()
            ).digest()
            right = _Subtree(left.height + 1, digest, left.witnesses + right.witnesses)
        self._open.append(right)


def _hash_leaves(
    df: DataFrame, columns: Sequence[str], id_col: str, group_col: str
) -> DataFrame:
    key_cols = named(id_col).alias("id"), named(group_col).alias("group")
    return df.select(*key_cols, F.unhex(leaf_digest(columns)).alias("digest"))


def _build_manifest_from_leaves(leaves: DataFrame, block_bits: int) -> DataFrame:
    if block_bits < 1:
        raise ValueError(f"block_bits must be positive, not {block_bits}")
    with staging(leaves.sparkSession) as stage:
        leaves = with_position(stage(leaves), ["group", "id", "digest"])
        leaves = leaves.withColumn("name", _encode_length_prefixed(F.col("group")))
        # Use the position of a group's first leaf as its tree id, which also orders the subroots.
        trees = stage(leaves.groupBy("name").agg(F.min("position").alias("tree")))
        nodes = lookup_join(leaves, trees, ["name"]).select(
            "id",
            "group",
            "digest",
            "tree",
            (F.col("position") - F.col("tree")).alias("index"),
        )

        def finalize_root(root_df: DataFrame) -> DataFrame:
            empty_witness = (
                F.array().cast(from_arrow_type(_WITNESS_TYPE)).alias("witness")
            )
            return root_df.select(
                "tree", "index", empty_witness, F.col("digest").alias("root")
            )

        def combine_subroots(subroots: DataFrame) -> DataFrame:
            ordered = with_position(subroots, ["tree"]).select(
                F.col("tree").alias("subtree"),
                "digest",
                F.lit(0).alias("tree"),
                (F.col("position") - 1).alias("index"),
            )
            return _add_witnesses(
                ordered, trees.count(), block_bits, stage, finalize_root
            ).select(
                F.col("subtree").alias("tree"),
                F.lit(0).alias("index"),
                "witness",
                F.col("digest").alias("subroot"),
                "root",
            )

        manifest = _add_witnesses(
            nodes, leaves.count(), block_bits, stage, combine_subroots
        )
        return staged(
            manifest.select(
                "id",
                "group",
                F.col("index").alias("position"),
                _to_hex(F.col("digest")).alias("leaf"),
                _to_hex(F.col("subroot")).alias("subroot"),
                _to_hex(F.col("root")).alias("root"),
                "witness",
            )
        )


def _add_witnesses(
    nodes: DataFrame,
    max_nodes: int,
    block_bits: int,
    stage: Stage,
    process_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a ``witness`` for each ``digest``, identified by its ``tree`` and ``index``.

    ``process_roots`` receives the tree roots and returns the remainder of their witnesses. Any
    extra columns it returns are propagated to the nodes.
    """

    def hash_block(block: pa.Table) -> pa.Table:
        block, accumulator = block.sort_by("index"), MerkleAccumulator()
        witnesses = [
            accumulator.append(digest) for digest in block["digest"].to_pylist()
        ]
        # A partial first block is the entire tree. All other blocks are padded to full height.
        root = accumulator.close(block_bits if block["block"][0].as_py() else 0)
        block = block.append_column("witness", pa.array(witnesses, _WITNESS_TYPE))
        return block.append_column("block_root", pa.repeat(root, len(block)))

    nodes = nodes.withColumn("block", F.shiftright("index", block_bits))
    schema = StructType([*nodes.schema]).add("witness", from_arrow_type(_WITNESS_TYPE))
    schema = schema.add("block_root", BinaryType())
    blocks = stage(nodes.groupBy("tree", "block").applyInArrow(hash_block, schema))

    roots = blocks.where(F.col("index") % 2**block_bits == 0).select(
        "tree", F.col("block").alias("index"), F.col("block_root").alias("digest")
    )
    max_roots = -(-max_nodes >> block_bits)
    if max_roots > 1:
        block_witnesses = _add_witnesses(
            roots, max_roots, block_bits, stage, process_roots
        ).drop("digest")
    else:
        block_witnesses = process_roots(roots)
    block_witnesses = stage(
        block_witnesses.withColumnsRenamed({"index": "block", "witness": "onward"})
    )
    return (
        blocks.join(block_witnesses, ["tree", "block"])
        .withColumn("witness", F.concat("witness", "onward"))
        .drop("block", "block_root", "onward")
    )


def _encode_length_prefixed(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
