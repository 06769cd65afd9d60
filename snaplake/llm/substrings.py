"""Exact substring deduplication using prefix-partitioned, word-level suffix trees.

Suffixes are partitioned into groups by variable-length prefixes, and each group's subtree is
built in memory. The leaves under internal nodes of depth ``min_words`` are the repeats.

Shuffling each suffix separately would replicate the corpus ``min_words`` times. Instead, adjacent
suffixes are shuffled together as one *piece* of text, keyed by the prefix of a nearby *anchor*
suffix: the minimizer, whose prefix has the smallest hash in a sliding window. Suffixes that share
their first ``min_words`` words have the same anchor prefix, so they always land in the same group.

* A prefix that occurs once cannot lead to an internal node, so its piece is never materialised.
* A skewed prefix is lengthened, by splitting its pieces into shorter runs of suffixes, until every
  group is within the size limit. Identical pieces are counted and deduplicated first.

Hashes are only used for partitioning. Suffixes are compared on their actual words.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import floor_div, named
from snaplake.llm.frames import (
    select_keyed_texts,
    row_key,
    get_unused_column_name,
    rebatch_by_group,
    with_derived_columns,
    join_results,
)
from snaplake.llm.words import Words, iter_text_slices, text_udf, extract_words
from snaplake.operators.skew import lookup_join, force_repartition
from snaplake.sources.files import Stage, staged, staging

# Each piece in an oversized group is split into at most this many shorter pieces per iteration.
_BRANCHING_FACTOR = 6
_PIECES_PER_BATCH = 2_000
_POSITION_MASK = np.uint64(2**32 - 1)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, stop: int>>"


def remove_repeats(
    docs: DataFrame,
    *,
    min_words: int = 35,
    prefix_words: int = 8,
    max_group: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every occurrence of each passage of ``min_words`` words that occurs more than once.

    Replaces the text column with the remaining text, preserving its whitespace. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed_spans``: the maximal repeated spans, as
    zero-based word offsets with ``stop`` exclusive. Repeats are detected on the original input,
    and may overlap or occur within a single text.

    Null texts stay null, and texts without repeats are unchanged. Duplicate rows count as repeats,
    so the text is removed from both. Empty input gives empty output. ``prefix_words`` (the minimum
    prefix length) and ``max_group`` (the maximum pieces per prefix) do not affect the result.
    """
    if min(min_words, prefix_words, max_group) < 1:
        raise ValueError("min_words, prefix_words and max_group must be positive")
    prefix_words = min(prefix_words, min_words)
    texts = select_keyed_texts(docs, id_col, text_col)
    with staging(docs.sparkSession) as stage:
        pieces = _find_shared_prefix_pieces(
            texts, min_words, prefix_words, max_group, stage
        )
        bounded_pieces, duplicate_votes = _split_oversized_groups(
            pieces, min_words, prefix_words, max_group, stage
        )
        repeat_votes = _find_repeated_spans(bounded_pieces, min_words).withColumn(
            "vote", F.lit(1)
        )
        votes = reduce(DataFrame.unionByName, duplicate_votes, repeat_votes)
        vote_totals = votes.groupBy("key", "start", "stop").agg(
            F.sum("vote").alias("votes")
        )
        spans = F.collect_list(F.struct("start", "stop")).alias("spans")
        spans_by_key = staged(
            vote_totals.filter(F.col("votes") > 0).groupBy("key").agg(spans)
        )

    spans_col = get_unused_column_name(docs, "_spans")
    docs_with_spans = join_results(
        docs,
        row_key(id_col, text_col),
        spans_by_key,
        lambda row: {spans_col: row["spans"]},
    )
    return with_derived_columns(
        docs_with_spans,
        text_udf(_cut_out, _REMOVAL_RESULT_SCHEMA, once=True)(
            named(text_col), F.col(spans_col)
        ),
        lambda result: {
            text_col: result["text"],
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
            "removed_spans": result["spans"],
        },
    ).drop(spans_col)


def _find_shared_prefix_pieces(
    texts: DataFrame, depth: int, prefix_words: int, max_group: int, stage: Stage
) -> DataFrame:
    """Return the pieces whose ``prefix`` occurs more than once; ``crowded`` flags oversized groups.

    A piece covers ``suffixes`` consecutive suffixes beginning at word ``start``. ``lead`` is the
    word offset of its anchor within the piece.
    """

    def find_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield from _iter_anchor_runs(batch[text_slice], depth, prefix_words)

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, suffixes int, lead int, prefix long"
    runs = stage(texts.mapInArrow(find_anchor_runs, schema))
    prefix_counts = runs.groupBy("prefix").count().filter(F.col("count") > 1)
    shared_prefixes = stage(
        prefix_counts.select("prefix", (F.col("count") > max_group).alias("crowded"))
    )

    run_struct = F.struct("start", "suffixes", "lead", "prefix", "crowded")
    # Duplicate rows have the same key and runs, so deduplicate the runs before joining them back.
    shared_runs = lookup_join(runs, shared_prefixes, ["prefix"])
    runs_by_key = shared_runs.groupBy("key").agg(
        F.collect_set(run_struct).alias("runs")
    )
    tokenized = texts.join(runs_by_key, "key").select(
        "key", "runs", extract_words(F.col("text")).alias("words")
    )
    piece_words = F.slice("words", F.col("start") + 1, F.col("suffixes") + depth - 1)
    pieces = tokenized.select("key", "words", F.inline("runs"))
    return stage(
        pieces.withColumn("text", F.array_join(piece_words, " ")).drop("words")
    )


def _iter_anchor_runs(
    batch: pa.RecordBatch, depth: int, prefix_words: int
) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])
    suffixes = words.windows(depth)
    if not len(suffixes):
        return
    positions = np.arange(len(words) - prefix_words + 1)
    prefix_hashes = words.hashes(positions, positions + prefix_words)
    sort_keys = prefix_hashes & ~_POSITION_MASK | positions.astype(np.uint64)
    minimizers = _sliding_min(sort_keys, depth - prefix_words + 1)[suffixes]
    anchors = (minimizers & _POSITION_MASK).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    starts = suffixes[run_starts]
    anchors = anchors[run_starts]
    yield pa.record_batch(
        {
            "key": batch["key"].take(words.owner[starts]),
            "start": (starts - words.first[words.owner[starts]]).astype(np.int32),
            "suffixes": np.diff(run_starts, append=len(suffixes)).astype(np.int32),
            "lead": (anchors - starts).astype(np.int32),
            "prefix": prefix_hashes[anchors].view(np.int64),
        }
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_oversized_groups(
    pieces: DataFrame, depth: int, prefix_words: int, max_group: int, stage: Stage
) -> tuple[DataFrame, list[DataFrame]]:
    """Return pieces in size-bounded groups, and votes that sum to 1 for each duplicated piece.

    Every piece in an oversized group gets a +1 vote, which is cancelled by a -1 vote if the piece
    is unique. This avoids a skewed join on passages with many copies.
    """

    def build_votes(df: DataFrame, vote: int) -> DataFrame:
        stop = F.col("start") + F.col("suffixes") + depth - 1
        return df.select("key", "start", stop.alias("stop"), F.lit(vote).alias("vote"))

    bounded_dfs = [pieces.filter(~F.col("crowded"))]
    duplicate_votes = []
    oversized = pieces.filter("crowded")
    stride = depth - prefix_words + 1
    while not oversized.isEmpty():
        representative = F.min(
            F.struct("key", "start", "suffixes", "lead", "prefix")
        ).alias("one")
        deduplicated = stage(
            oversized.groupBy("text").agg(representative, F.count("*").alias("copies"))
        )
        duplicate_votes += [
            build_votes(oversized, 1),
            build_votes(deduplicated.filter("copies = 1").select("one.*"), -1),
        ]
        if stride == 1:
            break
        stride = -(-stride // _BRANCHING_FACTOR)
        split_pieces = _lengthen_prefixes(
            deduplicated.select("one.*", "text"), depth, stride
        )
        prefix_counts = split_pieces.groupBy("prefix").count()
        skewed_prefixes = stage(
            prefix_counts.filter(F.col("count") > max_group).select("prefix")
        )
        bounded_dfs.append(split_pieces.join(skewed_prefixes, "prefix", "anti"))
        oversized = split_pieces.join(skewed_prefixes, "prefix", "semi")
    projected_dfs = [df.select("prefix", "key", "start", "text") for df in bounded_dfs]
    return reduce(DataFrame.unionByName, projected_dfs), duplicate_votes


def _lengthen_prefixes(pieces: DataFrame, depth: int, stride: int) -> DataFrame:
    """Split pieces into runs of at most ``stride`` suffixes, keyed by a longer prefix.

    The anchor shifts left in steps of ``stride`` words. Each suffix is assigned the leftmost anchor
    it contains, so it covers at least ``depth - stride + 1`` words of that anchor's suffix.
    """
    lead = F.col("lead")
    shift = F.col("step") * stride
    min_lead = lead - F.col("suffixes") + 1
    steps = F.sequence(
        floor_div(min_lead, stride).cast("int"), floor_div(lead, stride).cast("int")
    )
    exploded = pieces.withColumn("words", F.split("text", " ")).withColumn(
        "step", F.explode(steps)
    )
    max_lead = F.least(lead, shift + stride - 1)
    n_suffixes = max_lead - F.greatest(min_lead, shift) + 1
    return exploded.select(
        "key",
        (F.col("start") + lead - max_lead).alias("start"),
        n_suffixes.alias("suffixes"),
        (max_lead - shift).alias("lead"),
        F.xxhash64(F.slice("words", lead - shift + 1, depth - stride + 1), shift).alias(
            "prefix"
        ),
        F.array_join(
            F.slice("words", lead - max_lead + 1, n_suffixes + depth - 1), " "
        ).alias("text"),
    )


def _find_repeated_spans(pieces: DataFrame, depth: int) -> DataFrame:
    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "prefix", _PIECES_PER_BATCH):
            yield _find_repeats_in_subtrees(batch, depth)

    schema = f"key {pieces.schema['key'].dataType.simpleString()}, start int, stop int"
    return (
        force_repartition(pieces, "prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(find_partition_repeats, schema)
    )


def _build_suffix_subtree(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree, truncated at ``depth``, as a suffix array and an LCP array.

    Returns the leaves in sorted order and, for each adjacent pair, the length of their longest
    common prefix (the depth of their lowest common ancestor).
    """
    paths = sliding_window_view(symbols.astype(">u4"), depth)[suffixes]
    order = np.argsort(paths.view(f"S{paths.itemsize * depth}").ravel(), kind="stable")
    paths = paths.view(np.uint32)[order]
    matches = paths[1:] == paths[:-1]
    return suffixes[order], np.where(matches.all(axis=1), depth, matches.argmin(axis=1))


def _find_repeats_in_subtrees(pieces: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    words = Words(pieces["text"])
    suffix_array, lcp = _build_suffix_subtree(
        words.encoded()[0], words.windows(depth), depth
    )
    match_indices = np.flatnonzero(lcp >= depth)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[suffix_array[match_indices]] = is_repeated[
        suffix_array[match_indices + 1]
    ] = True

    continues_run = np.concatenate(
        [[False], is_repeated[:-1] & is_repeated[1:] & (np.diff(words.owner) == 0)]
    )
    run_starts = np.flatnonzero(is_repeated & ~continues_run)
    run_ends = np.flatnonzero(is_repeated & ~np.append(continues_run[1:], False))
    piece_indices = words.owner[run_starts]
    offset = pieces["start"].to_numpy()[piece_indices] - words.first[piece_indices]
    return pa.record_batch(
        {
            "key": pieces["key"].take(piece_indices),
            "start": (run_starts + offset).astype(np.int32),
            "stop": (run_ends + depth + offset).astype(np.int32),
        }
    )


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    merged_spans = [_merge_spans(raw_spans or []) for raw_spans in spans.to_pylist()]
    cleaned_texts = list(words.texts)
    for row, row_spans in enumerate(merged_spans):
        if row_spans:
            word_offsets = (
                words.begins[words.first[row] : words.first[row + 1]]
                - words.text_begins[row]
            )
            span_offsets = np.append(word_offsets, len(cleaned_texts[row]))[
                np.ravel(row_spans)
            ].tolist()
            retained_slices = map(
                slice, [0, *span_offsets[1::2]], [*span_offsets[::2], None]
            )
            cleaned_texts[row] = b"".join(
                cleaned_texts[row][part] for part in retained_slices
            ).strip()
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    removed_counts = [
        sum(stop - start for start, stop in row_spans) for row_spans in merged_spans
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(pa.string()),
            pa.array(words.counts, pa.int64()),
            pa.array(removed_counts, pa.int64()),
            pa.array(merged_spans, _SPANS_TYPE),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged
