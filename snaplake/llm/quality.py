"""Quality filters based on per-document statistics and per-host line frequency.

Boilerplate such as menus, footers and notices repeats across a site. Lines are normalised and
hashed, and their document frequency is computed per host. Lines above the thresholds are removed,
and documents with too little remaining text are rejected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import bind_once, named
from snaplake.llm.frames import (
    get_unused_column_name,
    with_derived_columns,
    join_results,
)
from snaplake.llm.words import Words, text_udf, word_count, extract_words
from snaplake.sources.files import staged, staging

SYMBOLS = b"#*$%&|<>"

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def add_text_statistics(
    docs: DataFrame, *, repeat_window: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add five counts computed over each full text; all are 0 for null or empty text.

    The columns are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``,
    the words covered by an n-gram of length ``repeat_window`` that occurs more than once in the
    text. Duplicate rows get the same result, and empty input gives empty output.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        is_char_start = words.in_word & (words.data & 0xC0 != 0x80)
        counts = [
            words.counts,
            np.add.reduceat(is_char_start, words.text_begins[:-1], dtype=np.int64),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in words.texts],
            [_count_duplicate_lines(text) for text in words.texts],
            _count_repeated_words(words, repeat_window),
        ]
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()) for n in counts], _STATISTIC_COLUMNS
        )

    statistics_udf = text_udf(
        compute_statistics, ", ".join(f"{name} long" for name in _STATISTIC_COLUMNS)
    )
    return with_derived_columns(
        docs,
        statistics_udf(named(text_col)),
        lambda counts: {name: counts[name] for name in _STATISTIC_COLUMNS},
    )


def strip_frequent_lines(
    docs: DataFrame,
    *,
    max_documents: int = 20,
    max_host_share: float = 0.2,
    min_documents: int = 5,
    min_share_left: float = 0.25,
    host_col: str = "source",
    text_col: str = "text",
    words_col: str | None = None,
) -> DataFrame:
    """Add ``clean_text``, ``n_lines_removed``, ``n_words_left`` and ``depleted``.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in
    more than ``max_host_share`` of them and at least ``min_documents``. Matching ignores case,
    whitespace and numeric values, and blank lines are kept. A document is flagged as depleted if
    no words remain, or less than ``min_share_left`` of them. Pass ``words_col`` to reuse a
    precomputed word count.

    Identical texts within a host count as one document, so duplicate rows do not inflate line
    frequencies. A null host is treated as its own host. Null text stays null, and both null and
    empty texts are flagged as depleted. Empty input gives empty output.
    """
    text = named(text_col)
    join_key = F.struct(named(host_col).alias("host"), F.xxhash64(text).alias("text"))
    with staging(docs.sparkSession) as stage:
        lines = stage(
            _hash_lines(docs.select(join_key.alias("key"), text.alias("text")))
        )
        host = F.struct("key.host").alias("host")
        host_counts = stage(
            lines.groupBy(host).agg(
                F.count_distinct("key.text").alias("host_documents")
            )
        )
        line_counts = lines.groupBy(host, "line").agg(
            F.count_distinct("key.text").alias("documents")
        )
        candidates = stage(
            line_counts.filter(
                F.col("documents") >= min(min_documents, max_documents + 1)
            )
        )
        is_frequent = F.col("documents") > F.least(
            F.lit(max_documents), F.col("host_documents") * max_host_share
        )
        frequent_lines = stage(
            candidates.join(host_counts, "host")
            .filter(is_frequent)
            .select("host", "line")
        )

        # Duplicate texts have identical lines, which are deduplicated before the shuffle.
        removed_lines = lines.select(host, "*").join(
            frequent_lines, ["host", "line"], "semi"
        )
        results = staged(
            removed_lines.select("key", "number", "words")
            .distinct()
            .groupBy("key")
            .agg(
                F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
            )
        )

    count_col = get_unused_column_name(docs, "_words")

    def build_output_columns(result: Column) -> dict[str, Column]:
        line_numbers = F.coalesce(result["numbers"], F.array())
        words_left = F.col(count_col) - F.coalesce(result["words"], F.lit(0))
        return {
            "clean_text": _remove_lines(text, line_numbers),
            "n_lines_removed": F.size(line_numbers).cast("long"),
            "n_words_left": words_left,
            "depleted": (words_left == 0)
            | (words_left < F.col(count_col) * min_share_left),
        }

    with_counts = docs.withColumn(
        count_col, named(words_col) if words_col else word_count(text)
    )
    return join_results(with_counts, join_key, results, build_output_columns).drop(
        count_col
    )


def judge_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
    **line_limits,
) -> DataFrame:
    """Add text statistics, boilerplate removal columns, and ``base_failed`` and ``kept`` flags.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams. It is kept if it passes the base
    rules and is not depleted, so null texts are never kept.
    """
    with_stats = add_text_statistics(docs, text_col=text_col)
    stripped = strip_frequent_lines(
        with_stats, text_col=text_col, words_col="n_words", **line_limits
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return stripped.withColumns(
        {"base_failed": failed, "kept": ~failed & ~F.col("depleted")}
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's index (``number``), hash (``line``) and count of ``words``."""
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    normalised = extract_words(F.regexp_replace(F.lower("raw"), "[0-9]+", "0"))
    tokenized = lines.select(
        "key", "number", F.explode(F.array(normalised)).alias("tokens")
    )
    return tokenized.filter(F.size("tokens") > 0).select(
        "key",
        "number",
        F.xxhash64("tokens").alias("line"),
        F.size("tokens").alias("words"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda i: F.get(lines, i)), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count each text's words in repeated n-grams, building n-gram ids one word at a time."""
    word_ids, vocabulary = words.encoded()
    starts = words.windows(ngram_size)
    ngram_ids = words.owner[starts]
    for offset in range(ngram_size):
        extended_ids = (
            ngram_ids.astype(np.int64) * len(vocabulary) + word_ids[starts + offset]
        )
        ngram_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(words.owner[repeat_mask], minlength=len(words.texts))
