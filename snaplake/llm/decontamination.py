"""Benchmark contamination detection using winnowing, implemented with native Spark expressions.

Each text's k-word n-grams are hashed, and the minimum in every sliding window of w hashes becomes a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Two texts that share k + w - 1 consecutive words
select the same n-gram within them, so a join on fingerprints finds every shared span of that
length. Each hit is then expanded to the full-length spans around it, which are verified by exact
match. This also rules out hash collisions.

The corpus is tokenized once. A hit joins to a single benchmark row no matter how often either side
repeats it, so the cost stays linear even on repetitive text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.llm.frames import (
    select_keyed_texts,
    row_key,
    get_unused_column_name,
    join_results,
)
from snaplake.llm.words import ascii_lower, extract_words
from snaplake.operators.skew import lookup_join
from snaplake.sources.files import Stage, staged, staging

# Matches runs of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Broadcast threshold for benchmark fingerprints (8 bytes each). Larger sets use a shuffle join.
_MAX_BROADCAST_FINGERPRINTS = 5_000_000


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters dense enough to detect matches of the given ascending ``lengths``."""

    lengths: list[int]

    @property
    def gram_words(self) -> int:
        return self.lengths[0] // 2 + 1

    @property
    def width(self) -> int:
        return self.lengths[0] - self.gram_words + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated`` columns.

    A document word is a hit if it is part of a span that matches ``window`` consecutive words of a
    benchmark item, or all of a shorter item. ASCII case and punctuation are ignored. ``hit_words``
    holds the 0-based indices of those words and ``item_ids`` the matched items; both are sorted.

    On both sides, null texts and texts without tokens count as zero words. Texts are never
    truncated; a task needs about 40 bytes per word. Items that share an id count once, and an item
    with a null id produces hits but is not listed. Duplicate rows get the same result, and existing
    columns with the output names are overwritten. An empty benchmark produces no hits, and empty
    input produces empty output.
    """
    items = benchmark.select(
        named(item_id_col).alias("key"), named(item_text_col).alias("text")
    )
    with staging(docs.sparkSession) as stage:
        passages, hits, matches = _find_passage_matches(
            select_keyed_texts(docs, id_col, text_col), items, window, stage
        )
        matches = stage(matches)
        hit_word_index = F.explode(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        )
        matched_items = (
            matches.select("key", "passage").distinct().join(passages, "passage")
        )
        match_details = (
            hits.filter("is_first")
            .select("key", "n_words")
            .unionByName(
                matches.select("key", hit_word_index.alias("word")),
                allowMissingColumns=True,
            )
            .unionByName(matched_items.select("key", "item"), allowMissingColumns=True)
        )
        results = staged(
            match_details.groupBy("key").agg(
                F.max("n_words").alias("n_words"),
                F.sort_array(F.collect_set("word")).alias("hit_words"),
                F.sort_array(F.collect_set("item")).alias("items"),
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        hit_words = F.coalesce(result["hit_words"], F.array())
        return {
            "n_words": F.coalesce(result["n_words"], F.lit(0)).cast("long"),
            "n_hit": F.size(hit_words).cast("long"),
            "hit_words": hit_words,
            "item_ids": F.coalesce(result["items"], F.array()),
            "contaminated": F.size(hit_words) > 0,
        }

    return join_results(docs, row_key(id_col, text_col), results, build_output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    items = benchmark.select(F.lit(0).alias("key"), named(item_text_col).alias("text"))
    key_col = get_unused_column_name(docs, "_key")
    with staging(docs.sparkSession) as stage:
        *_, matches = _find_passage_matches(
            select_keyed_texts(docs, id_col, text_col), items, window, stage
        )
        contaminated_keys = staged(
            matches.select(F.col("key").alias(key_col)).distinct()
        )
    return docs.join(
        contaminated_keys, row_key(id_col, text_col) == F.col(key_col), "anti"
    )


def _find_passage_matches(
    texts: DataFrame, items: DataFrame, window: int, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark passages, the fingerprint hits and the verified passage matches."""
    items = stage(
        _tokenize(items).withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    schemes = _build_winnowing_schemes(items, window)
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    passages = items.withColumn("at", starts).select(
        _extract_passage("words"), F.col("key").alias("item")
    )
    passages = stage(passages.distinct())

    item_fingerprints = _compute_fingerprints(items, schemes).filter(
        F.array_contains("lengths", F.col("length"))
    )
    lookup = stage(
        item_fingerprints.select("fingerprint", F.lit(True).alias("is_hit")).distinct()
    )
    if lookup.count() <= _MAX_BROADCAST_FINGERPRINTS:
        lookup = F.broadcast(lookup)
    # Always keep a text's first fingerprint, because it carries the word count.
    flagged = _compute_fingerprints(_tokenize(texts), schemes).join(
        lookup, "fingerprint", "left"
    )
    filtered = flagged.filter(F.col("is_hit") | F.col("is_first")).drop("fingerprint")
    hits = stage(
        filtered.withColumn("context", F.when(F.col("is_hit"), F.col("context")))
    )

    candidates = _expand_hits_to_passages(hits.filter("is_hit"))
    return (
        passages,
        hits,
        lookup_join(candidates, passages.select("passage").distinct(), ["passage"]),
    )


def _tokenize(texts: DataFrame) -> DataFrame:
    """Return ``key`` and ``words`` for each text that has at least one word.

    The ``explode`` prevents Spark from evaluating the tokenization more than once.
    """
    words = F.explode(F.array(extract_words(F.col("text"), _WORD_PATTERN)))
    return texts.select("key", words.alias("words")).filter(F.size("words") > 0)


def _build_winnowing_schemes(items: DataFrame, window: int) -> list[_WinnowingScheme]:
    """Group the match lengths into winnowing schemes.

    Items shorter than the window need denser fingerprints. Each scheme covers lengths within a
    factor of two, so any benchmark needs only a few.
    """
    lengths = sorted(
        row["length"] for row in items.select("length").distinct().collect()
    )
    schemes = []
    for length in lengths or [window]:
        if not schemes or length > 2 * schemes[-1].lengths[0]:
            schemes.append(_WinnowingScheme([]))
        schemes[-1].lengths.append(length)
    return schemes


def _compute_fingerprints(
    texts: DataFrame, schemes: Sequence[_WinnowingScheme]
) -> DataFrame:
    """Return the fingerprints each scheme selects, at least one even if the text is too short.

    ``context`` holds all the words a match could cover and starts at word ``offset`` of the text.
    The selected n-gram starts ``before`` words into it.
    """
    words, hashes, ngrams, window_start = map(F.col, ("words", "hashes", "grams", "at"))

    def build_ngram_struct(scheme: _WinnowingScheme) -> Column:
        def hash_ngram(first_hash: Column, start: Column) -> Column:
            next_hashes = [
                F.get(hashes, start + n) for n in range(1, scheme.gram_words)
            ]
            return F.xxhash64(first_hash, *next_hashes)

        return F.struct(
            F.lit(scheme.lengths).alias("lengths"),
            F.lit(scheme.gram_words).alias("gram_words"),
            F.lit(scheme.width).alias("width"),
            F.transform(hashes, hash_ngram).alias("grams"),
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(ascii_lower(word)))
    hashed = texts.withColumn("hashes", F.explode(F.array(word_hashes)))
    hashed = hashed.select(
        *texts.columns, F.inline(F.array(*map(build_ngram_struct, schemes)))
    )
    last_window_start = F.greatest(F.size(words) - F.get("lengths", 0), F.lit(0))
    windows = hashed.withColumn(
        "at", F.explode(F.sequence(F.lit(0), last_window_start))
    )

    # The leftmost minimum changes only when it leaves the window or a smaller hash enters.
    width, max_long = F.col("width"), F.lit(2**63 - 1)
    overlap_hashes = [
        F.when(n < width - 1, F.get(ngrams, window_start + n))
        for n in range(schemes[-1].width)
    ]
    overlap_min = F.least(max_long, *overlap_hashes)
    new_hash = F.get(ngrams, window_start + width - 1)
    changed_windows = windows.filter(
        (window_start == 0)
        | (F.get(ngrams, window_start - 1) <= overlap_min)
        | (new_hash < overlap_min)
    )

    min_hash = F.least(overlap_min, new_hash)
    max_length = F.array_max("lengths")
    position = (
        window_start
        + F.array_position(F.slice(ngrams, window_start + 1, width), min_hash)
        - 1
    ).cast("int")
    words_before = F.least(position, max_length - F.col("gram_words"))
    return changed_windows.select(
        *(name for name in texts.columns if name != "words"),
        "lengths",
        "gram_words",
        F.size(words).alias("n_words"),
        (window_start == 0).alias("is_first"),
        min_hash.alias("fingerprint"),
        words_before.alias("before"),
        (position - words_before).alias("offset"),
        F.slice(words, position - words_before + 1, words_before + max_length).alias(
            "context"
        ),
    )


def _expand_hits_to_passages(hits: DataFrame) -> DataFrame:
    """Return each candidate ``passage`` around a hit's n-gram with its ``start`` and ``length``."""
    span_start = F.col("at")
    length = F.col("length")
    words_before = F.col("before")
    spans = hits.withColumn("length", F.explode("lengths"))
    spans = spans.withColumn(
        "at",
        F.explode(
            F.sequence(
                words_before + 1 + F.col("gram_words") - length, words_before + 1
            )
        ),
    )
    return spans.filter(span_start.between(1, F.size("context") - length + 1)).select(
        "key",
        (F.col("offset") + span_start - 1).alias("start"),
        "length",
        _extract_passage("context"),
    )


def _extract_passage(words_col: str) -> Column:
    """Join ``length`` words, starting at the 1-based index ``at``, into a lowercase string."""
    return ascii_lower(F.array_join(F.slice(words_col, "at", "length"), " ")).alias(
        "passage"
    )
