"""Detect licence notices in documents with MinHash LSH, using only native Spark expressions.

Each document is split into overlapping windows of word shingles, sized to the templates. LSH bands
of each window's MinHash signature retrieve candidate templates, which are then verified by exact
containment: the fraction of the template's shingles present in the window.

Shingles that appear in no template cannot affect containment, so they are filtered out of the
windows. This can only increase similarity to a template, and leaves nearly all windows empty.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import floor_div
from snaplake.llm.frames import select_keyed_texts, row_key, sieved, join_results
from snaplake.llm.license_notices import COMMON_NOTICES
from snaplake.llm.words import extract_words
from snaplake.operators.skew import force_repartition
from snaplake.sources.files import Stage, staged, staging
from snaplake.sources.inputs import create_small_df

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_KEY_PHRASE_PATTERN = r"(?s)\[\[(.*?)\]\]"
_KEY_PHRASE_SPAN_PATTERN = r"(?s)\[\[(.*)\]\]"
# Maximum length of the key phrase span in a document, relative to its length in the template.
_MAX_STRETCH = 1.5
# Shingle and band tables are broadcast up to this size; larger ones use a shuffle join.
_MAX_BROADCAST_BYTES = 2**25
# Window length in strides. A template spans more than one stride and at most two.
_STRIDES_PER_WINDOW = 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | DataFrame = COMMON_NOTICES,
    *,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    rows_per_band: int = 2,
    miss_probability: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses`` (sorted licence names) and ``license_matches`` (names with scores).

    ``templates`` is any number of (name, text) pairs, or a DataFrame with those two columns. Case
    and punctuation are ignored. A template matches if a window contains at least
    ``min_containment`` of its distinct shingles, including every shingle of the key phrases marked
    with ``[[`` and ``]]``. Key shingles must follow the first one within 1.5 times their span in
    the template, so that the name from one notice and the version from another cannot combine
    into a false match. An occurrence up to 1.5 times the template's length always fits in one
    window, and the number of bands is chosen to keep its false negative rate at or below
    ``miss_probability``.

    When matches overlap, each shingle of the text is assigned to the most specific match, scored
    as shingles found minus shingles missing. A match is retained if it is assigned a key shingle
    or at least half of its matched shingles.

    Null, empty and unmatched texts get empty arrays, and texts are never truncated. Duplicate rows
    get the same result, existing output columns are overwritten, and empty input gives empty
    output. Raises ``ValueError`` if a template has fewer than ``shingle_words`` words.
    """
    if not isinstance(templates, DataFrame):
        templates = create_small_df(
            docs.sparkSession, templates, "name string, text string"
        )
    with staging(docs.sparkSession) as stage:
        with_ids = templates.toDF("name", "text").withColumn(
            "n", F.monotonically_increasing_id()
        )
        templates = stage(with_ids.select(F.struct("n", "name").alias("key"), "text"))
        template_shingles = stage(_extract_template_shingles(templates, shingle_words))
        if template_shingles.count() < templates.count():
            raise ValueError(f"Every template needs at least {shingle_words} words")
        similarity = template_shingles.agg(
            F.min(_min_jaccard_similarity(min_containment))
        ).first()[0]
        bands = compute_required_bands(
            similarity or 1.0, rows_per_band, miss_probability
        )

        shingles = _extract_shingles(
            select_keyed_texts(docs, id_col, text_col), shingle_words
        )
        windows = stage(
            _find_candidate_windows(shingles, template_shingles, min_containment, stage)
        )
        distinct_windows = windows.select("stride", "shingles").distinct()
        matches = stage(
            _match_templates(
                distinct_windows,
                template_shingles,
                bands,
                rows_per_band,
                min_containment,
            )
        )
        window_matches = windows.join(matches, ["stride", "shingles"])
        specific_matches = _keep_most_specific_matches(
            window_matches.filter(_key_shingles_are_nearby())
        )
        best_scores = specific_matches.groupBy("key", "license").agg(
            F.max("containment").alias("containment")
        )
        sorted_matches = F.array_sort(
            F.collect_list(F.struct("license", "containment"))
        )
        results = staged(
            best_scores.groupBy("key").agg(sorted_matches.alias("matches"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        license_matches = F.coalesce(result["matches"], F.array())
        return {
            "licenses": license_matches["license"],
            "license_matches": license_matches,
        }

    return join_results(docs, row_key(id_col, text_col), results, build_output_columns)


def compute_required_bands(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the LSH band count needed to meet ``miss_probability`` at this Jaccard similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


def _extract_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each text into rows of ``key``, ``position`` and ``shingle``."""
    words = F.explode(F.array(extract_words(F.lower("text"), _WORD_PATTERN)))
    tokenized = texts.select("key", words.alias("words")).filter(
        F.size("words") >= shingle_words
    )
    positions = F.explode(F.sequence(F.lit(0), F.size("words") - shingle_words))
    parts = [
        F.get("words", F.col("position") + offset) for offset in range(shingle_words)
    ]
    return tokenized.withColumn("position", positions).select(
        "key", "position", F.concat_ws(" ", *parts).alias("shingle")
    )


def _extract_template_shingles(templates: DataFrame, shingle_words: int) -> DataFrame:
    """Return each template's ``license``, distinct ``shingles``, key shingles and ``stride``.

    ``decisive`` holds the key shingles. ``lead`` holds the first of them and the maximum offset
    at which the others may follow it in a document.
    """
    span_words = extract_words(
        F.regexp_extract(F.lower("text"), _KEY_PHRASE_SPAN_PATTERN, 1), _WORD_PATTERN
    )
    anchor = F.struct(
        F.array_join(F.slice(span_words, 1, shingle_words), " ").alias("shingle"),
        (F.ceil(F.size(span_words) * _MAX_STRETCH) - shingle_words).alias("reach"),
    )
    templates = templates.withColumn("key", F.col("key").withField("lead", anchor))
    key_phrases = F.explode(F.regexp_extract_all("text", F.lit(_KEY_PHRASE_PATTERN)))
    key_shingles = _extract_shingles(
        templates.withColumn("text", key_phrases), shingle_words
    )
    stride_exponent = F.greatest(F.ceil(F.log2(F.count("shingle"))) - 1, F.lit(0)).cast(
        "int"
    )
    return (
        _extract_shingles(templates, shingle_words)
        .unionByName(
            key_shingles.withColumnRenamed("shingle", "marked"),
            allowMissingColumns=True,
        )
        .groupBy(
            F.col("key.n").alias("template"),
            F.col("key.name").alias("license"),
            "key.lead",
        )
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.collect_set("marked").alias("decisive"),
            F.pow(2, stride_exponent).cast("int").alias("stride"),
        )
    )


def _min_jaccard_similarity(min_containment: float) -> Column:
    """Return a template's Jaccard similarity to a full window at the containment threshold."""
    template_size = F.size("shingles")
    min_overlap = F.ceil(template_size * min_containment - 1e-9)
    return min_overlap / (
        F.col("stride") * _STRIDES_PER_WINDOW + template_size - min_overlap
    )


def _find_candidate_windows(
    shingles: DataFrame,
    template_shingles: DataFrame,
    min_containment: float,
    stage: Stage,
) -> DataFrame:
    """Return the windows with enough template shingles to possibly match a template."""
    min_sizes = template_shingles.groupBy("stride").agg(
        F.min(F.size("shingles")).alias("fewest")
    )
    vocabulary = template_shingles.select(
        "stride", F.explode("shingles").alias("shingle")
    ).distinct()
    vocabulary = stage(vocabulary.join(min_sizes, "stride"))
    vocabulary_bytes = (
        vocabulary.agg(F.sum(F.octet_length("shingle") + 32)).first()[0] or 0
    )
    if vocabulary_bytes <= _MAX_BROADCAST_BYTES:
        matched_shingles = shingles.join(F.broadcast(vocabulary), "shingle")
    else:
        matched_shingles = sieved(shingles, F.col("shingle"), vocabulary)[0].join(
            vocabulary, "shingle"
        )
    last_window = floor_div(F.col("position"), F.col("stride"))
    window_ids = F.sequence(
        F.greatest(last_window - _STRIDES_PER_WINDOW + 1, F.lit(0)), last_window
    )
    return (
        matched_shingles.withColumn("window", F.explode(window_ids))
        .groupBy("key", "stride", "fewest", "window")
        .agg(F.collect_set(F.struct("position", "shingle")).alias("placed"))
        .withColumn("shingles", F.sort_array(F.array_distinct("placed.shingle")))
        .filter(F.size("shingles") / F.col("fewest") >= min_containment)
        .drop("fewest")
    )


def _compute_band_keys(bands: int, rows_per_band: int) -> Column:
    """Explode the MinHash signature of ``shingles`` into one hash per LSH band."""

    def hash_band(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return F.array_min(
                F.transform("shingles", lambda x: F.xxhash64(band, F.lit(row), x))
            )

        return F.xxhash64("stride", band, *map(min_hash, range(rows_per_band)))

    return F.explode(F.transform(F.sequence(F.lit(1), F.lit(bands)), hash_band))


def _match_templates(
    windows: DataFrame,
    template_shingles: DataFrame,
    bands: int,
    rows_per_band: int,
    min_containment: float,
) -> DataFrame:
    """Find candidate templates by LSH and return verified matches with their shared shingles."""
    band_key = _compute_band_keys(bands, rows_per_band).alias("band")
    lsh_index = force_repartition(template_shingles, "template").select(
        "template", band_key
    )
    join_hint = (
        "broadcast"
        if template_shingles.count() * bands * 32 <= _MAX_BROADCAST_BYTES
        else "merge"
    )
    candidates = windows.select("stride", "shingles", band_key).join(
        lsh_index.hint(join_hint), "band"
    )
    overlap = F.size("shared")
    template_size = F.size("wanted")
    return (
        candidates.drop("band")
        .distinct()
        .join(
            template_shingles.withColumnRenamed("shingles", "wanted"),
            ["template", "stride"],
        )
        .withColumn("shared", F.array_intersect("wanted", "shingles"))
        .withColumns(
            {
                "containment": overlap / template_size,
                "specificity": overlap - (template_size - overlap),
            }
        )
        .filter(F.col("containment") >= min_containment)
        .filter(F.size(F.array_except("decisive", "shared")) == 0)
        .drop("wanted")
    )


def _key_shingles_are_nearby() -> Column:
    """Check that all key shingles are within range after some occurrence of the first one."""

    def is_valid_anchor(anchor: Column) -> Column:
        start = anchor["position"]
        end = anchor["position"] + F.col("lead.reach")
        nearby = F.filter("placed", lambda x: x["position"].between(start, end))
        missing = F.array_except("decisive", nearby["shingle"])
        return (anchor["shingle"] == F.col("lead.shingle")) & (F.size(missing) == 0)

    return (F.size("decisive") == 0) | F.exists("placed", is_valid_anchor)


def _keep_most_specific_matches(matches: DataFrame) -> DataFrame:
    """Drop matches superseded by more specific ones, comparing per shingle rather than pairwise."""
    match_cols = ["key", "template", "window", "license", "containment"]
    matched_shingles = F.filter(
        "placed", lambda x: F.array_contains("shared", x["shingle"])
    )
    exploded = matches.select(
        *match_cols, "specificity", "decisive", F.inline(matched_shingles)
    ).withColumn("decisive", F.array_contains("decisive", F.col("shingle")))
    max_specificity = F.max("specificity").over(Window.partitionBy("key", "position"))
    is_best = F.col("won")
    should_keep = F.bool_or(is_best & F.col("decisive")) | (
        2 * F.count_if(is_best) >= F.count("*")
    )
    flagged = exploded.withColumn("won", F.col("specificity") == max_specificity)
    return (
        flagged.groupBy(*match_cols).agg(should_keep.alias("counts")).filter("counts")
    )
