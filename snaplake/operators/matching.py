"""Similarity joins that find near-duplicate listings without an all-pairs comparison.

Listings with identical text are deduplicated into one ``group`` before any search, so exact
duplicates add no cost until the matches are expanded into id pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import minhash
from snaplake.functions.columns import floor_div
from snaplake.functions.text import (
    trim_and_lower,
    jaccard_similarity,
    match_key,
    phone_key,
)
from snaplake.operators.components import assign_clusters
from snaplake.operators.skew import lookup_join, salted_join, force_repartition
from snaplake.sources.files import staged

MAX_EDIT_DISTANCE = 2
# A bucket is split further while both sides of its join have more rows than this.
HOT_BUCKET_THRESHOLD = 64

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
_CITY_KEYS = ["country", "city"]


def build_star_edges(listings: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Link each id ``b`` to the minimum id ``a`` that shares one of its non-null ``keys``.

    This gives the same connected components as linking all pairs, with one edge per id and key.
    """
    keyed = explode_match_keys(listings, keys)
    hubs = keyed.groupBy("kind", "key").agg(
        F.min("id").alias("a"), F.count("*").alias("ids")
    )
    edges = lookup_join(keyed, hubs.filter(F.col("ids") > 1), ["kind", "key"])
    return (
        edges.select("a", F.col("id").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def explode_match_keys(listings: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return one row per ``id`` and non-null ``key``, with the key's index in ``keys`` as ``kind``."""
    keyed = listings.select("id", F.posexplode(F.array(*keys)).alias("kind", "key"))
    return staged(keyed.dropna().distinct())


def cluster_by_contact(history: DataFrame) -> DataFrame:
    """Cluster ids that are transitively linked by shared phone numbers or street addresses."""
    contacts = staged(
        history.dropna(subset="id")
        .select("id", "phone", "street", "city", "country")
        .distinct()
    )
    edges = build_star_edges(
        contacts, [phone_key("phone"), match_key("street", "city", "country")]
    )
    return assign_clusters(
        contacts.select("id", F.col("id").alias("node")).distinct(), edges
    )


def find_similar_names(
    listings: DataFrame, crowded: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Find all id pairs in the same city whose names are within edit distance 2, ignoring case.

    Two edits leave one of a name's three segments intact, so only names that share a segment at
    about the same position are compared (Li et al., "Pass-Join", 2011). In hot buckets, such as
    those from a common suffix, the shared segment is removed and the remainder is split again.
    """
    normalized_columns = [
        trim_and_lower(name).alias(name) for name in (*_CITY_KEYS, "name")
    ]
    members = (
        listings.select("id", *normalized_columns).dropna().filter(F.col("name") != "")
    )
    members = staged(
        members.withColumn("group", _digest(F.to_json(F.struct(*_CITY_KEYS, "name"))))
    )

    entries = _bucket_names(members.drop("id").distinct(), crowded)
    keys = ["bucket", *_CITY_KEYS]
    is_probe = F.col("surplus").isNotNull()
    indexed = entries.filter(~is_probe).select(*keys, "group", "name")
    probes = entries.filter(is_probe).select(*keys, "group", "name")
    is_ordered = F.struct(F.length("name"), "group") < F.struct(
        F.length("other_name"), "other"
    )
    distance = F.levenshtein("name", "other_name", MAX_EDIT_DISTANCE)
    group_pairs = (
        salted_join(indexed, probes.toDF(*keys, "other", "other_name"), keys)
        .filter(is_ordered & (distance >= 0))
        .select("group", "other", distance.alias("distance"))
        .distinct()
    )
    return _expand_to_id_pairs(members, group_pairs, "distance", F.lit(0))


def find_similar_texts(
    texts: DataFrame, threshold: float = 0.75, crowded: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Find id pairs whose ``text`` has a trigram Jaccard ``similarity`` of at least ``threshold``.

    Candidates come from MinHash LSH bands and are verified exactly, so there are no false
    positives. Recall is 98% at a similarity of 0.75, and 100% for equal trigram sets. Bands with
    more than ``crowded`` rows are subdivided, which saves work and does not change the result.
    """
    members = texts.select("id", "text").filter(F.length("text") >= 3)
    members = staged(members.withColumn("group", _digest(F.col("text"))))
    groups = force_repartition(members.select("group", "text").distinct(), "group")
    # Each text is replicated to all of its bands, so use a compact surrogate key, not its digest.
    surrogate_key = F.monotonically_increasing_id().alias("number")
    groups = staged(
        groups.select(
            "group", surrogate_key, minhash.compute_sketch("text").alias("sketch")
        )
    )

    bands = build_lsh_bands(groups, threshold, crowded)
    other_bands = bands.toDF("band", "other_number", "other_bits", "other_size")
    candidates = (
        salted_join(bands, other_bands, ["band"])
        .filter(F.col("number") < F.col("other_number"))
        .filter(
            F.least("size", "other_size") / F.greatest("size", "other_size")
            >= threshold
        )
        .filter(
            minhash.may_reach_similarity(F.col("bits"), F.col("other_bits"), threshold)
        )
        .select("number", "other_number")
        .distinct()
    )
    trigram_sets = groups.select("number", "group", "sketch.trigrams")
    group_pairs = (
        candidates.join(trigram_sets, "number")
        .join(
            trigram_sets.toDF("other_number", "other", "other_trigrams"), "other_number"
        )
        .select(
            "group",
            "other",
            jaccard_similarity("trigrams", "other_trigrams").alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    return _expand_to_id_pairs(members, group_pairs, "similarity", F.lit(1.0))


def build_lsh_bands(sketches: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Explode each ``sketch`` into one row per ``band``, with its ``number``, ``bits`` and ``size``.

    Texts that only share common words create hot bands that grow linearly with the table. These
    bands are split by each text's rarest trigrams, of which similar texts share at least one.
    """
    size = F.size("sketch.trigrams").alias("size")
    bands = sketches.select(
        F.explode("sketch.bands").alias("band"), "number", "sketch.bits", size
    )
    hot_bands = staged(
        bands.groupBy("band").count().filter(F.col("count") > crowded).select("band")
    )
    if hot_bands.isEmpty():
        return bands
    hot_rows = bands.join(hot_bands, "band", "semi")
    prefixes = _select_prefix_trigrams(
        sketches.join(hot_rows.select("number"), "number", "semi"), threshold
    )
    split_bands = hot_rows.join(prefixes, "number").withColumn(
        "band", F.xxhash64("band", "trigram")
    )
    return staged(
        bands.join(hot_bands, "band", "anti").unionByName(split_bands.drop("trigram"))
    )


def rank_trigrams_by_rarity(trigrams: DataFrame, text_key: Sequence[str]) -> DataFrame:
    """Collect each text's ``trigram`` rows into a ``ranked`` array, by ascending document frequency."""
    trigrams = staged(trigrams.select(*text_key, "trigram"))
    with_counts = lookup_join(
        trigrams, staged(trigrams.groupBy("trigram").count()), ["trigram"]
    )
    by_frequency = F.array_sort(F.collect_list(F.struct("count", "trigram")))
    return with_counts.groupBy(*text_key).agg(by_frequency["trigram"].alias("ranked"))


def _select_prefix_trigrams(sketches: DataFrame, threshold: float) -> DataFrame:
    """Select each text's rarest trigrams, taking one more than a similar text can be missing.

    This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006).
    """
    trigrams = sketches.select("number", F.explode("sketch.trigrams").alias("trigram"))
    size = F.size("ranked")
    max_missing = size - F.ceil(size * threshold - 1e-9).cast("int")
    prefix_trigram = F.explode(F.slice("ranked", 1, max_missing + 1)).alias("trigram")
    return rank_trigrams_by_rarity(trigrams, ["number"]).select(
        "number", prefix_trigram
    )


def _bucket_names(names: DataFrame, crowded: int) -> DataFrame:
    """Build index and probe entries so that any two similar names share a ``bucket``, one per side.

    Index entries have a null ``surplus``. Probes match names that are ``surplus`` characters shorter.
    """
    length_diff = F.explode(
        F.array(F.lit(None), *map(F.lit, range(MAX_EDIT_DISTANCE + 1)))
    )
    entries = names.withColumn("surplus", length_diff).withColumns(
        {"rest": F.col("name"), "bucket": F.xxhash64(*_CITY_KEYS)}
    )
    is_probe = F.col("surplus").isNotNull()
    min_side_count = F.least(F.count_if(is_probe), F.count_if(~is_probe)).alias("crowd")
    finalized = []
    while True:
        entries = _split_buckets_by_segment(entries)
        bucket_sizes = (
            entries.filter(_indexed_length() >= _NUM_SEGMENTS)
            .groupBy("bucket")
            .agg(min_side_count)
        )
        # Splitting multiplies the entries, so double the threshold at each level to justify the cost.
        hot_buckets = staged(
            bucket_sizes.filter(F.col("crowd") > crowded * 2 ** len(finalized))
        )
        if hot_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        flagged = staged(lookup_join(entries, hot_buckets, ["bucket"], "left"))
        finalized.append(flagged.filter(F.isnull("crowd")).drop("crowd"))
        entries = flagged.filter(F.isnotnull("crowd")).drop("crowd")


def _indexed_length() -> Column:
    return F.length("rest") - F.coalesce("surplus", F.lit(0))


def _split_buckets_by_segment(entries: DataFrame) -> DataFrame:
    """Explode each entry into one bucket per segment of ``rest``, removing that segment from it.

    Probes also cover the position shifts that edits before and after the segment could cause.
    """
    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(_NUM_SEGMENTS)
        for shift in range(-segment, segment + 1)
    ]
    segment = F.col("segment")
    shift = F.col("shift")
    length_diff = F.col("surplus")
    is_valid_shift = F.when(length_diff.isNull(), shift == 0).otherwise(
        F.abs(shift - length_diff) <= MAX_EDIT_DISTANCE - segment
    )
    length = _indexed_length()
    start = floor_div(length * segment, _NUM_SEGMENTS) + shift
    end = floor_div(length * (segment + 1), _NUM_SEGMENTS) + shift
    rest = F.col("rest")
    bucket = F.xxhash64(
        "bucket", length, segment, F.substr(rest, start + 1, end - start)
    )
    remainder = F.concat(F.left(rest, start), F.substr(rest, end + 1))
    return (
        entries.filter(length > 0)
        .select("*", F.inline(F.array(*segment_shifts)))
        .filter(is_valid_shift & (start >= 0) & (end <= F.length(rest)))
        .withColumns({"bucket": bucket, "rest": remainder})
        .drop("segment", "shift")
    )


def _expand_to_id_pairs(
    members: DataFrame, group_pairs: DataFrame, score_col: str, self_score: Column
) -> DataFrame:
    """Expand matches between groups, and duplicates within a group, into pairs ``id_a`` < ``id_b``."""
    members = members.select("group", "id")
    duplicate_groups = members.groupBy("group").count().filter(F.col("count") > 1)
    self_pairs = duplicate_groups.select(
        "group", F.col("group").alias("other"), self_score.alias(score_col)
    )
    left_expanded = staged(group_pairs.unionByName(self_pairs).join(members, "group"))
    return (
        salted_join(left_expanded, members.toDF("other", "other_id"), ["other"])
        .filter((F.col("group") != F.col("other")) | (F.col("id") < F.col("other_id")))
        .select(F.least("id", "other_id"), F.greatest("id", "other_id"), score_col)
        .toDF("id_a", "id_b", score_col)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha1(text))
