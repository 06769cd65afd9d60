"""Blocking: generate the candidate listing pairs for the match model to score.

Listings that share a blocking key are candidates, but a hot key such as a chain's website or
central phone number would cross join thousands of them. Oversized blocks are therefore split using
the model's weights, without losing any pair that could reach the minimum score:

- If two listings agree on another attribute, such as the postal code or the neighbourhood, they
  share a sub-block keyed on that attribute's value.
- If they agree on none, their score has an upper bound that depends only on the fields populated in
  both. The bound is usually too low for a match. Otherwise it implies a minimum street or name
  similarity, and prefix filtering guarantees that they share a sub-block keyed on a rare trigram.
"""

import math
from itertools import product

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import geo, text
from snaplake.operators import learning
from snaplake.operators.learning import (
    EXACT_MATCH_FIELDS,
    FUZZY_MATCH_FIELDS,
    MatchWeights,
)
from snaplake.operators.matching import (
    HOT_BUCKET_THRESHOLD,
    explode_match_keys,
    rank_trigrams_by_rarity,
)
from snaplake.operators.skew import lookup_join, salted_join
from snaplake.sources.files import staged

_NEIGHBOURHOOD_KM = 25.0
# An attribute is used to split a block only if at most this fraction of its pairs agree on it.
_MAX_AGREEMENT_RATE = 0.5
_ROUNDING_TOLERANCE = 1e-8


def generate_candidate_pairs(
    listings: DataFrame,
    keys: list[Column],
    model: GeneralizedLinearRegressionModel,
    min_score: float,
    crowded: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return id pairs ``a`` < ``b`` sharing a non-null key, keeping all that reach the score."""
    members = explode_match_keys(listings, keys).select(
        "id", F.xxhash64("kind", "key").alias("block")
    )
    hot_blocks = staged(
        members.groupBy("block").count().filter(F.col("count") > crowded)
    )
    entries = _assign_both_sides(members)
    if not hot_blocks.isEmpty():
        flagged = staged(lookup_join(members, hot_blocks, ["block"], "left"))
        hot_members = flagged.dropna().drop("count")
        profiles = hot_members.join(
            learning.build_match_profiles(listings, hot_members.select("id")), "id"
        )
        profiles = staged(profiles.select("id", "block", "profile.*"))
        sub_blocks = _split_blocks(
            profiles, learning.get_match_weights(model), min_score
        )
        entries = staged(
            _assign_both_sides(flagged.filter(F.isnull("count"))).unionByName(
                sub_blocks
            )
        )

    left, right = (
        entries.filter(side).select("block", F.col("id").alias(name))
        for side, name in (("is_left", "a"), ("is_right", "b"))
    )
    pairs = salted_join(left, right, ["block"]).filter(F.col("a") != F.col("b"))
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _assign_both_sides(members: DataFrame) -> DataFrame:
    return members.select(
        "id", "block", *(F.lit(True).alias(side) for side in ("is_left", "is_right"))
    )


def _split_blocks(
    members: DataFrame, weights: MatchWeights, min_score: float
) -> DataFrame:
    """Split blocks so each pair that may reach ``min_score`` shares one, on opposite join sides."""
    has_field = {
        name: F.isnotnull(name) for name in {*FUZZY_MATCH_FIELDS, *EXACT_MATCH_FIELDS}
    }
    has_field["position"] = F.isnotnull("latitude")
    members = members.withColumn(
        "own", F.struct(*(has_field[name].alias(name) for name in sorted(has_field)))
    )
    attributes = {name: F.array(F.xxhash64(name)) for name in EXACT_MATCH_FIELDS} | {
        "position": _cells()
    }

    def unpivot_attributes(df: DataFrame, condition) -> DataFrame:
        entries = [
            F.struct(
                F.lit(name).alias("trait"),
                F.when(condition(name), values).alias("values"),
            )
            for name, values in attributes.items()
        ]
        return df.select("id", "block", F.inline(F.array(*entries))).dropna()

    n = F.col("count").cast("double")
    value_counts = (
        unpivot_attributes(members, has_field.get)
        .groupBy("block", "trait", F.get("values", 0))
        .count()
    )
    agreement_rates = value_counts.groupBy("block", "trait").agg(
        (F.sum(n * n) / F.sum(n) ** 2).alias("share")
    )
    agreement_map = F.map_from_entries(
        F.collect_list(F.struct("trait", "share"))
    ).alias("agreeing")
    null_patterns = members.groupBy("block").agg(F.collect_set("own").alias("kinds"))
    block_stats = staged(
        null_patterns.join(
            agreement_rates.groupBy("block").agg(agreement_map), "block", "left"
        )
    )
    members = staged(
        lookup_join(members, block_stats, ["block"]).join(_rank_trigrams(members), "id")
    )

    sub_blocks = unpivot_attributes(
        members, lambda name: has_field[name] & _can_split_on(name, weights)
    )
    sub_blocks = sub_blocks.withColumn("value", F.explode("values"))
    sub_blocks = sub_blocks.withColumn("block", F.xxhash64("block", "trait", "value"))
    return _assign_both_sides(sub_blocks).unionByName(
        _block_by_text_similarity(members, weights, min_score)
    )


def _cells() -> Column:
    """Return a position's cells in eight shifted grids. Any two neighbours share at least one."""
    axes = geo.to_unit_vector(*map(F.col, geo.COORDINATE_COLUMNS)).values()
    grid_coords = [
        axis / (2 * geo.chord_length(_NEIGHBOURHOOD_KM) + _ROUNDING_TOLERANCE)
        for axis in axes
    ]
    return F.array(
        *(
            F.xxhash64(
                F.lit(grid),
                *(F.floor(coord + shift) for coord, shift in zip(grid_coords, shifts)),
            )
            for grid, shifts in enumerate(product((0, 0.5), repeat=3))
        )
    )


def _is_selective(attribute: str) -> Column:
    return F.coalesce(F.col("agreeing")[attribute] <= _MAX_AGREEMENT_RATE, F.lit(False))


def _can_split_on(attribute: str, weights: MatchWeights) -> Column:
    weight = (
        max(weights.near.values())
        if attribute == "position"
        else weights.exact[attribute]
    )
    return _is_selective(attribute) & F.lit(weight > 0)


def _max_log_odds(weights: MatchWeights) -> Column:
    """Return an upper bound on the log-odds of a pair that shares no attribute sub-block.

    The ``own`` and ``other`` columns hold the null patterns of the two listings.
    """
    terms = [(name, F.lit(abs(weight))) for name, weight in weights.loose.items()]
    for name, weight in weights.exact.items():
        is_constant = F.col("agreeing")[name] == 1
        bound = F.when(is_constant, weight).when(_can_split_on(name, weights), -weight)
        terms.append((name, bound.otherwise(abs(weight))))
    for half_decay_km, weight in weights.near.items():
        distant_bound = max(
            weight * (2 * 0.5 ** (_NEIGHBOURHOOD_KM / half_decay_km) - 1), -weight
        )
        bound = F.when(_can_split_on("position", weights), distant_bound)
        terms.append(("position", bound.otherwise(abs(weight))))
    return weights.intercept + sum(
        F.when(_both_have_field(field), term).otherwise(0) for field, term in terms
    )


def _both_have_field(field: str) -> Column:
    return F.col("own")[field] & F.col("other")[field]


def _block_by_text_similarity(
    members: DataFrame, weights: MatchWeights, min_score: float
) -> DataFrame:
    """Emit sub-block entries for each null pattern in the block a member could match on text alone."""
    threshold = min(min_score, 1) - _ROUNDING_TOLERANCE
    slack = _max_log_odds(weights) - (
        math.log(threshold / (1 - threshold)) if threshold > 0 else -math.inf
    )
    candidates = members.withColumn("other", F.explode("kinds")).withColumn(
        "slack", slack
    )

    tokens = F.array(F.lit(""))
    for name, is_selective in (
        ("name", F.lit(True)),
        ("street", _is_selective("street")),
    ):
        if weights.loose[name] > 0:
            # A sufficiently similar text is missing at most this fraction of the other's trigrams.
            max_distance = F.col("slack") / (2 * weights.loose[name])
            ranked = F.col(f"{name}_trigrams")
            prefix = F.slice(
                ranked,
                1,
                (F.size(ranked) * max_distance + _ROUNDING_TOLERANCE).cast("int") + 1,
            )
            tokens = F.when(
                _both_have_field(name) & is_selective & (max_distance < 1), prefix
            ).otherwise(tokens)

    own, other = F.col("own"), F.col("other")
    entries = candidates.filter(F.col("slack") >= 0).withColumn(
        "token", F.explode(tokens)
    )
    return entries.select(
        "id",
        F.xxhash64("block", F.least(own, other), F.greatest(own, other), "token").alias(
            "block"
        ),
        (own <= other).alias("is_left"),
        (own >= other).alias("is_right"),
    )


def _rank_trigrams(members: DataFrame) -> DataFrame:
    """Return each id's name and street trigrams, rarest first. A text with none gets an empty one."""
    texts = members.unpivot("id", list(FUZZY_MATCH_FIELDS), "field", "text").distinct()
    trigrams = texts.withColumn(
        "trigram", F.explode_outer(text.trigrams(F.col("text")))
    ).fillna("")
    ranked = rank_trigrams_by_rarity(trigrams, ["id", "field"])
    return ranked.groupBy("id").agg(
        *(
            F.max(F.when(F.col("field") == name, F.col("ranked"))).alias(
                f"{name}_trigrams"
            )
            for name in FUZZY_MATCH_FIELDS
        )
    )
