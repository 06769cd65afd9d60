"""All business chains in this module, including names and addresses, are synthetic test data."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from snaplake.functions.text import match_key, phone_key
from snaplake.operators import learning
from snaplake.operators.blocking import generate_candidate_pairs
from snaplake.plans.places import resolve_places
from tests.builders import to_multiset, make_listings, record, table

# Coefficients fitted on match reviews, in feature order: name and street similarity; exact match
# on street, city, postal code, phone and host; proximity.
FITTED_WEIGHTS = [1.55, 1.42, -0.17, 0.24, 1.48, 0.66, -0.39, 0.34, 0.32]
SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvw" for vowel in "aeiou"]


def make_chain_listings(size: int, gaps: float) -> list[dict]:
    """Generate branch listings that share a website, with duplicates and randomly missing fields."""
    rng, rows = random.Random(size), []

    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=3))

    cities = [
        (random_word(), rng.uniform(-60, 60), rng.uniform(-179, 179))
        for _ in range(size // 4)
    ]
    while len(rows) < size:
        city, latitude, longitude = rng.choice(cities)
        branch = {
            "name": rng.choice(
                ["Barrel House", f"Barrel House {city}", random_word(), "B"]
            ),
            "street": rng.choice(
                [f"{rng.randrange(999)} {random_word()} Road"] * 30 + ["1"]
            ),
            "city": city,
            "postal_code": str(rng.randrange(10 * size)),
            "phone": f"01{rng.randrange(10**7, 10**8)}",
            "latitude": latitude + rng.uniform(0, 0.4),
        }
        for street_suffix in rng.choice(
            [["Road"]] * 6 + [["Road", "Road"], ["Road", "Rd"]]
        ):
            listing = branch | {
                "street": branch["street"].replace("Road", street_suffix)
            }
            populated_fields = {
                name: value for name, value in listing.items() if rng.random() > gaps
            }
            populated_fields |= {
                "website_url": "barrel.example",
                "longitude": longitude,
            }
            rows.append(record(f"{len(rows):05}", **populated_fields))
    return rows


@pytest.mark.parametrize(
    "weights, min_score",
    [(FITTED_WEIGHTS, 0.5), ([2, -0.5, 1, -1, 0.5, 1, 0.3, -0.4, 3], 0.8)],
)
def test_blocking_keeps_all_pairs_that_meet_min_score(spark, weights, min_score):
    rows = make_chain_listings(240, gaps=0.25)
    rows[::3] = [
        row | {"phone": "0123456789", "website_url": None} for row in rows[::3]
    ]
    snapshot_df = make_listings(spark, rows)
    blocking_keys = [match_key("website_url"), phone_key("phone")]
    model = SimpleNamespace(intercept=0.22, coefficients=weights)
    all_pairs_df = generate_candidate_pairs(
        snapshot_df, blocking_keys, model, min_score, crowded=len(rows)
    )
    log_odds = 0.22 + sum(
        weight * F.col("evidence")[n] for n, weight in enumerate(weights)
    )
    score = 1 / (1 + F.exp(-log_odds))
    matches_df = learning.with_match_evidence(all_pairs_df, snapshot_df).filter(
        score >= min_score
    )

    candidates = to_multiset(
        generate_candidate_pairs(snapshot_df, blocking_keys, model, min_score)
    )
    matches = to_multiset(matches_df, "a", "b")
    assert 50 < len(matches) and matches <= candidates <= to_multiset(all_pairs_df)
    assert len(candidates) < 0.7 * all_pairs_df.count()


def test_large_chain_generates_few_candidate_pairs_per_listing(spark):
    model = SimpleNamespace(intercept=0.22, coefficients=FITTED_WEIGHTS)
    snapshot_df = make_listings(spark, make_chain_listings(20_000, gaps=0.01))
    assert (
        generate_candidate_pairs(
            snapshot_df, [match_key("website_url")], model, 0.5
        ).count()
        < 30 * 20_000
    )


def test_resolved_places_match_all_pairs_scoring(spark):
    rows = make_chain_listings(150, gaps=0.1)
    rows += [rows[0] | {"id": f"copy-{n}"} for n in range(40)]
    rows += [record(f"keyless-{n}", name="Alone") for n in range(3)]
    rows += [record(f"twin-{n}", name="Twin", city="Elm") for n in range(2)]
    verdicts = [("twin-0", "twin-1", False), ("copy-7", "keyless-1", True)]
    reviews = [
        dict(zip(("left_id", "right_id", "same_place"), verdict))
        for verdict in verdicts
    ]
    snapshot_df = make_listings(spark, rows)
    reviews = table(spark, "match_reviews", reviews)

    training_df = learning.with_match_evidence(
        learning.count_verdicts(reviews), snapshot_df
    )
    branch_ids_df = snapshot_df.dropna(subset="website_url").select("id")
    all_pairs_df = branch_ids_df.toDF("a").join(
        branch_ids_df.toDF("b"), F.expr("a < b")
    )
    all_pairs_df = learning.with_match_evidence(all_pairs_df, snapshot_df)
    model = learning.fit_match_model(training_df)
    clusters = {row["id"]: {row["id"]} for row in rows}
    matches = to_multiset(
        learning.with_match_score(all_pairs_df, model).filter("score >= 0.5"), "a", "b"
    )
    for a, b in [*matches, ("copy-7", "keyless-1")]:
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    result_df = resolve_places(snapshot_df, reviews)
    assert to_multiset(result_df, "id", "cluster_id") == {
        (key, min(ids)): 1 for key, ids in clusters.items()
    }
