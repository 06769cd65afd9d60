"""Test fuzzy name and text matching against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from snaplake.functions import minhash
from snaplake.operators import matching
from snaplake.operators.quality import clean_listings
from snaplake.plans.places import publish_places, resolve_places
from snaplake.queries.places import approx_similar_listings
from snaplake.queries.tables import read_latest_listings
from snaplake.sources.files import staged
from snaplake.sources.inputs import read_table, create_small_df
from tests.builders import DAY_1, to_multiset, make_listings, record, table

ALPHABET = "abé \U0001f37a"


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = ALPHABET
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def edit_distance(a: str, b: str) -> int:
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def trigram_similarities(trigram_sets: dict[str, set]) -> dict[tuple, float]:
    return {
        (a, b): len(trigram_sets[a] & trigram_sets[b])
        / len(trigram_sets[a] | trigram_sets[b])
        for a, b in combinations(trigram_sets, 2)
        if trigram_sets[a] and trigram_sets[b]
    }


@pytest.mark.parametrize("crowded", [matching.HOT_BUCKET_THRESHOLD, 0])
def test_finds_all_name_pairs_within_edit_distance_two(spark, crowded):
    rng = random.Random(0)
    base_names = [
        "a",
        "ab",
        "abab",
        "aaaaaaa",
        "éb\U0001f37a ales",
        "b brewing company",
    ]
    names = {
        f"n{i:03}": apply_random_edits(rng, rng.choice(base_names), rng.randrange(4))
        for i in range(240)
    }
    rows = [
        record(listing_id, name=name, city="Oak", country="Ay")
        for listing_id, name in names.items()
    ]
    rows += [
        record("elsewhere", name="ab", city="Elm", country="Ay"),
        record("nowhere", name="ab"),
    ]
    trimmed = {
        listing_id: name.strip(" ")
        for listing_id, name in names.items()
        if name.strip(" ")
    }
    distances = {
        (a, b): edit_distance(trimmed[a], trimmed[b])
        for a, b in combinations(trimmed, 2)
        if abs(len(trimmed[a]) - len(trimmed[b])) <= 2
    }
    assert to_multiset(
        matching.find_similar_names(make_listings(spark, rows), crowded)
    ) == {(*pair, distance): 1 for pair, distance in distances.items() if distance <= 2}


def test_similar_texts_have_exact_scores_and_high_recall(spark):
    rng = random.Random(0)
    alphabet = "abcdefghijé \U0001f37a"
    base_texts = [
        "".join(rng.choices(alphabet, k=rng.choice([3, 30, 60, 900])))
        for _ in range(60)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(4), alphabet)
        for _ in range(400)
    ]
    texts += [
        "ab",
        "ab",
        "",
        "abab",
        "baba",
        "x" * 3000 + "one end",
        "x" * 3000 + "another",
    ]
    trigram_sets = {f"t{i:03}": trigrams(text) for i, text in enumerate(texts)}
    similarities = trigram_similarities(trigram_sets)
    expected = {(*pair, score) for pair, score in similarities.items() if score >= 0.75}
    df = create_small_df(spark, zip(trigram_sets, texts), "id string, text string")
    actual = to_multiset(matching.find_similar_texts(df))
    assert set(actual) <= expected and set(actual.values()) == {1}
    assert all(pair in actual for pair in expected if pair[2] == 1)
    assert len(actual) >= 0.97 * len(expected) > 300
    assert to_multiset(matching.find_similar_texts(df, crowded=1)) == actual


def test_texts_sharing_only_common_words_yield_few_candidate_pairs(spark):
    rng = random.Random(0)
    common_prefix = "the old town brewing company and taproom on north main street "
    alphabet = "αβγδεζηθικλμνξοπρστυφχψω"
    rows = [
        (n, common_prefix + "".join(rng.choices(alphabet, k=25))) for n in range(3000)
    ]
    texts_df = create_small_df(spark, rows, "number bigint, text string")
    sketches_df = staged(
        texts_df.select("number", minhash.compute_sketch("text").alias("sketch"))
    )

    def count_candidate_pairs(hot_bucket_threshold: int) -> int:
        bucket_sizes = (
            matching.build_lsh_bands(sketches_df, 0.75, hot_bucket_threshold)
            .groupBy("band")
            .count()
            .collect()
        )
        return sum(size * (size - 1) // 2 for _, size in bucket_sizes)

    assert (
        count_candidate_pairs(matching.HOT_BUCKET_THRESHOLD)
        < count_candidate_pairs(len(rows)) / 10
    )


def test_similar_listings_match_brute_force_on_edge_cases(spark, awkward_dir):
    rows = (
        read_latest_listings(spark, awkward_dir)
        .select("id", "name", "street", "city")
        .collect()
    )
    trigram_sets = {
        row.id: trigrams(" ".join(part for part in row[1:] if part is not None).lower())
        for row in rows
        if row.name is not None
    }
    similarities = trigram_similarities(dict(sorted(trigram_sets.items())))
    expected = {
        (*pair, score): 1 for pair, score in similarities.items() if score >= 0.75
    }
    assert to_multiset(approx_similar_listings(spark, awkward_dir)) == expected


def test_place_resolution_precision_and_recall_on_holdout_labels(spark, sample_dir):
    reviews_df = read_table(spark, sample_dir, "match_reviews").dropna()
    is_holdout = (
        F.xxhash64(F.least("left_id", "right_id"), F.greatest("left_id", "right_id"))
        > 0
    )
    snapshot_df = clean_listings(read_latest_listings(spark, sample_dir))
    cluster_by_id = dict(
        resolve_places(snapshot_df, reviews_df.filter(~is_holdout))
        .drop("cluster_size")
        .collect()
    )
    confusion_matrix = Counter(
        (row.same_place, cluster_by_id[row.left_id] == cluster_by_id[row.right_id])
        for row in reviews_df.filter(is_holdout).collect()
        if row.left_id in cluster_by_id and row.right_id in cluster_by_id
    )
    true_positives = confusion_matrix[True, True]
    assert true_positives >= 0.8 * (true_positives + confusion_matrix[True, False]) > 0
    assert true_positives >= 0.8 * (true_positives + confusion_matrix[False, True])


def test_publish_places_merges_duplicates_and_respects_review_labels(spark, root):
    def make_brewery(
        listing_id: str, base_name: str, street_number: int, **overrides
    ) -> dict:
        fields = {
            "street": f"{street_number} {base_name} St",
            "city": "Oak",
            "country": "Ay",
        }
        fields |= {
            "latitude": 10.0 + street_number,
            "longitude": 20.0,
            "brewery_type": "micro",
        }
        return record(listing_id, name=f"{base_name} Ales", **fields) | overrides

    # The names, addresses and phone number are synthetic.
    rows = [
        make_brewery("fox-1", "Fox", 1, website_url="fox.example", postal_code="1"),
        make_brewery("fox-2", "Fox", 1, name="FOX  Ales", phone="(012) 345-6789"),
        make_brewery("owl-1", "Owl", 2),
        make_brewery("owl-2", "Owl", 2),
        make_brewery("wren", "Wren", 3),
        make_brewery("moved", "Heron", 4),
        record(None, name="no id"),
    ]
    labels = [
        ("owl-2", "owl-1", False),
        ("wren", "moved", True),
        ("fox-1", "wren", False),
    ]
    labels += [("fox-1", "unknown", True), ("owl-1", "wren", None)]
    # Typical labels to train the model on; the first two labels above override its predictions.
    rows += [make_brewery(f"twin-{n}", "Twin", 5) for n in range(5)]
    labels += [(f"twin-{a}", f"twin-{b}", True) for a, b in combinations(range(5), 2)]
    labels += [
        (f"twin-{n}", other_id, False)
        for n in range(5)
        for other_id in ("wren", "owl-1")
    ]
    reviews = [
        dict(zip(("left_id", "right_id", "same_place"), label)) for label in labels
    ]
    places, gold = publish_places(
        make_listings(spark, rows),
        table(spark, "match_reviews", reviews),
        f"{root}/p",
        f"{root}/g",
    )
    assert to_multiset(
        places.read(), "place_id", "listing_count", "name", "phone", "website_url"
    ) == {
        ("fox-1", 2, "Fox Ales", "0123456789", "fox.example"): 1,
        ("owl-1", 1, "Owl Ales", None, None): 1,
        ("owl-2", 1, "Owl Ales", None, None): 1,
        ("moved", 2, "Heron Ales", None, None): 1,
        ("twin-0", 5, "Twin Ales", None, None): 1,
    }
    assert to_multiset(gold.read()) == {("micro", "Ay", 5, DAY_1): 1}


def test_merges_duplicates_when_min_id_in_block_is_unrelated(spark):
    # Synthetic data: a switchboard phone number is the only value all three listings share.
    shared_fields = {"phone": "0123456789", "city": "Oak", "postal_code": "1"}
    rows = [
        record(
            "a", name="Zinc Works", street="9 Far Road", phone="0123456789", city="Elm"
        ),
        record(
            "b",
            name="Heron Valley Ales",
            street="12 Heron Valley Street",
            **shared_fields,
        ),
        record(
            "c", name="Heron Valley Ale", street="12 Heron Valley St", **shared_fields
        ),
    ]
    snapshot_df = clean_listings(make_listings(spark, rows))
    places_df = resolve_places(snapshot_df, table(spark, "match_reviews", []))
    assert to_multiset(places_df, "id", "cluster_id") == {
        ("a", "a"): 1,
        ("b", "b"): 1,
        ("c", "b"): 1,
    }
