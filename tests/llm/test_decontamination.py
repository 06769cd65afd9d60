import random
import re

import pytest

from snaplake.llm import decontamination
from snaplake.llm.decontamination import drop_contaminated, find_contamination
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    sort_rows,
    edge_case_texts,
    generate_text,
    texts,
    written_plans,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return sort_rows(results)


def search(
    spark, rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    result_df = find_contamination(
        texts(spark, rows), create_small_df(spark, items, ITEM_SCHEMA), window=window
    )
    return sort_rows(result_df.drop("text").collect())


def test_finds_all_overlapping_spans_for_items_of_any_length(spark):
    rng = random.Random(0)
    items = [(n, generate_text(n, n)) for n in range(1, 26)]
    items += [
        (25, generate_text(50, 12)),
        (None, generate_text(51, 12)),
        (30, None),
        (31, "?!"),
        (32, "again " * 11),
    ]
    items += [(33, "ÉCOLE\u00a0école"), (34, "école\u00a0école"), items[20]]
    rows = edge_case_texts() + [
        (800, generate_text(51, 12)),
        (801, generate_text(50, 12)),
    ]
    for doc_id in range(200):
        words = rng.choice(items[:25])[1].split()
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = ", ".join(words[start : start + rng.randint(8, 14)]).title()
        prefix = generate_text(doc_id + 100, doc_id % 4)
        suffix = generate_text(doc_id + 400, doc_id % 3)
        rows.append((doc_id, f"{prefix} ({excerpt}) {suffix}"))
    assert search(spark, rows, items) == reference_search(rows, items, 10)


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_handles_tied_hashes_in_repetitive_text(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("aaab", k=40))) for n in range(80)]
    items = [(n, " ".join(rng.choices("aaab", k=13))) for n in range(6)]
    assert search(spark, rows, items) == reference_search(rows, items, 10)


def test_repeated_word_in_corpus_and_benchmark_scales_linearly(spark):
    items = [(n, "echo " * 4000) for n in range(5)]
    [(_, *result)] = search(spark, [(1, "Echo " * 60_000)], items)
    assert result == [60_000, 60_000, [*range(60_000)], [*range(5)], True]


def test_tokenizes_corpus_once_for_all_item_lengths(spark, root):
    texts(spark, [(1, generate_text(1, 30))]).write.parquet(f"{root}/corpus")
    items = create_small_df(
        spark, [(n, generate_text(n, n)) for n in range(1, 12)], ITEM_SCHEMA
    )
    with written_plans(spark) as plans:
        find_contamination(spark.read.parquet(f"{root}/corpus"), items).write.json(
            f"{root}/out"
        )
    assert (
        sum(plan.count("regexp_extract_all") for plan in plans if "doc_id" in plan) == 1
    )


def test_drop_contaminated_keeps_exactly_the_unmatched_rows(spark):
    rows = edge_case_texts()
    items = [(1, generate_text(907, 12)), (2, generate_text(909, 12)), (3, "ONE")]
    clean_rows = drop_contaminated(
        texts(spark, rows), create_small_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sort_rows(clean_rows) == sort_rows(
        row for row in rows if not reference_search([row], items, 10)[0][-1]
    )
    assert len(clean_rows) == len(rows) - 4


def test_empty_benchmark_produces_no_matches(spark):
    assert search(spark, [(1, "a b")], []) == [(1, 2, 0, [], [], False)]
