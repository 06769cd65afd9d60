import random
from collections import Counter

import pytest

from snaplake.llm.substrings import remove_repeats
from tests.llm.corpus import sort_rows, edge_case_texts, generate_text, split, texts


def reference_remove_repeats(rows: list[tuple], min_words: int) -> list[tuple]:
    def ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in ngrams(split(text)))
    results = []
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for start, ngram in enumerate(ngrams(words)):
            if ngram_counts[ngram] > 1:
                removed_positions.update(range(start, start + min_words))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def run_remove_repeats(spark, rows: list[tuple], **options) -> list[tuple]:
    results = remove_repeats(texts(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in results
    )


def make_overlapping_passages() -> list[tuple[int, str]]:
    """Build texts with excerpts of one passage, varying in length and context, and a common line."""
    rng = random.Random(0)
    passage_words = generate_text(0, 90).split()
    common_line = generate_text(1, 14)
    rows = []
    for doc_id in range(60):
        start = rng.randrange(55)
        excerpt = " ".join(passage_words[start : start + rng.randint(30, 42)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 10, doc_id % 7)}\n{excerpt} {common_line} {generate_text(doc_id + 99, 40)}",
            )
        )
    return (
        rows
        + [(100 + n, generate_text(5, 50)) for n in range(6)]
        + [(200, generate_text(5, 50) + " more")]
    )


@pytest.mark.parametrize("max_group", [2000, 1])
def test_matches_brute_force_regardless_of_prefix_extension(spark, max_group):
    rows = make_overlapping_passages() + edge_case_texts()
    assert run_remove_repeats(spark, rows, max_group=max_group) == sort_rows(
        reference_remove_repeats(rows, 35)
    )


@pytest.mark.parametrize(
    ("min_words", "prefix_words", "max_group"), [(12, 2, 3), (1, 8, 2)]
)
def test_matches_brute_force_on_a_tiny_vocabulary(
    spark, min_words, prefix_words, max_group
):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(50))) + f" c{n}")
        for n in range(60)
    ]
    actual = run_remove_repeats(
        spark, rows, min_words=min_words, prefix_words=prefix_words, max_group=max_group
    )
    assert actual == sort_rows(reference_remove_repeats(rows, min_words))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    long_text = generate_text(1, 50)
    short_text = generate_text(2, 34)
    rows = [
        (1, f"a\tb\n{long_text}\nc  d"),
        (2, f"{long_text} e"),
        (3, f" {short_text}\n"),
        (4, short_text),
        (5, None),
    ]
    results = {row.doc_id: row for row in remove_repeats(texts(spark, rows)).collect()}
    assert [results[n].text for n in range(1, 6)] == [
        "a\tb\nc  d",
        "e",
        f" {short_text}\n",
        short_text,
        None,
    ]
    assert [results[n].removed_spans for n in (1, 2, 3)] == [[(2, 52)], [(0, 50)], []]


def test_handles_thousands_of_duplicate_rows(spark):
    passage = generate_text(1, 60)
    rows = [(None, passage)] * 5000 + [(1, f"own {passage}"), (2, generate_text(2, 60))]
    assert run_remove_repeats(spark, rows) == sort_rows(
        reference_remove_repeats(rows, 35)
    )
