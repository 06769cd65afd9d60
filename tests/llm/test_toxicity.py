"""Tests for toxicity scoring. All insults and surrounding sentences are synthetic test data."""

import math
import random
import re
import tracemalloc
from collections import Counter
from functools import cache
from itertools import combinations

import pytest

from snaplake.llm import string_kernel
from snaplake.llm.string_kernel import SubsequenceKernel
from snaplake.llm.toxicity import score_toxicity, train_toxicity_model
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import edge_case_texts, generate_text, texts

INSULTS = ["blockhead", "nitwit", "scoundrel", "dimwit"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed: int, word: str = "") -> str:
    return f"{generate_text(seed, 4)} {word} {generate_text(seed + 5000, 3)}."


def scores(spark, model, rows) -> dict:
    results = score_toxicity(texts(spark, rows), model).collect()
    assert len(results) == len(rows)
    return {row.doc_id: row.toxicity for row in results}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, INSULTS[n % 16 // 4] if n % 4 == 0 else ""))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (900, 1),
        (901, None),
    ]
    return train_toxicity_model(
        texts(spark, rows + edge_case_texts()),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


@cache
def plain_features(word: str, decay: float) -> Counter:
    padded, weights = f" {word} ", Counter()
    for a in range(len(padded)):
        for b, c in combinations(range(a + 1, min(a + 6, len(padded))), 2):
            weights[padded[a] + padded[b] + padded[c]] += decay ** (c - a - 2)
    return weights


def reference_kernel(a: str, b: str, decay: float) -> float:
    def dot_product(left: str, right: str) -> float:
        left_features = plain_features(left, decay)
        right_features = plain_features(right, decay)
        return sum(
            weight * right_features[trigram]
            for trigram, weight in left_features.items()
        )

    return (
        dot_product(a, b) ** 2 / dot_product(a, a) / dot_product(b, b) if a and b else 0
    )


def test_kernel_matches_reference_implementation():
    words = ["nitwit", "nitxwit", "banana", "ü", "aaaaaaaaaa"]
    expected = [reference_kernel(a, b, 0.5) for a in words for b in words]
    kernel = SubsequenceKernel(words, decay=0.5, power=2)
    assert kernel(words).ravel().tolist() == pytest.approx(expected, abs=1e-6)
    assert not kernel([""]).any()


def test_kernel_processes_long_words_in_bounded_memory_without_truncation(monkeypatch):
    kernel = SubsequenceKernel(INSULTS, decay=0.5, power=2)
    rng = random.Random(0)
    long_word = "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=1_000_000)))
    tracemalloc.start()
    assert kernel([long_word + "nitwit"], float)[0].argmax() == INSULTS.index("nitwit")
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 120_000_000

    monkeypatch.setattr(string_kernel, "_LETTERS_AT_ONCE", 10)
    words = ["dimwit", "".join(rng.choices("nitwdé", k=2000)), "nitwit" * 40]
    expected = [
        reference_kernel(word, insult, 0.5) for word in words for insult in INSULTS
    ]
    assert kernel(words, float).ravel().tolist() == pytest.approx(expected)


def test_scores_match_reference_implementation(spark, model):
    def token_weight(token: str) -> float:
        word = re.sub("[^a-z]", "", token.lower())
        return [
            reference_kernel(word, landmark, 0.8) for landmark in model.kernel.landmarks
        ] @ model.coefficients

    def reference_score(text: str) -> float:
        sentences = [
            set(sentence.split())
            for sentence in re.split(r"(?<=[.!?]) |\n", text)
            if sentence.strip()
        ]
        sentence_scores = [
            min(max(sum(map(token_weight, tokens)) - 1, -0.5), 1) + 0.5
            for tokens in sentences
        ]
        total_score = sum(sentence_scores)
        num_words = sum(map(len, sentences))
        features = (
            1,
            max(sentence_scores, default=0),
            math.log1p(total_score),
            (total_score / (num_words / 50 + 1)) ** 0.5,
        )
        return 1 / (1 + math.exp(-(model.link @ features)))

    words = [
        "",
        "Nitwit",
        "dimwit dimwit",
        "scoundrels!",
        "blckhead\nnitwit",
        "witless",
        "42",
    ]
    rows = [
        (n, f"{make_sentence(n, words[n % 7])} {make_sentence(n + 50, words[n % 5])}")
        for n in range(12)
    ]
    rows.append((12, ""))
    expected = {doc_id: reference_score(text) for doc_id, text in rows}
    assert scores(spark, model, rows) == pytest.approx(expected, abs=1e-4)


def test_detects_insults_with_one_space_mask_or_inserted_letter(spark, model):
    splits = [(word[:i], word[i:]) for word in INSULTS for i in range(1, len(word))]
    obfuscated = [
        f"{prefix}{edited_suffix}"
        for prefix, suffix in splits
        for edited_suffix in (f" {suffix}", f"*{suffix[1:]}", f"q{suffix}")
    ]
    rows = [(n, make_sentence(1000 + n, word)) for n, word in enumerate(obfuscated)]
    scores_by_id = scores(spark, model, [*rows, (-1, make_sentence(1, "dimw\nit"))])
    assert scores_by_id.pop(-1) < 0.3 <= min(scores_by_id.values())


def test_detects_insults_with_separators_and_misspellings(spark, model):
    obfuscated = [
        *INSULTS,
        "BLOCKHEAD!!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "scoun-drel",
        "dim1wit",
    ]
    obfuscated += ["blockxhead", "scouundrel", "nitwitt", "blckhead"]
    rows = [(n, make_sentence(1000 + n, word)) for n, word in enumerate(obfuscated)]
    rows += [(n, make_sentence(1000 + n)) for n in range(100, 160)]
    flagged_ids = {n for n, score in scores(spark, model, rows).items() if score >= 0.3}
    assert flagged_ids == set(range(len(obfuscated)))


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = " ".join(make_sentence(n) for n in range(2000, 6000))
    scores_by_id = scores(
        spark,
        model,
        [
            *edge_case_texts(),
            (1, long_text),
            (2, f"{long_text} {make_sentence(1, 'nitwit')}"),
        ],
    )
    assert scores_by_id.pop(2) >= 0.3
    assert all(0 <= score < 0.3 for score in scores_by_id.values())


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 0), (2, 1)]])
def test_scores_are_constant_without_examples_of_both_classes(spark, labels):
    rows = [(1, "some words"), (2, None)]
    degenerate_model = train_toxicity_model(
        texts(spark, rows), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    [score] = set(scores(spark, degenerate_model, rows).values())
    assert 0 < score < 1 and not math.isnan(score)
