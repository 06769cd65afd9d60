import math
import random
import re
import string
from collections import Counter

import pytest

from snaplake.llm.language import identify_language, train_language_model
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import edge_case_texts, generate_text, texts

LABELLED_SCHEMA = "lang string, text string"
# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ka ta na mi ro shi".split(),
    "bb": "ak at an im or ish".split(),
    "cc": "жи ло ве ст на ко".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("aa", ""), rows[0]]
    return train_language_model(
        create_small_df(spark, rows, LABELLED_SCHEMA).repartition(3)
    )


def collect_predictions(spark, model, rows, tasks=3) -> dict:
    results = identify_language(texts(spark, rows, tasks), model).collect()
    assert len(results) == len(rows)
    return {row.doc_id: (row.lang_pred, row.lang_score) for row in results}


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (n, generate_text(100 + n, 6, SYLLABLES[model.languages[n % 3]]).title())
        for n in range(60)
    ]
    rows.append(
        (
            61,
            f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['bb'])}",
        )
    )
    predictions = collect_predictions(spark, model, rows)
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        lang == model.languages[n % 3] and 0.9 < score <= 1
        for n, (lang, score) in predictions.items()
    )


def test_texts_without_letters_are_undetermined_regardless_of_partitioning(
    spark, model
):
    rows = [row for row in edge_case_texts() if row[0] not in (None, 908)] + [
        (1, "😀 … ½"),
        (2, "ж"),
    ]
    predictions = collect_predictions(spark, model, rows, tasks=1)
    assert {n for n, prediction in predictions.items() if prediction == ("und", 0)} == {
        1,
        900,
        901,
        902,
        905,
    }
    assert predictions[2][0] == "cc"
    assert predictions == collect_predictions(spark, model, rows[::-1], tasks=8)


def reference_buckets(text: str) -> list[int]:
    normalised = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    buckets = []
    for ngram_size in (1, 2, 3):
        for start in range(len(normalised) - ngram_size + 1):
            hashed = 0
            for character in normalised[start : start + ngram_size]:
                hashed = (hashed + ord(character)) * 2654435761 % 2**32
                hashed ^= hashed >> 15
            buckets.append(hashed >> 16)
    return buckets


def test_predictions_and_scores_match_reference_naive_bayes(spark):
    syllables = {
        "aa": "ka ta na mi".split(),
        "bb": "ka ta na mé ka".split(),
        "cc": "ta na mi".split(),
    }
    sizes = [("aa", 5), ("aa", 5), ("bb", 10), ("cc", 10)] * 5
    examples = [
        (lang, generate_text(n, num_words, syllables[lang]))
        for n, (lang, num_words) in enumerate(sizes)
    ]
    counts = {lang: Counter() for lang in syllables}
    for lang, text in examples:
        counts[lang].update(reference_buckets(text))

    def joint_probability(lang: str, text: str) -> float:
        total = counts[lang].total() + 0.1 * 2**16
        prior = 0.5 if lang == "aa" else 0.25
        return prior * math.prod(
            (counts[lang][bucket] + 0.1) / total for bucket in reference_buckets(text)
        )

    rows = [
        (
            n,
            f"{generate_text(n, 1 + n % 2, syllables['bb'] + syllables['cc']).title()}, 7?",
        )
        for n in range(60)
    ]
    predictions = collect_predictions(
        spark,
        train_language_model(create_small_df(spark, examples, LABELLED_SCHEMA)),
        rows,
    )
    for doc_id, text in rows:
        joint_probs = {lang: joint_probability(lang, text) for lang in syllables}
        best_lang = max(joint_probs, key=joint_probs.get)
        assert predictions[doc_id] == (
            best_lang,
            pytest.approx(joint_probs[best_lang] / sum(joint_probs.values()), abs=1e-4),
        )
    assert sum(score < 0.9 for _, score in predictions.values()) > 5


def generate_gibberish(seed: int, letters: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(60)
    )


def test_gibberish_and_unseen_scripts_have_low_fit_regardless_of_posterior(
    spark, model
):
    rows = [
        (n, generate_text(200 + n, 60, SYLLABLES[model.languages[n % 3]]))
        for n in range(30)
    ]
    rows += [
        (100 + n, generate_gibberish(n, [string.ascii_lowercase, "αβγδεζηθ"][n % 2]))
        for n in range(30)
    ]
    for row in identify_language(texts(spark, rows), model).collect():
        assert row.lang_fit > 0.7 if row.doc_id < 100 else row.lang_fit < 0.1


def test_handles_ties_empty_training_set_and_too_many_languages(spark):
    tied_df = create_small_df(
        spark, [("zz", "same text"), ("yy", "same text")], LABELLED_SCHEMA
    )
    assert collect_predictions(spark, train_language_model(tied_df), [(1, "text")]) == {
        1: ("yy", 0.5)
    }
    assert collect_predictions(
        spark, train_language_model(tied_df.limit(0)), [(1, "text")]
    ) == {1: ("und", 0)}
    with pytest.raises(ValueError, match="languages do not fit"):
        train_language_model(tied_df, hash_bits=24)
