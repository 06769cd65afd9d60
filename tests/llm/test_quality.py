import random
import re
from collections import Counter

from snaplake.llm.quality import (
    judge_quality,
    strip_frequent_lines,
    add_text_statistics,
)
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import sort_rows, edge_case_texts, generate_text, split, texts

SOURCE_TEXT_SCHEMA = "doc_id bigint, source string, text string"


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rows = edge_case_texts() + [
        (1, "a b c\na b c\n \n \na b c \n#*$ %&|<>!"),
        (2, "a b c"),
        (3, "a a a a"),
    ]
    results = add_text_statistics(texts(spark, rows)).drop("text").collect()
    assert sort_rows(results) == sort_rows(
        (n, *reference_statistics(text)) for n, text in rows
    )


def test_lines_are_counted_per_host_over_distinct_documents(spark):
    def make_page(n: int) -> str:
        return f"{' ' * (n % 3)}{'HOME' if n % 2 else 'Home'}  page {n}\n{generate_text(n, 20)}\n"

    rows = [(n, "big", make_page(n)) for n in range(21)] + [
        (n, "big", generate_text(n, 9)) for n in range(30, 200)
    ]
    rows += [(n, "edge", make_page(n)) for n in range(200, 220)] + [
        (n, "edge", f"x{generate_text(n, 3)}") for n in range(220, 300)
    ]
    rows += [(n, None, make_page(n)) for n in range(300, 305)] + [
        (n, "few", make_page(n)) for n in range(400, 404)
    ]
    rows += [(500 + n % 20, "copies", make_page(500)) for n in range(40)]
    rows += [
        (600, "big", "home page 1\nhome page 2\nrest"),
        (601, "big", None),
        (602, "big", ""),
    ]
    results = strip_frequent_lines(
        create_small_df(spark, rows, SOURCE_TEXT_SCHEMA)
    ).collect()
    assert len(results) == len(rows)
    stripped = {
        row.doc_id: row.clean_text for row in results if row.clean_text != row.text
    }
    assert stripped == {
        n: f"{generate_text(n, 20)}\n" for n in [*range(21), *range(300, 305)]
    } | {600: "rest"}
    assert {row.doc_id for row in results if row.depleted} == {600, 601, 602}


def test_kept_documents_pass_base_rules_and_retain_enough_words(spark):
    footer = generate_text(0, 200)
    half_repeated_text = (
        f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}"
    )
    rows = [
        (1, "a", generate_text(1, 49)),
        (2, "a", generate_text(2, 50)),
        (3, "a", half_repeated_text),
    ]
    rows += [
        (
            4,
            "a",
            f"{generate_text(3, 26)} {generate_text(4, 50)} {generate_text(3, 26)}",
        ),
        (5, "a", None),
    ]
    rows += [
        (n, "b", f"{generate_text(n, 10 if n < 13 else 100)}\n{footer}")
        for n in range(10, 16)
    ]
    results = judge_quality(create_small_df(spark, rows, SOURCE_TEXT_SCHEMA)).collect()
    assert {row.doc_id for row in results if row.base_failed} == {1, 4, 5}
    assert {row.doc_id for row in results if row.kept} == {2, 3, 13, 14, 15}


def test_lines_removed_and_verdicts_match_brute_force(spark):
    rng, rows = random.Random(0), []
    boilerplate_lines = [generate_text(1000 + n, 50 - 4 * n) for n in range(12)]
    for doc_id in range(240):
        lines = rng.choices(
            boilerplate_lines, [1 / (n + 1) ** 1.5 for n in range(12)], k=doc_id % 5
        )
        lines = [
            rng.choice([line, line.upper(), f" {line} "]) + f" {doc_id}"
            for line in lines
        ]
        lines += [generate_text(doc_id, rng.choice([0, 5, 20, 80])), ""]
        rows.append(
            (doc_id, rng.choice(["big"] * 12 + ["small", None]), "\n".join(lines))
        )
    rows += rows[:9] + [(n, "big", text) for n, text in edge_case_texts()]

    def normalise_lines(text: str | None) -> list[str]:
        lines = [" ".join(split(line)).lower() for line in (text or "").split("\n")]
        return [re.sub("[0-9]+", "0", line) for line in lines if line]

    distinct_docs = {(host, text) for _, host, text in rows if split(text)}
    docs_per_host = Counter(host for host, _ in distinct_docs)
    doc_frequency = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(normalise_lines(text))
    )

    def reference_verdict(host: str | None, text: str | None) -> tuple:
        threshold = min(20, max(4, 0.2 * docs_per_host[host]))
        removed_lines = [
            line
            for line in normalise_lines(text)
            if doc_frequency[host, line] > threshold
        ]
        num_words, *_, num_repeated = reference_statistics(text)
        num_remaining = num_words - len(split(" ".join(removed_lines)))
        return (
            len(removed_lines),
            num_remaining,
            num_words >= 50 and 2 * num_repeated <= num_words <= 4 * num_remaining,
        )

    results = judge_quality(create_small_df(spark, rows, SOURCE_TEXT_SCHEMA)).collect()
    assert sort_rows(
        (row.doc_id, row.n_lines_removed, row.n_words_left, row.kept) for row in results
    ) == sort_rows(
        (doc_id, *reference_verdict(host, text)) for doc_id, host, text in rows
    )
    assert sum(row.depleted and not row.base_failed for row in results) > 10


def test_duplicate_rows_do_not_inflate_line_and_word_counts(spark):
    rows = [(n, "a", f"menu  {n}\n{generate_text(n, 60)}\n\nmenu 0") for n in range(6)]
    rows += [rows[0]] * 30 + [(7, "a", None), (8, "a", " \n")]
    docs = create_small_df(spark, rows, SOURCE_TEXT_SCHEMA)
    for result_df in (strip_frequent_lines(docs), judge_quality(docs)):
        results = result_df.select("n_lines_removed", "n_words_left").collect()
        assert Counter(map(tuple, results)) == {(2, 60): 36, (0, 0): 2}


def test_unselected_text_column_is_pruned_before_join(spark, root):
    create_small_df(
        spark, [(1, "a", generate_text(1, 60))], SOURCE_TEXT_SCHEMA
    ).write.parquet(f"{root}/docs")
    verdicts_df = judge_quality(spark.read.parquet(f"{root}/docs")).select(
        "doc_id", "kept"
    )
    plan = verdicts_df._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in plan[: plan.index("Join")]
