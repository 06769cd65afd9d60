from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    sort_rows,
    edge_case_texts,
    generate_text,
)
from tests.llm.test_any_rows import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.llm.test_language import generate_gibberish

LEAKED_TEXT = generate_text(1, 15)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark = create_small_df(
        spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, data_dir):
    passage = generate_text(2, 60)
    texts = {n: generate_text(100 + n, 100) for n in range(30)}
    texts |= {
        40: "12 34",
        41: None,
        42: texts[3],
        43: texts[4].upper(),
        44: f"{generate_text(3, 50)} {LEAKED_TEXT}",
    }
    texts |= {
        45: f"{generate_text(4, 200)}\n{passage}",
        46: f"{passage} {generate_text(5, 200)}",
        47: passage,
    }
    rows = [(n, text, "xx", "ab"[n % 2], len(text or "")) for n, text in texts.items()]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    results = corpus_pipeline.run(spark, data_dir).collect()
    expected_texts = {n: texts[n] for n in range(30)} | {
        45: generate_text(4, 200),
        46: generate_text(5, 200),
    }
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in results
    )
    assert {row.doc_id for row in results} >= {n for n in expected_texts if n % 2}
    word_counts = Counter()
    for row in results:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["a"] == pytest.approx(3400 / 3, abs=100)
    assert word_counts["b"] == pytest.approx(6800 / 3, abs=100)


@pytest.mark.parametrize(
    "label, junk_label", [("xx", None), ("xx", "xx"), (None, None)]
)
def test_language_stage_drops_gibberish_and_keeps_clean_texts(
    spark, data_dir, label, junk_label
):
    rows = [(n, generate_text(n, 5 + n), label, "a", 0) for n in range(200)]
    rows += [(-n, generate_gibberish(n), junk_label, "a", 0) for n in range(1, 21)]
    rows += [
        (-n, generate_gibberish(n, "абвгдежзиклмнопрстуф"), junk_label, "a", 0)
        for n in range(21, 26)
    ]
    docs = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert sort_rows(filtered_df.collect()) == sort_rows(rows[:200])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_edge_cases_and_conflicting_columns(
    spark, data_dir, name, stage
):
    docs = make_documents(spark, edge_case_texts())
    with ThreadPoolExecutor(3) as pool:
        inputs = make_documents(spark, []), docs, with_conflicting_columns(docs)
        empty_df, baseline_df, conflicting_df = pool.map(
            lambda df: stage(spark, df, data_dir), inputs
        )
    assert empty_df.isEmpty()
    assert baseline_df.dtypes[:5] == docs.dtypes
    assert baseline_df.columns[5:] == ["epoch"] * (name == "mixing")
    assert (
        conflicting_df.columns
        == docs.columns + CONFLICTING_COLUMNS + baseline_df.columns[5:]
    )
    output_rows = baseline_df.collect()
    assert sort_rows(conflicting_df.select(baseline_df.columns).collect()) == sort_rows(
        output_rows
    )
    dropped_ids = {doc_id for doc_id, _ in edge_case_texts()} - {
        row.doc_id for row in output_rows
    }
    expected_dropped_ids = {
        # Texts with no letters, plus the three that are not in the corpus's synthetic language.
        "language_id": {900, 901, 902, 905} | {903, 904, 911},
        "near_dedup": {900, 901, 902},
        "substring_dedup": {907, 911},
        "decontamination": set(),
    }
    if name == "mixing":
        # The two small sources get three epochs each, leaving less than one epoch for the third.
        input_counts = Counter(map(tuple, docs.collect()))
        output_counts = Counter(row[:5] for row in output_rows)
        assert all(
            output_counts[row] == 3 * input_counts[row]
            for row in input_counts
            if row[3] is not None
        )
        assert all(
            output_counts[row] <= input_counts[row]
            for row in input_counts
            if row[3] is None
        )
        assert 906 not in dropped_ids
    else:
        assert dropped_ids == expected_dropped_ids[name]
