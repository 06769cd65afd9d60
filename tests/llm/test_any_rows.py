"""Test that every operator handles empty input and extra columns with arbitrary names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from snaplake.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
    urls,
    warc,
)
from snaplake.llm.words import word_count
from snaplake.sources.files import scratch_folder
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import make_documents, sort_rows, edge_case_texts

# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = [
    *"key _key _KEY_ _value _result _spans _size _words words count prefix line node lot".split(),
    *"fingerprint component_id n_words size copies host path rule toxicity licenses kept".split(),
    *("lang_pred", "contaminated", "row", "page", "payload", "a.b", "back`tick"),
]


def archived(docs):
    output_dir = f"{scratch_folder(docs.sparkSession, 'warc')}/out"
    warc.write_archives(
        docs, output_dir, id_col="doc_id", url_col="source", html_col="text"
    )
    return (
        warc.read_archives(docs.sparkSession, output_dir)
        .select("page_id", "url", "payload")
        .distinct()
    )


def judged(docs):
    rules = create_small_df(
        docs.sparkSession,
        [("block", "org", "")],
        "verdict string, host string, path string",
    )
    return urls.apply_url_rules(docs, rules, url_col="text")


def scored(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))


OPERATORS = {
    "simhash": simhash.near_duplicates,
    "substrings": substrings.remove_repeats,
    "warc": archived,
    "mixing": lambda docs: mixing.plan_mixture(
        docs, docs.select("source", F.lit(1).alias("weight")), word_count(F.col("text"))
    ),
    "urls": judged,
    "toxicity": scored,
    "licenses": licenses.scan_licenses,
    "language": lambda docs: language.identify_language(
        docs, language.train_language_model(docs)
    ),
    "decontamination": lambda docs: decontamination.find_contamination(
        docs, docs.filter("doc_id = 907"), item_id_col="doc_id"
    ),
    "quality": quality.judge_quality,
}


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_columns(spark, name):
    docs = make_documents(spark, edge_case_texts())
    with ThreadPoolExecutor(3) as pool:
        inputs = make_documents(spark, []), docs, with_conflicting_columns(docs)
        empty, baseline, with_conflicts = pool.map(
            lambda df: OPERATORS[name](df).toArrow(), inputs
        )
    assert empty.num_rows == 0 and empty.column_names == baseline.column_names

    def to_sorted_rows(table):
        return sort_rows(
            row.values() for row in table.select(baseline.column_names).to_pylist()
        )

    assert to_sorted_rows(with_conflicts) == to_sorted_rows(baseline)
    if name != "warc":
        assert baseline.num_rows == len(edge_case_texts())
        extra_columns = set(with_conflicts.column_names) - set(baseline.column_names)
        assert extra_columns == set(CONFLICTING_COLUMNS) - set(baseline.column_names)
        assert all(
            set(with_conflicts[column].to_pylist()) == {"mine"}
            for column in extra_columns
        )
