import hashlib
import re
from collections import Counter

import pytest

from snaplake.llm import queries
from snaplake.queries.sql import load_expected_sql
from snaplake.sources.inputs import read_table
from tests.compare import assert_tables_equal, run_sql
from tests.llm.test_quality import reference_statistics
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.llm.test_vector_codes import reference_codes


@pytest.fixture(scope="module")
def docs(spark, sample_dir) -> dict:
    return {
        row.doc_id: row for row in read_table(spark, sample_dir, "documents").collect()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.warc_round_trip,
        queries.url_verdicts,
        queries.benchmark_decontamination,
        queries.exact_top_k,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_tables_equal(
        query(spark, sample_dir).toArrow(),
        run_sql(load_expected_sql(query), sample_dir),
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, docs):
    fingerprints = {
        doc_id: reference_fingerprint(doc.text) for doc_id, doc in docs.items()
    }
    components = reference_components(set(fingerprints.values()), 4)
    expected = {
        n: (
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for n, fingerprint in fingerprints.items()
    }
    results = queries.simhash_near_dedup(spark, sample_dir).collect()
    assert {
        row.doc_id: (row.fingerprint, row.component_id) for row in results
    } == expected


def test_quality_counts_match_brute_force_and_most_documents_are_kept(
    spark, sample_dir, docs
):
    results = queries.quality_rules(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        doc_id: reference_statistics(doc.text) for doc_id, doc in docs.items()
    }
    assert sum(row.kept for row in results) > 0.98 * sum(
        not row.base_failed for row in results
    )


def test_vector_codes_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").collect()
    codebooks, encoded_rows = reference_codes(
        [row[:2] for row in rows], width=64, parts=4, entries=256
    )
    serialised_codebooks = ",".join(
        str(x) for codebook in codebooks for entry in codebook for x in entry
    )
    digest = hashlib.sha256(serialised_codebooks.encode()).hexdigest()
    labels = {row.vec_id: row.label for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in encoded_rows:
        error_by_label[labels[vec_id]] += error
    assert sorted(queries.vector_compression(spark, sample_dir).collect()) == [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in encoded_rows
    ]


def test_source_mixture_meets_targets(spark, sample_dir, docs):
    results = queries.source_mixture(spark, sample_dir).collect()
    sampled_sizes = Counter()
    targets = {}
    max_doc_size = max(row.size for row in results)
    for row in results:
        assert row.taken <= 3 * row.size
        sampled_sizes[docs[row.doc_id].source] += row.taken
        targets[docs[row.doc_id].source] = row.target
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in results))
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size / 2
        for source, target in targets.items()
    )
    assert targets["src1"] == pytest.approx(2 * targets["src0"])


def test_license_scan_flags_exactly_the_documents_with_notices(spark, sample_dir, docs):
    notice_pattern = re.compile(
        "licensed under|MIT License|rights reserved", re.IGNORECASE
    )
    flagged_ids = {
        row.doc_id
        for row in queries.license_scan(spark, sample_dir).collect()
        if row.licenses
    }
    assert flagged_ids == {
        doc_id for doc_id, doc in docs.items() if notice_pattern.search(doc.text)
    }


def test_language_id_accuracy_on_held_out_set(spark, sample_dir, docs):
    held_out = queries.language_id(spark, sample_dir).where("held_out").collect()
    assert sum(row.lang_pred == docs[row.doc_id].lang for row in held_out) > 0.98 * len(
        held_out
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_rows = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in labelled_rows)
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.license_scan, queries.benchmark_decontamination],
)
def test_native_operators_do_not_use_python_workers(
    spark, sample_dir, monkeypatch, query
):
    plans = []
    original_write = type(spark.range(0)).write

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_plan))
    record_plan(query(spark, sample_dir))
    assert len(plans) > 3
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))
