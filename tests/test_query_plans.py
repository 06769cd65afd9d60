"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from snaplake import BREWERIES
from snaplake.operators import changes, counts, records, snapshots
from snaplake.queries import extraction, raw
from snaplake.queries.tables import read_bronze_lines, build_silver_layer


@pytest.fixture(scope="module")
def silver(spark, sample_dir):
    return build_silver_layer(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_latest_snapshot_count_prunes_partitions_and_columns(silver, plan_of):
    plan = plan_of(counts.count_by(snapshots.latest(silver.read()), BREWERIES.count_by))
    assert re.search(r"PartitionFilters: \[.*process_date#\d+ = Subquery", plan)
    assert "ReadSchema: struct<brewery_type:string,country:string>" in plan
    assert "partial_count" in plan


def test_latest_reads_only_the_latest_partition(silver):
    assert all(
        f"={silver.dates()[-1]}/" in file for file in silver.latest().inputFiles()
    )


def test_date_filter_prunes_partitions(silver, plan_of):
    plan = plan_of(snapshots.filter_by_date(silver.read(), "2025-07-01"))
    assert re.search(r"PartitionFilters: \[.*process_date#\d+ = 2025-07-01", plan)


def test_deduplication_limits_rows_per_id_before_shuffle(silver, plan_of):
    plan = plan_of(snapshots.deduplicate_by_id(silver.read(), BREWERIES.fields))
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_churn_shuffles_ids_once_after_partial_aggregation(silver, plan_of):
    plan = plan_of(changes.compute_churn(silver.read()))
    id_exchanges = re.findall(r"\) Exchange\nInput .*\bid#.*\nArguments: (.*)", plan)
    assert len(id_exchanges) == 1 and re.match(
        r"hashpartitioning\(id#\d+, \d+\)", id_exchanges[0]
    )
    assert "partial_collect_set" in plan


@pytest.mark.parametrize("keep_corrupt", [False, True])
def test_lines_are_parsed_once_without_a_shuffle(
    spark, sample_dir, plan_of, keep_corrupt
):
    lines_df = read_bronze_lines(spark, sample_dir)
    plan = plan_of(
        records.records(lines_df, BREWERIES.schema, keep_corrupt=keep_corrupt)
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query", [extraction.rate_limit_audit, raw.page_overlap_report]
)
def test_reports_do_not_shuffle_raw_text(spark, sample_dir, plan_of, query):
    exchanges = re.findall(r"\) Exchange\nInput .*", plan_of(query(spark, sample_dir)))
    assert exchanges and not any(
        re.search(r"\b(body|line)#", exchange) for exchange in exchanges
    )
