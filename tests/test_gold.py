import pyarrow.parquet as pq
import pytest

from snaplake import BREWERIES
from snaplake.operators import snapshots
from snaplake.plans import gold
from snaplake.sources.dated import DatedTable, write_dated_table
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    to_multiset,
    data_files,
    make_listings,
    record,
)

COUNTRIES = ["Ay", None, "Zed", "ay", "", "Île"]


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    old_df = make_listings(
        spark, [record("gone", country="Old", brewery_type="micro")], DAY_1
    )
    rows = [
        record("a", country=name, brewery_type=kind)
        for name in COUNTRIES
        for kind in "ba"
    ]
    history = old_df.union(make_listings(spark, rows * 2, DAY_3).repartition(4))
    return write_dated_table(history, str(tmp_path_factory.mktemp("silver")))


def read_stored_order(table: DatedTable, day) -> list[tuple]:
    (file,) = data_files(table.folder(day))
    return [
        (row["country"], row["brewery_type"]) for row in pq.read_table(file).to_pylist()
    ]


def test_gold_partition_is_a_single_sorted_file(spark, silver, root):
    gold_table = gold.silver_to_gold(spark, silver.root, root, DAY_4)
    countries = ["Île", "ay", "Zed", "Ay", "", None]
    assert read_stored_order(gold_table, DAY_4) == [
        (name, kind) for name in countries for kind in "ab"
    ]
    assert to_multiset(gold_table.read(), "count") == {2: 12}

    backfilled = gold.backfill_gold(
        silver.read(), f"{root}/backfilled", BREWERIES.count_by
    )
    assert read_stored_order(backfilled, DAY_3) == read_stored_order(gold_table, DAY_4)
    assert read_stored_order(backfilled, DAY_2) == [("Old", "micro")]


def test_uses_latest_snapshot_for_any_process_date_unless_as_of_is_given(
    spark, silver, root
):
    gold.silver_to_gold(spark, silver.root, root, DAY_1)
    gold_table = gold.silver_to_gold(spark, silver.root, root, DAY_2, as_of=DAY_2)
    assert to_multiset(gold_table.read(), "process_date") == {DAY_1: 12, DAY_2: 1}


def test_missing_columns_are_reported_before_any_write(spark, silver, root):
    write_dated_table(silver.read().drop("country", "brewery_type"), f"{root}/silver")
    with pytest.raises(ValueError, match="for aggregation: brewery_type, country"):
        gold.silver_to_gold(spark, f"{root}/silver", f"{root}/gold", DAY_4)
    assert DatedTable(spark, f"{root}/gold").dates() == []


def test_unpartitioned_source_requires_process_date_column(spark, silver, root):
    silver.read().write.parquet(f"{root}/flat")
    assert (
        gold.silver_to_gold(spark, f"{root}/flat", f"{root}/gold", DAY_4).read().count()
        == 12
    )
    with pytest.raises(ValueError, match="for aggregation: process_date"):
        gold.silver_to_gold(spark, silver.folder(DAY_1), f"{root}/gold", DAY_4)


def test_missing_source_path_raises_and_leaves_gold_intact(spark, silver, root):
    gold_table = gold.silver_to_gold(spark, silver.root, root, DAY_4)
    with pytest.raises(FileNotFoundError):
        gold.silver_to_gold(spark, f"{silver.root}-typo", root, DAY_4)
    assert gold_table.read().count() == 12


def test_latest_with_null_dates_is_empty_and_preserves_schema(spark):
    null_date_df = make_listings(spark, [record("a")], None)
    assert snapshots.latest(null_date_df).collect() == []
    assert snapshots.latest(null_date_df).schema == null_date_df.schema


def test_filter_by_latest_date_of_requires_exact_date_match(spark, silver):
    for day, expected_count in ((DAY_1, 1), (DAY_2, 0)):
        other_df = make_listings(spark, [record("x")], day).withColumnRenamed(
            "process_date", "day"
        )
        assert (
            snapshots.filter_by_latest_date_of(silver.read(), other_df, "day").count()
            == expected_count
        )


def test_restatement_rewrites_only_stale_partitions_and_is_idempotent(spark, root):
    silver = write_dated_table(
        make_listings(spark, [record("a")], DAY_1).union(
            make_listings(spark, [record("b")], DAY_4)
        ),
        f"{root}/silver",
    )
    gold_table = DatedTable(spark, f"{root}/gold")
    group_keys = ["country"]
    assert to_multiset(
        gold.restate_gold(silver, gold_table.root, group_keys), "old_count", "new_count"
    ) == {(0, 1): 4}

    def list_partition_files() -> list:
        return [
            data_files(gold_table.folder(day)) for day in (DAY_1, DAY_2, DAY_3, DAY_4)
        ]

    before = list_partition_files()
    silver.replace_date(make_listings(spark, [record("c", country="Ay")] * 2), DAY_2)
    assert to_multiset(gold.restate_gold(silver, gold_table.root, group_keys)) == {
        (day, *change, DAY_2): 1
        for day in (DAY_2, DAY_3)
        for change in [(None, 1, 0), ("Ay", 0, 2)]
    }
    after = list_partition_files()
    assert [old == new for old, new in zip(before, after)] == [True, False, False, True]
    assert (
        gold.restate_gold(silver, gold_table.root, group_keys).isEmpty()
        and list_partition_files() == after
    )
