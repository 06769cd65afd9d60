from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaplake.operators.quality import clean_listings
from snaplake.plans import curation, maintenance
from snaplake.sources.dated import DatedTable, write_dated_table
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    data_files,
    run_with_simulated_crash,
    make_listings,
    record,
)


def test_compaction_minimises_file_count_and_preserves_rows(spark, root):
    table = DatedTable(spark, root)
    for day, row_count in ((DAY_1, 30), (DAY_2, 31), (DAY_3, 4)):
        df = spark.range(0, row_count, 1, 7).select((F.col("id") % 3).alias("n"))
        table.replace_date(
            df.withColumn("later", F.lit("x")) if day == DAY_3 else df, day
        )
    before = to_multiset(table.read(all_columns=True))

    maintenance.compact(table, max_rows=10)
    files = [data_files(table.folder(day)) for day in table.dates()]
    row_counts = [
        sorted(pq.read_metadata(file).num_rows for file in partition_files)
        for partition_files in files
    ]
    assert row_counts == [[10, 10, 10], [1, 10, 10, 10], [4]]
    assert to_multiset(table.read(all_columns=True)) == before

    maintenance.compact(table, max_rows=10)
    assert [data_files(table.folder(day)) for day in table.dates()] == files


def test_retention_archives_dropped_partitions_and_is_idempotent(spark, root):
    days = [date(2025, 6, 20) + timedelta(days=offset) for offset in range(13)]
    history = make_listings(
        spark, [record("a") | {"process_date": day} for day in days]
    )
    table = write_dated_table(history, f"{root}/silver")
    archive = DatedTable(spark, f"{root}/archive")
    latest_files = data_files(table.folder(days[-1]))

    maintenance.apply_retention(table, archive.root)
    assert table.dates() == [date(2025, 6, 22), *days[-7:]]
    assert sorted(table.dates() + archive.dates()) == days
    assert "drop" not in to_multiset(
        maintenance.apply_retention(table, archive.root), "action"
    )
    assert data_files(table.folder(days[-1])) == latest_files


def test_rerun_can_be_diffed_against_previous_version_and_rolled_back(spark, root):
    table = write_dated_table(make_listings(spark, [record("x")]), root)
    first_df, second_df = (
        make_listings(spark, [*map(record, ids)]) for ids in ("aab", "accc")
    )
    for version in (first_df, second_df):
        table.replace(version)
    table.replace_date(first_df, DAY_2)
    assert to_multiset(maintenance.diff_reruns(table)) == {(DAY_1, 1, 2, 3): 1}
    for version in (first_df, second_df):
        maintenance.roll_back(table, DAY_1)
        assert to_multiset(table.read([DAY_1])) == to_multiset(version)
    with pytest.raises(FileNotFoundError):
        maintenance.roll_back(table, DAY_2)


def test_each_country_gets_its_own_partition_and_round_trips(spark, root):
    countries = ["Ay", "ay", " Ay", "a/b", "007", "Île", "I\u0302le", "x" * 400]
    countries.append("__HIVE_DEFAULT_PARTITION__")
    snapshot = make_listings(
        spark, [record("a", country=name) for name in [*countries, "", None]]
    )
    table = maintenance.LocationPartitionedTable(spark, root, snapshot.schema)
    table.write(snapshot)
    assert to_multiset(table.read(), "country") == dict.fromkeys(countries, 1) | {
        None: 2
    }
    assert (
        len({partition_dir.name.lower() for partition_dir in Path(root).glob("*/*=*")})
        == len(countries) + 1
    )
    assert [table.read_one(name).count() for name in ("ay", "", None, "gone")] == [
        1,
        2,
        2,
        0,
    ]

    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            snapshot.filter(F.assert_true(F.isnull("id"), "made-up failure").isNull())
        )
    assert table.read().count() == len(countries) + 2

    table.write(snapshot.filter("country = 'Ay'"))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1


def test_clean_listings_is_idempotent(spark):
    # Synthetic record with extra whitespace, combining accents and an invalid phone number.
    dirty_record = record(" a ", name="Cafe\u0301\u00a0 \tX\n", brewery_type="J\u030c")
    dirty_record |= {"phone": "+0 (1) \u0662", "latitude": 0.0, "longitude": 0.0}
    cleaned_df = clean_listings(make_listings(spark, [dirty_record]))
    assert to_multiset(cleaned_df, "id", "name", "phone", "latitude") == {
        ("a", "Café X", "01", None): 1
    }
    assert to_multiset(clean_listings(cleaned_df)) == to_multiset(cleaned_df)


def test_quality_gate_routes_each_row_to_exactly_one_table_across_reruns(spark, root):
    valid_record = record("a", name="n", brewery_type="micro", country="Ay")
    for rows in ([valid_record, record("b"), record(None)], [valid_record]):
        history = make_listings(spark, rows)
        passed, quarantine = curation.quality_gate(history, root)
        assert to_multiset(passed.read(), "id") == {"a": 1}
        assert to_multiset(passed.read()) + to_multiset(
            quarantine.read(), *history.columns
        ) == to_multiset(history)


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_quality_gate_updates_both_tables_atomically(spark, root, renames):
    valid_record = record("a", name="n", brewery_type="micro", country="Ay")
    tables = curation.quality_gate(
        make_listings(spark, [valid_record, record("b")]), root
    )
    rerun_df = make_listings(spark, [valid_record | {"id": "b"}, record("a")])
    assert run_with_simulated_crash(
        renames, partial(curation.quality_gate, rerun_df, root)
    )
    expected = [{"b": 1}, {"a": 1}] if renames else [{"a": 1}, {"b": 1}]
    assert [to_multiset(table.read(), "id") for table in tables] == expected
