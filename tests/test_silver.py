import json

import pytest
from pyspark.sql.types import StructType

from snaplake import BREWERIES, Collection
from snaplake.concurrency import run_concurrently
from snaplake.operators.column_check import MissingColumnsError
from snaplake.plans import silver
from snaplake.plans.maintenance import compact
from snaplake.plans.silver import (
    CorruptLinesError,
    SilverLoader,
    bronze_to_silver,
    silver_table,
)
from snaplake.sources.dated import DatedTable
from snaplake.sources.evolving import ColumnRegistry
from snaplake.sources.raw import write_bronze_lines
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    to_multiset,
    data_files,
    run_with_simulated_crash,
    lines,
    page,
    record,
    table,
)

# Synthetic page with truncated JSON.
TRUNCATED_PAGE = page("x", "y")[:-20]


@pytest.fixture
def loader(spark, root):
    return SilverLoader(silver_table(spark, f"{root}/silver"))


def record_without_key(key: str, listing_id: str) -> dict:
    return {name: value for name, value in record(listing_id).items() if name != key}


def test_source_can_be_table_root_or_single_partition(spark, root, loader):
    bronze = write_bronze_lines(
        lines(spark, [page("a", "b"), page("a")]), f"{root}/bronze"
    )
    bronze_to_silver(spark, bronze.root, loader.silver.root, "2025-07-01")
    bronze_to_silver(spark, bronze.folder(DAY_2), loader.silver.root, DAY_3)
    assert to_multiset(loader.silver.read(), "process_date", "id") == {
        (day, listing_id): count
        for day in (DAY_1, DAY_3)
        for listing_id, count in (("a", 2), ("b", 1))
    }


def test_column_validation_passes_if_any_record_has_the_key(spark, loader):
    loader.load(
        lines(spark, [json.dumps([record_without_key("phone", "a"), record("b")])]),
        DAY_2,
        DAY_1,
    )
    assert to_multiset(loader.silver.read(), "id", "phone") == {
        ("a", None): 1,
        ("b", None): 1,
    }


def test_rejected_load_reports_missing_column_and_preserves_snapshot(spark, loader):
    loader.load(lines(spark, [page("a")]), DAY_2, DAY_1)
    wrong_case_page = json.dumps([record_without_key("phone", "b") | {"Phone": "1"}])
    with pytest.raises(
        MissingColumnsError, match="Missing columns in input data: phone$"
    ):
        loader.load(lines(spark, [wrong_case_page]), DAY_2, DAY_1)
    assert to_multiset(loader.silver.read(), "id") == {"a": 1}


@pytest.mark.parametrize(
    "policy, ids", [("keep", {"a": 1, None: 1}), ("skip", {"a": 1})]
)
def test_corrupt_lines_are_kept_or_skipped(spark, loader, policy, ids):
    raw_df = lines(spark, [page("a"), TRUNCATED_PAGE, " ", "[]"])
    SilverLoader(loader.silver, corrupt_lines=policy).load(raw_df, DAY_2, DAY_1)
    assert to_multiset(loader.silver.read(), "id") == ids


def test_fail_policy_rejects_extract_with_corrupt_lines(spark, loader):
    strict_loader = SilverLoader(loader.silver, corrupt_lines="fail")
    with pytest.raises(CorruptLinesError):
        strict_loader.load(lines(spark, [page("a"), TRUNCATED_PAGE]), DAY_2, DAY_1)
    assert loader.silver.dates() == []


def test_column_types_are_stable_and_extra_keys_are_preserved(spark, loader):
    raw_df = (
        lines(spark, [page("a", latitude=1, rating=4)], DAY_2)
        .union(
            lines(spark, [page("b", latitude="2.5", rating="good", tags=["x"])], DAY_3)
        )
        .union(lines(spark, [page("c")], DAY_4))
    )
    stamping_loader = SilverLoader(loader.silver, stamp=True)
    assert (
        stamping_loader.load_all(
            raw_df, silver.map_process_to_extract_dates([DAY_2, DAY_3, DAY_4])
        )
        == {}
    )
    history_df = loader.silver.read(all_columns=True)
    assert to_multiset(history_df, "latitude", "rating", "tags", "extract_date") == {
        (1.0, "4", None, DAY_1): 1,
        (2.5, "good", '["x"]', DAY_2): 1,
        (None, None, None, DAY_3): 1,
    }
    oldest_df = spark.read.parquet(loader.silver.folder(DAY_1))
    assert oldest_df.columns == [*BREWERIES.fields, "rating", "extract_date"]


def test_keys_differing_in_case_map_to_same_columns_in_daily_and_batch_loads(
    spark, root
):
    raw_df = lines(spark, [page("a", tag=1)]).union(
        lines(spark, [page("b", Tag=2)], DAY_3)
    )
    daily_loader, batch_loader = (
        SilverLoader(silver_table(spark, f"{root}/{name}")) for name in "ab"
    )
    daily_loader.load(raw_df, DAY_2, DAY_1)
    daily_loader.load(raw_df, DAY_3, DAY_2)
    batch_loader.load_all(raw_df, silver.map_process_to_extract_dates([DAY_2, DAY_3]))
    assert to_multiset(daily_loader.silver.read(all_columns=True)) == to_multiset(
        batch_loader.silver.read(all_columns=True)
    )
    assert to_multiset(daily_loader.silver.read(all_columns=True), "id", "tag") == {
        ("a", "1"): 1,
        ("b", None): 1,
    }
    assert to_multiset(
        silver.count_extra_column_usage(daily_loader.silver, BREWERIES.schema)
    ) == {
        (DAY_1, "tag", 1, 1): 1,
        (DAY_1, "Tag", 1, 0): 1,
        (DAY_2, "tag", 1, 0): 1,
        (DAY_2, "Tag", 1, 1): 1,
    }


def test_schema_fields_can_have_arbitrary_names(spark, root):
    collection = Collection(
        StructType.fromDDL("pos int, line string, `a.b` double"), ("line",)
    )
    loader = SilverLoader(silver_table(spark, root, collection), collection)
    loader.load(lines(spark, ['[{"pos": 7, "line": "x", "a.b": 1}]']), DAY_2, DAY_1)
    assert [tuple(row) for row in loader.silver.read().collect()] == [
        (7, "x", 1.0, DAY_1)
    ]


def test_interrupted_compaction_does_not_overwrite_later_load(spark, loader):
    loader.load(lines(spark, [page("old", "old")]), DAY_2, DAY_1)
    assert run_with_simulated_crash(2, lambda: compact(loader.silver, max_rows=1))
    loader.load(lines(spark, [page("new")]), DAY_2, DAY_1)
    compact(loader.silver)
    assert to_multiset(loader.silver.read(), "id") == {"new": 1}


def test_batch_load_with_wide_extract_preserves_all_keys(spark, loader):
    wide_page = page("w", common=0.5, **{f"key_{i}": i + 0.25 for i in range(20_001)})
    raw_df = lines(spark, [wide_page, page("v", common=1), TRUNCATED_PAGE])
    raw_df = raw_df.union(lines(spark, [page("a", key_7=7)], DAY_3))
    capped_loader = SilverLoader(loader.silver, key_columns=1)
    assert (
        capped_loader.load_all(
            raw_df, silver.map_process_to_extract_dates([DAY_2, DAY_3])
        )
        == {}
    )
    assert to_multiset(
        loader.silver.read_keys(["common", "key_7"]), "id", "common", "key_7"
    ) == {
        ("w", "0.5", "7.25"): 1,
        ("v", "1", None): 1,
        ("a", None, "7"): 1,
        (None, None, None): 1,
    }
    extra_fields = loader.silver.read_key_map().filter("id = 'w'").first().further_keys
    assert extra_fields.pop("common") == "0.5"
    assert extra_fields == {f"key_{i}": str(i + 0.25) for i in range(20_001)}
    usage_df = silver.count_extra_column_usage(loader.silver, BREWERIES.schema)
    assert usage_df.count() == 2 * 20_002
    assert to_multiset(
        usage_df.filter("column_name = 'key_7'"), "row_count", "filled_count"
    ) == {(3, 1): 1, (1, 1): 1}


def test_extra_keys_read_consistently_across_narrow_and_wide_partitions(spark, loader):
    extra_fields = {f"key_{i}": str(i) for i in range(250)}
    loader.load(lines(spark, [page("a", rare="1")]), DAY_2, DAY_1)
    wide_pages = [
        page("b", **extra_fields),
        page("c", **extra_fields),
        page("d", rare="2", KEY_99="x"),
    ]
    loader.load(lines(spark, wide_pages), DAY_2, DAY_2)
    loader.load(lines(spark, [page("e", key_99="3", late="4")]), DAY_2, DAY_3)
    expected = {
        "a": {"rare": "1"},
        "b": extra_fields,
        "c": extra_fields,
        "d": {"rare": "2", "KEY_99": "x"},
    }
    expected["e"] = {"key_99": "3", "late": "4"}

    def drop_nulls(values: dict) -> dict:
        return {key: value for key, value in values.items() if value is not None}

    for _ in ("as loaded", "compacted"):
        history_df = loader.silver.read(all_columns=True)
        column_by_key = {
            field.metadata["source_key"]: field.name
            for field in history_df.schema
            if field.metadata
        }
        assert len(history_df.columns) == 17 + len(column_by_key) == 17 + 253
        values_by_id = {
            row.id: {key: row[column_by_key[key]] for key in column_by_key}
            for row in history_df.collect()
        }
        assert {
            listing_id: drop_nulls(values)
            for listing_id, values in values_by_id.items()
        } == expected
        key_map_rows = loader.silver.read_key_map().collect()
        assert {
            row.id: drop_nulls(row.further_keys) for row in key_map_rows
        } == expected
        compact(loader.silver)
    # External readers find a promoted key in its own column, even in partitions where it is sparse.
    assert to_multiset(spark.read.parquet(loader.silver.folder(DAY_2)), "rare") == {
        "2": 1,
        None: 2,
    }


def test_key_reads_consistently_before_and_after_promotion_to_column(spark, loader):
    SilverLoader(loader.silver, key_columns=0).load(
        lines(spark, [page("a", n=1)]), DAY_2, DAY_1
    )
    loader.load(lines(spark, [page("b", n=2)]), DAY_2, DAY_2)
    assert to_multiset(loader.silver.read(all_columns=True), "id", "n") == {
        ("a", "1"): 1,
        ("b", "2"): 1,
    }
    assert to_multiset(
        loader.silver.read_keys(["n", "never"], [DAY_1]), "n", "never"
    ) == {("1", None): 1}


def test_concurrent_key_registration_assigns_consistent_column_names(spark, root):
    registry = ColumnRegistry(spark, root)
    case_variants = ["tag", "Tag", "TAG", "tAg", "taG"]
    mappings = run_concurrently(
        spark, case_variants, lambda key: registry.admit([key], [], limit=4)
    )
    final_mapping = registry.columns()
    assert (
        len({name.lower() for name in final_mapping.values()})
        == len(final_mapping)
        == 4
    )
    assert all(mapping.items() <= final_mapping.items() for mapping in mappings)


def test_backfill_skips_existing_snapshots(spark, loader):
    loader.load(lines(spark, [page("old")]), DAY_2, DAY_1)
    raw_df = lines(spark, [page("a")]).union(lines(spark, [page("b")], DAY_3))
    raw_df = raw_df.union(lines(spark, ["[{}]"], DAY_4))
    assert silver.backfill(loader, raw_df) == {
        DAY_1: "kept",
        DAY_2: "added",
        DAY_3: "rejected",
    }
    files_before = [data_files(loader.silver.folder(day)) for day in (DAY_1, DAY_2)]
    assert silver.backfill(loader, raw_df) == {
        DAY_1: "kept",
        DAY_2: "kept",
        DAY_3: "rejected",
    }
    assert [
        data_files(loader.silver.folder(day)) for day in (DAY_1, DAY_2)
    ] == files_before
    assert to_multiset(loader.silver.read(), "id") == {"old": 1, "b": 1}


def test_each_valid_run_is_written_and_silver_keeps_the_latest(
    spark, loader, monkeypatch
):
    written_ids = []
    original_replace = DatedTable.replace

    def spy_replace(dated_table, *args):
        original_replace(dated_table, *args)
        written_ids.append(to_multiset(dated_table.read(), "id"))

    monkeypatch.setattr(DatedTable, "replace", spy_replace)
    raw_df = lines(spark, [page("a", "a")]).union(lines(spark, [page("b")], DAY_3))
    runs = [
        (DAY_2, "2025-07-01"),
        (DAY_3, "2025-07-01"),
        (DAY_4, "2025-07-01"),
        (DAY_2, "../x"),
    ]
    rows = [
        {"run_id": run_id, "extract_date": extract_date, "process_date": process_date}
        for run_id, (extract_date, process_date) in enumerate(runs)
    ]
    outcomes_df = silver.process_run_requests(
        loader, raw_df, table(spark, "run_requests", rows)
    )
    assert written_ids == [{"a": 2}, {"b": 1}]
    assert to_multiset(outcomes_df.filter("outcome = 'written'")) == {
        (0, "written", 2, False): 1,
        (1, "written", 1, True): 1,
    }
    assert to_multiset(outcomes_df.filter("is_live"), "run_id") == {1: 1}
    assert to_multiset(loader.silver.read(), "id", "process_date") == {("b", DAY_1): 1}


def test_rerun_overwrites_silver_and_quarantine(spark, root, loader):
    lenient_loader = SilverLoader(loader.silver, check_columns=False)

    def load(*raw_lines: str) -> tuple:
        quarantine = silver.load_with_quarantine(
            lenient_loader, lines(spark, raw_lines), f"{root}/quarantine"
        )
        return to_multiset(loader.silver.read(), "id"), to_multiset(
            quarantine.read(), "line", "reason"
        )

    assert load(page("a"), page("a")) == ({"a": 1}, {(page("a"), "repeated_page"): 1})
    assert load(TRUNCATED_PAGE) == ({}, {(TRUNCATED_PAGE, "invalid_json"): 1})
    assert load(page("b")) == ({"b": 1}, {})
