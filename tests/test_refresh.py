import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from snaplake import Collection
from snaplake.operators.column_check import MissingColumnsError
from snaplake.plans import drill, silver
from snaplake.plans.bronze import land_pages
from snaplake.plans.refresh import Lake, Refresh
from snaplake.sources import files
from snaplake.sources.inputs import create_small_df
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_response_logs,
    to_multiset,
    data_files,
    lines,
    page,
)


class FlakyLanding:
    """Wrapper around `land_pages` that raises OSError on the first `failures` calls."""

    def __init__(self, failures: int):
        self.failures, self.calls = failures, 0

    def __call__(self, *args):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("made-up outage")
        return land_pages(*args)


@pytest.fixture
def refresh(spark, root):
    logs = make_response_logs(spark, {1: [page("a", "b", country="Ay")]})
    return Refresh(Lake(spark, root), *logs, land=FlakyLanding(0), retry_delay_s=0)


def test_failing_stage_is_retried_twice_then_blocks_downstream_stages(refresh):
    failing_refresh = replace(refresh, land=FlakyLanding(3))
    with pytest.raises(OSError, match="made-up outage"):
        failing_refresh.run_day(DAY_2)
    assert (failing_refresh.land.calls, refresh.lake.silver.dates()) == (3, [])

    replace(refresh, land=FlakyLanding(2)).run_day(DAY_2)
    assert to_multiset(refresh.lake.gold.read()) == {(None, "Ay", 2, DAY_1): 1}


def test_refresh_cleans_up_staging_files(refresh, tmp_path_factory, monkeypatch):
    staging_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(files, "shared_folder", lambda spark: str(staging_dir))
    refresh.run_all_days()
    replace(refresh, run_id="again").run_day(DAY_2)
    assert not list(staging_dir.iterdir())
    assert to_multiset(refresh.lake.gold.read()) == {(None, "Ay", 2, DAY_1): 1}


def test_restart_resumes_at_first_incomplete_stage(refresh):
    lake = refresh.lake
    with pytest.raises(drill.Stopped):
        drill.InterruptedRefresh(**vars(refresh), in_silver_of=DAY_2).run_day(DAY_2)
    assert (lake.bronze.dates(), lake.silver.dates()) == ([DAY_2], [])

    with pytest.raises(drill.Stopped):
        drill.InterruptedRefresh(**vars(refresh), before_gold_of=DAY_2).run_day(DAY_2)
    assert (lake.silver.dates(), lake.gold.dates()) == ([DAY_1], [])

    silver_files = data_files(lake.silver.folder(DAY_1))
    refresh.run_day(DAY_2)
    gold_files = data_files(lake.gold.folder(DAY_1))
    refresh.run_day(DAY_2)
    assert refresh.land.calls == 1
    assert data_files(lake.silver.folder(DAY_1)) == silver_files
    assert data_files(lake.gold.folder(DAY_1)) == gold_files != []


@pytest.mark.parametrize("first_is_rejected", [False, True])
def test_restart_drill_repeats_only_the_interrupted_write(
    spark, root, monkeypatch, first_is_rejected
):
    bodies = {DAY_2: page("a", "b"), DAY_3: page("a", "a", None)}
    if first_is_rejected:
        bodies[DAY_2] = '[{"id": "a"}, {"id": "b"}]'
    logs = [
        a.union(b)
        for a, b in zip(
            *(
                make_response_logs(spark, {1: [body]}, day)
                for day, body in bodies.items()
            )
        )
    ]
    lake = Lake(spark, root)
    loaded_dates = []
    original_load = silver.SilverLoader.load_extract

    def spy_load_extract(loader, bronze, extract_date, day):
        loaded_dates.append(extract_date)
        original_load(loader, bronze, extract_date, day)

    monkeypatch.setattr(silver.SilverLoader, "load_extract", spy_load_extract)
    # The drill already has the log dates, so none of its runs should query them again.
    monkeypatch.delattr("snaplake.plans.refresh.distinct_dates")
    drill.run_restart_drill(Refresh(lake, *logs, retries=0))
    assert Counter(loaded_dates) == {DAY_2: 3 if first_is_rejected else 2, DAY_3: 1}
    expected = [("bronze", DAY_2, 1, 2), ("bronze", DAY_3, 1, 3)]
    expected += [("silver", DAY_2, 3, 3), ("gold", DAY_2, 1, 3)]
    if not first_is_rejected:
        expected += [("silver", DAY_1, 2, 2), ("gold", DAY_1, 1, 2)]
    assert to_multiset(lake.inventory()) == Counter(expected)


def test_inventory_counts_silver_rows_from_parquet_footers(spark, root, capsys):
    lake = Lake(spark, root)
    ids_df = create_small_df(spark, [("a",), ("a",), (None,)], "id string")
    for day, df in ((DAY_1, ids_df), (DAY_2, ids_df), (DAY_2, ids_df.limit(0))):
        lake.silver.replace_date(df, day)
    assert to_multiset(lake.inventory()) == {("silver", DAY_1, 3, 3): 1}
    lake.inventory().explain("formatted")
    assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out


def test_rejected_extract_is_not_retried_or_published_to_gold(spark, root):
    # The negative delay makes any retry fail immediately.
    rejected_refresh = Refresh(
        Lake(spark, root),
        *make_response_logs(spark, {1: ['[{"id": "a"}]']}),
        retry_delay_s=-1
    )
    assert isinstance(rejected_refresh.run_all_days()[DAY_2], MissingColumnsError)
    assert to_multiset(rejected_refresh.lake.inventory()) == {
        ("bronze", DAY_2, 1, 1): 1
    }


def test_custom_collection_can_be_refreshed_and_rerun(spark, root):
    birds = Collection(
        StructType.fromDDL("ring bigint, kind string"), ("kind",), id_field="ring"
    )
    lake = Lake(spark, root, birds)
    for body in (
        '[{"ring": 1, "kind": "owl"}]',
        '[{"ring": "2", "kind": "wren"}, {"ring": 3}]',
    ):
        Refresh(lake, *make_response_logs(spark, {1: [body]})).run_day(DAY_2, DAY_2)
    assert to_multiset(lake.silver.read(), "ring") == {2: 1, 3: 1}
    assert to_multiset(lake.gold.read()) == {("wren", 1, DAY_2): 1, (None, 1, DAY_2): 1}


def test_column_validation_uses_metadata_recorded_at_ingestion(
    spark, root, monkeypatch
):
    monkeypatch.delattr(silver, "line_summaries")
    lake = Lake(spark, root)
    Refresh(
        lake,
        *make_response_logs(spark, {1: [page("a", old=1)], 2: [page("b", kept=2)]})
    ).run_day(DAY_2)
    Refresh(lake, *make_response_logs(spark, {1: [page("a", new=3)]})).run_day(DAY_2)
    snapshot_df = lake.silver.read(all_columns=True)
    assert "old" not in snapshot_df.columns
    assert to_multiset(snapshot_df, "id", "kept", "new") == {
        ("a", None, "3"): 1,
        ("b", "2", None): 1,
    }


@pytest.mark.parametrize("first_day_fails", [False, True])
def test_days_are_staged_concurrently_but_committed_in_order(
    spark, root, first_day_fails
):
    bodies = {
        DAY_2: page("a"),
        DAY_3: '[{"id": "rejected"}]',
        DAY_4: page("a", "b", "c"),
    }
    daily_logs = [
        make_response_logs(spark, {1: [body]}, day) for day, body in bodies.items()
    ]
    logs = [a.union(b).union(c) for a, b, c in zip(*daily_logs)]
    lake = Lake(spark, root)

    def land_with_first_day_delay(meta, responses, destination, day, collection):
        for _ in range(600):
            if day != DAY_2 or list(
                Path(lake.silver.root).glob("_pending/*/new/*=*/part-*")
            ):
                break
            time.sleep(0.1)
        else:
            pytest.fail("The last day was not prepared ahead")
        if day == DAY_2 and first_day_fails:
            raise OSError("made-up outage")
        return land_pages(meta, responses, destination, day, collection)

    refresh = Refresh(lake, *logs, land=land_with_first_day_delay, retries=0)
    if first_day_fails:
        with pytest.raises(OSError, match="made-up outage"):
            refresh.run_all_days()
        assert lake.silver.dates() == lake.gold.dates() == []
    else:
        assert list(refresh.run_all_days()) == [DAY_3]
        assert to_multiset(lake.gold.read(), "process_date", "count") == {
            (DAY_1, 1): 1,
            (DAY_3, 3): 1,
        }


def test_run_id_rejects_path_traversal(refresh):
    with pytest.raises(ValueError):
        replace(refresh, run_id="../elsewhere")


def test_feed_failure_on_rerun_preserves_its_silver_and_gold_rows(spark, root):
    lake = Lake(spark, root)
    Refresh(
        lake, *make_response_logs(spark, {1: [page("a")], 2: [page("b", "c")]})
    ).run_day(DAY_2)
    Refresh(lake, *make_response_logs(spark, {1: [page("new")], 2: [None]})).run_day(
        DAY_2
    )
    assert to_multiset(lake.silver.read(), "id") == {"new": 1, "b": 1, "c": 1}
    assert to_multiset(lake.gold.read(), "count") == {3: 1}


def test_collections_sharing_a_root_are_isolated(spark, root):
    birds = Collection(StructType.fromDDL("ring bigint, kind string"), ("kind",))
    listings_lake = Lake(spark, root, name="listings")
    birds_lake = Lake(spark, root, birds, "birds", "seen")
    listings_lake.refresh_from_lines(lines(spark, [page("a", "b")]), DAY_2, DAY_1)
    files_before = sorted(Path(root).glob("*/listings/**/part-*"))
    birds_lake.refresh_from_lines(
        lines(spark, ['[{"ring": 1, "kind": "owl"}]']), DAY_2, DAY_1
    )
    with pytest.raises(MissingColumnsError):
        birds_lake.refresh_from_lines(lines(spark, [page("a", "b", "c")]), DAY_2, DAY_1)
    assert sorted(Path(root).glob("*/listings/**/part-*")) == files_before
    assert to_multiset(
        listings_lake.folders().union(birds_lake.folders()), "folder", "row_count"
    ) == {
        ("Bronze/listings/extract_date=2025-07-02", 2): 1,
        ("Silver/listings/listings_main/process_date=2025-07-01", 2): 1,
        ("Gold/listings/listings_main/process_date=2025-07-01", 1): 1,
        ("Bronze/birds/extract_date=2025-07-02", 3): 1,
        ("Silver/birds/seen/process_date=2025-07-01", 1): 1,
        ("Gold/birds/seen/process_date=2025-07-01", 1): 1,
    }
    with pytest.raises(ValueError):
        Lake(spark, root, name="../listings")


def test_partition_row_counts_use_parquet_footers_and_include_edge_cases(
    spark, root, capsys
):
    lake = Lake(spark, root, name="listings")
    assert not to_multiset(lake.folders())
    # Synthetic input: duplicate and null ids, plus empty, blank and corrupt lines.
    lake.refresh_from_lines(
        lines(spark, [page("a", "a", None), "[]", " ", "{oops"]), DAY_2, DAY_1
    )
    lake.bronze.replace_date(lines(spark, ["[]", "{oops"]).select("line"), DAY_3)
    lake.silver.replace(lake.silver.read([]), [DAY_1, DAY_2])
    lake.load_silver(DAY_2, DAY_2)
    conf_before = spark.conf.getAll
    assert to_multiset(lake.folders(), "folder", "row_count") == {
        ("Bronze/listings/extract_date=2025-07-02", 3): 1,
        ("Silver/listings/listings_main/process_date=2025-07-02", 4): 1,
        ("Gold/listings/listings_main/process_date=2025-07-01", 1): 1,
    }
    lake.folders().explain("formatted")
    assert capsys.readouterr().out.count("PushedAggregation: [COUNT(*)]") == 2
    assert spark.conf.getAll == conf_before
