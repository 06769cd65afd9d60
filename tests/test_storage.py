from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from snaplake.operators.snapshots import filter_by_date
from snaplake.sources import files
from snaplake.sources.dated import DatedTable
from snaplake.sources.inputs import create_small_df
from snaplake.sources.raw import write_bronze_lines
from snaplake.sources.state import MergeOnReadTable, StateTable
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    data_files,
    run_with_simulated_crash,
    jobs_started,
    read_landed_lines,
    lines,
)

SCHEMA = StructType().add("n", LongType())


def make_numbers(spark, *values):
    return create_small_df(spark, [(value,) for value in values], SCHEMA)


def inject_failure(df):
    return df.repartition(2).filter(
        F.assert_true(F.col("n") < 0, "made-up failure").isNull()
    )


@pytest.fixture
def table(spark, root):
    dated_table = DatedTable(spark, root, schema=SCHEMA)
    dated_table.replace_date(make_numbers(spark, 1), DAY_1)
    dated_table.replace_date(make_numbers(spark, 2, 2), DAY_2)
    return dated_table


def test_rerun_overwrites_only_target_partition(spark, table):
    day_1_files = data_files(table.folder(DAY_1))
    table.replace_date(make_numbers(spark, 5), DAY_2)
    assert to_multiset(table.read()) == {(1, DAY_1): 1, (5, DAY_2): 1}
    assert data_files(table.folder(DAY_1)) == day_1_files
    assert spark.read.parquet(table.folder(DAY_2)).columns == ["n"]


def test_empty_rerun_clears_partition_and_latest_skips_it(spark, table):
    table.replace_date(make_numbers(spark), DAY_2)
    assert table.dates() == [DAY_1, DAY_2]
    assert to_multiset(table.latest()) == {(1, DAY_1): 1}


def test_latest_respects_as_of_date(table):
    assert [table.latest_date(day) for day in ("2025-06-30", DAY_1, DAY_3)] == [
        None,
        DAY_1,
        DAY_2,
    ]
    assert table.latest("2025-06-30").columns == ["n", "process_date"]


def test_latest_date_triggers_no_spark_job(spark, root):
    table = DatedTable(spark, f"{root}/a b%20c", schema=SCHEMA)
    table.replace(make_dated_numbers(spark, (None, DAY_1), (2, DAY_2)))
    table.replace_date(make_numbers(spark), DAY_2)
    for day in (DAY_1, DAY_2):
        Path(table.folder(day), "0-no-bytes.parquet").touch()
    with jobs_started(spark) as jobs:
        assert table.latest_date() == DAY_1
    assert not jobs


def test_row_counts_include_all_files_and_null_rows_but_skip_empty_partitions(
    spark, table
):
    table.append(make_dated_numbers(spark, (None, DAY_2), (2, DAY_2)))
    table.replace(make_dated_numbers(spark), [DAY_1])
    assert to_multiset(table.row_counts()) == {(DAY_2, 4): 1}


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_date(inject_failure(make_numbers(spark, 7, 8)), DAY_2)
    assert to_multiset(table.read(), "n") == {1: 1, 2: 2}


@pytest.mark.parametrize(
    "day",
    [
        "../x",
        "",
        None,
        "2025-7-1",
        "20250701",
        "2025-02-30",
        "2025-07-01\n",
        datetime.now(),
    ],
)
def test_rejects_invalid_partition_dates(spark, root, day):
    with pytest.raises(ValueError):
        DatedTable(spark, root).replace_date(make_numbers(spark, 1), day)
    assert files.list_folder(spark, root) == []


def test_edge_case_dates_round_trip_through_partition_paths(spark, root):
    table = DatedTable(spark, root, schema=SCHEMA)
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    for day in days:
        table.replace_date(make_numbers(spark, 1), day)
    assert list(map(str, table.dates())) == days
    assert [filter_by_date(table.read(), day).count() for day in days] == [1, 1, 1]


def make_dated_numbers(spark, *rows):
    return create_small_df(spark, rows, "n bigint, process_date date")


@pytest.mark.parametrize("before", [[], [(1, DAY_1), (2, DAY_2), (2, DAY_2)]])
def test_overwrite_is_atomic_at_every_crash_point(spark, root, before):
    new_rows = [(7, DAY_2), (8, DAY_2), (9, DAY_3)]
    for renames in count():
        table = DatedTable(spark, f"{root}/{renames}", schema=SCHEMA)
        table.replace(make_dated_numbers(spark, *before))
        crashed = run_with_simulated_crash(
            renames, partial(table.replace, make_dated_numbers(spark, *new_rows))
        )
        # The first rename publishes the commit marker.
        expected = to_multiset(
            make_dated_numbers(spark, *(before[:1] + new_rows if renames else before))
        )
        assert to_multiset(table.read()) == expected
        assert table.latest_date() == max((day for _, day in expected), default=None)
        assert to_multiset(table.row_counts()) == to_multiset(
            table.read().groupBy("process_date").count()
        )
        table.recover()
        assert (
            to_multiset(table.read())
            == to_multiset(spark.read.schema(SCHEMA).parquet(table.root))
            == expected
        )
        if not crashed:
            break
    assert renames == (4 if before else 3)


def test_recovers_interrupted_overwrite_that_reads_from_same_table(spark, table):
    incremented_df = table.read([DAY_2]).withColumn("n", F.col("n") + 1)
    assert run_with_simulated_crash(2, partial(table.replace, incremented_df))
    assert (to_multiset(table.read(), "n"), to_multiset(table.latest(), "n")) == (
        {1: 1, 3: 2},
        {3: 2},
    )
    table.recover()
    assert to_multiset(spark.read.parquet(table.root), "n") == {1: 1, 3: 2}
    assert files.list_folder(spark, f"{table.root}/_pending") == []

    table.replace_date(make_numbers(spark, 9), DAY_2)
    table.recover()
    assert to_multiset(table.read(), "n") == {1: 1, 9: 1}


@pytest.mark.parametrize(
    "day, renames", [(DAY_2, 0), (DAY_2, 1), (DAY_2, 2), (DAY_3, 1)]
)
def test_later_write_supersedes_interrupted_write(spark, table, day, renames):
    assert run_with_simulated_crash(
        renames, partial(table.replace_date, make_numbers(spark, 7, 8), day)
    )
    assert to_multiset(table.latest(), "n") == ({7: 1, 8: 1} if renames else {2: 2})
    table.replace_date(make_numbers(spark, 9), day)
    assert to_multiset(table.latest(), "n") == {9: 1}
    table.recover()
    assert to_multiset(table.latest(), "n") == {9: 1}


def test_overwrite_runs_one_job_and_backs_up_replaced_partition(spark, table):
    spark.sparkContext.setJobGroup(table.root, "")
    table.replace_date(make_numbers(spark, 5), DAY_2)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(table.root)) == 1
    [backup_path] = Path(table.root).glob("_replaced/*")
    assert to_multiset(DatedTable(spark, str(backup_path)).read()) == {(2, DAY_2): 2}


def test_interrupted_append_is_atomic(spark, table):
    new_df = make_dated_numbers(spark, (3, DAY_1), (4, DAY_2), (5, DAY_2))
    assert run_with_simulated_crash(0, partial(table.append, new_df))
    assert to_multiset(table.read(), "n") == {1: 1, 2: 2}
    assert run_with_simulated_crash(2, partial(table.append, new_df))
    assert to_multiset(table.read(), "n") == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1}


def test_overlapping_staging_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first = files.staging(spark)
    second = files.staging(spark)
    for context in (first, second):
        context.__enter__()
    for context in (first, second):
        context.__exit__(None, None, None)
    changed_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if original_conf.get(key) != value
    }
    assert set(changed_conf.values()) <= {"false"}


def test_list_folder_handles_special_characters(spark, root):
    names = sorted(["a, b", "50%20", "é 😀", "line\nbreak", "#?"])
    for name in names:
        Path(root, name).touch()
    assert files.list_folder(spark, root) == names


def test_merge_on_read_table_appends_batches_and_compacts_at_file_limit(spark, root):
    table = MergeOnReadTable(spark, root, SCHEMA, DataFrame.distinct, max_files=3)
    versions = []
    for value in (1, 2, 1, 3, 4, 2):
        table.add(make_numbers(spark, value))
        versions.append(StateTable(spark, root, SCHEMA).version())
    assert to_multiset(table.read()) == {1: 1, 2: 1, 3: 1, 4: 1}
    assert versions[:3] == [1, 1, 1] and versions[-1] == 2


def test_state_table_preserves_rows_after_failed_write(spark, root):
    state = StateTable(spark, root, SCHEMA)
    for value in (1, 2, 3):
        state.write(state.read().unionByName(make_numbers(spark, value)))
    with pytest.raises(Exception, match="made-up failure"):
        state.write(inject_failure(state.read()))
    assert (state.version(), to_multiset(state.read())) == (3, {1: 1, 2: 1, 3: 1})
    with pytest.raises(ValueError, match="not newer"):
        state.write(make_numbers(spark, 4), version=3)


def test_bronze_write_replaces_embedded_line_breaks_with_tabs(spark, root):
    write_bronze_lines(lines(spark, ["[\r\n{}]", "a\nb"]), root)
    assert read_landed_lines(root) == ["[\t\t{}]", "a\tb"]
    assert {path.suffix for path in data_files(f"{root}/extract_date={DAY_2}")} == {
        ".json"
    }


def test_scratch_folder_is_under_shared_folder(spark):
    assert files.scratch_folder(spark, "x").startswith(files.shared_folder(spark))


def test_move_fails_if_destination_exists(spark, root):
    for name in "ab":
        Path(root, name).mkdir()
    with pytest.raises(FileExistsError):
        files.move(spark, f"{root}/a", f"{root}/b")
