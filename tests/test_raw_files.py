"""Test Bronze file discovery and compression. The malformed lines are synthetic."""

import bz2
import gzip
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from snaplake.operators.column_check import MissingColumnsError
from snaplake.plans.bronze import archive_extracts, build_storage_report
from snaplake.plans.silver import bronze_to_silver, silver_table
from snaplake.sources.raw import BronzeTable, UnreadableExtractError, write_bronze_lines
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    run_with_simulated_crash,
    read_landed_lines,
    lines,
    page,
)

EDGE_CASE_LINES = [
    page("a"),
    page("a"),
    "",
    " ",
    "# no page",
    "[]",
    page("é😀")[:-9],
    "\x00",
]


@pytest.fixture
def bronze(spark, root):
    return BronzeTable(spark, f"{root}/bronze")


@pytest.fixture
def loaded_ids(spark, root):
    def load(source: str):
        bronze_to_silver(spark, source, f"{root}/silver", DAY_1)
        return to_multiset(silver_table(spark, f"{root}/silver").read(), "id")

    return load


def write_raw_files(directory: str) -> str:
    Path(directory).mkdir(parents=True)
    Path(directory, "a.json").write_text(page("a"))
    Path(directory, "b.json.gz").write_bytes(gzip.compress(page("b").encode()))
    Path(directory, "c [1].json.bz2").write_bytes(bz2.compress(page("c").encode()))
    Path(directory, "_SUCCESS").touch()
    return directory


def test_reads_plain_and_compressed_files_from_root_partition_or_directory(
    root, bronze, loaded_ids
):
    partition_dir = write_raw_files(bronze.folder(DAY_2))
    unpartitioned_dir = write_raw_files(f"{root}/drop")
    for source in (bronze.root, partition_dir, f"{partition_dir}/", unpartitioned_dir):
        assert loaded_ids(source) == {"a": 1, "b": 1, "c": 1}
    assert loaded_ids(f"{unpartitioned_dir}/b.json.gz") == {"b": 1}
    assert to_multiset(build_storage_report(bronze), "compression") == {
        "plain": 1,
        "gzip": 1,
        "bz2": 1,
    }
    assert archive_extracts(bronze, before=DAY_3) == {DAY_2: 2}
    assert to_multiset(build_storage_report(bronze), "compression", "id_count") == {
        ("gzip", 3): 1
    }


@pytest.mark.parametrize(
    "stray", ["d.txt", "d.json.zip", "more/d.json", "_temporary/0/d.json"]
)
def test_unexpected_files_raise_instead_of_being_skipped(
    root, bronze, loaded_ids, stray
):
    for directory in (
        write_raw_files(bronze.folder(DAY_2)),
        write_raw_files(f"{root}/drop"),
    ):
        Path(directory, stray).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, stray).write_text(page("d"))
    sources = bronze.root, bronze.folder(DAY_2), f"{root}/drop"
    for read in (bronze.read, *(partial(loaded_ids, source) for source in sources)):
        with pytest.raises(UnreadableExtractError):
            read()


def test_partial_write_reads_consistently_from_root_and_partition(
    spark, bronze, loaded_ids
):
    def make_writer(listing_id: str):
        return partial(bronze.replace, lines(spark, [page(listing_id)]).coalesce(1))

    # The data file is renamed before the commit marker is written.
    assert run_with_simulated_crash(1, make_writer("uncommitted"))
    with pytest.raises(MissingColumnsError):
        loaded_ids(bronze.folder(DAY_2))
    for num_renames in (2, 3):
        make_writer("old")()
        assert run_with_simulated_crash(num_renames, make_writer("new"))
        assert loaded_ids(bronze.folder(DAY_2)) == loaded_ids(bronze.root) == {"new": 1}


def test_archiving_preserves_lines_skips_latest_partition_and_is_idempotent(
    spark, bronze
):
    write_bronze_lines(
        lines(spark, EDGE_CASE_LINES).union(lines(spark, EDGE_CASE_LINES, DAY_3)),
        bronze.root,
    )
    bronze.append(lines(spark, [page("zipped")]), compression="gzip")
    unchanged_files = {
        *bronze.data_files(DAY_3),
        *(name for name in bronze.data_files(DAY_2) if "gz" in name),
    }

    archive_extracts(bronze)
    archived_files = bronze.data_files(DAY_2)
    assert all(name.endswith(".json.gz") for name in archived_files)
    assert unchanged_files < {*archived_files, *bronze.data_files(DAY_3)}
    assert read_landed_lines(bronze.root) == sorted([*EDGE_CASE_LINES, page("zipped")])
    assert (archive_extracts(bronze), bronze.data_files(DAY_2)) == (
        {DAY_2: 0},
        archived_files,
    )


def test_interrupted_archiving_does_not_lose_or_duplicate_lines(spark, root):
    raw_df = lines(spark, EDGE_CASE_LINES).repartition(2)
    for num_renames in count():
        bronze = write_bronze_lines(raw_df, f"{root}/{num_renames}")
        bronze.append(raw_df, compression="gzip")
        archive = partial(archive_extracts, bronze, before=DAY_3)
        if not run_with_simulated_crash(num_renames, archive):
            break
        assert to_multiset(bronze.read(), "line") == to_multiset(
            raw_df.union(raw_df), "line"
        )
        archive()
        assert read_landed_lines(bronze.root) == sorted(EDGE_CASE_LINES * 2)
        assert {path.suffix for path in Path(bronze.folder(DAY_2)).glob("part-*")} == {
            ".gz"
        }
    assert num_renames > 4
