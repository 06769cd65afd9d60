"""Helpers for building synthetic test inputs and inspecting job output."""

import gzip
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from snaplake import BREWERIES
from snaplake.sources import files
from tests.awkward import SCHEMAS

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2025, 7, day) for day in (1, 2, 3, 4))
NOON = datetime(2025, 7, 1, 12)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    arrow_table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
    spark_types = {
        "int64": "bigint",
        "int32": "int",
        "bool": "boolean",
        "date32[day]": "date",
        "timestamp[us]": "timestamp_ntz",
    }
    ddl = ", ".join(
        f"{f.name} {spark_types.get(str(f.type), str(f.type))}"
        for f in arrow_table.schema
    )
    return spark.createDataFrame(arrow_table, ddl)


def record(listing_id: str | None, **values) -> dict:
    """Build a listing record with every required key, defaulting to None."""
    return dict.fromkeys(BREWERIES.fields) | {"id": listing_id} | values


def page(*ids: str, **values) -> str:
    return json.dumps([record(listing_id, **values) for listing_id in ids])


def make_listings(
    spark: SparkSession, rows: list[dict], day: date = DAY_1
) -> DataFrame:
    return table(
        spark, "silver_listings", [{"process_date": day} | row for row in rows]
    )


def lines(spark: SparkSession, texts: list[str], day: date = DAY_2) -> DataFrame:
    rows = [
        {"feed_id": 1, "extract_date": day, "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts, 1)
    ]
    return table(spark, "bronze_lines", rows)


def make_response_logs(
    spark: SparkSession, bodies_by_feed: dict[int, list[str | None]], day: date = DAY_2
) -> tuple[DataFrame, DataFrame]:
    """Build meta and page response logs from each feed's page bodies; None means HTTP 500."""
    meta, pages = [], []
    for feed_id, bodies in bodies_by_feed.items():
        request = {"feed_id": feed_id, "extract_date": day, "attempt": 1, "status": 200}
        request |= {"requested_at": NOON, "logged_at": NOON}
        meta.append(request | {"body": json.dumps({"total": 50 * len(bodies)})})
        for page_no, body in enumerate(bodies, 1):
            pages.append(
                request
                | {"page": page_no, "body": body, "status": 200 if body else 500}
            )
    return table(spark, "meta_responses", meta), table(spark, "page_responses", pages)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars for a single column."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def data_files(folder: str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


@contextmanager
def unreadable(folder: str) -> Iterator[None]:
    """Temporarily corrupt the data files under a folder, and assert that none is rewritten."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob("part-*")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == bytes(len(content))
        path.write_bytes(content)


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def read_landed_lines(root: str, day: date = DAY_2) -> list[str]:
    def read_text(path: Path) -> str:
        content = path.read_bytes()
        return (gzip.decompress(content) if path.suffix == ".gz" else content).decode()

    paths = data_files(f"{root}/extract_date={day}")
    return sorted(line for path in paths for line in read_text(path).split("\n")[:-1])


def run_with_simulated_crash(max_renames: int, job: Callable[[], object]) -> bool:
    """Run a job, simulating a crash if it exceeds ``max_renames``; return whether it crashed."""
    original_move = files.move
    remaining_renames = iter(range(max_renames))

    def move_or_crash(*args) -> None:
        if next(remaining_renames, None) is None:
            raise SystemExit
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "move", move_or_crash)
        try:
            job()
        except SystemExit:
            return True
    return False
