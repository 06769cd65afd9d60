import pytest
from pyspark.sql import functions as F

from snaplake import BREWERIES
from snaplake.operators import changes
from snaplake.operators.snapshots import filter_by_date
from snaplake.plans.history import CurrentListings, VersionHistory
from snaplake.sources.state import StateTable
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    to_multiset,
    make_listings,
    record,
    unreadable,
)


@pytest.fixture(scope="module")
def history(spark):
    names_by_date = {
        DAY_1: {"a": "x", "b": "x"},
        DAY_2: {"a": "y"},
        DAY_3: {"a": "x", "b": None},
    }
    names_by_date[DAY_4] = {None: "only rows without an id"}
    rows = [
        record(listing_id, name=name) | {"process_date": day}
        for day, snapshot in names_by_date.items()
        for listing_id, name in snapshot.items()
    ]
    return make_listings(spark, rows)


def test_incremental_merge_matches_full_scd2_build(spark, root, history):
    table = VersionHistory(spark, root)
    for day in (DAY_1, DAY_2, DAY_2, DAY_1):
        table.merge(filter_by_date(history, day))
    table.merge(history)
    assert to_multiset(table.read(), "id", "name", "valid_from", "valid_to") == {
        ("a", "x", DAY_1, DAY_2): 1,
        ("a", "y", DAY_2, DAY_3): 1,
        ("a", "x", DAY_3, DAY_4): 1,
        ("b", "x", DAY_1, DAY_2): 1,
        ("b", None, DAY_3, DAY_4): 1,
    }
    assert to_multiset(table.read().drop("is_current")) == to_multiset(
        changes.build_scd2_versions(history, BREWERIES.fields)
    )


def test_interrupted_merge_is_atomic_and_can_be_retried(
    spark, root, history, monkeypatch
):
    table = VersionHistory(spark, root)
    table.merge(filter_by_date(history, DAY_1))
    before = to_multiset(table.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StateTable, "write", lambda *_: 1 / 0)
        table.merge(filter_by_date(history, DAY_2))
    assert to_multiset(table.read()) == before
    table.merge(filter_by_date(history, DAY_2))
    assert to_multiset(table.read(), "is_current") == {True: 1, False: 2}


def test_upserts_are_commutative_and_idempotent(spark, root, history):
    table = CurrentListings(spark, root)
    for batch in ([DAY_3], [DAY_2, DAY_1], [DAY_2]):
        table.upsert(history.filter(F.col("process_date").isin(batch)))
    assert to_multiset(
        table.read(), "id", "name", "first_seen", "last_seen", "is_active"
    ) == {
        ("a", "x", DAY_1, DAY_3, True): 1,
        ("b", None, DAY_1, DAY_3, True): 1,
    }
    table.upsert(filter_by_date(history, DAY_4))
    assert to_multiset(table.read(), "is_active") == {False: 2}


def test_upsert_does_not_read_or_rewrite_existing_data(spark, root, history):
    table = CurrentListings(spark, root)
    table.upsert(history)
    with unreadable(root):
        table.upsert(make_listings(spark, [record("c")], DAY_4))
    assert to_multiset(table.read(), "id", "is_active") == {
        ("a", False): 1,
        ("b", False): 1,
        ("c", True): 1,
    }


def test_churn_handles_duplicate_ids_null_groups_and_gaps(spark):
    countries_by_date = {
        DAY_1: [
            ("a", "Bee"),
            ("a", "Ay"),
            ("a", None),
            ("b", None),
            ("gap", "Ay"),
            ("gap", "Ay"),
        ],
        DAY_2: [("a", "Bee"), ("b", "Ay"), (None, "Cee")],
        DAY_3: [("a", "Bee"), ("b", None), ("gap", "ay")],
        DAY_4: [(None, "Ay")],
        None: [("a", "Undated")],
    }
    rows = [
        record(listing_id, country=country) | {"process_date": day}
        for day, snapshot in countries_by_date.items()
        for listing_id, country in snapshot
    ]
    # Counts after date and country: opening, added, removed, moved in, moved out, closing.
    assert to_multiset(changes.compute_churn(make_listings(spark, rows))) == {
        (DAY_2, "Ay", 2, 0, 1, 1, 1, 1): 1,
        (DAY_2, "Bee", 0, 0, 0, 1, 0, 1): 1,
        (DAY_2, None, 1, 0, 0, 0, 1, 0): 1,
        (DAY_3, "Ay", 1, 0, 0, 0, 1, 0): 1,
        (DAY_3, "ay", 0, 1, 0, 0, 0, 1): 1,
        (DAY_3, "Bee", 1, 0, 0, 0, 0, 1): 1,
        (DAY_3, None, 0, 0, 0, 1, 0, 1): 1,
        (DAY_4, "ay", 1, 0, 1, 0, 0, 0): 1,
        (DAY_4, "Bee", 1, 0, 1, 0, 0, 0): 1,
        (DAY_4, None, 1, 0, 1, 0, 0, 0): 1,
    }
