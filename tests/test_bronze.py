import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snaplake.operators import pagination
from snaplake.plans.bronze import (
    UnlistedLinesError,
    archive_extracts,
    land_pages,
    publish_complete_extracts,
    repair_extracts,
)
from snaplake.plans.silver import bronze_to_silver
from snaplake.sources.raw import BronzeTable, UnreadableExtractError, write_bronze_lines
from tests.builders import (
    DAY_2,
    DAY_3,
    make_response_logs,
    to_multiset,
    data_files,
    run_with_simulated_crash,
    read_landed_lines,
    lines,
    page,
    table,
)

PAGES = [page(name) for name in "abcde"]


def test_computes_expected_page_count_from_total(spark):
    page_count_by_body = {
        "{}": 0,
        '{"total": 0}': 0,
        '{"total": 1}': 1,
        '{"total": 50}': 1,
    }
    page_count_by_body |= {
        '{"total": 51}': 2,
        '{"total": "51"}': 2,
        '{"total": 51.0}': 0,
    }
    page_count_by_body |= {'{"total": 9223372036854775807}': 184467440737095517}
    rows = [
        {
            "feed_id": feed_id,
            "extract_date": DAY_2,
            "attempt": 1,
            "status": 200,
            "body": body,
        }
        for feed_id, body in enumerate(page_count_by_body)
    ]
    totals_df = pagination.get_extract_totals(table(spark, "meta_responses", rows), 50)
    assert [row.due_pages for row in totals_df.orderBy("feed_id").collect()] == list(
        page_count_by_body.values()
    )


@pytest.mark.parametrize("third", ["[]", None, "<html>"])
def test_landing_stops_at_first_empty_or_failed_page(spark, root, third):
    land_pages(*make_response_logs(spark, {1: [*PAGES[:2], third, *PAGES[3:]]}), root)
    assert read_landed_lines(root) == PAGES[:2]


def test_landing_can_skip_failed_pages(spark, root):
    land_pages(
        *make_response_logs(spark, {1: [*PAGES[:2], None, *PAGES[3:]]}),
        root,
        skip_failed=True,
    )
    assert read_landed_lines(root) == PAGES[:2] + PAGES[3:]


def test_landing_handles_very_large_reported_total(spark, root):
    meta_df, responses_df = make_response_logs(spark, {1: PAGES})
    land_pages(
        meta_df.withColumn("body", F.lit('{"total": 9000000000000000000}')),
        responses_df,
        root,
    )
    assert read_landed_lines(root) == PAGES


def test_bronze_is_plain_json_with_one_page_per_line(spark, root):
    body = json.dumps([{"id": "São", "address_3": None, "more": 1.0}], indent=2)
    land_pages(*make_response_logs(spark, {1: [body]}), root)
    assert read_landed_lines(root) == ['[{"id": "São","address_3": null,"more": 1.0}]']
    assert to_multiset(spark.read.json(root), "id", "extract_date") == {
        ("São", DAY_2): 1
    }


def test_rerun_overwrites_only_target_date_partition(spark, root):
    day_2_logs, day_3_logs = make_response_logs(
        spark, {1: PAGES[:1]}
    ), make_response_logs(spark, {1: PAGES[1:2]}, DAY_3)
    land_pages(*(a.union(b) for a, b in zip(day_2_logs, day_3_logs)), root)
    day_2_logs, day_3_logs = make_response_logs(
        spark, {1: PAGES[2:3]}
    ), make_response_logs(spark, {1: PAGES[3:4]}, DAY_3)
    land_pages(*(a.union(b) for a, b in zip(day_2_logs, day_3_logs)), root, DAY_3)
    assert (read_landed_lines(root), read_landed_lines(root, DAY_3)) == (
        PAGES[:1],
        PAGES[3:4],
    )


@pytest.mark.parametrize("land", [land_pages, publish_complete_extracts])
def test_rerun_keeps_previous_extract_when_metadata_request_fails(spark, root, land):
    meta_df, responses_df = make_response_logs(spark, {1: PAGES[:2]})
    land(meta_df, responses_df, root)
    land(meta_df.withColumn("status", F.lit(503)), responses_df, root)
    assert read_landed_lines(root) == PAGES[:2]


def test_rerun_keeps_published_extract_of_failed_feed(spark, root):
    publish_complete_extracts(
        *make_response_logs(spark, {1: PAGES[:2], 2: PAGES[2:4]}), root
    )
    rerun_logs = make_response_logs(
        spark, {1: [page("new"), None], 2: PAGES[4:], 3: [page("partial"), None]}
    )
    outcomes_df = publish_complete_extracts(*rerun_logs, root)
    assert to_multiset(outcomes_df, "feed_id", "outcome", "failed_page") == {
        (1, "failed", 2): 1,
        (2, "published", None): 1,
        (3, "failed", 2): 1,
    }
    assert read_landed_lines(root) == PAGES[:2] + PAGES[4:]
    assert spark.read.json(root).count() == 3


def test_rerun_overwrites_per_feed_and_keeps_more_complete_extracts(spark, root):
    land_pages(
        *make_response_logs(
            spark, {1: PAGES[:1], 2: PAGES[1:2], 3: PAGES[2:4], 4: PAGES[4:]}
        ),
        root,
    )
    meta_df, responses_df = make_response_logs(
        spark, {1: [page("new")], 2: [page("x")], 3: [page("y"), None], 4: ["[]"]}
    )
    meta_with_failure_df = meta_df.withColumn(
        "status", F.when(F.col("feed_id") == 2, 500).otherwise(200)
    )
    assert to_multiset(
        land_pages(meta_with_failure_df, responses_df, root), "feed_id", "first_id"
    ) == {(1, "new"): 1}
    assert read_landed_lines(root) == [*PAGES[1:4], page("new")]


def test_repair_lands_only_extracts_that_gain_pages_and_is_idempotent(spark, root):
    land_pages(
        *make_response_logs(spark, {1: [PAGES[0], None], 2: PAGES[2:3], 3: [None]}),
        root,
    )
    retry_logs = make_response_logs(
        spark, {1: PAGES[:2], 2: [page("other")], 3: [page("partial"), None]}
    )
    assert to_multiset(
        repair_extracts(*retry_logs, root), "feed_id", "pages_gained"
    ) == {(1, 1): 1}
    assert read_landed_lines(root) == PAGES[:3]
    repaired_contents = BronzeTable(spark, root).contents(DAY_2)
    assert repair_extracts(*retry_logs, root).isEmpty()
    assert BronzeTable(spark, root).contents(DAY_2) == repaired_contents


def make_large_feeds() -> dict[int, list[str]]:
    """Build feeds that span several files. All share a first page, and feed 0 has many pages."""
    feeds = {
        feed_id: [page("same"), page(str(feed_id), note="x" * 200_000)]
        for feed_id in range(1, 30)
    }
    return feeds | {
        0: [page("same"), *(page(f"0-{page_number}") for page_number in range(1500))]
    }


def non_empty_pages(feeds: dict[int, list[str]]) -> list[str]:
    return sorted(body for bodies in feeds.values() for body in bodies if body != "[]")


def test_bodies_are_shuffled_and_stored_once_without_per_file_renames(
    spark, root, monkeypatch
):
    plans = []
    original_write = type(spark.range(0)).write

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_plan))
    meta_df, responses_df = make_response_logs(spark, make_large_feeds())
    # Allow three renames: the manifest, the marker and the date partition directory.
    assert not run_with_simulated_crash(
        3, partial(land_pages, meta_df, responses_df.union(responses_df), root)
    )
    assert [plan.count("Exchange") for plan in plans if "line#" in plan] == [1]
    assert read_landed_lines(root) == non_empty_pages(make_large_feeds())
    stored_bytes = sum(
        path.stat().st_size for path in Path(root).rglob("*") if path.is_file()
    )
    assert stored_bytes < 1.05 * sum(map(len, non_empty_pages(make_large_feeds())))
    assert {path.suffix for path in data_files(f"{root}/extract_date={DAY_2}")} == {
        ".json"
    }


def test_single_feed_rerun_leaves_other_files_untouched_even_after_archiving(
    spark, root
):
    bronze, feeds = BronzeTable(spark, root), make_large_feeds()
    land_pages(*make_response_logs(spark, feeds), root)
    for rerun_feeds in ({7: [page("new")]}, {8: ["[]"]}, {7: PAGES}):
        files_before = set(bronze.data_files(DAY_2))
        land_pages(*make_response_logs(spark, rerun_feeds), root)
        feeds |= rerun_feeds
        assert (
            len(files_before) > 1 == len(files_before - set(bronze.data_files(DAY_2)))
        )
        assert read_landed_lines(root) == non_empty_pages(feeds)
        archive_extracts(bronze, before=DAY_3)
    pages_df = bronze.pages_in(DAY_2, list(bronze.data_files(DAY_2)))
    assert to_multiset(pages_df, "feed_id", "page", "line") == {
        (feed_id, page_number, body): 1
        for feed_id, bodies in feeds.items()
        for page_number, body in enumerate(bodies, start=1)
        if body != "[]"
    }


def test_crash_during_rerun_does_not_lose_or_duplicate_lines(spark, root):
    bronze = BronzeTable(spark, root)
    expected = PAGES[0]
    land_pages(*make_response_logs(spark, {1: PAGES[:1], 2: PAGES[1:2]}), root)
    for allowed_renames in range(1, 5):
        new_page = page(f"run {allowed_renames}")
        run_with_simulated_crash(
            allowed_renames,
            partial(land_pages, *make_response_logs(spark, {1: [new_page]}), root),
        )
        # The manifest is renamed before the marker, so the first rename does not commit the write.
        expected = new_page if allowed_renames > 1 else expected
        assert to_multiset(bronze.read(), "line") == {expected: 1, PAGES[1]: 1}
        assert to_multiset(bronze.manifest([DAY_2]), "feed_id") == {1: 1, 2: 1}
        bronze.recover()
        assert read_landed_lines(root) == sorted([expected, PAGES[1]])
    assert len(list(Path(bronze.folder(DAY_2)).glob("_pages-*"))) == 1


@pytest.mark.parametrize("land", [land_pages, publish_complete_extracts])
def test_untracked_lines_are_dropped_only_when_requested(spark, root, land):
    write_bronze_lines(lines(spark, PAGES[:2]), root)
    logs = make_response_logs(spark, {1: [None], 2: PAGES[2:3]})
    with pytest.raises(UnlistedLinesError):
        land(*logs, root)
    assert read_landed_lines(root) == PAGES[:2]
    land(*logs, root, unlisted="keep")
    assert read_landed_lines(root) == PAGES[:3]
    land(*logs, root, unlisted="replace")
    assert read_landed_lines(root) == PAGES[2:3]


def test_rerun_fails_when_data_file_differs_from_manifest(spark, root):
    land_pages(*make_response_logs(spark, {1: PAGES[:1], 2: PAGES[1:3]}), root)
    [file] = data_files(f"{root}/extract_date={DAY_2}")
    file.with_name(f".{file.name}.crc").unlink()
    file.write_text("".join(f"{body}\n" for body in PAGES[1:3]))
    with pytest.raises(Exception, match="differs from its manifest"):
        land_pages(*make_response_logs(spark, {1: PAGES[4:]}), root)
    assert read_landed_lines(root) == PAGES[1:3]


@pytest.mark.parametrize("files_lost", [slice(2), slice(None)])
def test_partition_with_missing_files_is_unreadable_until_all_feeds_are_repaired(
    spark, root, files_lost
):
    bronze = BronzeTable(spark, f"{root}/bronze")
    feeds = make_large_feeds()
    land_pages(*make_response_logs(spark, feeds), bronze.root)
    for file in data_files(bronze.folder(DAY_2))[files_lost]:
        file.unlink()
    with pytest.raises(UnreadableExtractError, match="has lost files"):
        bronze_to_silver(spark, bronze.folder(DAY_2), f"{root}/silver", DAY_2)
    missing_pages = to_multiset(bronze.manifest([DAY_2], lost=True), "feed_id", "page")
    missing_bodies = [
        feeds[feed_id][page_number - 1] for feed_id, page_number in missing_pages
    ]
    assert sorted(read_landed_lines(bronze.root) + missing_bodies) == non_empty_pages(
        feeds
    )

    last_feed_id = max(feed_id for feed_id, _ in missing_pages)
    repair_extracts(
        *make_response_logs(spark, feeds | {last_feed_id: [None]}), bronze.root
    )
    with pytest.raises(UnreadableExtractError, match="has lost files"):
        bronze.read()
    assert to_multiset(
        repair_extracts(*make_response_logs(spark, feeds), bronze.root), "feed_id"
    ) == {last_feed_id: 1}
    assert sorted(to_multiset(bronze.read(), "line").elements()) == non_empty_pages(
        feeds
    )
    assert bronze.manifest([DAY_2], lost=True).isEmpty()


def test_pages_with_special_characters_are_stored_verbatim(spark, root):
    special_chars = "".join(map(chr, [*range(0x250), 0x2028, 0xFEFF, 0xFFFF, 0x1F600]))
    body = f" {json.dumps([{special_chars: special_chars}], ensure_ascii=False)} "
    land_pages(*make_response_logs(spark, {1: [body, '\t[{"#":\t1}]']}), root)
    assert read_landed_lines(root) == ['\t[{"#":\t1}]', body]
