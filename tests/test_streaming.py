"""Streaming jobs must be idempotent: a micro-batch that fails after its write is replayed on restart."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snaplake.streaming.listings import GoldUpdater, ListingRegistry, SilverAppender
from snaplake.streaming.responses import (
    ErrorRateMonitor,
    ExtractProgressTracker,
    PageLanding,
)
from snaplake.streaming.runner import run_available_now, read_file_stream
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    make_response_logs,
    to_multiset,
    data_files,
    lines,
    make_listings,
    page,
    record,
    unreadable,
)


@pytest.fixture
def deliver(spark, root, monkeypatch):
    """Run a job on one batch per input stream; with ``crash``, fail after the write and restart."""

    def run_job(job, *batches, crash=False):
        streams = []
        for index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(f"{root}/inbox-{index}")
            streams.append(
                read_file_stream(spark, f"{root}/inbox-{index}", batch_df.schema)
            )
        if crash:
            original_apply = type(job).apply
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    type(job), "apply", lambda *args: [original_apply(*args), 1 / 0]
                )
                run_available_now(job, streams, f"{root}/checkpoint")
        run_available_now(job, streams, f"{root}/checkpoint")
        return job.read()

    return run_job


def test_late_arriving_earlier_attempt_supersedes_landed_page(spark, root, deliver):
    job = PageLanding(spark, f"{root}/out")
    _, retry_df = make_response_logs(spark, {1: [page("retry"), page("b")]})
    deliver(job, retry_df.withColumn("attempt", F.lit(2).cast("long")), crash=True)
    _, late_df = make_response_logs(spark, {1: [page("first"), None]})
    existing_files = set(data_files(f"{job.root}/extract_date={DAY_2}"))
    expected = {(1, 1, page("first")): 1, (2, 2, page("b")): 1}
    assert (
        to_multiset(deliver(job, late_df, crash=True), "page", "attempt", "line")
        == expected
    )
    assert existing_files < set(data_files(f"{job.root}/extract_date={DAY_2}"))
    job.drop_overtaken([DAY_2])
    assert (
        to_multiset(spark.read.parquet(job.root), "page", "attempt", "line") == expected
    )


def test_progress_counts_pages_that_arrive_before_metadata(spark, root, deliver):
    job = ExtractProgressTracker(spark, f"{root}/out")
    meta_df, responses_df = make_response_logs(spark, {1: [page("a"), "[]"]})
    assert to_multiset(deliver(job, meta_df.limit(0), responses_df)) == {}
    one_hour_later = NOON + timedelta(hours=1)
    late_meta_df = meta_df.withColumn(
        "logged_at", F.lit(str(one_hour_later)).cast("timestamp_ntz")
    )
    progress_df = deliver(job, late_meta_df, responses_df, crash=True)
    assert to_multiset(progress_df, "due_pages", "arrived_pages", "completed_at") == {
        (2, 2, one_hour_later): 1
    }


def test_window_includes_late_rows_and_ignores_duplicates(spark, root, deliver):
    job = ErrorRateMonitor(spark, f"{root}/out")
    _, successful_df = make_response_logs(spark, {1: ["[]"] * 4})
    assert to_multiset(deliver(job, successful_df)) == {(NOON, 4, 0, False): 1}
    _, failed_df = make_response_logs(spark, {2: [None]})
    assert to_multiset(deliver(job, failed_df.union(successful_df), crash=True)) == {
        (NOON, 5, 1, True): 1
    }


def test_log_compaction_preserves_all_requests(spark, root, deliver, monkeypatch):
    monkeypatch.setattr("snaplake.streaming.responses.MAX_LOG_FILES", 1)
    job = ErrorRateMonitor(spark, f"{root}/out")
    for feed_id in (1, 2):
        windows_df = deliver(job, make_response_logs(spark, {feed_id: ["[]", None]})[1])
    assert to_multiset(windows_df) == {(NOON, 4, 2, True): 1}
    assert len(data_files(f"{job.root}/_requests/day={DAY_1}")) == 1


def test_gold_does_not_double_count_rows(spark, root, deliver):
    job = GoldUpdater(spark, f"{root}/out")
    newer_df = make_listings(spark, [record("a"), record("b", country="Ay")], DAY_2)
    deliver(job, newer_df)
    late_df = make_listings(spark, [record("a")], DAY_1).union(
        newer_df.filter("id = 'a'")
    )
    assert to_multiset(
        deliver(job, late_df, crash=True),
        "process_date",
        "country",
        "count",
        "is_latest",
    ) == {
        (DAY_1, None, 1, False): 1,
        (DAY_2, None, 2, True): 1,
        (DAY_2, "Ay", 1, True): 1,
    }


def test_older_record_does_not_overwrite_newer_registry_values(spark, root, deliver):
    job = ListingRegistry(spark, f"{root}/out")
    deliver(job, lines(spark, [page("a", name="new")], DAY_3))
    registry_df = deliver(
        job, lines(spark, [page("a", name="old", country="Ay")], DAY_1), crash=True
    )
    assert to_multiset(registry_df) == {("a", DAY_1, DAY_3, 2, "new", None, None): 1}


def test_batch_does_not_read_or_rewrite_registry(spark, root):
    job = ListingRegistry(spark, root)
    job.apply(lines(spark, [page("a", "b")]))
    with unreadable(root):
        job.apply(lines(spark, [page("a")], DAY_3))
    assert to_multiset(job.read(), "id", "extract_count") == {("a", 2): 1, ("b", 1): 1}


def test_batch_recomputes_only_affected_windows(spark, root):
    job = ErrorRateMonitor(spark, root)
    _, responses_df = make_response_logs(spark, {1: ["[]"] * 30})
    staggered_timestamp = F.timestamp_add(
        "minute", 10 * F.col("page").cast("int"), F.col("requested_at")
    )
    responses_df = responses_df.withColumn("requested_at", staggered_timestamp)
    job.apply(responses_df)
    with unreadable(f"{root}/blue"):
        job.apply(
            responses_df.filter("page = 7").withColumn("feed_id", F.lit(2).cast("long"))
        )
    assert to_multiset(spark.read.parquet(f"{root}/blue"), "requests") == {1: 30, 2: 1}
    assert to_multiset(job.read(), "requests") == {1: 29, 2: 1}


def test_appends_lines_once_and_quarantines_corrupt_lines(spark, root, deliver):
    job = SilverAppender(spark, f"{root}/out", f"{root}/quarantine")
    deliver(job, lines(spark, [page("a", "a"), " ", "made-up junk"]))
    silver_df = deliver(job, lines(spark, [page("b")], DAY_3))
    assert to_multiset(silver_df, "id", "process_date") == {
        ("a", DAY_1): 2,
        ("b", DAY_2): 1,
    }
    assert to_multiset(spark.read.parquet(job.quarantine), "line") == {
        "made-up junk": 1
    }
