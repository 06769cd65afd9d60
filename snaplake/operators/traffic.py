"""API health and rate-limit compliance metrics. Duplicate log rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snaplake.functions.dates import epoch_micros
from snaplake.operators.pagination import (
    EXTRACT_KEYS,
    PAGE_KEYS,
    REQUEST_KEYS,
    with_record_summary,
)
from snaplake.sources.files import staged

HTTP_TOO_MANY_REQUESTS = 429


def get_request_outcomes(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with only its keys, a ``failed`` flag and the given columns."""
    failed = F.col("record_count").isNull().alias("failed")
    return (
        with_record_summary(responses)
        .select(*REQUEST_KEYS, failed, *columns)
        .distinct()
    )


def latency_percentile(
    requests: DataFrame, keys: Sequence[str], percentile: int
) -> DataFrame:
    """Return the exact ``elapsed_ms`` at rank ceil(percentile * n / 100) for each group.

    The window runs over a histogram with one row per distinct millisecond value, so its size is
    bounded by the request timeout regardless of how many requests a group has.
    """
    histogram = (
        requests.dropna(subset="elapsed_ms").groupBy(*keys, "elapsed_ms").count()
    )
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy("elapsed_ms"))
    total_count = F.sum("count").over(window)
    return (
        histogram.withColumn(
            "reached", 100 * cumulative_count >= percentile * total_count
        )
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min("elapsed_ms").alias(f"p{percentile}_ms"))
    )


def summarize_feed_health(responses: DataFrame) -> DataFrame:
    """Summarize requests, failures, pages recovered by retry, lost pages and p95 latency per feed."""
    requests = staged(get_request_outcomes(responses, "elapsed_ms"))
    page_stats = requests.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failures"),
        F.min_by("failed", "attempt").alias("failed_at_first"),
    )
    all_attempts_failed = F.col("failures") == F.col("requests")
    feed_stats = page_stats.groupBy("feed_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.count_if(F.col("failed_at_first") & ~all_attempts_failed).alias(
            "pages_recovered"
        ),
        F.count_if(all_attempts_failed).alias("pages_lost"),
    )
    return feed_stats.join(
        latency_percentile(requests, ["feed_id"], 95), "feed_id", "left"
    )


def audit_request_pauses(
    responses: DataFrame, min_pause_us: int = 500_000
) -> DataFrame:
    """Count, per extract, the requests sent less than ``min_pause_us`` after the previous one ended.

    Requests are range-partitioned into consecutive slices of bounded size. Pauses are measured
    within each slice, and then between the last request of a slice and the first of the next.
    """
    start = epoch_micros(F.col("requested_at"))
    end = start + 1000 * F.coalesce("elapsed_ms", F.lit(0)).cast("long")
    requests = responses.select(
        *REQUEST_KEYS, "status", start.alias("start"), end.alias("end")
    )
    order_by = ["start", "page", "attempt"]
    slice_window = Window.partitionBy(*EXTRACT_KEYS, "slice").orderBy(*order_by)
    extract_window = Window.partitionBy(*EXTRACT_KEYS).orderBy("slice")
    pause = F.col("pause")

    def compute_pause(window: WindowSpec) -> Column:
        return F.col("start") - F.lag("end").over(window)

    slice_stats = (
        requests.distinct()
        .repartitionByRange(*EXTRACT_KEYS, *order_by)
        .withColumn("slice", F.spark_partition_id())
        .withColumns(
            {
                "pause": compute_pause(slice_window),
                "rank": F.row_number().over(slice_window),
            }
        )
        .groupBy(*EXTRACT_KEYS, "slice")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(pause < min_pause_us).alias("hasty"),
            F.min(pause).alias("least_pause"),
            F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.min("start").alias("start"),
            F.max_by("end", "rank").alias("end"),
        )
    )
    return (
        slice_stats.withColumn("pause", compute_pause(extract_window))
        .groupBy(*EXTRACT_KEYS)
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("hasty") + F.count_if(pause < min_pause_us)).alias("hasty_requests"),
            F.min(F.least("least_pause", pause)).alias("min_pause_us"),
            F.sum("throttled").alias("throttled"),
        )
    )


def count_errors_by_window(
    requests: DataFrame, minutes: int = 10, alert_percent: int = 20
) -> DataFrame:
    """Count requests and failures per tumbling window of ``requested_at``.

    ``alert`` is true when the failure rate is at least ``alert_percent``.
    """
    window_start = F.window("requested_at", f"{minutes} minutes")["start"]
    return (
        requests.groupBy(window_start.alias("window_start"))
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("failures"))
        .withColumn(
            "alert", 100 * F.col("failures") >= alert_percent * F.col("requests")
        )
    )
