"""Pagination operators that use API response logs to select the pages of each extract.

An extract is one feed on one date. ``meta`` holds the responses to its metadata (total count)
request and ``responses`` those to its page requests, one row per attempt; rows may be
duplicated. Pages are selected on a few narrow columns, and bodies are only joined in afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.collection import Collection
from snaplake.functions import json
from snaplake.functions.columns import ceil_div
from snaplake.functions.text import null_if_empty
from snaplake.operators.records import (
    distinct_page_keys,
    with_column_evaluated_once,
    with_parsed_page,
)
from snaplake.operators.skew import explode_sequence, lookup_join
from snaplake.sources.files import staged

EXTRACT_KEYS = ["extract_date", "feed_id"]
PAGE_KEYS = [*EXTRACT_KEYS, "page"]
REQUEST_KEYS = [*PAGE_KEYS, "attempt"]
CONTENT_STATS_COLUMNS = ["first_id", "last_id", "keys", "body_bytes"]
HTTP_OK = 200


def _body_if_ok() -> Column:
    return F.when(F.col("status") == HTTP_OK, F.col("body"))


def with_total(meta: DataFrame) -> DataFrame:
    """Add ``total``: null if the request failed, 0 if the response has no integer total."""
    parsed = with_column_evaluated_once(
        meta,
        "answer",
        json.parse_strict(_body_if_ok(), json.build_string_schema(["total"])),
    )
    raw_total = F.col("answer.total")
    total = F.coalesce(
        F.when(json.is_integer(raw_total), raw_total.try_cast("long")), F.lit(0)
    )
    return parsed.withColumn("total", F.when(F.col("answer").isNotNull(), total)).drop(
        "answer"
    )


def get_extract_totals(meta: DataFrame, page_size: int) -> DataFrame:
    """Return each extract's ``total`` and ``due_pages`` from its first successful metadata request."""
    successful_attempt = F.when(F.col("total").isNotNull(), F.col("attempt"))
    total = F.coalesce(F.min_by("total", successful_attempt), F.lit(0))
    totals = with_total(meta).groupBy(*EXTRACT_KEYS).agg(total.alias("total"))
    return totals.withColumn("due_pages", ceil_div(F.col("total"), page_size))


def collection_url(collection: Collection) -> Column:
    """Build the collection's URL from ``base_url``, falling back to the default base URL."""
    base_url = F.coalesce(
        null_if_empty(F.col("base_url")), F.lit(collection.default_base_url)
    )
    return F.concat(base_url, F.lit(collection.endpoint))


def page_url(collection: Collection) -> Column:
    """Build the request URL from the ``base_url`` and ``page`` columns."""
    per_page_param = F.lit(f"&per_page={collection.page_size}")
    return F.concat(collection_url(collection), F.lit("?page="), "page", per_page_param)


def build_page_manifest(
    totals: DataFrame, feeds: DataFrame, collection: Collection
) -> DataFrame:
    """Return one row per page to request, with its ``url`` and ``expected_records``."""
    extracts = totals.join(feeds.select("feed_id", "base_url"), "feed_id", "left")
    page_size = collection.page_size
    expected_records = F.least(
        F.col("total") - (F.col("page") - 1) * page_size, F.lit(page_size)
    ).cast("int")
    return explode_sequence(extracts, F.col("due_pages"), "page").select(
        *PAGE_KEYS,
        page_url(collection).alias("url"),
        expected_records.alias("expected_records"),
    )


def with_record_summary(responses: DataFrame, id_field: str | None = None) -> DataFrame:
    """Add ``record_count`` and, if ``id_field`` is given, ``ids``; both null for failed requests.

    A request succeeds if its status is 200 and its body is a valid page, even an empty one.
    """
    pages = with_parsed_page(
        responses,
        json.build_string_schema([id_field] if id_field else []),
        _body_if_ok(),
    )
    id_columns = {"ids": F.col("objects")[id_field]} if id_field else {}
    return pages.withColumns(
        {"record_count": F.array_size("objects"), **id_columns}
    ).drop("objects")


def with_page_stats(responses: DataFrame, id_field: str = "id") -> DataFrame:
    """Add ``record_count`` (null on failure) and ``CONTENT_STATS_COLUMNS``, parsing each body once."""

    def get_id_at(index: int) -> Column:
        record = F.try_element_at("objects", F.lit(index))
        return F.try_element_at(
            F.map_values(F.map_filter(record, lambda key, _: key == id_field)),
            F.lit(-1),
        )

    stats = {
        "record_count": F.array_size("objects"),
        "first_id": get_id_at(1),
        "last_id": get_id_at(-1),
        "keys": distinct_page_keys(F.col("objects")),
        "body_bytes": F.octet_length("body").cast("long"),
    }
    pages = with_parsed_page(
        responses, json.JSON_OBJECT_TYPE, _body_if_ok(), exact=(id_field,)
    )
    return pages.withColumns(stats).drop("objects")


def select_page_attempts(
    attempts: DataFrame, *columns: str, retries: bool
) -> DataFrame:
    """Select one ``attempt`` per requested page, with its ``record_count`` and ``columns``.

    With ``retries``, select the first successful attempt; otherwise select the first attempt
    regardless of outcome. ``record_count`` is null if no successful attempt is selected.
    """
    sort_key = F.col("attempt")
    if retries:
        sort_key = F.when(F.col("record_count").isNotNull(), sort_key)
    agg_exprs = [
        F.min_by(name, sort_key).alias(name)
        for name in ("attempt", "record_count", *columns)
    ]
    return attempts.filter(F.col("page") >= 1).groupBy(*PAGE_KEYS).agg(*agg_exprs)


def compute_pagination_progress(
    totals: DataFrame, page_results: DataFrame
) -> DataFrame:
    """Compute each extract's progress when pagination stops at the first page without records.

    Adds ``last_page``, the number of pages read, and ``stop_reason``: missing, failed or
    empty for the next page's state, none if all expected pages were read, or no_total.

    The stop page is found using only aggregations. Page 1 and the page after each good page
    are candidates, and the stop page is the lowest candidate that is not itself good.
    """
    record_count = F.col("record_count")
    page = F.col("page")
    state = (
        F.when(record_count > 0, "good")
        .when(record_count == 0, "empty")
        .otherwise("failed")
    )
    next_pages = page_results.filter((record_count > 0) & (page < 2**63 - 1)).select(
        *EXTRACT_KEYS, (page + 1).alias("page")
    )
    candidates = (
        page_results.select(*PAGE_KEYS, state.alias("state"))
        .unionByName(next_pages, allowMissingColumns=True)
        .unionByName(totals.withColumn("page", F.lit(1)), allowMissingColumns=True)
        .groupBy(*PAGE_KEYS)
        .agg(*[F.max(name).alias(name) for name in ("state", "total", "due_pages")])
        .fillna({"state": "missing"})
    )
    stop_page = F.when(F.col("state") != "good", page)
    extracts = candidates.groupBy(*EXTRACT_KEYS).agg(
        F.max("total").alias("total"),
        F.max("due_pages").alias("due_pages"),
        F.min(stop_page).alias("stop_page"),
        F.min_by("state", stop_page).alias("stop_state"),
    )
    stop_reason = (
        F.when(F.col("total") <= 0, "no_total")
        .when(F.col("stop_page") > F.col("due_pages"), "none")
        .otherwise(F.col("stop_state"))
    )
    return extracts.filter(F.col("total").isNotNull()).select(
        *EXTRACT_KEYS,
        "total",
        F.least(F.col("stop_page") - 1, F.col("due_pages")).alias("last_page"),
        stop_reason.alias("stop_reason"),
    )


def filter_reached_pages(progress: DataFrame, page_results: DataFrame) -> DataFrame:
    """Keep the results for pages 1 to ``last_page``, joining per page to avoid skew on large feeds."""
    reached_pages = explode_sequence(
        progress.select(*EXTRACT_KEYS, "last_page"), F.col("last_page"), "page"
    )
    return page_results.join(reached_pages, PAGE_KEYS, "semi")


def filter_expected_pages(pages: DataFrame, totals: DataFrame) -> DataFrame:
    """Keep the rows whose ``page`` is between 1 and the extract's ``due_pages``."""
    joined = lookup_join(pages, totals.select(*EXTRACT_KEYS, "due_pages"), EXTRACT_KEYS)
    return joined.filter(F.col("page").between(1, F.col("due_pages"))).drop("due_pages")


def with_body(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``body`` of each page's ``attempt``. This is the only step that shuffles bodies."""
    bodies = responses.filter(F.col("status") == HTTP_OK).select(*REQUEST_KEYS, "body")
    return bodies.join(pages, REQUEST_KEYS, "semi").dropDuplicates(REQUEST_KEYS)


def with_line(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the body of each page's ``attempt`` as a single ``line`` for the Bronze layer."""
    return with_body(pages, responses).select(
        *REQUEST_KEYS, json.to_single_line(F.col("body")).alias("line")
    )


def scan_skipping_failures(totals: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``line`` of each expected page whose first attempt returned 200, ignoring gaps."""
    first_attempts = responses.groupBy(*PAGE_KEYS).agg(
        F.min("attempt").alias("attempt")
    )
    return with_body(filter_expected_pages(first_attempts, totals), responses).select(
        *PAGE_KEYS, F.col("body").alias("line")
    )


def build_refetch_plan(totals: DataFrame, responses: DataFrame) -> DataFrame:
    """List expected pages with no successful response, up to the first empty page (end of data)."""
    requests = with_record_summary(responses).filter(F.col("page") >= 1)
    requests = requests.select(*REQUEST_KEYS, "status", "record_count").distinct()
    successful_attempt = F.when(F.col("record_count").isNotNull(), F.col("attempt"))
    pages = staged(
        requests.groupBy(*PAGE_KEYS).agg(
            F.min_by("record_count", successful_attempt).alias("record_count"),
            F.count("*").alias("attempts"),
            F.max_by("status", "attempt").alias("last_status"),
        )
    )
    first_empty_pages = (
        pages.filter(F.col("record_count") == 0)
        .groupBy(*EXTRACT_KEYS)
        .agg(F.min("page").alias("end"))
    )
    expected_pages = explode_sequence(
        totals.join(first_empty_pages, EXTRACT_KEYS, "left"),
        F.least("due_pages", "end"),
        "page",
    )
    return (
        expected_pages.join(pages, PAGE_KEYS, "left")
        .filter(F.col("record_count").isNull())
        .select(*PAGE_KEYS, F.col("attempts").cast("int"), "last_status")
        .fillna(0, "attempts")
    )


def audit_completeness(
    totals: DataFrame, responses: DataFrame, id_field: str = "id"
) -> DataFrame:
    """Compare each extract's reported total with the records fetched without retries."""
    page_results = staged(
        select_page_attempts(
            with_record_summary(responses, id_field), "ids", retries=False
        )
    )
    progress = staged(compute_pagination_progress(totals, page_results))
    ids = filter_reached_pages(progress, page_results).select(
        *EXTRACT_KEYS, F.explode("ids").alias("id")
    )
    fetched_counts = ids.groupBy(*EXTRACT_KEYS).agg(
        F.count("*").alias("record_count"), F.count_distinct("id").alias("id_count")
    )
    return (
        progress.drop("last_page")
        .join(fetched_counts, EXTRACT_KEYS, "left")
        .fillna(0, ["record_count", "id_count"])
        .withColumn("shortfall", F.col("total") - F.col("id_count"))
    )
