"""Extract every feed from the live API into response logs, then load the logs into Bronze."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.functions.dates import as_date
from snaplake.operators import pagination
from snaplake.operators.skew import lookup_join
from snaplake.plans.bronze import publish_complete_extracts
from snaplake.sources.dated import DatedTable
from snaplake.sources.files import scratch_scope
from snaplake.sources.http import LOG_FIELDS, FetchPolicy, Transport, fetch


@dataclass(frozen=True)
class Extractor:
    """Fetches the ``feeds`` (``feed_id``, ``base_url``) and logs every response under ``log_root``.

    API responses can change between calls, so all downstream steps read these logs. A failed
    task refetches its partition, and only one task attempt is committed. If the API requires
    headers, pass an ``HttpSession`` configured with them as the ``transport``.
    """

    feeds: DataFrame
    log_root: str
    collection: Collection = BREWERIES
    policy: FetchPolicy = FetchPolicy()
    transport: Transport | None = None

    def pull(self, extract_date: date | str) -> None:
        """Fetch each feed's record total and all its pages, overwriting the date's logs."""
        day = as_date(extract_date)
        url = F.concat(pagination.collection_url(self.collection), F.lit("/meta"))
        meta_requests = self.feeds.select("feed_id", url.alias("url"))
        self._meta_log.replace_date(
            fetch(meta_requests, dict, self.policy, self.transport), day
        )
        manifest = pagination.build_page_manifest(
            self._totals(day), self.feeds, self.collection
        )
        page_requests = manifest.select("feed_id", "page", "url")
        self._page_log.replace_date(
            fetch(page_requests, list, self.policy, self.transport), day
        )

    @scratch_scope()
    def refetch(self, extract_date: date | str) -> None:
        """Retry the missing or failed pages of an earlier pull, logging them as later attempts."""
        day = as_date(extract_date)
        missing_pages = pagination.build_refetch_plan(
            self._totals(day), self._page_log.read([day])
        )
        base_urls = self.feeds.select("feed_id", "base_url")
        requests = lookup_join(missing_pages, base_urls, ["feed_id"], "left").select(
            *pagination.PAGE_KEYS,
            "attempts",
            pagination.page_url(self.collection).alias("url"),
        )
        responses = fetch(requests, list, self.policy, self.transport)
        renumbered = responses.withColumn(
            "attempt", F.col("attempts") + F.col("attempt")
        )
        self._page_log.append(renumbered.drop("attempts"))

    def logs(self, extract_date: date | str) -> tuple[DataFrame, DataFrame]:
        """Return the metadata responses and the page responses for one extract date."""
        return self._meta_log.read([extract_date]), self._page_log.read([extract_date])

    def to_bronze(self, destination: str, extract_date: date | str) -> DataFrame:
        """Pull every feed and publish the complete extracts; return each feed's outcome."""
        self.pull(extract_date)
        logs = self.logs(extract_date)
        return publish_complete_extracts(
            *logs, destination, extract_date, self.collection
        )

    def _totals(self, day: date) -> DataFrame:
        return pagination.get_extract_totals(
            self._meta_log.read([day]), self.collection.page_size
        )

    @property
    def _meta_log(self) -> DatedTable:
        return self._log("meta_responses", "feed_id bigint")

    @property
    def _page_log(self) -> DatedTable:
        return self._log("page_responses", "feed_id bigint, page bigint")

    def _log(self, name: str, keys: str) -> DatedTable:
        spark = self.feeds.sparkSession
        schema = StructType.fromDDL(f"{keys}, {LOG_FIELDS}")
        return DatedTable(spark, f"{self.log_root}/{name}", "extract_date", schema)
