"""A crash recovery drill that injects failures at the two most critical points of a refresh."""

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.snapshots import distinct_dates
from snaplake.plans.refresh import Refresh
from snaplake.plans.silver import SilverLoader
from snaplake.sources import commits
from snaplake.sources.dated import DatedTable

_STOP_MESSAGE = "Stopped by the restart drill"


class Stopped(BaseException):
    """Simulates process termination. Extends ``BaseException`` to bypass retry handlers."""


class _FaultInjectingTable(DatedTable):
    def replace(
        self, df: DataFrame, dates: Iterable[date | str] = (), **options
    ) -> None:
        """Start a real write and fail each task after its first row."""
        row_in_task = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        failing_df = df.filter(F.assert_true(row_in_task < 1, _STOP_MESSAGE).isNull())
        try:
            super().replace(failing_df, dates, **options)
        except (PySparkException, Py4JJavaError) as error:
            if _STOP_MESSAGE not in str(error):
                raise
        raise Stopped


@dataclass(frozen=True)
class InterruptedRefresh(Refresh):
    """A refresh that crashes during the Silver write or before the Gold step of an extract date."""

    in_silver_of: date | None = None
    before_gold_of: date | None = None

    def _silver(self, extract_date: date, day: date) -> None:
        if self.in_silver_of is not None and extract_date > self.in_silver_of:
            # A snapshot prepared in advance would be lost in the crash and recomputed on restart.
            commits.wait_for_turn()
        if extract_date != self.in_silver_of:
            return super()._silver(extract_date, day)
        loader = SilverLoader(
            _FaultInjectingTable(**vars(self.lake.silver)), self.lake.collection
        )
        loader.load_extract(self.lake.bronze, extract_date, day)

    def _gold(self, extract_date: date, day: date) -> None:
        if extract_date == self.before_gold_of:
            raise Stopped
        super()._gold(extract_date, day)


def run_restart_drill(refresh: Refresh) -> None:
    """Refresh all dates, crashing and restarting in the first Silver and before the last Gold step."""
    dates = distinct_dates(refresh.meta, "extract_date")
    first_date = min(dates, default=None)
    last_date = max(dates, default=None)
    for failure_point in ({"in_silver_of": first_date}, {"before_gold_of": last_date}):
        with suppress(Stopped):
            InterruptedRefresh(**vars(refresh), **failure_point).run_all_days(dates)
    refresh.run_all_days(dates)
