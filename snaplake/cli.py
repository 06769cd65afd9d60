"""The command line: ``python -m snaplake <command>``, or the same under ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from functools import partial
from typing import get_args

from pyspark.sql import SparkSession

from snaplake.collection import BREWERIES
from snaplake.functions.dates import as_date
from snaplake.operators.column_check import MissingColumnsError
from snaplake.operators.records import records
from snaplake.operators.snapshots import preview
from snaplake.plans import bronze, maintenance
from snaplake.plans.extract import Extractor
from snaplake.plans.gold import silver_to_gold
from snaplake.plans.refresh import Lake, Refresh
from snaplake.plans.silver import CorruptLinesError, bronze_to_silver
from snaplake.queries.catalog import get_all_queries
from snaplake.sources.commits import ConflictError
from snaplake.sources.dated import DatedTable
from snaplake.sources.http import FetchPolicy, HttpSession
from snaplake.sources.inputs import create_small_df
from snaplake.sources.raw import BronzeTable, UnreadableExtractError

# What to do with an extract in which a page failed.
INGEST_HANDLERS = {
    "stop": bronze.land_pages,
    "skip": partial(bronze.land_pages, skip_failed=True),
    "withhold": bronze.publish_complete_extracts,
    "repair": bronze.repair_extracts,
}
HANDLED_ERRORS = (
    MissingColumnsError,
    CorruptLinesError,
    UnreadableExtractError,
    bronze.UnlistedLinesError,
    ConflictError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    spark = SparkSession.builder.appName(f"snaplake {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except HANDLED_ERRORS as rejection:
        raise SystemExit(f"snaplake {args.command}: {rejection}") from rejection


def _pull(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every feed from its API into response logs."""
    policy = FetchPolicy(args.rate, args.workers, args.timeout, args.attempts)
    if args.feeds:
        feeds = spark.read.parquet(args.feeds)
    else:
        feeds = create_small_df(
            spark, enumerate(args.base_url), "feed_id bigint, base_url string"
        )
    extractor = Extractor(
        feeds, args.logs, policy=policy, transport=HttpSession(dict(args.header))
    )
    if args.missing_only:
        extractor.refetch(args.extract_date)
    else:
        extractor.pull(args.extract_date)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land one date's logged pages in Bronze."""
    logs = spark.read.parquet(args.meta), spark.read.parquet(args.responses)
    INGEST_HANDLERS[args.on_failed_page](
        *logs, args.dest, args.extract_date, unlisted=args.unlisted
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check one extract and store it as a snapshot."""
    dates = args.process_date, args.extract_date
    options = {"corrupt_lines": args.corrupt_lines, "stamp": args.stamp}
    bronze_to_silver(spark, args.src, args.dest, *dates, **options)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the newest snapshot and publish the counts."""
    silver_to_gold(spark, args.src, args.dest, args.process_date, as_of=args.as_of)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh Bronze, Silver and Gold for one date from the response logs."""
    logs = spark.read.parquet(args.meta), spark.read.parquet(args.responses)
    resume = {"run_id": args.run_id} if args.run_id else {}
    lake = Lake(spark, args.lake, name=args.collection, table=args.table)
    land = partial(INGEST_HANDLERS[args.on_failed_page], unlisted=args.unlisted)
    Refresh(lake, *logs, land=land, **resume).run_day(
        args.extract_date, args.process_date
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compress the older extracts of Bronze in place."""
    rewritten = bronze.archive_extracts(BronzeTable(spark, args.table), args.before)
    print(f"{sum(rewritten.values())} files compressed")


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete a table's stopped writes, for the sake of other tools that read its folders."""
    DatedTable(spark, args.table).recover()


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the last replacement of one Silver or Gold date."""
    maintenance.roll_back(DatedTable(spark, args.table), args.process_date)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite each snapshot as the fewest files that the row limit allows."""
    maintenance.compact(DatedTable(spark, args.table), args.max_rows)


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move snapshots to an archive, except recent ones and the last of each week."""
    table = DatedTable(spark, args.table)
    maintenance.apply_retention(table, args.archive, args.recent_days).show()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a layer's dates, its columns and the first rows of its newest date."""
    raw = BronzeTable(spark, args.table)
    table = raw if raw.dates() else DatedTable(spark, args.table)
    rows = table.latest(args.as_of)
    if table is raw:
        rows = records(rows, BREWERIES.schema, keep_corrupt=True).drop("pos")
    print(f"{table.date_column}: {', '.join(map(str, table.dates()))}")
    rows.printSchema()
    preview(rows, column=table.date_column).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, and show or store its result."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _header(text: str) -> tuple[str, str]:
    name, value = text.split(":", 1)
    return name.strip(), value.strip()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snaplake")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for flag in required:
            sub.add_argument(
                flag, required=True, type=as_date if flag.endswith("date") else str
            )
        return sub

    pull = command(_pull, "--logs", "--extract-date")
    feeds = pull.add_mutually_exclusive_group(required=True)
    feeds.add_argument("--feeds", help="a Parquet table of feed_id and base_url")
    feeds.add_argument(
        "--base-url", action="append", help="one feed's host; may be repeated"
    )
    pull.add_argument(
        "--missing-only", action="store_true", help="complete an earlier pull"
    )
    pull.add_argument(
        "--header",
        type=_header,
        action="append",
        default=[],
        help="'Name: value', for every feed",
    )
    policy = FetchPolicy()
    pull.add_argument(
        "--rate", type=float, default=policy.requests_per_second, help="per second"
    )
    pull.add_argument("--workers", type=int, default=policy.workers)
    pull.add_argument(
        "--timeout", type=float, default=policy.timeout_s, help="in seconds"
    )
    pull.add_argument("--attempts", type=int, default=policy.attempts)

    land = command(_bronze, "--meta", "--responses", "--dest", "--extract-date")

    silver = command(_silver, "--src", "--dest", "--process-date")
    silver.add_argument("--extract-date", type=as_date, help="default: the day after")
    silver.add_argument(
        "--corrupt-lines", choices=["keep", "skip", "fail"], default="keep"
    )
    silver.add_argument(
        "--stamp", action="store_true", help="add the column extract_date"
    )

    gold = command(_gold, "--src", "--dest", "--process-date")
    gold.add_argument("--as-of", type=as_date, help="ignore snapshots after this date")

    refresh = command(_refresh, "--meta", "--responses", "--lake", "--extract-date")
    refresh.add_argument("--process-date", type=as_date, help="default: the day before")
    refresh.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    refresh.add_argument(
        "--collection", help="its folder name, where several share the lake"
    )
    refresh.add_argument("--table", help="default: <collection>_main")
    for sub in (land, refresh):
        sub.add_argument(
            "--on-failed-page", choices=list(INGEST_HANDLERS), default="stop"
        )
        sub.add_argument(
            "--unlisted",
            choices=get_args(bronze.UntrackedLinesPolicy),
            default="refuse",
            help="what to do if the date holds lines of unknown feeds",
        )

    archive = command(_archive, "--table")
    archive.add_argument("--before", type=as_date, help="default: the newest date")

    command(_recover, "--table")

    command(_rollback, "--table", "--process-date")

    compact = command(_compact, "--table")
    compact.add_argument("--max-rows", type=int, default=maintenance.MAX_ROWS_PER_FILE)

    command(_retain, "--table", "--archive").add_argument(
        "--recent-days", type=int, default=7
    )

    command(_show, "--table").add_argument(
        "--as-of", type=as_date, help="ignore later dates"
    )

    query = command(_query, "--data")
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query.add_argument("--out", help="a new folder for the result, as Parquet")
    return parser
