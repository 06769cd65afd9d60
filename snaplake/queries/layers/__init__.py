"""Queries that build, read and maintain the Bronze, Silver and Gold layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.collection import BREWERIES
from snaplake.operators import counts, lines, quality, snapshots
from snaplake.operators.ranking import with_position
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.plans import drill, gold, maintenance, silver
from snaplake.plans.bronze import archive_extracts, build_storage_report
from snaplake.plans.refresh import Lake, Refresh
from snaplake.plans.silver import SilverLoader, map_process_to_extract_dates
from snaplake.queries.tables import (
    FIELDS,
    GOLD_KEYS,
    build_bronze_layer,
    read_latest_snapshot,
    read_bronze_lines,
    read_response_logs,
    read_silver_history,
    build_silver_layer,
)
from snaplake.sources.dated import DatedTable, write_dated_table
from snaplake.sources.files import scratch_folder, staged
from snaplake.sources.inputs import read_table, create_small_df
from snaplake.sources.raw import write_bronze_lines

GOLD_RUN_DATE = date(2025, 7, 7)
SNAPSHOT_DATE = date(2025, 7, 1)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each extract date that has all required columns into Silver as a typed snapshot."""
    bronze = build_bronze_layer(spark, data_dir)
    loader = _create_silver_loader(spark)
    loader.load_all(bronze.read(), map_process_to_extract_dates(bronze.dates()))
    return loader.silver.read()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest snapshot by type and country and publish it to Gold for the run date."""
    source = build_silver_layer(spark, data_dir).root
    destination = _create_gold_folder(spark)
    return gold.silver_to_gold(spark, source, destination, GOLD_RUN_DATE).read()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three layers for each extract date and return all Gold rows written."""
    refresh = _create_refresh(spark, data_dir)
    refresh.run_all_days()
    return refresh.lake.gold.read().select(PROCESS_DATE, *GOLD_KEYS, "count")


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the refresh twice, then return the final inventory of each layer."""
    refresh = _create_refresh(spark, data_dir)
    drill.run_restart_drill(refresh)
    return refresh.lake.inventory()


def run_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver run requests in order, keeping the last successful run for each date."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return silver.process_run_requests(
        _create_silver_loader(spark), read_bronze_lines(spark, data_dir), requests_df
    )


def snapshot_correction_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one snapshot from the latest extract; return per-date counts before and after."""
    table = build_silver_layer(spark, data_dir)
    raw_df = read_bronze_lines(spark, data_dir)
    before_df = staged(
        table.read().groupBy(PROCESS_DATE).agg(F.count("*").alias("rows_before"))
    )
    runs = map_process_to_extract_dates(
        snapshots.distinct_dates(raw_df, "extract_date")[-1:]
    )
    replaced_dates = runs.keys() - SilverLoader(table).load_all(raw_df, runs).keys()
    return (
        snapshots.compute_snapshot_sizes(table.read())
        .join(before_df, PROCESS_DATE, "left")
        .select(
            PROCESS_DATE,
            F.col(PROCESS_DATE).isin(replaced_dates).alias("replaced"),
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.col("row_count").alias("rows_after"),
            F.col("id_count").alias("ids_after"),
        )
    )


def snapshot_rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending extracts and diff each overwritten snapshot against its previous version."""
    table = build_silver_layer(spark, data_dir)
    raw_df = read_bronze_lines(spark, data_dir)
    SilverLoader(table).load_all(
        raw_df,
        map_process_to_extract_dates(snapshots.distinct_dates(raw_df, "extract_date")),
    )
    return maintenance.diff_reruns(table)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing Silver snapshots from Bronze without modifying existing ones."""
    table = build_silver_layer(spark, data_dir)
    actions = silver.backfill(SilverLoader(table), read_bronze_lines(spark, data_dir))
    report_df = create_small_df(
        spark, actions.items(), "process_date date, action string"
    )
    return report_df.join(
        snapshots.compute_snapshot_sizes(table.read()), PROCESS_DATE, "left"
    ).fillna(0)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw lines into Silver and return the quarantined lines with their reasons."""
    loader = _create_silver_loader(spark, check_columns=False)
    raw_df = read_bronze_lines(spark, data_dir)
    quarantine = silver.load_with_quarantine(
        loader, raw_df, scratch_folder(spark, "quarantine")
    )
    return quarantine.read().select(
        "feed_id",
        "extract_date",
        "line_no",
        "reason",
        F.length("line").alias("line_length"),
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new source fields into Silver and report how often each snapshot populates them."""
    loader = _create_silver_loader(spark, check_columns=False, corrupt_lines="skip")
    raw_df = read_bronze_lines(spark, data_dir)
    loader.load_all(
        raw_df,
        map_process_to_extract_dates(snapshots.distinct_dates(raw_df, "extract_date")),
    )
    return silver.count_extra_column_usage(loader.silver, BREWERIES.schema)


def listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver and return the latest value of each extra key for each listing."""
    loader = _create_silver_loader(spark, check_columns=False, corrupt_lines="skip")
    raw_df = read_bronze_lines(spark, data_dir)
    loader.load_all(
        raw_df,
        map_process_to_extract_dates(snapshots.distinct_dates(raw_df, "extract_date")),
    )
    return silver.get_latest_attributes(loader.silver)


def gold_backfill_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold for each past date from the latest snapshot as of that date."""
    history_df = read_silver_history(spark, data_dir)
    destination = _create_gold_folder(spark)
    gold_df = gold.backfill_gold(history_df, destination, GOLD_KEYS).read()
    return gold_df.select(PROCESS_DATE, *GOLD_KEYS, "count", "snapshot_date")


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate published Gold with late-arriving and refetched extracts and return the changes."""
    table = build_silver_layer(spark, data_dir)
    raw_df = read_bronze_lines(spark, data_dir)
    destination = _create_gold_folder(spark)
    gold.restate_gold(table, destination, GOLD_KEYS)
    SilverLoader(table).load_all(
        raw_df,
        map_process_to_extract_dates(snapshots.distinct_dates(raw_df, "extract_date")),
    )
    return gold.restate_gold(table, destination, GOLD_KEYS)


def gold_guarded_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, excluding truncated snapshots, and return each snapshot's size check result."""
    history_df = read_silver_history(spark, data_dir)
    destination = _create_gold_folder(spark)
    return gold.publish_gold_with_size_check(history_df, destination, GOLD_KEYS)


def any_schema_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an events table as daily snapshots and publish Gold counts for the latest one."""
    events_df = read_table(spark, data_dir, "events")
    dated_df = events_df.withColumn(PROCESS_DATE, F.col("ts").cast("date"))
    history_df = write_dated_table(dated_df, scratch_folder(spark, "silver")).read()
    destination = _create_gold_folder(spark)
    return gold.publish_latest_counts(
        history_df, destination, ["event_type", "user_id"]
    ).read()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the latest snapshot."""
    return snapshots.latest(build_silver_layer(spark, data_dir).read())


def snapshot_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return selected columns of the snapshot for ``SNAPSHOT_DATE``."""
    snapshot_df = snapshots.filter_by_date(
        build_silver_layer(spark, data_dir).read(), SNAPSHOT_DATE
    )
    return snapshot_df.select(
        "id", "name", "brewery_type", "city", "country", PROCESS_DATE
    )


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 Silver rows in a deterministic order, latest snapshot first."""
    return snapshots.preview(
        read_silver_history(spark, data_dir).select(*FIELDS, PROCESS_DATE)
    )


def counts_at_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot counts for the latest Bronze extract date, numbered in report order."""
    latest_date = build_bronze_layer(spark, data_dir).latest_date(
        matching=lines.has_content()
    )
    snapshot_df = build_silver_layer(spark, data_dir).read(
        [latest_date] if latest_date else []
    )
    counts_df = counts.count_by(snapshot_df, [*GOLD_KEYS, PROCESS_DATE])
    return with_position(counts_df, counts.report_sort_order(GOLD_KEYS)).select(
        "position", *GOLD_KEYS, "count", F.col(PROCESS_DATE).alias("latest_date")
    )


def layer_date_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar date has a snapshot, is pending or was never extracted."""
    return quality.build_date_inventory(
        read_bronze_lines(spark, data_dir), read_silver_history(spark, data_dir)
    )


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each snapshot's small files into as few files as the size limit allows."""
    history_df = read_silver_history(spark, data_dir)
    table = DatedTable(spark, scratch_folder(spark, "silver"), schema=history_df.schema)
    table.replace(
        history_df, maxRecordsPerFile=_choose_small_file_row_limit(history_df)
    )
    maintenance.compact(table)
    compacted_df = table.read()
    file_counts_df = (
        maintenance.count_rows_per_file(compacted_df).groupBy(PROCESS_DATE).count()
    )
    return file_counts_df.toDF(PROCESS_DATE, "file_count").join(
        snapshots.compute_snapshot_sizes(compacted_df), PROCESS_DATE
    )


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the last week's snapshots and one per earlier week; return the action for each."""
    table = build_silver_layer(spark, data_dir)
    plan_df = maintenance.apply_retention(table, scratch_folder(spark, "archive"))
    after_df = table.read().groupBy(PROCESS_DATE).agg(F.count("*").alias("rows_after"))
    report_df = plan_df.join(after_df, PROCESS_DATE, "left").fillna(0)
    return report_df.select(PROCESS_DATE, "action", "rows_before", "rows_after")


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all but the latest Bronze partition, with even-numbered feeds already gzipped.

    Returns a storage report of each partition's compressed and uncompressed files after archiving.
    """
    raw_df = read_bronze_lines(spark, data_dir)
    is_even_feed = F.col("feed_id") % 2 == 0
    bronze = write_bronze_lines(
        raw_df.filter(~is_even_feed), scratch_folder(spark, "bronze")
    )
    bronze.append(raw_df.filter(is_even_feed), compression="gzip")
    archive_extracts(bronze)
    return build_storage_report(bronze)


def silver_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest snapshot partitioned by country and return per-country counts."""
    snapshot_df = read_latest_snapshot(spark, data_dir)
    table = maintenance.LocationPartitionedTable(
        spark, scratch_folder(spark, "countries"), snapshot_df.schema
    )
    table.write(snapshot_df)
    return (
        table.read()
        .groupBy("country")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("city").alias("city_count"),
        )
    )


def _choose_small_file_row_limit(history_df: DataFrame) -> int:
    """Choose a per-file row limit to split small snapshots without over-fragmenting the largest."""
    row_counts = [
        row_count for _, row_count in history_df.groupBy(PROCESS_DATE).count().collect()
    ] or [0]
    return max(min(row_counts) // 2, max(row_counts) // 20) + 1


def _create_gold_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "gold")


def _create_silver_loader(spark: SparkSession, **options) -> SilverLoader:
    return SilverLoader(
        silver.silver_table(spark, scratch_folder(spark, "silver")), **options
    )


def _create_refresh(spark: SparkSession, data_dir: str) -> Refresh:
    lake = Lake(spark, scratch_folder(spark, "lake"))
    write_dated_table(read_silver_history(spark, data_dir), lake.silver.root)
    return Refresh(lake, *read_response_logs(spark, data_dir))
