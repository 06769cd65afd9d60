"""Aggregate Silver into Gold counts, published as one sorted file per process date."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.functions.dates import as_date, date_literal
from snaplake.operators import counts, snapshots
from snaplake.operators.column_check import require_aggregation_columns
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.sources import files
from snaplake.sources.dated import DatedTable
from snaplake.sources.inputs import create_small_df


def gold_table(
    spark: SparkSession, root: str, collection: Collection = BREWERIES
) -> DatedTable:
    """Return the Gold table, whose schema is the collection's grouping columns plus ``count``."""
    key_fields = [collection.schema[key] for key in collection.count_by]
    schema = StructType([*key_fields, StructField("count", LongType())])
    return DatedTable(spark, root, PROCESS_DATE, schema)


def sort_for_report(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort the counts so that each date is written as one sorted file.

    Only the aggregated rows are repartitioned by date; the aggregation itself stays parallel.
    """
    return gold.repartition(PROCESS_DATE).sortWithinPartitions(
        PROCESS_DATE, *counts.report_sort_order(keys)
    )


def write_gold(
    gold: DataFrame, destination: str, keys: Sequence[str], dates: Iterable[date] = ()
) -> DatedTable:
    """Overwrite the partitions present in ``gold``, and clear any of ``dates`` that have no rows."""
    table = DatedTable(gold.sparkSession, destination, PROCESS_DATE, gold.schema)
    table.replace(sort_for_report(gold, keys), dates)
    return table


def silver_to_gold(
    spark: SparkSession,
    source: str,
    destination: str,
    process_date: date | str,
    collection: Collection = BREWERIES,
    *,
    as_of: date | str | None = None,
) -> DatedTable:
    """Aggregate the latest snapshot in ``source`` into the ``process_date`` partition of Gold.

    ``process_date`` only labels the output. To rerun a past date without counting later data,
    also pass ``as_of``.
    """
    day = as_date(process_date)
    keys = collection.count_by
    group_counts = counts.count_by(
        _read_latest_snapshot(spark, source, collection, as_of), keys
    )
    return write_gold(
        group_counts.withColumn(PROCESS_DATE, date_literal(day)),
        destination,
        keys,
        [day],
    )


def publish_latest_counts(
    history: DataFrame, destination: str, keys: Sequence[str]
) -> DatedTable:
    """Count the latest snapshot in ``history`` by ``keys`` and write to that date's partition."""
    group_cols = [*keys, PROCESS_DATE]
    latest_snapshot = snapshots.latest(require_aggregation_columns(history, group_cols))
    return write_gold(counts.count_by(latest_snapshot, group_cols), destination, keys)


def backfill_gold(
    history: DataFrame, destination: str, keys: Sequence[str]
) -> DatedTable:
    """Rebuild Gold for every date from the latest snapshot as of that date, in one pass."""
    require_aggregation_columns(history, [*keys, PROCESS_DATE])
    return write_gold(
        counts.forward_fill_daily_counts(history, keys), destination, keys
    )


def restate_gold(
    silver: DatedTable, destination: str, keys: Sequence[str]
) -> DataFrame:
    """Update each Gold partition to match the latest snapshot as of its date.

    Each partition records its lineage: the source snapshot date and a hash of that snapshot's
    file names, which change with every write. Only partitions with missing or stale lineage are
    written, so out-of-order snapshots and interrupted runs do not affect the result.

    Returns the groups whose count changed, with ``old_count``, ``new_count`` and ``snapshot_date``.
    """
    spark = silver.spark
    lineage_schema = StructType.fromDDL("snapshot_date date, snapshot_version string")
    schema = StructType(
        [*counts.count_by(silver.read([]), keys).schema, *lineage_schema]
    )
    gold = DatedTable(spark, destination, PROCESS_DATE, schema)
    published_lineage = set(
        map(
            tuple,
            gold.read()
            .select(PROCESS_DATE, *lineage_schema.names)
            .distinct()
            .collect(),
        )
    )
    pending_lineage = sorted(_get_daily_lineage(silver) - published_lineage)
    stale_dates = [day for day, _, _ in pending_lineage]
    lineage_df = F.broadcast(
        create_small_df(
            spark,
            pending_lineage,
            StructType([gold.read([]).schema[-1], *lineage_schema]),
        )
    )

    def read_counts(old: Column, new: Column) -> DataFrame:
        return gold.read(stale_dates).select(
            PROCESS_DATE, *keys, old.alias("old"), new.alias("new")
        )

    old_counts = files.staged(read_counts(F.col("count"), F.lit(0)))
    if pending_lineage:
        group_counts = counts.count_by(
            silver.read(day for _, day, _ in pending_lineage), [PROCESS_DATE, *keys]
        )
        restated = group_counts.withColumnRenamed(PROCESS_DATE, "snapshot_date").join(
            lineage_df, "snapshot_date"
        )
        write_gold(
            restated.select(*schema.names, PROCESS_DATE), destination, keys, stale_dates
        )
    return (
        old_counts.union(files.staged(read_counts(F.lit(0), F.col("count"))))
        .groupBy(PROCESS_DATE, *keys)
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
        .filter(F.col("old_count") != F.col("new_count"))
        .join(lineage_df.drop("snapshot_version"), PROCESS_DATE)
    )


def publish_gold_with_size_check(
    history: DataFrame, destination: str, keys: Sequence[str]
) -> DataFrame:
    """Publish Gold per snapshot, falling back to the last valid one if it is abnormally small.

    Returns the size check result for each snapshot, with the number of ``gold_rows`` written.
    """
    require_aggregation_columns(history, [*keys, PROCESS_DATE])
    size_checks = counts.validate_snapshot_sizes(history)
    # Materialize the results (one row per snapshot) before anything is written.
    size_checks = create_small_df(
        history.sparkSession, size_checks.collect(), size_checks.schema
    )
    group_counts = counts.count_by(history, [PROCESS_DATE, *keys])
    gold = group_counts.withColumnRenamed(PROCESS_DATE, "source_date").join(
        F.broadcast(size_checks.select(PROCESS_DATE, "source_date")), "source_date"
    )
    gold = gold.select(*keys, "count", "source_date", PROCESS_DATE)
    table = write_gold(gold, destination, keys)
    row_counts = table.read().groupBy(PROCESS_DATE).agg(F.count("*").alias("gold_rows"))
    return size_checks.join(row_counts, PROCESS_DATE)


def _get_daily_lineage(silver: DatedTable) -> set[tuple[date, date, str]]:
    """Return (date, snapshot date, version) for each day from the first snapshot to the last."""
    snapshot_dates = snapshots.distinct_dates(silver.read())
    lineage = set()
    for snapshot_date, next_date in zip(snapshot_dates, [*snapshot_dates[1:], None]):
        file_names = sorted(
            path.rpartition("/")[2]
            for path in silver.read([snapshot_date]).inputFiles()
        )
        version = hashlib.sha1("/".join(file_names).encode()).hexdigest()
        num_days = (next_date - snapshot_date).days if next_date else 1
        lineage |= {
            (snapshot_date + timedelta(offset), snapshot_date, version)
            for offset in range(num_days)
        }
    return lineage


def _read_latest_snapshot(
    spark: SparkSession, source: str, collection: Collection, as_of: date | str | None
) -> DataFrame:
    """Read the latest snapshot, validating the required columns against its own files' schema."""
    if not files.exists(spark, source):
        raise FileNotFoundError(source)
    required_cols = [*collection.count_by, PROCESS_DATE]
    silver = DatedTable(spark, source)
    latest_date = silver.latest_date(as_of)
    if latest_date is not None:
        return require_aggregation_columns(silver.read([latest_date]), required_cols)
    if any(name.endswith(".parquet") for name in files.list_folder(spark, source)):
        unpartitioned = require_aggregation_columns(
            spark.read.parquet(source), required_cols
        )
        cutoff_date = date_literal(date.max if as_of is None else as_of)
        return snapshots.latest(
            unpartitioned.filter(F.col(PROCESS_DATE) <= cutoff_date)
        )
    return DatedTable(spark, source, schema=collection.schema).read([])
