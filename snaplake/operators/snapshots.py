"""Operators for filtering, deduplicating and comparing a history of full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import sortable_struct
from snaplake.functions.dates import date_literal, week_start
from snaplake.operators.ranking import min_row_per_group

PROCESS_DATE = "process_date"


def filter_by_date(
    df: DataFrame, day: date | str, column: str = PROCESS_DATE
) -> DataFrame:
    """Return the snapshot for ``day``, or an empty DataFrame if there is none."""
    return df.filter(F.col(column) == date_literal(day))


def latest_date(df: DataFrame, column: str = PROCESS_DATE) -> DataFrame:
    """Return one row with the maximum date as ``latest_date``, which is null for empty input."""
    return df.agg(F.max(column).alias("latest_date"))


def filter_by_latest_date_of(
    df: DataFrame, other: DataFrame, other_column: str, column: str = PROCESS_DATE
) -> DataFrame:
    """Return the rows whose date equals the latest date in ``other``.

    The date is a scalar subquery, which Spark turns into a partition filter at run time.
    """
    return df.filter(F.col(column) == latest_date(other, other_column).scalar())


def latest(df: DataFrame, column: str = PROCESS_DATE) -> DataFrame:
    """Return all rows of the latest snapshot, which is not the same as the latest row per id."""
    return filter_by_latest_date_of(df, df, column, column)


def flag_latest(df: DataFrame, column: str = PROCESS_DATE) -> DataFrame:
    """Add ``is_latest``, which is true for rows with the latest date."""
    return df.withColumn("is_latest", F.col(column) == latest_date(df, column).scalar())


def distinct_dates(df: DataFrame, column: str = PROCESS_DATE) -> list[date]:
    """Collect the distinct non-null dates in ascending order, at most one per calendar day."""
    dates = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return sorted(day for (day,) in dates.collect())


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return one row per snapshot with ``snapshot_no``, ``previous_date`` and ``next_date``.

    The result has at most one row per calendar day, so it is always small enough to broadcast.
    """
    sorted_dates = (
        df.select(PROCESS_DATE)
        .distinct()
        .agg(F.sort_array(F.collect_list(PROCESS_DATE)))
    )
    snapshot_no = F.col("snapshot_no")
    return (
        sorted_dates.toDF("days")
        .select("days", F.posexplode("days").alias("snapshot_no", PROCESS_DATE))
        .select(
            PROCESS_DATE,
            snapshot_no,
            F.get("days", snapshot_no - 1).alias("previous_date"),
            F.get("days", snapshot_no + 1).alias("next_date"),
        )
    )


def with_snapshot_calendar(df: DataFrame, history: DataFrame) -> DataFrame:
    """Join ``df`` on ``process_date`` to :func:`build_snapshot_calendar` of ``history``."""
    return df.join(F.broadcast(build_snapshot_calendar(history)), PROCESS_DATE)


def explode_snapshot_comparisons(df: DataFrame, history: DataFrame) -> DataFrame:
    """Emit each row once per comparison of its snapshot with the previous or the next snapshot.

    A comparison is keyed by ``process_date`` and ``previous_date``; ``is_previous`` marks which
    side the row is on. Grouping the result is equivalent to a null-safe full outer self-join.
    """

    def build_side(
        current_date_col: str, previous_date_col: str, is_previous: bool
    ) -> Column:
        return F.struct(
            F.col(current_date_col).alias(PROCESS_DATE),
            F.col(previous_date_col).alias("previous_date"),
            F.lit(is_previous).alias("is_previous"),
        )

    sides = F.array(
        build_side(PROCESS_DATE, "previous_date", False),
        build_side("next_date", PROCESS_DATE, True),
    )
    value_cols = [name for name in df.columns if name != PROCESS_DATE]
    exploded = with_snapshot_calendar(df, history).select(F.inline(sides), *value_cols)
    return exploded.dropna(subset=[PROCESS_DATE, "previous_date"])


def deduplicate_by_id(
    df: DataFrame, fields: Sequence[str], key: str = "id"
) -> DataFrame:
    """Keep one row per snapshot and non-null id, deterministically the minimum by ``fields``."""
    return min_row_per_group(
        df.filter(F.col(key).isNotNull()), [PROCESS_DATE, key], fields
    )


def deduplicate_with_counts(
    df: DataFrame, fields: Sequence[str], key: str = "id"
) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and add counts of ``copies`` and distinct ``versions``.

    Versions are identified by a 64-bit hash, so full rows are shuffled only once.
    """
    rows = df.filter(F.col(key).isNotNull()).select(PROCESS_DATE, *fields)
    duplicate_counts = (
        rows.groupBy(PROCESS_DATE, key, F.xxhash64(sortable_struct(fields)))
        .count()
        .groupBy(PROCESS_DATE, key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
    )
    return deduplicate_by_id(rows, fields, key).join(
        duplicate_counts, [PROCESS_DATE, key]
    )


def compute_snapshot_sizes(
    df: DataFrame, key: str = "id", date_column: str = PROCESS_DATE
) -> DataFrame:
    """Count the rows (``row_count``) and distinct non-null ids (``id_count``) per snapshot."""
    per_id = df.groupBy(date_column, key).count()
    return per_id.groupBy(date_column).agg(
        F.sum("count").alias("row_count"), F.count(key).alias("id_count")
    )


def with_retention_action(dates: DataFrame, recent_days: int = 7) -> DataFrame:
    """Add a retention ``action`` to ``dates``, which has one row per snapshot.

    Recent snapshots and the last snapshot of each older week are kept.
    """
    snapshot_date = F.col(PROCESS_DATE)
    next_date = F.col("next_date")
    is_recent = F.datediff(latest_date(dates).scalar(), snapshot_date) < recent_days
    is_last_of_week = next_date.isNull() | (
        week_start(next_date) != week_start(snapshot_date)
    )
    action = (
        F.when(is_recent, "keep_recent")
        .when(is_last_of_week, "keep_weekly")
        .otherwise("drop")
    )
    return with_snapshot_calendar(dates, dates).select(
        *dates.columns, action.alias("action")
    )


def preview(df: DataFrame, n: int = 20, column: str = PROCESS_DATE) -> DataFrame:
    """Return the top ``n`` rows with a non-null date, numbered by ``position``.

    Rows are ordered by date descending, then by every other column. The cutoff date is computed
    from the date column alone, so older snapshots are pruned. Each task then keeps only its own
    top ``n``, which avoids a full sort.
    """
    date_col = F.col(column)
    cutoff_date = (
        df.select(date_col)
        .orderBy(date_col.desc())
        .limit(n)
        .agg(F.min(date_col))
        .scalar()
    )
    order_by = [
        date_col.desc(),
        *[F.asc_nulls_last(name) for name in df.columns if name != column],
    ]
    top_rows = df.filter(date_col >= cutoff_date).orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
