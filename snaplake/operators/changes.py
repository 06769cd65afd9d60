"""Change data capture for listings across consecutive full snapshots.

Window functions here run over one row per id and snapshot, so even a hot id that makes up a
third of the table contributes at most one row per snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import join_matching_names, sortable_struct
from snaplake.functions.dates import date_literal
from snaplake.functions.text import trim_and_lower
from snaplake.operators.skew import find_hot_keys, salted_join
from snaplake.operators.snapshots import (
    PROCESS_DATE,
    explode_snapshot_comparisons,
    latest_date,
    deduplicate_by_id,
    with_snapshot_calendar,
)
from snaplake.sources.files import staged


def _deduplicate_by_id(
    history: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Deduplicate to one row per id and snapshot, ahead of a window or aggregation by id.

    Repartitioning by id first lets both steps share one shuffle of the full rows. That is safe
    only if there are no hot keys; otherwise ids are first deduplicated within each snapshot.
    """
    df = history.filter(F.col(key).isNotNull())
    if find_hot_keys(df, [key]) is None:
        df = df.repartition(key)
    return deduplicate_by_id(df, fields, key)


def _build_timeline(history: DataFrame, fields: Sequence[str], key: str) -> DataFrame:
    """Return one row per id and snapshot, with the id's previous values and a removal flag.

    ``before`` is null if the id was absent from the previous snapshot. ``leaves`` is true if it
    is absent from the next snapshot, or if there is no next snapshot.
    """
    df = with_snapshot_calendar(_deduplicate_by_id(history, fields, key), history)
    id_window = Window.partitionBy(key).orderBy("snapshot_no")
    snapshot_no = F.col("snapshot_no")
    in_previous = F.lag(snapshot_no).over(id_window) == snapshot_no - 1
    return df.withColumns(
        {
            "before": F.when(in_previous, F.lag(F.struct(*fields)).over(id_window)),
            "leaves": ~F.lead(snapshot_no).over(id_window).eqNullSafe(snapshot_no + 1),
        }
    )


def build_change_feed(
    history: DataFrame, fields: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return ids added, removed or changed since the previous snapshot, with the changed fields."""
    before = F.col("before")
    diff_fields = join_matching_names(
        (name, ~before[name].eqNullSafe(F.col(name))) for name in fields
    )
    timeline = _build_timeline(history, fields, key).withColumn(
        "differing", F.when(before.isNotNull(), diff_fields)
    )

    def build_event(
        date_col: str, previous_date_col: str, change: Column, changed_fields: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias(PROCESS_DATE),
            F.col(key),
            F.col(previous_date_col).alias("previous_date"),
            change.alias("change"),
            changed_fields.cast("string").alias("changed_fields"),
        )

    change_type = F.when(before.isNull(), "added").when(
        F.col("differing") != "", "changed"
    )
    events = F.array(
        build_event(PROCESS_DATE, "previous_date", change_type, F.col("differing")),
        build_event(
            "next_date", PROCESS_DATE, F.when(F.col("leaves"), "removed"), F.lit(None)
        ),
    )
    return timeline.select(F.inline(events)).dropna(
        subset=[PROCESS_DATE, "previous_date", "change"]
    )


def build_scd2_versions(
    history: DataFrame, fields: Sequence[str], key: str = "id"
) -> DataFrame:
    """Collapse consecutive identical rows into SCD2 versions with ``valid_from`` and ``valid_to``."""
    timeline = _build_timeline(history, fields, key).withColumn(
        "starts", ~F.col("before").eqNullSafe(F.struct(*fields))
    )
    is_version_start = F.col("starts")
    absent_from_next = F.col("leaves")
    next_date = F.col("next_date")
    # Unless the id is removed right away, its version ends at the next version start or removal.
    boundary_date = F.when(is_version_start, F.col(PROCESS_DATE)).otherwise(next_date)
    next_boundary = F.lead(boundary_date).over(
        Window.partitionBy(key).orderBy("snapshot_no")
    )
    return (
        timeline.filter(is_version_start | absent_from_next)
        .withColumn(
            "valid_to", F.when(absent_from_next, next_date).otherwise(next_boundary)
        )
        .filter(is_version_start)
        .select(*fields, F.col(PROCESS_DATE).alias("valid_from"), "valid_to")
    )


def merge_scd2_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    snapshot_date: date,
    fields: Sequence[str],
    key: str = "id",
) -> DataFrame:
    """Merge a snapshot into the open SCD2 versions, keeping, closing or inserting versions."""
    old = current.select(key, F.struct(*fields).alias("old"), "valid_from")
    new = deduplicate_by_id(snapshot, fields, key).select(
        key, F.struct(*fields).alias("new")
    )
    is_unchanged = F.col("old").eqNullSafe(F.col("new"))

    def build_version(row: Column, valid_from: Column, valid_to: Column) -> Column:
        period = valid_from.alias("valid_from"), valid_to.alias("valid_to")
        return F.struct(row.alias("row"), *period)

    versions = F.array(
        build_version(
            F.col("old"),
            F.col("valid_from"),
            F.when(~is_unchanged, date_literal(snapshot_date)),
        ),
        build_version(
            F.when(~is_unchanged, F.col("new")),
            date_literal(snapshot_date),
            F.lit(None).cast("date"),
        ),
    )
    return (
        old.join(new, key, "full")
        .select(F.inline(versions))
        .filter(F.col("row").isNotNull())
        .select("row.*", "valid_from", "valid_to")
    )


def last_known(seen: DataFrame, fields: Sequence[str], key: str = "id") -> DataFrame:
    """Aggregate rows with ``first_seen`` and ``last_seen`` into the latest state of each id.

    The aggregation uses only min and max, so it is idempotent and its result can be merged with
    more rows in any order. Rows with a null id collapse into one row that preserves their dates.
    """
    value_cols = [name for name in fields if name != key]
    latest_first = sortable_struct(
        value_cols, (-F.unix_date("last_seen")).alias("_age")
    )
    return (
        seen.groupBy(key)
        .agg(
            F.min(latest_first).alias("row"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(key, *[f"row.{name}" for name in value_cols], "first_seen", "last_seen")
    )


def flag_active(latest_state: DataFrame, key: str = "id") -> DataFrame:
    """Drop null ids from :func:`last_known` output and flag the latest snapshot's as ``is_active``."""
    is_active = F.col("last_seen") == latest_date(latest_state, "last_seen").scalar()
    return latest_state.filter(F.col(key).isNotNull()).withColumn(
        "is_active", is_active
    )


def find_presence_gaps(history: DataFrame, key: str = "id") -> DataFrame:
    """Find the periods in which an id was missing between two snapshots that contain it."""
    presence = with_snapshot_calendar(
        history.select(key, PROCESS_DATE).dropna(), history
    )
    seen = F.sort_array(F.collect_set(F.struct("snapshot_no", PROCESS_DATE)))

    def build_gap(current: Column, index: Column) -> Column:
        previous = F.get("seen", index - 1)
        return F.struct(
            previous[PROCESS_DATE].alias("gone_after"),
            current[PROCESS_DATE].alias("back_on"),
            (current["snapshot_no"] - previous["snapshot_no"] - 1).alias(
                "snapshots_missed"
            ),
        )

    return (
        presence.groupBy(key)
        .agg(seen.alias("seen"))
        .select(key, F.inline(F.transform("seen", build_gap)))
        .filter(F.col("snapshots_missed") > 0)
    )


def count_type_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between brewery types, ignoring case and rows with no type."""
    listing_types = history.select(
        "id", PROCESS_DATE, trim_and_lower("brewery_type").alias("type")
    ).filter(F.col("id").isNotNull() & (F.col("type") != ""))
    return (
        listing_types.groupBy("id", PROCESS_DATE)
        .agg(F.min("type").alias("to_type"))
        .withColumn(
            "from_type",
            F.lag("to_type").over(Window.partitionBy("id").orderBy(PROCESS_DATE)),
        )
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"), F.count_distinct("id").alias("id_count")
        )
    )


def compute_churn(
    history: DataFrame, group_col: str = "country", key: str = "id"
) -> DataFrame:
    """Compute each group's opening and closing id counts, with additions, removals and moves.

    Ids are shuffled once. Only the counts per snapshot and group are duplicated for the
    comparisons with the previous and next snapshots.
    """
    # Unlike repartitioning by id, collect_set deduplicates a hot id's rows before the shuffle.
    memberships = (
        history.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_set(F.struct(PROCESS_DATE, group_col)).alias("sightings"))
        .select(key, F.inline("sightings"))
        .groupBy(key, PROCESS_DATE)
        .agg(F.min(group_col).alias(group_col))
    )
    id_window = Window.partitionBy(key).orderBy(PROCESS_DATE)
    in_previous = F.lag(PROCESS_DATE).over(id_window).eqNullSafe(F.col("previous_date"))
    in_next = F.lead(PROCESS_DATE).over(id_window).eqNullSafe(F.col("next_date"))
    events = {
        "added": ~in_previous,
        "removed": ~in_next,
        "moved_in": in_previous
        & ~F.lag(group_col).over(id_window).eqNullSafe(F.col(group_col)),
        "moved_out": in_next
        & ~F.lead(group_col).over(id_window).eqNullSafe(F.col(group_col)),
    }
    counts = (
        with_snapshot_calendar(memberships, history)
        .withColumns(events)
        .groupBy(PROCESS_DATE, group_col)
        .agg(
            F.count("*").alias("id_count"),
            *[F.count_if(name).alias(name) for name in events],
        )
    )

    def sum_counts(count_col: str, is_previous: bool) -> Column:
        return F.sum(
            F.when(F.col("is_previous") == is_previous, F.col(count_col)).otherwise(0)
        )

    return (
        explode_snapshot_comparisons(counts, history)
        .groupBy(PROCESS_DATE, group_col)
        .agg(
            sum_counts("id_count", is_previous=True).alias("opening"),
            sum_counts("added", is_previous=False).alias("added"),
            sum_counts("removed", is_previous=True).alias("removed"),
            sum_counts("moved_in", is_previous=False).alias("moved_in"),
            sum_counts("moved_out", is_previous=True).alias("moved_out"),
            sum_counts("id_count", is_previous=False).alias("closing"),
        )
    )


def find_relistings(history: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Match permanently removed ids to new ids with the same name, city and country."""
    natural_key = ["name", "city", "country"]
    observation = F.struct(PROCESS_DATE, *natural_key)
    lifespans = staged(
        _deduplicate_by_id(history, fields, "id")
        .groupBy("id")
        .agg(F.min(observation).alias("first"), F.max(observation).alias("last"))
    )
    removed = with_snapshot_calendar(lifespans.select("id", "last.*"), history).select(
        F.col("id").alias("old_id"),
        F.col("next_date").alias("relisted_on"),
        *natural_key,
    )
    added = with_snapshot_calendar(lifespans.select("id", "first.*"), history).filter(
        F.col("snapshot_no") > 0
    )
    added = added.select(
        F.col("id").alias("new_id"),
        F.col(PROCESS_DATE).alias("relisted_on"),
        *natural_key,
    )
    pairs = salted_join(removed.dropna(), added.dropna(), ["relisted_on", *natural_key])
    return pairs.select("old_id", "new_id", "relisted_on", "name")
