"""Profile the keys and JSON value types of raw extracts before a schema is applied."""

import dataclasses
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from snaplake.functions import json
from snaplake.functions.columns import bind_once
from snaplake.operators.pagination import EXTRACT_KEYS
from snaplake.operators.ranking import top_n_per_group
from snaplake.operators.records import is_corrupt, distinct_page_keys
from snaplake.sources.files import staged

JSON_KINDS = ("array", "boolean", "number", "object", "string")


@dataclasses.dataclass
class ExtractProfile:
    """Summary of one extract date.

    ``keys`` is ordered by descending frequency and is truncated if ``has_more_keys`` is set.
    """

    records: int = 0
    corrupt_lines: int = 0
    keys: list[str] = dataclasses.field(default_factory=list)
    has_more_keys: bool = False


def line_summaries(
    lines: DataFrame, group_cols: Sequence[str] = ("extract_date",)
) -> DataFrame:
    """Return each line's ``record_count``, distinct ``keys`` and ``corrupt`` flag."""

    def summarize_page(objects: Column) -> Column:
        return F.struct(
            F.coalesce(F.array_size(objects), F.lit(0)).alias("record_count"),
            is_corrupt(objects).alias("corrupt"),
            distinct_page_keys(objects).alias("keys"),
        )

    objects = json.page_in("line", json.JSON_OBJECT_TYPE, exact=())
    return lines.select(
        *group_cols, F.inline(F.array(bind_once(objects, summarize_page)))
    )


def _count_keys(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``lines`` containing each ``key`` per group. The null-key row holds group totals."""
    keys = F.array_prepend(F.coalesce("keys", F.array()), F.lit(None))
    is_totals_row = F.col("key").isNull()
    return (
        summaries.withColumn("key", F.explode(keys))
        .groupBy(*group_cols, "key")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.when(is_totals_row, F.col("record_count")).otherwise(0)).alias(
                "records"
            ),
            F.count_if(is_totals_row & F.col("corrupt")).alias("corrupt_lines"),
        )
    )


def profile_extracts(
    summaries: DataFrame,
    dates: Sequence[date],
    known_keys: Sequence[str],
    max_extra_keys: int,
) -> dict[date, ExtractProfile]:
    """Profile the given extract dates in one pass over their :func:`line_summaries`.

    Each profile is limited to ``known_keys`` and the ``max_extra_keys`` most frequent other
    keys, which bounds the data collected to the driver regardless of key cardinality.
    """
    profiles = {day: ExtractProfile() for day in dates}
    selected_summaries = summaries.filter(F.col("extract_date").isin(list(profiles)))
    # Each known key gets its own group, so the top-N filter always keeps it.
    known_key = F.when(F.col("key").isin(list(known_keys)), F.col("key"))
    key_counts = _count_keys(selected_summaries, ["extract_date"]).withColumn(
        "known", known_key
    )
    order_by = [F.desc("lines"), F.asc_nulls_first("key")]
    top_rows = top_n_per_group(
        key_counts, ["extract_date", "known"], order_by, max_extra_keys + 2
    ).collect()
    for row in sorted(top_rows, key=lambda row: (-row.lines, row.key or "")):
        profile = profiles[row.extract_date]
        if row.key is None:
            profile.records, profile.corrupt_lines = row.records, row.corrupt_lines
        elif row.position > max_extra_keys + 1:
            profile.has_more_keys = True
        else:
            profile.keys.append(row.key)
    return profiles


def check_required_columns(
    lines: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Per extract, report required keys missing from all records and extra keys found in any."""
    extracts = (
        _count_keys(line_summaries(lines, EXTRACT_KEYS), EXTRACT_KEYS)
        .groupBy(*EXTRACT_KEYS)
        .agg(
            F.sum("records").alias("record_count"), F.collect_list("key").alias("keys")
        )
    )
    required_keys = F.lit(sorted(required_columns))
    missing_keys = F.array_except(required_keys, "keys")
    return extracts.select(
        *EXTRACT_KEYS,
        "record_count",
        (F.size(missing_keys) == 0).alias("passed"),
        F.array_join(missing_keys, ",").alias("missing_columns"),
        F.array_join(F.sort_array(F.array_except("keys", required_keys)), ",").alias(
            "extra_columns"
        ),
    )


def _explode_record_values(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode records into one row per key with ``column_name``, ``kind`` (JSON type) and ``text``.

    An empty record yields one row of nulls, and ``is_first`` marks one row per record. If a
    record has duplicate keys, the last value is kept.
    """
    page = json.page(json.mark_strings(F.col("line")), json.JSON_OBJECT_TYPE, exact=())
    objects = lines.select(
        *group_cols, F.explode(F.transform(page, json.without_repeats)).alias("record")
    )
    return objects.select(*group_cols, F.posexplode_outer("record")).select(
        *group_cols,
        (F.coalesce("pos", F.lit(0)) == 0).alias("is_first"),
        json.unmark_string(F.col("key")).alias("column_name"),
        json.get_json_type(F.col("value")).alias("kind"),
        json.unmark_string(F.col("value")).alias("text"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per extract date and key."""
    json_type, text = F.col("kind"), F.col("text")

    def all_values_match(condition: Column) -> Column:
        return F.bool_and(F.when(text != "", condition))

    data_type = (
        F.when(
            all_values_match((json_type == "number") & json.is_integer(text)), "bigint"
        )
        .when(all_values_match(json_type == "number"), "double")
        .when(all_values_match(json_type == "boolean"), "boolean")
        .when(all_values_match(json_type == "array"), "array")
        .when(all_values_match(json_type == "object"), "struct")
        .otherwise("string")
    )
    return (
        _explode_record_values(lines, ["extract_date"])
        .dropna(subset="column_name")
        .groupBy("extract_date", "column_name")
        .agg(data_type.alias("data_type"), F.count("*").alias("records_with_key"))
    )


def build_conformance_report(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count absent keys, values by JSON type and cast failures per extract date and schema field."""
    column_name = F.col("column_name")
    json_type = F.col("kind")
    text = F.col("text")
    cast_failed = F.lit(False)
    for typed_field in (field for field in schema if field.dataType != StringType()):
        cast_failed |= (column_name == typed_field.name) & json.cast_json_value(
            text, typed_field.dataType
        ).isNull()
    metric_conditions = {
        "null_count": json_type.isNull(),
        "string_count": json_type == "string",
        "number_count": json_type == "number",
        "other_count": json_type.isin("array", "boolean", "object"),
        "lost_count": text.isNotNull() & cast_failed,
    }
    # Keys outside the schema share one group, which only contributes to the record count.
    per_key = (
        _explode_record_values(lines, ["extract_date"])
        .groupBy(
            "extract_date",
            F.when(column_name.isin(schema.names), column_name).alias("field"),
        )
        .agg(
            F.count_if("is_first").alias("records"),
            F.struct(
                F.count("*").alias("present"),
                *[
                    F.count_if(condition).alias(metric)
                    for metric, condition in metric_conditions.items()
                ],
            ).alias("counts"),
        )
    )
    map_entry = F.when(F.col("field").isNotNull(), F.struct("field", "counts"))
    per_date = per_key.groupBy("extract_date").agg(
        F.sum("records").alias("records"),
        F.map_from_entries(F.collect_list(map_entry)).alias("fields"),
    )

    def get_count(metric: str) -> Column:
        return F.coalesce(F.col("fields")[column_name][metric], F.lit(0))

    return per_date.withColumn("column_name", F.explode(F.lit(schema.names))).select(
        "extract_date",
        "column_name",
        (F.col("records") - get_count("present")).alias("absent_count"),
        *[get_count(metric).alias(metric) for metric in metric_conditions],
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Detect keys added, removed or retyped between a feed's consecutive non-empty extracts."""
    observed_types = [
        F.when(F.bool_or(F.col("kind") == json_type), F.lit(json_type))
        for json_type in JSON_KINDS
    ]
    key_types = staged(
        _explode_record_values(lines, EXTRACT_KEYS)
        .groupBy(*EXTRACT_KEYS, "column_name")
        .agg(F.concat_ws(",", *observed_types).alias("kinds"))
    )
    feed_window = Window.partitionBy("feed_id").orderBy("extract_date")
    date_pairs = (
        key_types.select(*EXTRACT_KEYS)
        .distinct()
        .withColumn("previous_date", F.lag("extract_date").over(feed_window))
        .dropna()
    )
    key_types = key_types.dropna(subset="column_name")
    current = key_types.withColumnRenamed("kinds", "new_kinds").join(
        date_pairs, EXTRACT_KEYS
    )
    previous = key_types.withColumnsRenamed(
        {"kinds": "old_kinds", "extract_date": "previous_date"}
    ).join(date_pairs, ["feed_id", "previous_date"])
    old_types = F.col("old_kinds")
    new_types = F.col("new_kinds")
    change_type = (
        F.when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .when(
            (old_types != new_types) & (old_types != "") & (new_types != ""), "retyped"
        )
    )
    join_keys = ["feed_id", "extract_date", "column_name", "previous_date"]
    return (
        previous.join(current, join_keys, "full")
        .select(*join_keys, change_type.alias("change"), old_types, new_types)
        .dropna(subset="change")
    )
