"""Parse JSON lines into pages and explode pages into typed records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from snaplake.functions import json
from snaplake.functions.columns import named, join_matching_names
from snaplake.sources.evolving import SOURCE_KEY_METADATA


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Exploding a single-element array prevents the optimizer from inlining the expression.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_parsed_page(
    df: DataFrame,
    object_type: DataType,
    text: Column | None = None,
    exact: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parse ``text`` (default: the ``line`` column) into ``objects``, null if not a valid page."""
    text_df = df.withColumn("_text", F.col("line") if text is None else text)
    return with_column_evaluated_once(
        text_df, "objects", json.page_in("_text", object_type, exact)
    ).drop("_text")


def distinct_page_keys(objects: Column) -> Column:
    """Return the distinct keys of a page whose objects were parsed as ``JSON_OBJECT_TYPE``."""
    key_lists = F.array_distinct(
        F.transform(objects, lambda record: F.map_keys(record))
    )
    return F.array_distinct(F.flatten(key_lists))


def is_corrupt(objects: Column) -> Column:
    """Check whether the ``line`` parsed into ``objects`` is neither a valid page nor blank."""
    return objects.isNull() & ~json.is_blank_line(F.col("line"))


def records(
    lines: DataFrame,
    schema: StructType,
    extra_columns: Mapping[str, str] | None = None,
    *,
    keep_corrupt: bool = False,
    flag_bad_values: bool = False,
    position: str = "pos",
    other_keys: str | None = None,
) -> DataFrame:
    """Explode each ``line`` into one row per JSON object.

    Each row has the other input columns, ``position`` and the schema fields. Keys are
    case-sensitive and missing keys yield null. Values are read as strings and then cast by
    :func:`conform_to_schema`, so an invalid value never affects other values. ``extra_columns``
    maps additional keys to string column names, and ``other_keys`` names a map column for all
    remaining keys. Corrupt lines (neither blank nor a valid page) are skipped, or with
    ``keep_corrupt`` yield one row with null fields and a null position.
    """
    extra_columns = extra_columns or {}
    keys = [*schema.names, *extra_columns]
    double_fields = {field.name for field in schema if field.dataType == DoubleType()}
    line = F.col("line")
    exact = tuple(key for key in keys if key not in double_fields)
    objects = json.page_in("line", json.build_string_schema(keys), exact)
    if keep_corrupt:
        objects = F.coalesce(
            objects, F.when(~json.is_blank_line(line), F.array(F.lit(None)))
        )

    passthrough_columns = [name for name in lines.columns if name != "line"]
    other_keys_columns = []
    if other_keys:
        lines = with_column_evaluated_once(
            lines, "_objects", json.page_in("line", json.JSON_OBJECT_TYPE)
        )
        record_map = json.without_repeats(F.get("_objects", F.col(position)))
        other_keys_columns = [
            F.map_filter(record_map, lambda key, _: ~key.isin(keys)).alias(other_keys)
        ]
    exploded = lines.select("*", F.posexplode(objects).alias(position, "_record"))

    # Rename fields with a positional cast, since keys that differ only in case cannot be selected.
    record_schema = json.build_string_schema(schema.names)
    for key, name in extra_columns.items():
        record_schema.add(name, "string", metadata={SOURCE_KEY_METADATA: key})
    exploded = exploded.withColumn("_record", F.col("_record").cast(record_schema))
    record_position = F.when(F.col("_record").isNotNull(), F.col(position)).alias(
        position
    )
    exploded = exploded.select(
        *passthrough_columns, record_position, "_record.*", *other_keys_columns
    )
    return conform_to_schema(exploded, schema, flag_bad_values=flag_bad_values)


def conform_to_schema(
    df: DataFrame, schema: StructType, *, flag_bad_values: bool = False
) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, leaving other columns unchanged.

    Values that fail to cast become null; ``flag_bad_values`` lists their columns in ``bad_fields``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {
        field.name: json.cast_json_value(
            named(field.name).cast("string"), field.dataType
        )
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    if flag_bad_values:
        cast_failures = [
            (name, named(name).isNotNull() & value.isNull())
            for name, value in cast_exprs.items()
        ]
        df = df.withColumn("bad_fields", join_matching_names(cast_failures))
    return df.withColumns(cast_exprs)
