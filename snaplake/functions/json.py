"""Strict JSON parsing for pages and their values.

Spark's parsers stop after the first value and ignore trailing content, so a line with two
concatenated pages would parse as just the first. This module wraps the text in an envelope that
is only valid if the text is exactly one JSON value. The envelope's two keys are random, so the
input cannot close it early or inject entries undetected.

Spark's parsers also convert fractional numbers to doubles, which reformats and rounds them.
:func:`page` therefore quotes such numbers before parsing, in the few pages where a string field
contains one.
"""

import re
import secrets
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from snaplake.functions.columns import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_LINE_BREAK_PATTERN = r"[\r\n][ \t\r\n]*"
# Group 1 matches an escaped non-ASCII character; group 2 matches any other backslash.
_ESCAPE_PATTERN = (
    r"(?=\\)(?i:(\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f]))|(\\\\?))"
)
_OPENING, _CLOSING, _NUMBER_MARK = (secrets.token_hex(12) for _ in range(3))
# Group 1 skips strings and integers from the previous match; group 2 captures the next number.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
)
# Matches a colon before a value that is, or may contain, a number the parser would reformat.
_LOSSY_VALUE_PREFIX_PATTERN = r':(?! ?["n])(?=[ \t\r\n]*+(?:[\[{]|-0|-?[0-9]++[.eE]))'

# Schema for an arbitrary object: maps each key to its string value, or otherwise its JSON text.
JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def build_string_schema(keys: Iterable[str]) -> StructType:
    """Build a schema that reads the given keys as strings, so type conversion cannot fail."""
    return StructType([StructField(key, StringType()) for key in keys])


def parse_strict(text: Column, value_type: DataType) -> Column:
    """Parse the text as ``value_type``, returning null unless it is exactly one such value."""
    envelope = _parse_with_envelope(text, value_type)
    return bind_once(
        envelope,
        lambda parsed: F.when(_is_valid_envelope(parsed), parsed.content[_OPENING]),
    )


def page(
    text: Column, object_type: DataType, exact: Sequence[str] | None = None
) -> Column:
    """Parse a page, a possibly empty JSON array of objects. Return null for anything else.

    ``object_type`` is a :func:`build_string_schema` result or ``JSON_OBJECT_TYPE``. Number literals
    under the keys in ``exact`` (default: all keys) are preserved at any nesting depth. The text is
    only ever parsed once.
    """
    if exact is None and isinstance(object_type, StructType):
        exact = object_type.names

    def parse_objects(json_text: Column, postprocess=lambda objects: objects) -> Column:
        def validate_objects(objects: Column) -> Column:
            return F.when(
                ~F.exists(objects, lambda element: element.isNull()),
                postprocess(objects),
            )

        return bind_once(
            parse_strict(json_text, ArrayType(object_type)), validate_objects
        )

    def parse_losslessly(is_lossy: Column) -> Column:
        def restore_numbers(objects: Column) -> Column:
            restored = _restore_number_literals(objects, object_type)
            return F.when(is_lossy, restored).otherwise(objects)

        return parse_objects(
            F.when(is_lossy, protect_number_literals(text)).otherwise(text),
            restore_numbers,
        )

    if exact is not None and not exact:
        return parse_objects(text)
    return bind_once(_has_lossy_value(text, exact), parse_losslessly)


@lru_cache(maxsize=64)
def page_in(
    column: str, object_type: DataType, exact: tuple[str, ...] | None = None
) -> Column:
    """Apply :func:`page` to the named column.

    The expression is cached because building it takes hundreds of JVM calls.
    """
    return page(F.col(column), object_type, exact)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value of any type."""
    return bind_once(_parse_with_envelope(text, StringType()), _is_valid_envelope)


def is_blank_line(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer literal, with no fraction or exponent."""
    return text.rlike(_INTEGER_PATTERN)


def cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast a JSON value's text to ``data_type``, returning null if the cast fails.

    Floating-point fields accept only JSON numbers, quoted or unquoted. A plain cast would also
    accept "NaN", "1d" and padded digits.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.from_json(text, data_type)
    return text.try_cast(data_type)


def protect_number_literals(text: Column) -> Column:
    """Wrap each number that the parser would reformat in a marker-delimited string."""
    return F.regexp_replace(
        text, _NEXT_FRACTION_PATTERN, f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"'
    )


def without_repeats(record: Column) -> Column:
    """Deduplicate the keys of a ``JSON_OBJECT_TYPE`` map, keeping the last value of each."""
    keys = F.map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduped = F.map_from_entries(F.filter(F.map_entries(record), is_last_occurrence))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), record).otherwise(
        deduped
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a space, so that "1" and 1 differ when read as strings.

    A space is inserted after each quote. After a closing quote it is insignificant whitespace, so
    the validity of the JSON is unchanged.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def unmark_string(marked: Column) -> Column:
    """Undo :func:`mark_strings` on a key or a value's text."""
    text = F.when(marked.startswith(" "), F.substr(marked, F.lit(2))).otherwise(marked)
    return F.replace(text, F.lit('" '), F.lit('"'))


def get_json_type(marked: Column) -> Column:
    """Return a marked value's JSON type (array, boolean, number, object, string); null for null."""
    first_char = F.left(marked, F.lit(1))
    return (
        F.when(first_char == " ", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isNotNull(), "number")
    )


def to_single_line(text: Column) -> Column:
    """Collapse valid JSON to a single line and unescape non-ASCII characters.

    The text is edited rather than re-serialized, which preserves key order, null-valued keys and
    number literals. To decode only the non-ASCII escapes, all other backslashes are doubled and
    the whole text is parsed as one JSON string.
    """
    is_multiline = text.contains("\n") | text.contains("\r")
    single_line = F.when(
        is_multiline, F.regexp_replace(text, _LINE_BREAK_PATTERN, "")
    ).otherwise(text)
    escaped = F.regexp_replace(
        F.replace(single_line, F.lit("\t"), F.lit(" ")), _ESCAPE_PATTERN, "$1$2$2"
    )
    quoted = F.concat(
        F.lit('["'), F.replace(escaped, F.lit('"'), F.lit('\\"')), F.lit('"]')
    )
    decoded = F.get(F.from_json(quoted, ArrayType(StringType())), 0)
    # Pages that exceed the parser's maximum string length keep their escapes.
    return F.coalesce(F.when(text.contains("\\u"), decoded), single_line)


def _has_lossy_value(text: Column, keys: Sequence[str] | None) -> Column:
    """Check whether any of the keys may contain a number that the parser would reformat.

    False positives are possible: a key that contains an escape, or is separated from its colon,
    is treated as a match.
    """
    if keys is None:
        return text.rlike(_LOSSY_VALUE_PREFIX_PATTERN)
    max_suffix_len = max(map(len, keys)) + len("u0000")
    lookbehinds = [f'(?<="{re.escape(key)}":)' for key in keys]
    lookbehinds += ['(?<!":)', rf'(?<=\\.[^"]{{0,{2 * max_suffix_len}}}":)']
    return text.rlike(f"{_LOSSY_VALUE_PREFIX_PATTERN}(?:{'|'.join(lookbehinds)})")


def _restore_number_literals(objects: Column, object_type: DataType) -> Column:
    """Undo :func:`protect_number_literals` on the values of parsed objects."""

    def strip_markers(value: Column) -> Column:
        stripped = F.regexp_replace(
            value, f'"?{_NUMBER_MARK}([^"]+?){_NUMBER_MARK}"?', "$1"
        )
        return F.when(value.contains(_NUMBER_MARK), stripped).otherwise(value)

    if isinstance(object_type, MapType):
        return F.transform(
            objects, lambda obj: F.transform_values(obj, lambda _, v: strip_markers(v))
        )

    # Keys that differ only in case cannot be selected by name, so access fields by position.
    field_names = [f"f{i}" for i in range(len(object_type))]
    positional_structs = objects.cast(ArrayType(build_string_schema(field_names)))
    to_array = F.expr(f"it -> array({', '.join(f'it.{name}' for name in field_names)})")
    to_struct = F.expr(
        f"it -> struct({', '.join(f'it[{i}]' for i in range(len(field_names)))})"
    )
    values = F.call_function("transform", positional_structs, to_array)
    values = F.transform(values, lambda record: F.transform(record, strip_markers))
    return F.call_function("transform", values, to_struct).cast(ArrayType(object_type))


def _parse_with_envelope(text: Column, value_type: DataType) -> Column:
    envelope_schema = StructType().add("content", MapType(StringType(), value_type))
    prefix = f'{{"content":{{"{_OPENING}":'
    suffix = f',"{_CLOSING}":null}}}}'
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
    return F.from_json(
        wrapped, envelope_schema.add("unparsed", StringType()), _STRICT_JSON_OPTIONS
    )


def _is_valid_envelope(envelope: Column) -> Column:
    has_expected_keys = F.map_keys(envelope.content) == F.lit([_OPENING, _CLOSING])
    return (envelope.unparsed.isNull() & has_expected_keys).eqNullSafe(True)
