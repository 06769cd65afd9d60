import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from snaplake.functions import json as json_functions
from snaplake.functions.json import JSON_OBJECT_TYPE, build_string_schema
from snaplake.operators import pagination, shapes
from snaplake.operators.lines import preview_extracts
from snaplake.operators.records import conform_to_schema, records, with_parsed_page
from snaplake.sources.evolving import column_names
from snaplake.sources.inputs import create_small_df
from tests.builders import make_response_logs, to_multiset, lines


def generate_corrupted_json(count: int) -> list[str]:
    """Generate fuzzed JSON strings by random deletion, insertion, truncation and concatenation."""
    rng = random.Random(0)
    valid_json = [
        '[{"a":1,"c":{"d":[1,2]}},{"a":null,"b":"y\\n"}]',
        "[]",
        '{"a":1}',
        "[{},null]",
    ]
    noise = [*"[]{},:\"\\ 0a\t'", "null", "NaN", "{}", "[]", ",null"]
    noise += [
        '],"x":[1',
        ',"x":1',
        '},"content":{"x":[]',
        "}}",
        '],"sealed":true} junk',
        "1.5",
    ]
    texts = {*valid_json, '[{"id":"a"}]],"x":[1', '[{"id":"b"}]],"sealed":true} junk'}
    while len(texts) < count:
        text = rng.choice(valid_json)
        for _ in range(rng.randint(1, 2)):
            split_at = rng.randint(0, len(text))
            head, tail = text[:split_at], text[split_at:]
            text = rng.choice(
                [
                    head + tail[1:],
                    head + rng.choice(noise) + tail,
                    head,
                    text + rng.choice(valid_json),
                ]
            )
        texts.add(text)
    return sorted(texts)


def strict_loads(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return None


@pytest.mark.parametrize("marked", [False, True])
@pytest.mark.parametrize(
    "object_type",
    [JSON_OBJECT_TYPE, build_string_schema(["a"]), build_string_schema([])],
)
def test_page_detection_matches_strict_json_parser(spark, object_type, marked):
    line = json_functions.mark_strings(F.col("line")) if marked else F.col("line")
    parsed_df = with_parsed_page(
        lines(spark, generate_corrupted_json(3000)), object_type, line
    )
    result_df = parsed_df.select(
        "line", F.array_size("objects"), json_functions.is_json(F.col("line"))
    )
    for text, size, is_json in result_df.collect():
        wrapped = strict_loads(text)
        value = wrapped and wrapped[0]
        is_page = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        assert (size, is_json) == (
            len(value) if is_page else None,
            wrapped is not None,
        ), text


def test_to_single_line_preserves_values_and_unescapes_non_ascii(spark):
    rng = random.Random(0)
    fragments = [
        "é",
        "\U0001f37a",
        "\\",
        "\\u00e9",
        '"',
        "\n",
        "\t",
        "/",
        "u",
        " ",
        "\x7f",
        "\x01",
    ]
    pages = [
        [{"z": "".join(rng.choices(fragments, k=6)), "a": None, "é": [1.0, {}]}]
        for _ in range(300)
    ]
    bodies = [json.dumps(value, indent=rng.choice([None, 2, "\t"])) for value in pages]
    rows = (
        lines(spark, bodies)
        .select(json_functions.to_single_line(F.col("line")))
        .collect()
    )
    for value, (line,) in zip(pages, rows):
        assert json.loads(line) == value
        assert list(json.loads(line)[0]) == ["z", "a", "é"]
        assert "\n" not in line
        assert all(
            character in line for character in value[0]["z"] if ord(character) > 127
        )


def test_to_single_line_preserves_number_literals_and_lone_surrogates(spark):
    body = '[{"a": 1.50, "b": 1E2, "c": "\\ud83d \\u00C9"}]\r\n'
    (line,) = (
        lines(spark, [body])
        .select(json_functions.to_single_line(F.col("line")))
        .first()
    )
    assert line == '[{"a": 1.50, "b": 1E2, "c": "\\ud83d É"}]'


def test_to_single_line_handles_very_large_page(spark):
    large_body = F.concat(
        F.lit('[{"a": "\\u00e9"}'), F.repeat(F.lit(", {}"), 6_000_000), F.lit("]")
    )
    page_df = spark.range(1).select(
        F.concat(large_body, F.repeat(F.lit(" "), "id")).alias("body")
    )
    assert (
        page_df.select(F.length(json_functions.to_single_line(F.col("body")))).first()[
            0
        ]
        > 24_000_000
    )


def test_number_literals_are_preserved_in_string_fields(spark):
    tokens = [
        "5551234567.0",
        "12345678901234567890.5",
        "1.50",
        "-1E400",
        "0.1e-2",
        "[1.10,2]",
    ]
    json_like_string = '": 1.50, \\"x\\": [2.0]"'
    text = (
        "["
        + ", ".join(
            f'{{"s": {json_like_string}, "n" : {token}, "d": 1.50}}' for token in tokens
        )
        + "]"
    )
    records_df = records(
        lines(spark, [text]), StructType.fromDDL("n string, s string, d double")
    )
    assert to_multiset(records_df, "n", "s", "d") == {
        (token, json.loads(json_like_string), 1.5): 1 for token in tokens
    }


ROUND_TRIP_EDGE_CASES = [
    "12345678901234567890.5",
    "12345678901234567890.6",
    "-0",
    "-0.0",
    "1e2",
    '{"latitude":1.12345678901234567890}',
    '["x",{"latitude":-0}]',
]


@pytest.mark.parametrize("key", ['"id"', '"\\u0069d"\t'])
def test_number_literal_in_id_is_preserved_by_every_reader(spark, key):
    pages = [
        f'[{{"latitude": 1.50, {key}:{value}}}]' for value in ROUND_TRIP_EDGE_CASES
    ]
    expected = dict.fromkeys(ROUND_TRIP_EDGE_CASES, 1)
    raw_df = lines(spark, pages).withColumn("feed_id", F.col("line_no"))
    assert (
        to_multiset(
            records(raw_df, StructType.fromDDL("id string, latitude double")), "id"
        )
        == expected
    )
    assert to_multiset(preview_extracts(raw_df, ["id"]), "id") == expected
    meta, responses = make_response_logs(spark, {1: pages})
    page_stats_df = pagination.with_page_stats(responses)
    assert (
        to_multiset(page_stats_df, "first_id")
        == to_multiset(page_stats_df, "last_id")
        == expected
    )
    audit_df = pagination.audit_completeness(
        pagination.get_extract_totals(meta, 50), responses
    )
    assert to_multiset(audit_df, "id_count") == {len(ROUND_TRIP_EDGE_CASES): 1}


def test_number_literals_are_preserved_for_keys_with_special_characters(spark):
    keys = ["a.b", "x y", "(", "\\E", 'q"', "é", "😀", "", "a/b", "\n", "#&~-"]
    pages = [
        json.dumps([{key: "?"}], ensure_ascii=escaped).replace('"?"', "1.50")
        for key in keys
        for escaped in (False, True)
    ]
    rows = (
        records(lines(spark, pages).select("line"), build_string_schema(keys))
        .drop("pos")
        .collect()
    )
    assert [set(row) for row in rows] == [{"1.50", None}] * len(pages)


def test_protect_number_literals_does_not_change_json_validity(spark):
    texts = [
        *generate_corrupted_json(1500),
        "[{1.5: 2}]",
        '[{"a": 01.5}]',
        '[{"a": 1.5.5}]',
        '[{"a": 1.}]',
    ]
    protected_line = json_functions.protect_number_literals(F.col("line"))
    result_df = lines(spark, texts).select(
        "line", json_functions.is_json(protected_line)
    )
    assert dict(result_df.collect()) == {
        text: strict_loads(text) is not None for text in texts
    }


def test_invalid_value_does_not_affect_other_fields_or_records(spark):
    schema = StructType().add("id", StringType()).add("latitude", DoubleType())
    text = '[{"id": 7, "latitude": "N/A"}, {"id": [1, true], "latitude": "-1.5"}, {"ID": "x"}]'
    records_df = records(lines(spark, [text]), schema, flag_bad_values=True)
    assert to_multiset(records_df, "pos", "id", "latitude", "bad_fields") == {
        (0, "7", None, "latitude"): 1,
        (1, "[1,true]", -1.5, ""): 1,
        (2, None, None, ""): 1,
    }


def test_duplicate_key_uses_last_value_and_is_counted_once(spark):
    raw_df = lines(
        spark,
        ['[{"n": "x", "big": 123456789012345678901234567890123456789012, "n": 1}]'],
    )
    assert to_multiset(records(raw_df, build_string_schema(["n"])), "n") == {"1": 1}
    assert to_multiset(shapes.infer_schema(raw_df).drop("extract_date")) == {
        ("n", "bigint", 1): 1,
        ("big", "bigint", 1): 1,
    }


def test_records_are_cast_to_declared_types(spark):
    schema = StructType.fromDDL("n bigint, ok boolean, day date, tags array<string>")
    text = '[{"n": "12", "ok": true, "day": "2025-07-01", "tags": ["a"]}, {"n": "x", "tags": 1}]'
    valid, invalid = (
        records(lines(spark, [text]), schema).select(*schema.names).collect()
    )
    assert (valid.n, valid.ok, str(valid.day), valid.tags) == (
        12,
        True,
        "2025-07-01",
        ["a"],
    )
    assert tuple(invalid) == (None,) * 4


def test_conform_to_schema_casts_declared_columns_and_keeps_extra_columns(spark):
    rows = [(7, "1.5", "x"), (8, "1,5", "y")]
    input_df = create_small_df(spark, rows, "id int, lat string, more string")
    conformed_df = conform_to_schema(
        input_df, StructType.fromDDL("id string, lat double")
    )
    assert to_multiset(conformed_df) == {("7", 1.5, "x"): 1, ("8", None, "y"): 1}


def test_extra_columns_are_renamed_only_on_name_collision():
    names = column_names(["foundedYear", "Phone", "rating", "Rating", ""], ["phone"])
    assert names["foundedYear"] == "foundedYear"
    assert len({name.lower() for name in [*names.values(), "phone", ""]}) == 7
