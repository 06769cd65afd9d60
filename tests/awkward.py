"""Generators for small test tables that cover edge cases. All data is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snaplake import BREWERIES

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DAY = pa.date32()
MOMENT = pa.timestamp("us")
BOOL = pa.bool_()
_EXTRACT_FIELDS = {"feed_id": LONG, "extract_date": DAY}
_RESPONSE_FIELDS = {"attempt": LONG, "status": INT, "body": TEXT}
_TIMESTAMP_FIELDS = {"requested_at": MOMENT, "logged_at": MOMENT}
_LISTING_FIELDS = {
    name: pa.float64() if "itude" in name else TEXT for name in BREWERIES.fields
}

SCHEMAS = {
    "feeds": {"feed_id": LONG, "conn_id": TEXT, "base_url": TEXT},
    "meta_responses": _EXTRACT_FIELDS | _RESPONSE_FIELDS | _TIMESTAMP_FIELDS,
    "page_responses": _EXTRACT_FIELDS
    | {"page": LONG}
    | _RESPONSE_FIELDS
    | {"elapsed_ms": INT}
    | _TIMESTAMP_FIELDS,
    "bronze_lines": _EXTRACT_FIELDS | {"line_no": LONG, "line": TEXT},
    "silver_listings": _LISTING_FIELDS | {"process_date": DAY},
    "match_reviews": {
        "review_id": LONG,
        "left_id": TEXT,
        "right_id": TEXT,
        "same_place": BOOL,
    },
    "run_requests": {
        "run_id": LONG,
        "requested_at": MOMENT,
        "run_type": TEXT,
        "extract_date": DAY,
        "process_date": TEXT,
    },
    "events": {"event_id": LONG, "ts": MOMENT, "user_id": LONG, "event_type": TEXT},
}

SNAPSHOT_DATES = [date(2025, 6, day) for day in (9, 10, 14, 15, 28)] + [
    date(2025, 7, 1)
]
BRONZE_DATES = [date(2025, 6, day) for day in (6, 11, 13, 15)]
API_DATES = [date(2025, 6, 29), date(2025, 7, 3)]
# Just before clocks move forward one hour for DST in the session time zone.
BEFORE_DST_CHANGE = datetime(2025, 3, 9, 1, 59, 57)

_IDS = [f"id-{number:02}" for number in range(45)] + [
    "",
    " ",
    "ID-01",
    "\U0001f37a",
    "\uffee",
]
_UNICODE_VARIANTS = ["\u00cele/d'O", "I\u0302le/d'O"]
_SIMILAR_NAMES = [
    "Fox Ales",
    "fox ale",
    "Fix Ales",
    "F\u00f6x Al\u00e9s",
    "Fox\tAles\n",
]
_INVALID_PHONES = ["0000000", "123456", "n/a", "\u0661\u0662" * 4]
_FIELD_VALUES = {
    "brewery_type": [
        "micro",
        "Micro",
        " micro ",
        "micro\u00a0",
        "closed",
        "bar",
        "",
        " ",
        None,
    ],
    "country": [
        "Ay",
        "Ay",
        "ay",
        "Ay ",
        *_UNICODE_VARIANTS,
        "..",
        "a=b%20",
        "x" * 300,
        "",
        None,
    ],
    "city": ["Oak", "Oak", " oak", "Elm  Bay", "Elm Bay", "", None],
    "name": [*_SIMILAR_NAMES, "F", "\U0001f37a", " ", None],
    "street": [
        "1 High St",
        "1  high st ",
        "2 Low Rd",
        "",
        None,
        *[f"{n} Lane" for n in range(40)],
    ],
    "phone": ["(012) 345-6789", "0123456789", *_INVALID_PHONES, *[None] * 30],
    "website_url": [
        " HTTP://WWW.a.example:80/x",
        "a.example?q",
        "https://www.www.b.example#top",
        "https://http://c.example",
        "no host.example",
        "localhost",
        None,
    ],
}
_COORDINATES = [
    (10.0, 179.999),
    (10.0, -179.998),
    (10.003, 180.0),
    (90.0, 12.0),
    (89.997, -100.0),
    (-0.5, -0.0),
    (-0.502, 0.0),
    (-0.51, 0.001),
    (0.0, -0.0),
    (91.0, 5.0),
    (math.nan, 5.0),
    (math.inf, 5.0),
    (None, 5.0),
    (None, None),
]
_NON_NUMERIC_VALUES = ["", "N/A", "1,5", " 1.5", "NaN", "1d", "+1", True]
_RAW_COORDINATES = [12.5, -7, "12.5", "-1e1", *_NON_NUMERIC_VALUES, None]
_EXTRA_FIELD_VALUES = {
    "rating": [4, 4.5, None],
    "Rating": ["good", ""],
    "a.b `c`": [[1, 2], []],
    "owner": [{"name": "x"}, None],
    'say " ': ["true", "[", " ", '" '],
    "pos": [1, ""],
    "process_date": [True],
}
_INVALID_PAGES = [
    "",
    " \t",
    "[]",
    " [ ] ",
    "null",
    "7",
    '{"message": "busy"}',
    '[{"id": "cut"}, {"id": "off',
    '[{"id": "a"}][{"id": "b"}]',
    '[{"id": "a"}] trailing',
    '[{"id": "a"}, null]',
    '[{"id": "a"}, 1]',
    "[[]]",
    "[{'id': 'a'}]",
    "<html>\n</html>",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    meta, pages = _generate_responses(rng)
    return {
        "feeds": [
            {"feed_id": feed_id, "conn_id": "c", "base_url": url}
            for feed_id, url in enumerate(
                ["https://a.example", "", None, "http://b.example:81/x/"]
            )
        ],
        "meta_responses": meta,
        "page_responses": pages,
        "bronze_lines": _generate_bronze_lines(rng),
        "silver_listings": _generate_silver_listings(rng),
        "match_reviews": [
            {
                "review_id": review_id,
                "left_id": rng.choice([*_IDS[:8], "unknown"]),
                "right_id": rng.choice(_IDS[:8]),
                "same_place": rng.choice([True, False, False, None]),
            }
            for review_id in range(40)
        ],
        "run_requests": [
            {
                "run_id": run_id,
                "requested_at": datetime(2025, 7, 1, rng.randrange(3)),
                "run_type": "manual",
                "extract_date": rng.choice([*BRONZE_DATES, date(2020, 1, 1), None]),
                "process_date": rng.choice(
                    ["2025-06-01", "2024-02-29", "0001-01-01"] * 4
                    + [
                        "2025-02-29",
                        "2025-6-1",
                        "2025-06-01\n",
                        "0000-01-01",
                        "../x",
                        "",
                        None,
                    ]
                ),
            }
            for run_id in range(40)
        ],
        "events": [
            {
                "event_id": index // 2,
                "ts": rng.choice(
                    [None, datetime(2025, 3, 8, 23, 59), datetime(2025, 3, 9, 2, 30)]
                ),
                "user_id": rng.choice([1, 2, None]),
                "event_type": rng.choice(["view", "View", "", None]),
            }
            for index in range(60)
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table[name], pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_listing(rng: random.Random, listing_id: str | None) -> dict:
    row = {
        name: rng.choice(_FIELD_VALUES.get(name, ["x", "", None]))
        for name in BREWERIES.fields
    }
    row["latitude"], row["longitude"] = rng.choice(_COORDINATES)
    return row | {"id": listing_id}


def _generate_silver_listings(rng: random.Random) -> list[dict]:
    listings = {listing_id: _generate_listing(rng, listing_id) for listing_id in _IDS}
    rows = []
    for day_index, day in enumerate(SNAPSHOT_DATES):
        for listing_id in rng.sample(sorted(listings), 8):
            field = rng.choice(["brewery_type", "country", "phone"])
            listings[listing_id] = listings[listing_id] | {
                field: rng.choice(_FIELD_VALUES[field])
            }
        for index, listing_id in enumerate(rng.sample(sorted(listings), 3)):
            new_id = f"new-{day_index}-{index}"
            listings[new_id] = listings.pop(listing_id) | {"id": new_id}
        sample_fraction = 0.4 if day_index == 3 else 0.9
        snapshot = [row for row in listings.values() if rng.random() < sample_fraction]
        snapshot += rng.choices(snapshot, k=5) + [dict.fromkeys(BREWERIES.fields)] * 2
        snapshot += [
            _generate_listing(rng, rng.choice([*_IDS[:3], None])) for _ in range(12)
        ]
        rows += [row | {"process_date": day} for row in snapshot]
    rng.shuffle(rows)
    return rows


def _generate_page(
    rng: random.Random, size: int, phone_key: str = "phone", extras: bool = False
) -> list:
    records = []
    for _ in range(size):
        record = _generate_listing(rng, rng.choice([*_IDS, None]))
        record |= {
            name: rng.choice(_RAW_COORDINATES) for name in ("latitude", "longitude")
        }
        record["postal_code"] = rng.choice(
            ["007", 7, 1.5, False, ["a"], {"b": None}, 'a"\\u00e9']
        )
        record[phone_key] = record.pop("phone")
        if extras:
            record |= {
                key: rng.choice(values) for key, values in _EXTRA_FIELD_VALUES.items()
            }
        keep_probability = rng.choice([1, 1, 0.7, 0])
        records.append(
            {
                key: value
                for key, value in record.items()
                if rng.random() < keep_probability
            }
        )
    return records


def _generate_bronze_lines(rng: random.Random) -> list[dict]:
    rows = []
    for day_index, day in enumerate(BRONZE_DATES):
        for feed_id in range(4):
            phone_key = "Phone" if day_index == 1 else "phone"
            pages = [
                _generate_page(rng, rng.randint(1, 7), phone_key, day_index >= 2)
                for _ in range(2)
            ]
            lines = [json.dumps(page, ensure_ascii=False) for page in pages]
            lines = (lines + lines[:1] if feed_id != day_index else []) + rng.sample(
                _INVALID_PAGES, 4
            )
            rng.shuffle(lines)
            rows += [
                {
                    "feed_id": feed_id,
                    "extract_date": day,
                    "line_no": 2 * index + 1,
                    "line": line,
                }
                for index, line in enumerate(lines)
            ]
    return rows


def _generate_responses(rng: random.Random) -> tuple[list[dict], list[dict]]:
    totals = [1, 50, 51, "120", 151, 240, 240, 0, -3, None, "many", 100.5]
    meta, pages = [], []

    def append_attempts(
        rows: list[dict], request: dict, default_body: str, invalid_bodies: list[str]
    ) -> None:
        for attempt in rng.choice([[1], [1], [1, 2], [2, 3], [1, 2, 3], [1, 2], []]):
            requested_at = BEFORE_DST_CHANGE + timedelta(
                seconds=rng.choice([0, 0.5, 1, 4, 600, 3604])
            )
            row = request | {
                "attempt": attempt,
                "status": rng.choice([200] * 12 + [429, 500, None]),
                "body": (
                    default_body
                    if rng.random() < 0.85
                    else rng.choice([*invalid_bodies, None])
                ),
                "elapsed_ms": rng.choice([None, 0, 499, 500, rng.randrange(2000)]),
                "requested_at": requested_at,
                "logged_at": requested_at + timedelta(hours=rng.randrange(30)),
            }
            rows += [row] * rng.choice([1, 1, 2])

    for day in API_DATES:
        for feed_id in range(24):
            extract_key = {"feed_id": feed_id, "extract_date": day}
            meta_body = json.dumps({"total": rng.choice(totals)})
            append_attempts(
                meta,
                extract_key,
                meta_body,
                ["{}", "[1]", '{"total": 9} x', '{"total": 9'],
            )
            for page in range(0, 6):
                records = _generate_page(rng, rng.randint(1, 3), extras=True)
                body = json.dumps(records, indent=rng.choice([None, 1, "\t"]))
                append_attempts(
                    pages,
                    extract_key | {"page": page},
                    body,
                    ["[]"] * 6 + _INVALID_PAGES,
                )
    rng.shuffle(pages)
    return meta, pages
