"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from snaplake.sources.inputs import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, unusual whitespace, long text, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "ÉCOLE\u00a0école İ 😀 \x1c x\x85y \x00"),
        (905, "  12 34\r\n\r\n56 ... "),
        (906, generate_text(906, 60_000)),
        (907, generate_text(907, 70)),
        (907, generate_text(907, 70)),
        (908, generate_text(908, 60)),
        (908, generate_text(909, 65)),
        (None, generate_text(910, 55)),
        (None, None),
        (911, "again " * 200),
    ]


def texts(spark: SparkSession, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    return create_small_df(spark, rows, TEXT_SCHEMA).repartition(num_partitions)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from (id, text) rows, adding metadata columns that include some nulls."""
    document_rows = [
        (
            doc_id,
            text,
            None if n % 5 == 4 else "xx",
            [None, "a", "b"][n % 3],
            len(text or ""),
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    return create_small_df(spark, document_rows, DOCUMENT_SCHEMA)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@contextmanager
def settings(spark: SparkSession, **values) -> Iterator[None]:
    """Set ``spark.sql.*`` config values within the block, and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(f"spark.sql.{name}")


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of the DataFrames written within the block."""
    plans = []
    original_write = type(spark.range(0)).write

    def capture_plan(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(capture_plan))
        yield plans
