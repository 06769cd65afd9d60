import pytest

from snaplake import BREWERIES
from snaplake.operators.column_check import require_aggregation_columns, require_columns
from snaplake.sources.inputs import create_small_df
from tests.builders import make_listings, record

AGGREGATION_COLUMNS = ["brewery_type", "country", "process_date"]


def test_accepts_required_columns_with_extra_column(spark):
    df = make_listings(spark, [record("a", brewery_type="micro")])
    assert require_columns(df, BREWERIES.fields) is df


def test_error_lists_all_missing_columns(spark):
    df = make_listings(spark, [record("a")]).select("brewery_type", "country", "id")
    with pytest.raises(ValueError, match="Missing columns") as exc_info:
        require_columns(df, BREWERIES.fields)
    assert len(exc_info.value.missing) == 13
    assert all(name in str(exc_info.value) for name in exc_info.value.missing)


def test_column_names_are_case_sensitive(spark):
    df = make_listings(spark, [record("a")]).withColumnRenamed("phone", "Phone")
    with pytest.raises(ValueError, match=": phone$"):
        require_columns(df, BREWERIES.fields)


def test_aggregation_check_ignores_column_types(spark):
    ddl = "brewery_type string, country string, process_date string"
    df = create_small_df(spark, [("micro", "Ay", "2025-07-01")], ddl)
    assert require_aggregation_columns(df, AGGREGATION_COLUMNS) is df


def test_aggregation_check_requires_process_date(spark):
    df = create_small_df(
        spark, [("micro", "Ay")], "brewery_type string, country string"
    )
    with pytest.raises(
        ValueError, match="Missing required columns for aggregation: process_date"
    ):
        require_aggregation_columns(df, AGGREGATION_COLUMNS)
