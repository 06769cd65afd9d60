"""Helpers for column references and exact integer arithmetic."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def sortable_struct(column_names: Iterable[str], *leading_cols: Column) -> Column:
    """Build a struct of the named columns that sorts field by field with nulls last."""
    fields = [
        field
        for name in column_names
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return F.struct(*leading_cols, *fields)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide a non-negative value without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up, returning 0 unless ``dividend`` is positive."""
    return F.when(dividend > 0, floor_div(dividend - 1, divisor) + 1).otherwise(0)


def join_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, F.lit(name)) for name, condition in conditions]
    )
