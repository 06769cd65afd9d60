"""Required-column validation. Names are case-sensitive; types and extra columns are ignored."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Error message prefixes. Callers and log alerts match on these exact strings.
RAW_ERROR_MESSAGE = "Missing columns in input data"
AGGREGATION_ERROR_MESSAGE = "Missing required columns for aggregation"


class MissingColumnsError(ValueError):
    """Raised when the input lacks required columns, all of which are listed in ``missing``."""

    def __init__(self, message: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"{message}: {', '.join(self.missing)}")


def require_names(
    present: Iterable[str], required: Iterable[str], message: str = RAW_ERROR_MESSAGE
) -> None:
    """Raise :class:`MissingColumnsError` unless every required name is present."""
    missing = set(required).difference(present)
    if missing:
        raise MissingColumnsError(message, missing)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Validate that raw input has the required columns and return it unchanged."""
    require_names(df.columns, required)
    return df


def require_aggregation_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Validate that a snapshot has the grouping and date columns and return it unchanged."""
    require_names(df.columns, required, AGGREGATION_ERROR_MESSAGE)
    return df
