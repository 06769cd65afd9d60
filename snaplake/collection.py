"""Collection configuration for the jobs, and the preset for the brewery directory."""

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, StringType, StructField, StructType


@dataclass(frozen=True)
class Collection:
    """Configuration for a paginated JSON collection.

    ``schema`` declares the required record fields. Gold counts rows grouped by ``count_by`` and
    sorts by its last column, descending. ``default_base_url`` is used for feeds without a host.
    """

    schema: StructType
    count_by: tuple[str, ...]
    id_field: str = "id"
    endpoint: str = "/v1/records"
    page_size: int = 50
    default_base_url: str = "https://api.directory.example"

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError(f"page_size must be positive, not {self.page_size}")
        if not self.count_by:
            raise ValueError("count_by must name at least one column")

    @property
    def fields(self) -> list[str]:
        """The names of the required record fields, in schema order."""
        return self.schema.fieldNames()


# The 16 fields of a directory listing, in table column order.
LISTING_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("address_1", StringType()),
        StructField("address_2", StringType()),
        StructField("address_3", StringType()),
        StructField("brewery_type", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("name", StringType()),
        StructField("phone", StringType()),
        StructField("postal_code", StringType()),
        StructField("state", StringType()),
        StructField("state_province", StringType()),
        StructField("street", StringType()),
        StructField("website_url", StringType()),
    ]
)

BREWERIES = Collection(
    schema=LISTING_SCHEMA,
    count_by=("brewery_type", "country"),
    endpoint="/v1/breweries",
)
