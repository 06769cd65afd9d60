"""Daily snapshots of paginated JSON collections, built on Spark.

Pages are landed raw (Bronze), stored as typed, dated snapshots (Silver) and aggregated into
counts (Gold).
"""

from snaplake.collection import BREWERIES, Collection

__all__ = ["BREWERIES", "Collection"]
