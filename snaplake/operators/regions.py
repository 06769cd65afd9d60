"""Cluster points into compact regions using spherical k-means.

Centroids are first fitted to a grid summary of bounded size, so only a few passes over the
full dataset are needed. Sums use decimal arithmetic, so the result does not depend on how the
rows are partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.geo import (
    AXES,
    COORDINATE_COLUMNS,
    chord_length,
    to_unit_vector,
)
from snaplake.sources.files import staged

# Number of cells along the bounding box's longest axis. A sphere intersects at most 6 * 65 ** 2 cells.
_SUMMARY_GRID_RESOLUTION = 64
_MAX_SUMMARY_ITERATIONS = 300


def cluster_into_regions(
    points: DataFrame, count: int = 32, tolerance_km: float = 10.0
) -> DataFrame:
    """Assign each point the ``region`` and coordinates of its nearest centroid.

    Produces ``count`` non-empty regions, or one per distinct location if there are fewer. Each
    centroid is within ``tolerance_km`` of the mean direction of its points.
    """
    points = staged(
        points.withColumns(to_unit_vector(*map(F.col, COORDINATE_COLUMNS))).select(
            "id", *AXES
        )
    )
    centroids = _initialize_centroids(points, count)
    while len(centroids):
        assignments = _assign_to_centroids(points, centroids)
        region_sums = (
            assignments.groupBy("region")
            .agg(*_vector_sum())
            .orderBy("region")
            .collect()
        )
        centroids = centroids[[row.region for row in region_sums]]
        farthest_points = _find_farthest_points(assignments, count - len(centroids))
        if len(farthest_points):
            centroids = np.vstack([centroids, farthest_points])
            continue
        new_centroids = _normalize_vectors(_to_vector_array(region_sums), centroids)
        if np.linalg.norm(new_centroids - centroids, axis=1).max() <= chord_length(
            tolerance_km
        ):
            break
        centroids = new_centroids

    x, y, z = centroids.T
    latitudes = np.degrees(np.arctan2(z, np.hypot(x, y)))
    longitudes = np.degrees(np.arctan2(y, x))
    return _assign_to_centroids(points, centroids).select(
        "id",
        "region",
        F.get(_double_array_literal(latitudes), F.col("region")).alias(
            "centre_latitude"
        ),
        F.get(_double_array_literal(longitudes), F.col("region")).alias(
            "centre_longitude"
        ),
    )


def _initialize_centroids(points: DataFrame, count: int) -> np.ndarray:
    """Run weighted k-means++ and Lloyd iterations on the non-empty cells of the summary grid."""
    extent = points.agg(
        F.greatest(*[F.max(axis) - F.min(axis) for axis in AXES])
    ).first()[0]
    if extent is None:
        return np.empty((0, 3))
    cell_size = max(extent, 1e-9) / _SUMMARY_GRID_RESOLUTION
    cell_keys = [
        F.floor(F.col(axis) / cell_size).alias(f"cell_{axis}") for axis in AXES
    ]
    cell_sums = _to_vector_array(
        sorted(points.groupBy(*cell_keys).agg(*_vector_sum()).collect())
    )
    weights = np.linalg.norm(cell_sums, axis=1)
    cell_vectors = cell_sums / weights[:, None]

    rng = np.random.default_rng(0)
    seeds = []
    min_sq_dists = np.ones(len(cell_vectors))
    while len(seeds) < count and min_sq_dists.any():
        seeds.append(
            cell_vectors[
                rng.choice(
                    len(cell_vectors),
                    p=weights * min_sq_dists / (weights @ min_sq_dists),
                )
            ]
        )
        sq_dists = ((cell_vectors - seeds[-1]) ** 2).sum(axis=1)
        min_sq_dists = (
            np.minimum(min_sq_dists, sq_dists) if len(seeds) > 1 else sq_dists
        )

    centroids = np.array(seeds)
    for _ in range(_MAX_SUMMARY_ITERATIONS):
        region_sums = np.zeros_like(centroids)
        np.add.at(region_sums, (cell_vectors @ centroids.T).argmax(axis=1), cell_sums)
        centroids, previous_centroids = (
            _normalize_vectors(region_sums, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return centroids


def _assign_to_centroids(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``region`` and the squared distance to it as ``gap``."""
    # Build a single SQL expression, which compiles to straight-line code.
    candidates = ["named_struct('gap', double('inf'), 'region', 0)"] * 2
    for region, centroid in enumerate(centroids.tolist()):
        sq_dist_sql = " + ".join(
            f"pow({axis} - {value!r}D, 2)" for axis, value in zip(AXES, centroid)
        )
        candidates.append(f"named_struct('gap', {sq_dist_sql}, 'region', {region})")
    return points.select(
        "*", F.inline(F.array(F.expr(f"least({', '.join(candidates)})")))
    )


def _find_farthest_points(assignments: DataFrame, count: int) -> np.ndarray:
    """Return up to ``count`` locations farthest from their centroids, to seed missing regions."""
    if not count:
        return np.empty((0, 3))
    candidates = assignments.filter(F.col("gap") > 0).select("gap", *AXES).distinct()
    return _to_vector_array(
        candidates.orderBy(F.desc("gap"), *AXES).limit(count).collect()
    )


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _vector_sum() -> list[Column]:
    return [
        F.sum(F.col(axis).cast("decimal(15, 14)")).cast("double").alias(axis)
        for axis in AXES
    ]


def _to_vector_array(rows: list) -> np.ndarray:
    return np.array([[row[axis] for axis in AXES] for row in rows]).reshape(-1, 3)


def _double_array_literal(values: np.ndarray) -> Column:
    return F.lit(np.ascontiguousarray(values))
