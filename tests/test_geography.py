"""Compare proximity search and spatial clustering with brute-force reference results."""

import random

import numpy as np
import pytest

from snaplake.operators import proximity, regions
from snaplake.operators.components import connected_components
from snaplake.sources.inputs import create_small_df

POINT_SCHEMA = "id string, latitude double, longitude double"


def edge_case_points() -> list[tuple]:
    """Return points covering nested clusters, duplicates, the antimeridian, a pole, ties and outliers."""
    rng = random.Random(0)

    def sample_near(latitude, longitude, spread, count):
        return [
            (
                min(latitude + rng.uniform(-spread, spread), 90.0),
                (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    positions = (
        sample_near(48, 11, 0.05, 300)
        + sample_near(48, 11, 0.0005, 200)
        + [(48.001, 11.0)] * 20
    )
    positions += sample_near(-17, 180, 0.012, 60) + [
        (89.995, lon) for lon in (-170.0, 0.0, 95.0)
    ]
    positions += [(5.0, 20 + step / 256) for step in range(-2, 3)] + sample_near(
        0, 0, 80, 30
    )
    rng.shuffle(positions)
    return [(f"p{index:03}", *position) for index, position in enumerate(positions)]


def pairwise_distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the haversine distance matrix for two arrays of (latitude, longitude) rows."""
    sin_half_dlat, sin_half_dlon = (
        np.sin(np.radians(b[None, :, i] - a[:, None, i]) / 2) for i in (0, 1)
    )
    cos_lat_product = np.cos(np.radians(a[:, None, 0])) * np.cos(
        np.radians(b[None, :, 0])
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(1, sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
            )
        )
    )


def reference_components(edges: list[tuple], nodes) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def apart() -> np.ndarray:
    positions = np.array([point[1:] for point in edge_case_points()])
    distances = pairwise_distances_km(positions, positions)
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.mark.parametrize("max_direct", [proximity.MAX_DIRECT_COMPARISONS, 200])
def test_nearest_neighbours_match_brute_force(spark, apart, max_direct):
    result_df = proximity.find_nearest_neighbours(
        create_small_df(spark, edge_case_points(), POINT_SCHEMA), 2.0, max_direct
    )
    rows = result_df.orderBy("id").collect()
    for row, distances in zip(rows, apart, strict=True):
        count = int((distances <= 2).sum())
        assert row.neighbour_count == count
        assert row.nearest_id == (f"p{distances.argmin():03}" if count else None)
        assert row.distance_km == (pytest.approx(distances.min()) if count else None)


@pytest.mark.parametrize("max_direct", [proximity.MAX_DIRECT_COMPARISONS, 4])
def test_distance_clusters_match_brute_force(spark, apart, max_direct):
    result_df = proximity.cluster_by_distance(
        create_small_df(spark, edge_case_points(), POINT_SCHEMA), 0.5, max_direct
    )
    labels = reference_components(np.argwhere(apart <= 0.5).tolist(), range(len(apart)))
    sizes = np.bincount(list(labels.values()))
    assert [tuple(row) for row in result_df.orderBy("id").collect()] == [
        (f"p{point:03}", f"p{label:03}", sizes[label])
        for point, label in labels.items()
    ]


@pytest.mark.parametrize("tasks", [1, 8])
def test_connected_components_of_long_path_star_and_isolated_pairs(spark, tasks):
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(201, 300)]
    edges += [(400, 401), (401, 400), (500, 501), (501, 501)]
    result_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").repartition(tasks)
    )
    members = {}
    for node, component in result_df.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(101)],
        [*range(200, 300)],
        [400, 401],
        [500, 501],
    ]


@pytest.mark.parametrize(
    "points",
    [
        edge_case_points(),
        [(f"p{n}", 10.0 + n % 3, -180.0 + 360 * (n % 2)) for n in range(12)],
        [("far", -40.0, 100.0)] + [(f"p{n}", 48 + n * 1e-7, 11.0) for n in range(40)],
    ],
    ids=["scattered", "few positions", "one tight crowd"],
)
def test_region_clustering_converges_and_is_deterministic(spark, points):
    df = create_small_df(spark, points, POINT_SCHEMA)
    rows = regions.cluster_into_regions(df).orderBy("id").collect()
    positions = np.array([point[1:] for point in sorted(points)])
    region_ids = np.array([row.region for row in rows])
    centroids = np.array(
        [centroid for _, *centroid in sorted({tuple(row)[1:] for row in rows})]
    )
    assert (
        len(centroids)
        == min(32, len(np.unique(positions, axis=0)))
        == region_ids.max() + 1
    )

    distances = pairwise_distances_km(positions, centroids)
    assert (
        distances[np.arange(len(rows)), region_ids] <= distances.min(axis=1) + 1e-6
    ).all()
    lat, lon = np.radians(positions).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    for region_id, centroid in enumerate(centroids):
        x, y, z = vectors[region_ids == region_id].sum(axis=0)
        mean = np.degrees([[np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]])
        assert pairwise_distances_km(mean, centroid[None]) <= 10

    assert (
        regions.cluster_into_regions(df.repartition(5)).orderBy("id").collect() == rows
    )
