"""Exact nearest-neighbour search and clustering by great-circle distance.

Points with identical coordinates are first merged into one site, so duplicates add no search cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.geo import COORDINATE_COLUMNS, chord_length, to_unit_vector
from snaplake.operators.components import assign_clusters
from snaplake.operators.grid import (
    MAX_DIRECT_COMPARISONS,
    DISTANCE_TOLERANCE,
    SpatialGrid,
    collect_cell_sites,
    chord_distance,
    site_distance_km,
)
from snaplake.operators.ranking import top_n_per_group
from snaplake.operators.skew import lookup_join
from snaplake.sources.files import staged


def find_nearest_neighbours(
    points: DataFrame,
    radius_km: float = 2.0,
    max_direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Count each point's neighbours within the radius and find the nearest (lowest id on ties)."""
    points = staged(points)
    lowest_ids = (
        top_n_per_group(points, COORDINATE_COLUMNS, [F.asc("id")], 2)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("second_id"))
    )
    sites = staged(
        _build_sites(points.withColumn("label", F.lit(0))).join(
            lowest_ids, COORDINATE_COLUMNS
        )
    )
    neighbour_stats = _summarize_neighbours(
        SpatialGrid(sites, radius_km, max_direct_comparisons)
    ).join(sites, COORDINATE_COLUMNS)

    first_id = F.col("first_id")
    second_id = F.col("second_id")
    colocated_neighbour = _neighbour_struct(
        F.lit(0.0), F.when(F.col("id") == first_id, second_id).otherwise(first_id)
    )
    nearest = F.least("closest", F.when(F.col("weight") > 1, colocated_neighbour))
    return lookup_join(points, neighbour_stats, COORDINATE_COLUMNS).select(
        "id",
        (F.col("in_range") - 1).alias("neighbour_count"),
        nearest["id"].alias("nearest_id"),
        nearest["km"].alias("distance_km"),
    )


def cluster_by_distance(
    points: DataFrame,
    radius_km: float = 0.5,
    max_direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Cluster points into connected components, linking those at most ``radius_km`` apart.

    Graph nodes are blocks half a radius wide. All points in a block are within range of each
    other, so the graph scales with the area covered rather than the number of points.
    """
    points = staged(points.withColumn("label", _block_id(radius_km)))
    grid = SpatialGrid(staged(_build_sites(points)), radius_km, max_direct_comparisons)
    pairs, site_cells = grid.cell_pairs(_drop_linked_blocks)
    direct_pairs = pairs.filter("not wholesale")
    bulk_pairs = pairs.filter("wholesale")
    # A bulk ("wholesale") pair connects all sites in both cells via each cell's lowest block id.
    anchors = bulk_pairs.select(
        F.col("cell_a").alias("cell"), F.col("a.label").alias("anchor")
    )
    edges = (
        grid.site_pairs(
            direct_pairs, collect_cell_sites(site_cells, direct_pairs, "label")
        )
        .select("site.label", "other.label")
        .union(bulk_pairs.select("a.label", "b.label"))
        .union(
            lookup_join(site_cells, anchors.distinct(), ["cell"]).select(
                "anchor", "label"
            )
        )
        .toDF("a", "b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return assign_clusters(points.select("id", F.col("label").alias("node")), edges)


def _build_sites(points: DataFrame) -> DataFrame:
    sites = points.groupBy(*COORDINATE_COLUMNS, "label").agg(
        F.count("*").alias("weight")
    )
    return sites.withColumns(to_unit_vector(*map(F.col, COORDINATE_COLUMNS)))


def _summarize_neighbours(grid: SpatialGrid) -> DataFrame:
    """Count the points ``in_range`` of each site, including its own, and find the ``closest``.

    Only points at other sites are candidates for ``closest``.
    """
    pairs, site_cells = grid.cell_pairs(_mark_nearest_candidates)
    direct_pairs = pairs.filter("not wholesale")
    sites_by_cell = collect_cell_sites(site_cells, direct_pairs, "weight", "first_id")
    site_coords = [F.col("site")[name].alias(name) for name in COORDINATE_COLUMNS]

    bulk_by_cell = pairs.filter("wholesale").groupBy(F.col("cell_a").alias("cell"))
    bulk_counts = lookup_join(
        site_cells, bulk_by_cell.agg(F.sum("b.weight").alias("in_range")), ["cell"]
    )
    direct_counts = grid.site_pairs(direct_pairs, sites_by_cell).groupBy(*site_coords)
    direct_counts = direct_counts.agg(F.sum("other.weight").alias("in_range"))
    candidates = (
        grid.site_pairs(
            direct_pairs.filter("may_hold_nearest"), _with_site_bounds(sites_by_cell)
        )
        .filter(F.col("apart") <= _add_tolerance(F.least("bound", "site.bound")))
        .filter(F.col("site") != F.col("other"))
        .select(
            *site_coords,
            _neighbour_struct(site_distance_km(), F.col("other.first_id")).alias(
                "closest"
            ),
        )
    )
    return (
        bulk_counts.select(*COORDINATE_COLUMNS, "in_range")
        .unionByName(direct_counts)
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.sum("in_range").alias("in_range"), F.min("closest").alias("closest"))
    )


def _mark_nearest_candidates(pairs: DataFrame) -> DataFrame:
    """Flag cell pairs that may contain a nearest neighbour and clear their ``wholesale`` flag.

    ``bound`` limits the search distance for all sites in a cell. It is the smallest maximum
    distance to any paired cell that contains another site.
    """
    has_other_site = (F.col("cell_a") != F.col("cell_b")) | (F.col("a.sites") > 1)
    upper_bound = F.min(F.when(has_other_site, F.col("far"))).over(
        Window.partitionBy("cell_a")
    )
    return (
        pairs.withColumn("bound", upper_bound)
        .withColumn(
            "may_hold_nearest",
            has_other_site & (F.col("near") <= _add_tolerance(F.col("bound"))),
        )
        .withColumn("wholesale", F.col("wholesale") & ~F.col("may_hold_nearest"))
    )


def _with_site_bounds(sites_by_cell: DataFrame) -> DataFrame:
    """Add a tighter ``bound`` to each site: the minimum distance to nearby entries in ``sites``."""

    def with_bound(site: Column, index: Column) -> Column:
        nearby_sites = [F.get("sites", index + offset) for offset in (-2, -1, 1, 2)]
        return site.withField(
            "bound", F.least(*[chord_distance(site, other) for other in nearby_sites])
        )

    return sites_by_cell.withColumn("sites", F.transform("sites", with_bound))


def _add_tolerance(distance: Column) -> Column:
    return distance * (1 + DISTANCE_TOLERANCE) + 1e-15


def _neighbour_struct(distance_km: Column, neighbour_id: Column) -> Column:
    return F.struct(distance_km.alias("km"), neighbour_id.alias("id"))


def _block_id(radius_km: float) -> Column:
    """Return the integer id of the cube, half a radius wide, containing a point's unit vector."""
    block_size = chord_length(radius_km) / 2
    blocks_per_axis = 2 * int(1 / block_size) + 3
    if blocks_per_axis**3 >= 2**63:
        raise ValueError(f"A radius of {radius_km} km is too small")
    x, y, z = (
        F.floor(axis / block_size)
        for axis in to_unit_vector(*map(F.col, COORDINATE_COLUMNS)).values()
    )
    return (x * blocks_per_axis + y) * blocks_per_axis + z


def _drop_linked_blocks(pairs: DataFrame) -> DataFrame:
    """Drop cell pairs that could only add an edge between blocks that are already connected."""
    block_a = F.col("a.label")
    block_b = F.col("b.label")
    both_single_block = (block_a == F.col("a.last_label")) & (
        block_b == F.col("b.last_label")
    )
    is_linked = F.bool_or("wholesale").over(Window.partitionBy(block_a, block_b))
    is_redundant = (
        both_single_block & ~F.col("wholesale") & (is_linked | (block_a == block_b))
    )
    return pairs.withColumn("redundant", is_redundant).filter("not redundant")
