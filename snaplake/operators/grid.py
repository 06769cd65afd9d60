"""Fixed-radius neighbour search that avoids all-pairs comparisons in dense areas.

A site is a distinct position. Sites are binned in a grid over their unit vectors, and cell pairs
are classified by their bounding boxes: a pair out of range is pruned, one entirely in range is
handled in bulk, a small one is compared site by site, and any other is subdivided into finer
cells (Gray and Moore, "'N-body' problems in statistical learning", 2000). Only dense areas
reach the finer levels.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.geo import AXES, COORDINATE_COLUMNS, chord_length, haversine_km
from snaplake.operators.skew import lookup_join, force_repartition
from snaplake.sources.files import staged

# A cell pair is compared site by site once that takes at most this many comparisons.
MAX_DIRECT_COMPARISONS = 50_000
# Relative tolerance so floating-point error in bounding boxes cannot misclassify a borderline pair.
DISTANCE_TOLERANCE = 1e-7

_ROOT_CELL_SIZE_RADII = 4
_REFINEMENT_FACTOR = 4
# Cells at this level are under a micrometre wide, so they hold only a few sites.
_MAX_LEVEL = 17


@dataclass(frozen=True)
class SpatialGrid:
    """Multi-level grid index for radius searches over staged ``sites``.

    Each site has a position, its unit vector, a ``weight`` and a ``label``. Cell pairs are
    ordered, so each appears in both directions. ``cell_a`` and ``cell_b`` hold the cell keys,
    and the structs ``a`` and ``b`` hold the cell statistics.
    """

    sites: DataFrame
    radius_km: float
    max_direct: int = MAX_DIRECT_COMPARISONS

    def cell_pairs(
        self, adjust_pairs: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the resolved cell pairs and each site's ``cell`` at every level.

        A resolved pair is either entirely in range (``wholesale``) or small enough to compare
        directly. ``adjust_pairs`` receives each level's in-range pairs, with the minimum and
        maximum distance between their bounding boxes in ``near`` and ``far``. It may drop pairs
        or set ``wholesale`` to false.
        """
        is_small = F.col("a.sites").cast("double") * F.col("b.sites") <= self.max_direct
        resolved, pairs = [], self._top_pairs()
        for level in range(_MAX_LEVEL + 1):
            in_range = pairs.withColumns(_bounding_box_distances()).filter(
                F.col("near") <= self._outer
            )
            adjusted = adjust_pairs(
                in_range.withColumn("wholesale", F.col("far") <= self._inner)
            )
            is_resolved = F.col("wholesale") | is_small | F.lit(level == _MAX_LEVEL)
            cell_stats = {
                side: F.struct(f"{side}.weight", f"{side}.label") for side in "ab"
            }
            classified = staged(
                adjusted.withColumn("done", is_resolved).withColumns(cell_stats)
            )
            resolved.append(classified.filter("done"))
            unresolved = classified.filter("not done")
            if unresolved.isEmpty():
                break
            pairs = self._child_pairs(unresolved, level + 1)
        cells = F.explode(F.array(*map(self._cell, range(len(resolved)))))
        return reduce(DataFrame.unionByName, resolved), self.sites.withColumn(
            "cell", cells
        )

    def site_pairs(self, direct_pairs: DataFrame, cell_sites: DataFrame) -> DataFrame:
        """Expand small cell pairs into in-range ``site``/``other`` pairs with chord distance ``apart``."""
        joined = direct_pairs.join(cell_sites.toDF("cell_a", "sites_a"), "cell_a")
        joined = joined.join(cell_sites.toDF("cell_b", "sites_b"), "cell_b")
        distance = F.col("apart")
        passes_exact_check = (distance <= self._outer) & (
            site_distance_km() <= self.radius_km
        )
        return (
            force_repartition(joined, "cell_a", "cell_b")
            .withColumn("site", F.explode("sites_a"))
            .withColumn("other", F.explode("sites_b"))
            .withColumn("apart", chord_distance(F.col("site"), F.col("other")))
            .filter((distance <= self._inner) | passes_exact_check)
        )

    @property
    def _inner(self) -> float:
        return chord_length(self.radius_km) * (1 - DISTANCE_TOLERANCE)

    @property
    def _outer(self) -> float:
        return chord_length(self.radius_km) * (1 + DISTANCE_TOLERANCE)

    def _side(self, level: int) -> float:
        return (
            chord_length(self.radius_km)
            * _ROOT_CELL_SIZE_RADII
            / _REFINEMENT_FACTOR**level
        )

    def _cell(self, level: int) -> Column:
        indices = [
            F.floor(F.col(axis) / self._side(level)).alias(axis) for axis in AXES
        ]
        return F.struct(F.lit(level).alias("level"), *indices)

    def _cells(self, level: int) -> DataFrame:
        cell_stats = F.struct(
            F.count("*").alias("sites"),
            F.sum("weight").alias("weight"),
            F.min("label").alias("label"),
            F.max("label").alias("last_label"),
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        )
        keys = self._cell(level - 1).alias("parent"), self._cell(level).alias("cell")
        return staged(self.sites.groupBy(*keys).agg(cell_stats.alias("box")))

    def _top_pairs(self) -> DataFrame:
        """Pair each top-level cell with itself and the neighbours in range of its bounding box."""
        cells = self._cells(0).drop("parent")
        pairs = cells.toDF("cell_a", "a")
        for axis in AXES:
            min_index = F.floor((F.col(f"a.low_{axis}") - self._outer) / self._side(0))
            max_index = F.floor((F.col(f"a.high_{axis}") + self._outer) / self._side(0))
            pairs = pairs.withColumn(axis, F.explode(F.sequence(min_index, max_index)))
        neighbour_cell = F.struct(F.lit(0).alias("level"), *AXES).alias("cell_b")
        return pairs.select("cell_a", "a", neighbour_cell).join(
            cells.toDF("cell_b", "b"), "cell_b"
        )

    def _child_pairs(self, pairs: DataFrame, level: int) -> DataFrame:
        cells = self._cells(level)
        parent_pairs = pairs.select("cell_a", "cell_b").toDF("parent_a", "parent_b")
        return (
            force_repartition(parent_pairs, "parent_a")
            .join(cells.toDF("parent_a", "cell_a", "a"), "parent_a")
            .join(cells.toDF("parent_b", "cell_b", "b"), "parent_b")
            .drop("parent_a", "parent_b")
        )


def collect_cell_sites(
    binned_sites: DataFrame, direct_pairs: DataFrame, *columns: str
) -> DataFrame:
    """Collect sorted ``sites`` per cell, only for cells in small pairs so the arrays stay bounded."""
    direct_cells = direct_pairs.select(
        F.explode(F.array("cell_a", "cell_b")).alias("cell")
    ).distinct()
    sites = F.sort_array(F.collect_list(F.struct(*COORDINATE_COLUMNS, *AXES, *columns)))
    return staged(
        lookup_join(binned_sites, direct_cells, ["cell"])
        .groupBy("cell")
        .agg(sites.alias("sites"))
    )


def chord_distance(site: Column, other: Column) -> Column:
    """Return the Euclidean distance between the unit vectors of two sites."""
    return _euclidean_norm([site[axis] - other[axis] for axis in AXES])


def site_distance_km() -> Column:
    """Return the great-circle distance in km between the ``site`` and ``other`` columns."""
    return haversine_km(
        *[
            F.col(side)[name]
            for side in ("site", "other")
            for name in COORDINATE_COLUMNS
        ]
    )


def _bounding_box_distances() -> dict[str, Column]:
    gaps, spans = [], []
    for axis in AXES:
        gap_ab = F.col(f"a.low_{axis}") - F.col(f"b.high_{axis}")
        gap_ba = F.col(f"b.low_{axis}") - F.col(f"a.high_{axis}")
        gaps.append(F.greatest(gap_ab, gap_ba, F.lit(0.0)))
        spans.append(F.least(gap_ab, gap_ba))
    return {"near": _euclidean_norm(gaps), "far": _euclidean_norm(spans)}


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
