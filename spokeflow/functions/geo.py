"""Great-circle distances and a spatial grid index that turns radius searches into equi-joins.

The grid divides 3D space into cubic cells instead of tiling a map projection. It therefore needs
no special handling for the poles or the date line, and the cell size is the same everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
# A cell with more distinct positions than this is too dense for an all-pairs comparison.
DENSITY_THRESHOLD = 512
# A power of two, so that the cells of each grid level nest exactly within the previous level's.
_WIDTH_SHRINK_FACTOR = 4
_POSITIONS_PER_CUBE = 16


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether the coordinates are in range and are not the (0, 0) placeholder."""
    in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return in_range & ((F.col(lat) != 0) | (F.col(lon) != 0))


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance, rounded to whole metres."""
    sin_lat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_lon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_lat**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_lon**2
    )
    metres = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.floor(metres + 0.5).cast("int")


def _grid_position(lat: str, lon: str, width_m: float, shift: float) -> list[Column]:
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    cos_lat = F.cos(lat_rad)
    axes = (cos_lat * F.cos(lon_rad), cos_lat * F.sin(lon_rad), F.sin(lat_rad))
    return [F.floor(axis * (EARTH_RADIUS_M / width_m) + shift) for axis in axes]


def grid_cell(lat: str, lon: str, width_m: float, shift: float = 0.0) -> Column:
    """Return a point's cell id. ``shift`` offsets the grid by that fraction of a cell width."""
    return F.xxhash64(*_grid_position(lat, lon, width_m, shift))


def cells_within_radius(
    lat: str, lon: str, width_m: float, shift: float, radius_m: int
) -> Column:
    """Return the ids of the coarse cells within ``radius_m`` of a point, including its own."""
    margin = (radius_m + 1) / width_m
    bounds = zip(
        *[_grid_position(lat, lon, width_m, shift + sign * margin) for sign in (-1, 1)]
    )
    return F.array_distinct(
        F.array(*[F.xxhash64(*corner) for corner in product(*bounds)])
    )


def _cube_width(radius_m: int) -> int:
    return 2 * (radius_m + 1)


def compute_cube_widths(
    points: DataFrame, radius_m: int, density_threshold: int = DENSITY_THRESHOLD
) -> list[float]:
    """Compute decreasing cell widths for a coarse-to-fine search of ``points`` (lat, lon).

    Returns an empty list if no cell exceeds ``density_threshold``. Refinement stops once cells
    contain few positions or are too small for whole-metre distances to distinguish them.
    """
    positions = points.toDF("lat", "lon").distinct()

    def has_dense_cell(width: float, max_positions: int) -> bool:
        cell_counts = positions.groupBy(grid_cell("lat", "lon", width)).count()
        return not cell_counts.filter(F.col("count") > max_positions).isEmpty()

    if not has_dense_cell(_cube_width(radius_m), density_threshold):
        return []
    widths = [_cube_width(radius_m) / _WIDTH_SHRINK_FACTOR]
    while widths[-1] > 1 and has_dense_cell(widths[-1], _POSITIONS_PER_CUBE):
        widths.append(widths[-1] / _WIDTH_SHRINK_FACTOR)
    return widths


def join_nearby(
    left: DataFrame,
    left_point: tuple[str, str],
    right: DataFrame,
    right_point: tuple[str, str],
    on: str,
    radius_m: int,
) -> DataFrame:
    """Join rows that share the key ``on`` and are within ``radius_m``, adding ``distance_m``.

    Cells are slightly wider than the search diameter, so the search area fits in the eight cells
    around the grid corner nearest to its centre. Only rows in those cells are compared.
    """
    width_m = _cube_width(radius_m)
    corner = dict(zip(("x", "y", "z"), _grid_position(*left_point, width_m, -0.5)))
    cell_ids = [
        F.xxhash64(*[F.col(axis) + offset for axis, offset in zip(corner, offsets)])
        for offsets in product((0, 1), repeat=3)
    ]
    left_cells = left.withColumns(corner).withColumn(
        "cube", F.explode(F.array(*cell_ids))
    )
    right_cells = right.withColumn("cube", grid_cell(*right_point, width_m))
    return (
        left_cells.join(right_cells, [on, "cube"])
        .drop("cube", *corner)
        .withColumn("distance_m", distance_m(*left_point, *right_point))
        .filter(F.col("distance_m") <= radius_m)
    )


def join_nearest_candidates(
    left: DataFrame,
    left_point: tuple[str, str],
    right: DataFrame,
    right_point: tuple[str, str],
    on: str,
    radius_m: int,
    widths: Sequence[float],
) -> DataFrame:
    """Return a subset of :func:`join_nearby` with all nearest matches of each distinct left row.

    The search starts with one representative right row per cell at the first of ``widths``. A cell
    is expanded into its child cells, and finally its rows, only if it could contain a row at least
    as close as the best match so far. This pruning avoids cross joining two dense clusters.
    """
    if not widths:
        return join_nearby(left, left_point, right, right_point, on, radius_m)

    def with_cell_id(df: DataFrame, column: str, width: float) -> DataFrame:
        return df.withColumn(column, grid_cell(*right_point, width))

    def pick_cell_points(width: float) -> DataFrame:
        by_cell = with_cell_id(right, "inner", width).groupBy(on, "inner")
        return by_cell.agg(F.min(F.struct(*right_point)).alias("at")).select(
            on, "inner", "at.*"
        )

    def margin(width: float) -> int:
        """Return the cell diagonal plus one metre to allow for rounding two distances."""
        return math.ceil(width * math.sqrt(3)) + 1

    distance = F.col("distance_m")
    search_m = radius_m + margin(widths[0])
    best_m = F.least(
        F.min(distance).over(Window.partitionBy(*left.columns)), F.lit(radius_m)
    )
    pairs = join_nearby(
        left, left_point, pick_cell_points(widths[0]), right_point, on, search_m
    )
    for width, children in zip(widths, [*map(pick_cell_points, widths[1:]), right]):
        candidates = pairs.withColumn(
            "opens", distance - margin(width) <= best_m
        ).filter("opens")
        pairs = (
            candidates.select(*left.columns, F.col("inner").alias("outer"))
            .join(with_cell_id(children, "outer", width), [on, "outer"])
            .withColumn("distance_m", distance_m(*left_point, *right_point))
        )
    return pairs.filter(distance <= radius_m).drop("outer")
