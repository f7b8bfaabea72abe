"""Find donor stations and plan truck transfers to cover morning shortages.

Both jobs avoid an all-pairs join in dense areas. The donor search narrows its candidates through
progressively smaller grid cubes. The planner sends each map tile only its own stations and those
near its border, and each tile looks up nearest open neighbours on demand.
"""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import (
    DENSITY_THRESHOLD,
    EARTH_RADIUS_M,
    cells_within_radius,
    compute_cube_widths,
    grid_cell,
    has_valid_coordinates,
    join_nearest_candidates,
)
from spokeflow.functions.ranking import sort_hash
from spokeflow.operators import transfer_tasks
from spokeflow.session import checkpoint, checkpoint_with_metrics, checkpoint_to_parquet

cloudpickle.register_pickle_by_value(transfer_tasks)

RADIUS_M = 1000
TILE_RADII = 32

# Along each of the three axes, a short route crosses a boundary in at most one of these four grids.
# So every route lies within a single tile in at least one of any four consecutive passes.
_TILE_SHIFTS = (0.0, 0.5, 0.25, 0.75)
_MIN_TILE_RADII = len(_TILE_SHIFTS)

_STATION_DAY = ["station_id", "base_date"]
_FROM_COORDINATES = ("from_lat", "from_lon")


def _join_valid_positions(balances: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the station-days with a non-zero balance and valid coordinates."""
    unbalanced = balances.filter(F.col("balance") != 0)
    return checkpoint(
        unbalanced.join(positions.filter(has_valid_coordinates()), "station_id")
    )


def find_nearest_donors(
    balances: DataFrame,
    positions: DataFrame,
    radius_m: int = RADIUS_M,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """For each shortage, find the nearest station within ``radius_m`` with a surplus on that date.

    Ties are broken by the smaller id. The donor columns are null if there is no match.
    """
    stations = _join_valid_positions(balances, positions)
    donors = (
        stations.filter(F.col("balance") > 0)
        .groupBy(
            "base_date", F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon")
        )
        .agg(
            F.min("station_id").alias("donor_id"),
            F.min_by("balance", "station_id").alias("donor_surplus"),
        )
    )
    shortages = stations.filter(F.col("balance") < 0)
    widths = compute_cube_widths(
        donors.select(*_FROM_COORDINATES), radius_m, density_threshold
    )
    nearest = (
        join_nearest_candidates(
            shortages,
            ("lat", "lon"),
            donors,
            _FROM_COORDINATES,
            "base_date",
            radius_m,
            widths,
        )
        .groupBy(sort_hash(*_STATION_DAY), *_STATION_DAY)
        .agg(
            F.min(F.struct("distance_m", "donor_id", "donor_surplus")).alias("nearest")
        )
    )
    return shortages.join(
        nearest.select(*_STATION_DAY, "nearest"), _STATION_DAY, "left"
    ).select(
        *_STATION_DAY,
        (-F.col("balance")).alias("shortage"),
        "nearest.donor_id",
        "nearest.donor_surplus",
        "nearest.distance_m",
    )


def plan_transfers(
    balances: DataFrame,
    positions: DataFrame,
    radius_m: int = RADIUS_M,
    tile_radii: int = TILE_RADII,
) -> DataFrame:
    """Plan each date's transfers from surplus to shortage stations at most ``radius_m`` apart.

    The result is identical to greedily serving all routes ordered by distance, ``from_id`` and
    ``to_id``, each moving as many bikes as possible. It is computed in passes over map tiles
    ``tile_radii`` radii wide. Each tile resolves the transfers that do not depend on other tiles,
    and unresolved border stations are deferred to the next pass, which uses a shifted grid.
    """
    if tile_radii < _MIN_TILE_RADII:
        raise ValueError(f"tiles must be at least {_MIN_TILE_RADII} radii wide")
    stations = _join_valid_positions(balances, positions)
    is_transfer = F.col("to_id").isNotNull()
    transfers = []
    for shift in cycle(_TILE_SHIFTS):
        pass_result = _run_tile_pass(
            stations, radius_m, tile_radii * (radius_m + 1), shift
        )
        pass_result, metrics = checkpoint_with_metrics(
            pass_result, left=F.count_if(~is_transfer)
        )
        transfers.append(pass_result.filter(is_transfer))
        if metrics["left"] == 0:
            break
        deferred = pass_result.filter(~is_transfer).select(
            F.col("from_id").alias("station_id"), "base_date", "bikes"
        )
        remaining_balance = F.signum("balance").cast("bigint") * F.col("bikes")
        stations = stations.join(deferred, _STATION_DAY)
        stations = checkpoint_to_parquet(
            stations.withColumn("balance", remaining_balance).drop("bikes")
        )
    return reduce(DataFrame.unionByName, transfers)


def evaluate_transfer_plan(transfers: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute how applying ``transfers`` beforehand would have changed each date's shortages.

    Bikes delivered to a station count as ``relieved_bikes`` up to its shortage. Bikes removed in
    excess of its surplus count as ``caused_bikes``. A missing balance is treated as 0.
    """
    endpoints = F.stack(F.lit(2), "from_id", -F.col("bikes"), "to_id", "bikes")
    stations = (
        transfers.select("base_date", endpoints.alias("station_id", "brought"))
        .unionByName(
            balances.select(*_STATION_DAY, "balance"), allowMissingColumns=True
        )
        .groupBy(*_STATION_DAY)
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in ("brought", "balance")]
        )
    )
    net_delivered, zero = F.col("brought"), F.lit(0)
    shortage_before = F.greatest(-F.col("balance"), zero)
    shortage_after = F.greatest(-F.col("balance") - net_delivered, zero)
    return stations.groupBy("base_date").agg(
        F.sum(F.greatest(net_delivered, zero)).alias("moved_bikes"),
        F.sum(shortage_before).alias("shortage_bikes"),
        F.sum(F.greatest(shortage_before - shortage_after, zero)).alias(
            "relieved_bikes"
        ),
        F.sum(F.greatest(shortage_after - shortage_before, zero)).alias("caused_bikes"),
        F.sum(shortage_after).alias("remaining_bikes"),
    )


def _run_tile_pass(
    stations: DataFrame, radius_m: int, tile_width_m: int, shift: float
) -> DataFrame:
    """Run one planning pass, giving each tile its own stations and those within ``radius_m``."""
    with_home_tile = stations.withColumn(
        "home", grid_cell("lat", "lon", tile_width_m, shift)
    )
    tiles = F.explode(cells_within_radius("lat", "lon", tile_width_m, shift, radius_m))
    by_tile = with_home_tile.withColumn("tile", tiles).groupBy("base_date", "tile")
    return by_tile.applyInArrow(
        lambda tile: transfer_tasks.plan_tile_transfers(tile, radius_m, EARTH_RADIUS_M),
        "base_date date, from_id string, to_id string, bikes bigint, distance_m int",
    )
