"""Executor-side transfer planning, run for one map tile and date at a time.

Greedily serving the shortest route first is equivalent to matching mutual nearest neighbours in
any order. These pairs are found with a nearest-neighbour chain, so the list of routes is never
materialized. The module imports nothing from the package, so that it can be pickled by value and
shipped to the executors with the tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

OUTCOME = pa.struct(
    {
        "base_date": pa.date32(),
        "from_id": pa.string(),
        "to_id": pa.string(),
        "bikes": pa.int64(),
        "distance_m": pa.int32(),
    }
)
_SITES_PER_CLUSTER = 512


@dataclass(eq=False)
class Site:
    """The donors or the receivers at one position, as a queue of [station id, bikes] sorted by id.

    A site owned by another tile is deferred (``waits``), since its outcome is unknown to this task.
    So is any site whose nearest open neighbour on the opposite side is deferred.
    """

    queue: deque[list] = field(default_factory=deque)
    gives: bool = False
    is_own: bool = False
    waits: bool = False
    point: np.ndarray | None = None


def _split_into_clusters(
    points: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect the indexed points along their widest axis to the cluster size limit."""
    if len(indices) > _SITES_PER_CLUSTER:
        axis_values = points[indices, np.ptp(points[indices], axis=0).argmax()]
        for half in np.array_split(indices[np.argsort(axis_values)], 2):
            yield from _split_into_clusters(points, half)
    elif len(indices):
        yield indices


class SiteIndex:
    """Spatial index that clusters donor or receiver sites and scans only the nearest clusters."""

    def __init__(self, sites: list[Site], earth_radius_m: float):
        self._earth_m = earth_radius_m
        points = np.array([site.point for site in sites]).reshape(-1, 3)
        clusters = list(_split_into_clusters(points, np.arange(len(sites))))
        self._sites = [[sites[i] for i in indices] for indices in clusters]
        self._points = [points[indices] for indices in clusters]
        self._places = {
            site: (cluster_idx, site_idx)
            for cluster_idx, cluster_sites in enumerate(self._sites)
            for site_idx, site in enumerate(cluster_sites)
        }
        self._open = np.array([len(indices) for indices in clusters])
        self._centres = np.array(
            [coords.mean(axis=0) for coords in self._points]
        ).reshape(-1, 3)
        self._radii = [
            self._metres(*pair).max() for pair in zip(self._points, self._centres)
        ]

    def nearest(self, point: np.ndarray, radius_m: int) -> tuple[int, Site] | None:
        """Return (distance, site) for the nearest open site within ``radius_m``, or None.

        Distances are rounded to whole metres. Ties are broken by the smallest next station id.
        """
        lower_bounds = self._metres(self._centres, point) - self._radii
        matches = []
        scan_order = np.argsort(lower_bounds)
        for cluster_idx in scan_order[self._open[scan_order] > 0]:
            if lower_bounds[cluster_idx] > radius_m + 1:
                break
            distances = np.floor(self._metres(self._points[cluster_idx], point) + 0.5)
            if (min_distance := np.fmin.reduce(distances)) < radius_m:
                radius_m, matches = int(min_distance), []
            matches += [
                self._sites[cluster_idx][i]
                for i in np.flatnonzero(distances == radius_m)
            ]
        return (
            (radius_m, min(matches, key=lambda site: site.queue[0][0]))
            if matches
            else None
        )

    def close(self, site: Site) -> None:
        """Exclude an exhausted site from further searches."""
        cluster_idx, site_idx = self._places[site]
        self._points[cluster_idx][site_idx] = np.nan
        self._open[cluster_idx] -= 1

    def _metres(self, points: np.ndarray, point: np.ndarray) -> np.ndarray:
        offsets = points - point
        return (
            2
            * self._earth_m
            * np.arcsin(np.sqrt(np.einsum("ij,ij->i", offsets, offsets)) / 2)
        )


def _group_into_sites(stations: pa.Table) -> list[Site]:
    sites = defaultdict(Site)
    for row in stations.drop_columns("base_date").sort_by("station_id").to_pylist():
        site = sites[row["balance"] > 0, row["lat"], row["lon"]]
        site.queue.append([row["station_id"], abs(row["balance"])])
        site.is_own = row["home"] == row["tile"]
    for (is_donor, *lat_lon), site in sites.items():
        lat, lon = map(math.radians, lat_lon)
        cos_lat = math.cos(lat)
        site.point = np.array(
            [cos_lat * math.cos(lon), cos_lat * math.sin(lon), math.sin(lat)]
        )
        site.gives, site.waits = is_donor, not site.is_own
    return list(sites.values())


def _generate_transfers(
    start: Site, indexes: dict[bool, SiteIndex], radius_m: int
) -> Iterator[tuple]:
    """Yield transfers until ``start`` is exhausted, has no neighbour in range, or is deferred."""
    chain = []
    while start.queue and not start.waits:
        chain = chain or [start]
        nearest = indexes[not chain[-1].gives].nearest(chain[-1].point, radius_m)
        if nearest is None:
            return
        distance_m, neighbour = nearest
        if neighbour.waits:
            for site in chain:
                site.waits = True
        elif chain[-2:-1] != [neighbour]:
            chain.append(neighbour)
        else:
            receiver, donor = sorted(
                (chain.pop(), chain.pop()), key=lambda site: site.gives
            )
            bikes = min(donor.queue[0][1], receiver.queue[0][1])
            yield donor.queue[0][0], receiver.queue[0][0], bikes, distance_m
            for site in (donor, receiver):
                site.queue[0][1] -= bikes
                if site.queue[0][1] == 0:
                    site.queue.popleft()
                if not site.queue:
                    indexes[site.gives].close(site)


def plan_tile_transfers(
    stations: pa.Table, radius_m: int, earth_radius_m: float
) -> pa.Table:
    """Plan one tile's transfers. A null ``to_id`` marks a station deferred to the next pass."""
    sites = _group_into_sites(stations)
    base_date = stations["base_date"][0].as_py()
    indexes = {
        is_donor: SiteIndex(
            [site for site in sites if site.gives == is_donor], earth_radius_m
        )
        for is_donor in (True, False)
    }
    rows = [
        (base_date, *transfer)
        for site in sites
        for transfer in _generate_transfers(site, indexes, radius_m)
    ]
    deferred = (
        entry for site in sites if site.is_own and site.waits for entry in site.queue
    )
    rows += [
        (base_date, station_id, None, bikes, None) for station_id, bikes in deferred
    ]
    return pa.Table.from_struct_array(pa.array(rows, OUTCOME))
