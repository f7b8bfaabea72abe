import random
from collections import defaultdict

import pytest

from spokeflow.functions.graph import connected_components
from spokeflow.operators.network import simulate_fleet_drift, find_service_areas
from tests.helpers import bag, make_df, make_master_df, od_row, make_rides_df


def stations(spark, station_ids):
    return make_master_df(
        spark, [(station_id, None, None) for station_id in station_ids]
    )


def test_connected_components_merge_across_partitions(spark):
    components = {
        "chain": [(n, n + 1) for n in range(2000)],
        "hub": [(0, n) for n in range(1, 1500)],
        "pair": [(0, 1), (1, 0), (0, 1)],
    }
    edges = [
        (f"{name}-{a}", f"{name}-{b}")
        for name, pairs in components.items()
        for a, b in pairs
    ]
    random.Random(2).shuffle(edges)
    edges = make_df(spark, edges, "a string, b string")
    labels = bag(connected_components(edges, links_per_task=100))
    members = defaultdict(list)
    for node, label in labels.elements():
        members[label].append(node.split("-")[0])
    assert sorted(members.values()) == [["chain"] * 2001, ["hub"] * 1500, ["pair"] * 2]
    assert sorted(members) == ["chain-0", "hub-0", "pair-0"]


def test_service_area_edges_sum_both_directions_and_exclude_unknown_stations(spark):
    rows = [
        od_row("A", "B", 12),
        od_row("B", "A", 8),
        od_row("B", "C", 19),
        od_row("C", "X", 50),
        od_row("X", "D", 50),
    ]
    areas = find_service_areas(
        make_rides_df(spark, rows), stations(spark, [*"ABCD", "A", None])
    )
    assert set(bag(areas)) == {
        ("A", "A", 2),
        ("B", "A", 2),
        ("C", "C", 1),
        ("D", "D", 1),
    }


def test_fleet_accumulates_at_station_without_departures(spark):
    rows = [od_row("A", "A"), od_row("A", "B"), od_row("A", "X", 99), od_row("C", "B")]
    drift = simulate_fleet_drift(
        make_rides_df(spark, rows), stations(spark, "ABCD"), steps=3
    )
    shares = dict(bag(drift, "station_id", "fleet_share").keys())
    assert shares == pytest.approx({"A": 1 / 32, "B": 23 / 32, "C": 0, "D": 1 / 4})
