"""Test that overwrites and upserts of the keyed history avoid a full shuffle."""

from functools import partial

import pytest

from spokeflow.functions.lookup import BROADCAST_LIMIT_BYTES, split_by_keys
from spokeflow.operators import recounts
from spokeflow.plans import refresh
from spokeflow.sources import tables
from tests.helpers import bag, od_row, make_rides_df


def test_large_upsert_avoids_shuffling_full_history(spark, monkeypatch):
    shuffled_counts = []

    def split_with_low_broadcast_limit(*args):
        splits = split_by_keys(*args, limit=1000)
        shuffled_counts.append(splits[0].count())
        return splits

    monkeypatch.setattr(recounts, "split_by_keys", split_with_low_broadcast_limit)
    history_df = make_rides_df(
        spark, [od_row(f"ST-{n}") for n in range(1000)] + [od_row(None)]
    )
    incoming_rows = [od_row(f"ST-{n}", trips=2) for n in range(900, 1200)] + [
        od_row(None, trips=2)
    ]
    merged = bag(
        recounts.upsert(history_df, make_rides_df(spark, incoming_rows)),
        "outcome",
        "trips",
    )
    assert merged == {("kept", 1): 900, ("updated", 2): 101, ("inserted", 2): 200}
    assert 101 <= shuffled_counts[0] < 150


@pytest.mark.parametrize("limit", [BROADCAST_LIMIT_BYTES, 1000])
def test_history_overwrite_compares_only_rows_with_duplicate_keys(
    spark, warehouse, monkeypatch, limit
):
    original_rows = [od_row(f"ST-{n}") for n in range(1000)]
    updated_rows = [od_row(f"ST-{n}", trips=2) for n in range(100)]
    later_row = od_row(None, ride_minutes=None, source_file="od_202604.csv")
    rides_df = make_rides_df(
        spark,
        [*original_rows, *updated_rows, od_row(None, trips=9), later_row, later_row],
    )
    deduplicate = recounts.deduplicate
    compared_counts = []

    def deduplicate_spy(df):
        compared_counts.append(df.count())
        return deduplicate(df)

    for module in (recounts, refresh):
        monkeypatch.setattr(module, "deduplicate", deduplicate_spy)
    monkeypatch.setattr(recounts, "split_by_keys", partial(split_by_keys, limit=limit))
    assert refresh.overwrite_keyed_history(warehouse, rides_df) == 1001
    stored_df = warehouse.read(tables.OD_KEYED).drop("outcome")
    assert bag(stored_df) == bag(deduplicate(rides_df), *stored_df.columns)
    assert 203 <= sum(compared_counts) < 250
