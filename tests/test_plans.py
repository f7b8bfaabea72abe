"""Tests for physical plan properties that affect performance at scale."""

import re

from spokeflow.operators.recounts import deduplicate, upsert
from spokeflow.operators.rides import enrich
from spokeflow.plans.layers import build_position_lookup
from spokeflow.queries import features, flows, rebalancing, stations
from spokeflow.queries.common import read_master, read_net_flow, read_rides
from spokeflow.session import checkpoint, temporary_settings
from tests.helpers import final_plan


def od_scans(plan):
    """Return the set of columns read by each OD Parquet scan in the plan."""
    scans = re.findall(r"FileScan parquet \[([^\]]*origin_id[^\]]*)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_silver_enrichment_avoids_shuffle_and_reuses_broadcast(spark, awkward_dir):
    positions = build_position_lookup(read_master(spark, awkward_dir))
    plan = final_plan(enrich(read_rides(spark, awkward_dir), positions))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 2 and "ReusedExchange" in plan


def test_net_flow_scans_and_parses_only_required_columns_once(spark, awkward_dir):
    plan = final_plan(read_net_flow(spark, awkward_dir))
    required = {
        "base_date",
        "base_time",
        "origin_id",
        "origin_name",
        "dest_id",
        "trips",
        "meters",
    }
    assert od_scans(plan) == [required]
    for column in ("base_date", "base_time", "trips", "meters"):
        assert plan.count(f"RLIKE({column}#") == 1
    assert "partial_sum" in plan and "Python" not in plan


def test_rush_reports_filter_hours_before_parsing_dates(spark, awkward_dir):
    plan = final_plan(rebalancing.rebalancing_top10(spark, awkward_dir))
    assert (
        plan.index("RLIKE(base_date#")
        < plan.index(">= 7")
        < plan.index("RLIKE(base_time#")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "TakeOrderedAndProject" in final_plan(
        rebalancing.rebalancing_top10(spark, awkward_dir)
    )
    daily_plan = final_plan(rebalancing.rebalancing_daily_top10(spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", daily_plan)


def test_share_queries_reuse_aggregates_without_rescanning(spark, awkward_dir):
    for query in (flows.rush_top_destinations, flows.approx_busiest_origins):
        assert len(od_scans(final_plan(query(spark, awkward_dir)))) == 1


def test_small_upsert_does_not_shuffle_unmatched_target_rows(spark, awkward_dir):
    target_df = checkpoint(deduplicate(read_rides(spark, awkward_dir)))
    plan = final_plan(upsert(target_df, read_rides(spark, awkward_dir, "od_snapshot")))
    assert "Exchange" not in plan[: plan.index("LeftAnti")]


def test_station_audits_avoid_row_fan_out(spark, awkward_dir):
    for query in (stations.od_station_coverage, stations.station_match_rate):
        assert not re.search("Join|Expand", final_plan(query(spark, awkward_dir)))
    assert "LeftAnti" in final_plan(stations.master_only_stations(spark, awkward_dir))


def test_station_lookup_uses_predicate_pushdown(spark, awkward_dir):
    assert "EqualTo(origin_id,ST-1718)" in final_plan(
        features.station_lookup(spark, awkward_dir)
    )


def test_features_are_globally_sorted_across_files(spark, sample_dir):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = sorted(features.ml_features(spark, sample_dir).inputFiles())
    rows = [row for file in files for row in spark.read.parquet(file).collect()]
    sort_keys = [
        (row.station_id is None, row.station_id, row.base_date, row.hour)
        for row in rows
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
