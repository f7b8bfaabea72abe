"""Streaming jobs that incrementally update gold tables, accepting arbitrarily late data.

A watermark would drop late rows, and without one a streaming aggregation would keep state for every
station-hour indefinitely. Instead, a *ledger* table stores each day's running totals. A micro-batch
updates the totals for the days it contains and recomputes only those days. A day's previous totals
are retained until its next update, so a retried batch starts from the same totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import in_morning_rush
from spokeflow.operators.alerts import (
    ALERT_THRESHOLD_FACTOR,
    demand_alerts,
    hourly_outflow,
    usual_outflow,
)
from spokeflow.operators.flows import FLOWS, flow_sums, hourly_net_flow
from spokeflow.operators.rides import parse_valid_rides
from spokeflow.operators.shortages import rank_daily_shortages, rush_flows
from spokeflow.operators.stations import station_positions
from spokeflow.plans.rewrites import finish_pending_rewrites
from spokeflow.session import checkpoint, checkpoint_with_metrics
from spokeflow.sources import tables
from spokeflow.sources.warehouse import Warehouse
from spokeflow.streaming.runner import run_stream

Transform = Callable[[DataFrame], DataFrame]


def _update_running_totals(
    warehouse: Warehouse, ledger: tables.Table, batch_totals: DataFrame, batch_id: int
) -> set[int]:
    """Store updated running totals for the days in ``batch_totals`` under ``batch_id``.

    Returns the affected days.
    """
    batch_totals, metrics = checkpoint_with_metrics(
        batch_totals, days=F.collect_set(tables.DAY.derive())
    )
    days = set(metrics["days"])
    prior_partitions = [
        values
        for values in warehouse.partitions(ledger)
        if int(values["day"]) in days and int(values["batch_id"]) < batch_id
    ]
    prior_partitions.sort(key=lambda values: int(values["batch_id"]))
    latest_batch_by_day = {
        values["day"]: values["batch_id"] for values in prior_partitions
    }
    is_latest = F.concat_ws("/", "day", "batch_id").isin(
        *map("/".join, latest_batch_by_day.items())
    )
    flow_cols = [column for column in ledger.columns if column in FLOWS]
    running_totals = (
        warehouse.read(ledger, is_latest)
        .unionByName(batch_totals)
        .groupBy(*[column for column in ledger.columns if column not in flow_cols])
        .agg(*[F.sum(column).alias(column) for column in flow_cols])
    )
    warehouse.append(
        ledger, running_totals.hint("rebalance", "base_date"), batch_id=batch_id
    )
    superseded = [
        values
        for values in prior_partitions
        if values["batch_id"] != latest_batch_by_day[values["day"]]
    ]
    warehouse.drop_partitions(ledger, superseded)
    return days


def _maintain_live_table(
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None,
    *,
    summarise: Transform,
    ledger: tables.Table,
    derive: Transform,
    target: tables.Table,
) -> None:
    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        days = _update_running_totals(
            warehouse, ledger, summarise(parse_valid_rides(raw_df)), batch_id
        )
        result_df = derive(warehouse.read(ledger, F.col("batch_id") == batch_id))
        rebalanced = result_df.hint("rebalance", "base_date")
        warehouse.replace_partitions(
            target, rebalanced, lambda values: int(values["day"]) in days
        )

    finish_pending_rewrites(warehouse)
    run_stream(deliveries, warehouse, target, process_batch, every)


def keep_net_flow_current(
    deliveries: DataFrame,
    master: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Maintain inflow, outflow and net flow per station, date and hour."""
    positions = checkpoint(station_positions(master))
    _maintain_live_table(
        deliveries,
        warehouse,
        every,
        summarise=flow_sums,
        ledger=tables.NET_FLOW_LEDGER,
        derive=lambda totals: hourly_net_flow(totals, positions),
        target=tables.LIVE_NET_FLOW,
    )


def keep_rush_priority_current(
    deliveries: DataFrame,
    master: DataFrame,
    warehouse: Warehouse,
    count: int = 10,
    every: str | None = None,
) -> None:
    """Maintain the top ``count`` morning rush-hour shortages for each date.

    A station can drop out of a ranking and re-enter it in a later batch.
    """
    positions = checkpoint(station_positions(master))

    def rank_shortages(totals: DataFrame) -> DataFrame:
        net_flow = hourly_net_flow(totals, positions)
        return rank_daily_shortages(rush_flows(net_flow), count)

    _maintain_live_table(
        deliveries,
        warehouse,
        every,
        summarise=lambda rides: flow_sums(rides.filter(in_morning_rush())),
        ledger=tables.RUSH_LEDGER,
        derive=rank_shortages,
        target=tables.LIVE_RUSH_PRIORITY,
    )


def maintain_demand_alerts(
    deliveries: DataFrame,
    historical_rides: DataFrame,
    warehouse: Warehouse,
    threshold_factor: int = ALERT_THRESHOLD_FACTOR,
    every: str | None = None,
) -> None:
    """Maintain alerts for station-hours whose outflow far exceeds the historical baseline."""
    baseline = checkpoint(usual_outflow(historical_rides))
    _maintain_live_table(
        deliveries,
        warehouse,
        every,
        summarise=hourly_outflow,
        ledger=tables.OUTFLOW_LEDGER,
        derive=lambda totals: demand_alerts(totals, baseline, threshold_factor),
        target=tables.DEMAND_ALERTS,
    )
