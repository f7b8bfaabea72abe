"""Incrementally refresh the net-flow table, and the rush table if it exists, from deliveries.

A *ledger* table stores each delivered file's flow sums by month. A delivery first writes its sums
to the ledger, then the affected months are recomputed from all their sums. Months with superseded
sums are journaled beforehand, so an interrupted job can recover them on retry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.lookup import broadcast_if_small
from spokeflow.operators.flows import (
    STATION_HOUR,
    merge_flow_sums,
    flow_sums,
    hourly_net_flow,
)
from spokeflow.operators.rides import parse_valid_rides
from spokeflow.operators.shortages import rush_flows
from spokeflow.operators.stations import station_positions
from spokeflow.plans.history import (
    WHOLE_FILES,
    validate_load_name,
    get_file_partition_keys,
    write_whole_files,
)
from spokeflow.plans.journal import Journal
from spokeflow.plans.rewrites import finish_pending_rewrites
from spokeflow.session import estimate_task_count
from spokeflow.sources.tables import (
    FILE_FLOW_LEDGER,
    OD_LANDED,
    RUSH_HOUR_REBALANCING,
    STATION_NET_FLOW,
)
from spokeflow.sources.warehouse import PartitionValues, Warehouse, partition_months

_JOB = "withdrawn_months"


def replace_files(warehouse: Warehouse, raw: DataFrame, master: DataFrame) -> set[int]:
    """Replace all flow sums for each ``source_file`` in ``raw``, which must hold complete files.

    Returns the rewritten months.
    """
    # Computed lazily, only if a ledger already exists. Includes files with no valid rows.
    file_keys = cache(lambda: get_file_partition_keys(raw))
    return _update_ledger(
        warehouse, raw, master, WHOLE_FILES, lambda p: p["file_key"] in file_keys()
    )


def append_delivery(
    warehouse: Warehouse, delivery: DataFrame, master: DataFrame, load_name: str
) -> set[int]:
    """Idempotently add a delivery's flow sums under ``load_name``.

    Returns the rewritten months.
    """
    validate_load_name(load_name)
    return _update_ledger(
        warehouse, delivery, master, load_name, lambda p: p["load"] == load_name
    )


def net_flow_from_ledger(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Compute net-flow rows from the ledger's flow sums.

    The sums are already aggregated per file, so they are shuffled without partial aggregation. That
    single shuffle serves both the totals and the allocation of a station id's inflow to its names.
    """
    num_partitions = estimate_task_count(ledger.sparkSession, ledger.count())
    totals = merge_flow_sums(
        ledger.repartition(num_partitions, "station_id", *STATION_HOUR)
    )
    return hourly_net_flow(totals, broadcast_if_small(station_positions(master)))


def _update_ledger(
    warehouse: Warehouse,
    raw: DataFrame,
    master: DataFrame,
    load_name: str,
    is_superseded: Callable[[PartitionValues], bool],
) -> set[int]:
    finish_pending_rewrites(warehouse)
    journal = Journal(warehouse, _JOB)
    partitions = warehouse.partitions(FILE_FLOW_LEDGER)
    pending_months = set(map(int, journal.steps()))
    untracked_months = (
        partition_months(warehouse.partitions(STATION_NET_FLOW))
        - partition_months(partitions)
        - pending_months
    )
    if untracked_months or warehouse.holds(OD_LANDED):
        raise ValueError(
            f"{STATION_NET_FLOW} is built whole here, from rows that a refresh would lose; "
            "take deliveries into a warehouse of their own"
        )
    superseded = list(filter(is_superseded, partitions))
    superseded_months = partition_months(superseded)
    for month in superseded_months:
        journal.mark(str(month))
    sums = flow_sums(parse_valid_rides(raw), ("source_file", *STATION_HOUR))
    if load_name == WHOLE_FILES:
        write_result = write_whole_files(warehouse, FILE_FLOW_LEDGER, sums, raw)
    else:
        write_result = warehouse.replace_partitions(
            FILE_FLOW_LEDGER, sums, load=load_name
        )
    warehouse.drop_partitions(FILE_FLOW_LEDGER, write_result.left_out(superseded))
    months = (
        partition_months(write_result.partitions) | superseded_months | pending_months
    )
    month_filter = F.col("month").isin(*months)
    net_flow = net_flow_from_ledger(
        warehouse.read(FILE_FLOW_LEDGER, month_filter), master
    )
    warehouse.replace_months(STATION_NET_FLOW, net_flow, months)
    if warehouse.holds(RUSH_HOUR_REBALANCING):
        rush = rush_flows(warehouse.read(STATION_NET_FLOW, month_filter))
        warehouse.replace_months(RUSH_HOUR_REBALANCING, rush, months)
    if superseded_months or pending_months:
        journal.close()
    return months
