"""Monthly batch pipeline that builds flows, rebalancing priorities and the demand forecast."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from spokeflow.forecasting.demand_model import BoostingParams
from spokeflow.forecasting.features import FEATURE_KEY, join_null_safe
from spokeflow.plans import bronze, layers
from spokeflow.plans.journal import Journal
from spokeflow.plans.landing_upkeep import expire_period_files, stage_previous_month
from spokeflow.plans.rewrites import finish_pending_rewrites
from spokeflow.plans.training import publish_forecast
from spokeflow.session import run_concurrently
from spokeflow.sources import tables
from spokeflow.sources.landing import LandingZone, CachedListing
from spokeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _BatchContext:
    run_date: date
    landing: LandingZone
    warehouse: Warehouse
    boosting: BoostingParams
    run_id: str

    @cached_property
    def listed(self) -> CachedListing:
        """The landing file listing, cached on first use."""
        return CachedListing(self.landing)


def _run_collect(batch: _BatchContext) -> None:
    stage_previous_month(batch.landing, batch.run_date)


def _run_bronze_snapshots(batch: _BatchContext) -> None:
    bronze.load_snapshots(batch.warehouse, batch.listed)


def _run_bronze(batch: _BatchContext) -> None:
    run_concurrently(
        batch.warehouse.spark,
        lambda: bronze.append_merged(batch.warehouse, batch.listed),
        lambda: bronze.load_station_info(batch.warehouse, batch.listed),
    )
    bronze.load_station_master(batch.warehouse, batch.listed)


def _run_silver(batch: _BatchContext) -> None:
    warehouse = batch.warehouse
    raw = warehouse.read(tables.OD_LANDED).withColumnRenamed("file_path", "source_file")
    layers.build_silver(warehouse, raw, warehouse.read(tables.STATION_MASTER))


def _run_gold(batch: _BatchContext) -> None:
    warehouse = batch.warehouse
    master = warehouse.read(tables.STATION_MASTER)
    layers.build_net_flow(warehouse, warehouse.read(tables.OD_ENRICHED), master)
    net_flow = warehouse.read(tables.STATION_NET_FLOW)
    run_concurrently(
        warehouse.spark,
        lambda: layers.build_rush(warehouse, net_flow),
        lambda: layers.build_features(warehouse, net_flow),
    )


def _run_forecast(batch: _BatchContext) -> None:
    features = batch.warehouse.read(tables.ML_FEATURES)
    publish_forecast(batch.warehouse, features, batch.boosting, batch.run_id)


def _run_cleanup(batch: _BatchContext) -> None:
    files = expire_period_files(batch.landing, batch.run_date)
    batch.warehouse.replace(
        tables.EXPIRED_FILES, files.filter("expired").drop("expired")
    )


# Steps in execution order. Bronze is split in two: snapshots overwrite the OD table, so they run
# before the remaining loads.
STEPS: dict[str, Callable[[_BatchContext], None]] = {
    "collect": _run_collect,
    "bronze_snapshots": _run_bronze_snapshots,
    "bronze": _run_bronze,
    "silver": _run_silver,
    "gold": _run_gold,
    "forecast": _run_forecast,
    "clean_up": _run_cleanup,
}


def run_monthly_batch(
    run_date: date,
    landing: LandingZone,
    warehouse: Warehouse,
    *,
    boosting: BoostingParams = BoostingParams(),
    stop_after: str | None = None,
) -> list[str]:
    """Run the steps in order, through ``stop_after`` if given, and return the executed step names.

    The batch fails fast, so files are only expired once all other steps succeed. Steps are
    idempotent and count as complete only when recorded in the journal. Calling this again for the
    same date resumes an incomplete batch or reruns a completed one from the start.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(
            f"unknown step {stop_after!r}; the steps are {', '.join(STEPS)}"
        )
    job = f"monthly_{run_date:%Y%m%d}"
    journal = Journal(warehouse, job)
    batch = _BatchContext(
        run_date, landing, warehouse, boosting, f"{job}_{journal.number}"
    )
    warehouse.create_namespaces()
    finish_pending_rewrites(warehouse)
    executed = []
    for name, step in STEPS.items():
        if not journal.has(name):
            log.info("%s: starting %s", batch.run_id, name)
            step(batch)
            journal.mark(name)
            executed.append(name)
        if name == stop_after:
            break
    if all(map(journal.has, STEPS)):
        journal.close()
    return executed


def read_flows_with_forecast(warehouse: Warehouse) -> DataFrame:
    """Read the net flow table joined with ``predicted_outflow`` from the forecast table."""
    forecast = warehouse.read(tables.DEMAND_FORECAST).select(
        *FEATURE_KEY, "predicted_outflow"
    )
    return join_null_safe(
        warehouse.read(tables.STATION_NET_FLOW), forecast, *FEATURE_KEY
    )
