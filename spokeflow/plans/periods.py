"""Incremental loading of monthly period files from landing to gold, and their retention."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import month_of
from spokeflow.functions.file_names import extract_file_name
from spokeflow.functions.periods import RETENTION_DAYS, retention_cutoff
from spokeflow.operators.landing_reports import build_inventory, filter_by_kind
from spokeflow.operators.rides import enrich, rejected_rows, parse_valid_rides
from spokeflow.operators.stations import diff_master_versions
from spokeflow.plans import bronze, flow_ledger, refresh
from spokeflow.plans.journal import Journal
from spokeflow.plans.landing_upkeep import expire_period_files
from spokeflow.plans.layers import build_position_lookup
from spokeflow.plans.rewrites import finish_pending_rewrites
from spokeflow.session import checkpoint, run_concurrently
from spokeflow.sources import tables
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.warehouse import Warehouse
from spokeflow.streaming.ingest import ingest_period_files

log = logging.getLogger(__name__)

_JOB = "period_batches_in_gold"


def load_periods_to_gold(landing: LandingZone, warehouse: Warehouse) -> set[int]:
    """Ingest the station master and all new period files, and return the rewritten months.

    Each file is loaded into bronze exactly once. Each bronze batch is then propagated to the
    silver, net flow and rush-hour tables and recorded in the journal, so runs are resumable and
    idempotent.
    """
    finish_pending_rewrites(warehouse)
    _ingest_master(landing, warehouse)
    ingest_period_files(landing, warehouse)
    warehouse.name(tables.RUSH_HOUR_REBALANCING)
    journal, months = Journal(warehouse, _JOB), set()
    batch_ids = {
        partition["batch_id"] for partition in warehouse.partitions(tables.OD_PERIODS)
    }
    for batch_id in sorted(batch_ids - set(journal.steps()), key=int):
        months |= _process_bronze_batch(warehouse, int(batch_id))
        journal.mark(batch_id)
    return months


def _ingest_master(landing: LandingZone, warehouse: Warehouse) -> None:
    new_master = checkpoint(bronze.read_station_master(warehouse, landing))
    changes = diff_master_versions(warehouse.read(tables.STATION_MASTER), new_master)
    if changes.filter(F.col("status") != "same").isEmpty():
        refresh.store_master(warehouse, new_master)
    else:
        refresh.update_station_coordinates(warehouse, new_master)


def _process_bronze_batch(warehouse: Warehouse, batch_id: int) -> set[int]:
    master = warehouse.read(tables.STATION_MASTER)
    batch = warehouse.read(tables.OD_PERIODS, F.col("batch_id") == batch_id)
    raw = batch.drop("period").withColumnRenamed("file_path", "source_file")
    enriched = enrich(parse_valid_rides(raw), build_position_lookup(master))
    delivery = raw.withColumn("source_file", extract_file_name("source_file"))
    *_, months = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            tables.PERIOD_OD_ENRICHED, enriched, batch_id=batch_id
        ),
        lambda: warehouse.append(
            tables.PERIOD_OD_REJECTS, rejected_rows(raw), batch_id=batch_id
        ),
        lambda: flow_ledger.append_delivery(
            warehouse, delivery, master, f"periods_{batch_id}"
        ),
    )
    return months


def _get_period_sizes(
    landing: LandingZone, warehouse: Warehouse, suffix: str
) -> DataFrame:
    """Snapshot the current file count, size in bytes and bronze row count per period."""
    files = filter_by_kind(build_inventory(landing), "period").groupBy("period")
    sizes = files.agg(
        F.count("*").alias(f"files_{suffix}"),
        F.sum("size_bytes").alias(f"bytes_{suffix}"),
    )
    rows = warehouse.read(tables.OD_PERIODS).groupBy("period")
    return checkpoint(
        sizes.join(rows.agg(F.count("*").alias(f"rows_{suffix}")), "period", "full")
    )


def purge_periods(
    landing: LandingZone,
    warehouse: Warehouse,
    run_date: date,
    *,
    apply: bool = False,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Report file and bronze row counts per period, purging expired periods if ``apply`` is set.

    Silver and gold are unaffected, as ``gold_outflow`` shows. Files are physically deleted only in
    a working copy or scratch warehouse. In caller-owned directories, bronze partitions are dropped
    and marked, and landing files are listed in ``bronze.expired_files``, leaving deletion to the
    storage lifecycle rules.
    """
    cutoff = retention_cutoff(run_date, retention_days)
    before = _get_period_sizes(landing, warehouse, "before")
    if apply:
        partitions = warehouse.partitions(tables.OD_PERIODS)
        expired = [
            partition for partition in partitions if partition["period"] < cutoff
        ]
        if {partition["batch_id"] for partition in expired} - set(
            Journal(warehouse, _JOB).steps()
        ):
            raise ValueError(
                "some expired rows have not reached gold; bring them there first"
            )
        warehouse.drop_partitions(tables.OD_PERIODS, expired)
        files = expire_period_files(landing, run_date, retention_days)
        warehouse.replace(tables.EXPIRED_FILES, files.filter("expired").drop("expired"))
    month = F.lpad(month_of().cast("string"), 6, "0").alias("period")
    gold = warehouse.read(tables.STATION_NET_FLOW).groupBy(month)
    return (
        before.select(
            "period", (F.col("period") < cutoff).alias("expired"), *before.columns[1:]
        )
        .join(_get_period_sizes(landing, warehouse, "after"), "period", "left")
        .join(gold.agg(F.sum("outflow").alias("gold_outflow")), "period", "left")
        .fillna(0)
    )
