"""Incremental table refreshes that rewrite only the months affected by a delivery.

An interrupted job identifies the same affected months on restart, so it is safe to
rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import month_of
from spokeflow.functions.lookup import Lookup
from spokeflow.operators.recounts import deduplicate, upsert, drop_sparse_duplicates
from spokeflow.operators.rides import with_coordinates
from spokeflow.operators.stations import diff_master_versions, rows_per_station
from spokeflow.plans import flow_ledger, history
from spokeflow.plans.layers import build_position_lookup
from spokeflow.plans.rewrites import (
    finish_pending_rewrites,
    rewrite_partitions,
    with_labels,
)
from spokeflow.session import checkpoint
from spokeflow.sources import tables
from spokeflow.sources.warehouse import Warehouse


def _get_distinct_months(rides: DataFrame) -> set[int]:
    """Return the distinct months (yyyyMM) in ``rides``. Low cardinality makes collecting safe."""
    return {month for (month,) in rides.select(month_of()).distinct().collect()}


def ingest_reissue(
    warehouse: Warehouse, reissue: DataFrame, master: DataFrame
) -> set[int]:
    """Replace reissued files in the history and net flow tables; return the rewritten months."""
    months = flow_ledger.replace_files(warehouse, reissue, master)
    history.replace_files(warehouse, reissue)
    return months


def ingest_delivery(
    warehouse: Warehouse, delivery: DataFrame, master: DataFrame, load: str
) -> set[int]:
    """Append a delivery named ``load`` to history and net flow; return the rewritten months."""
    months = flow_ledger.append_delivery(warehouse, delivery, master, load)
    history.append_delivery(warehouse, delivery, load)
    return months


def store_master(warehouse: Warehouse, master: DataFrame) -> int:
    """Overwrite the station master and return its row count. ``file_path`` defaults to null."""
    if "file_path" not in master.columns:
        master = master.withColumn("file_path", F.lit(None).cast("string"))
    return warehouse.replace(tables.STATION_MASTER, master).rows


def _with_positions(df: DataFrame, positions: Lookup) -> DataFrame:
    if "station_id" in df.columns:
        return positions.attach(
            df.drop("lat", "lon"), "station_id", lat="lat", lon="lon"
        )
    return with_coordinates(df, positions)


def update_station_coordinates(warehouse: Warehouse, new_master: DataFrame) -> None:
    """Update silver and gold coordinates from ``new_master``, then overwrite the station master.

    Only months containing stale coordinates are rewritten, via a staging table.
    """
    finish_pending_rewrites(warehouse)
    positions = build_position_lookup(new_master)
    for table in tables.all_tables():
        coord_cols = [name for name in table.columns if name.endswith(("lat", "lon"))]
        if table.layer == "bronze" or not coord_cols or not warehouse.holds(table):
            continue
        existing = warehouse.read(with_labels(table)).withColumn(
            "before", F.struct(*coord_cols)
        )
        stale = _with_positions(existing, positions).filter(
            F.col("before") != F.struct(*coord_cols)
        )
        if months := _get_distinct_months(stale):
            predicate = (
                F.col("month").isin(*months)
                if tables.MONTH in table.partitions
                else None
            )
            affected = warehouse.read(with_labels(table), predicate)
            rewrite_partitions(warehouse, table, _with_positions(affected, positions))
    store_master(warehouse, new_master)


def refresh_master(warehouse: Warehouse, new_master: DataFrame) -> DataFrame:
    """Apply a new station master with :func:`update_station_coordinates` and report the changes.

    Returns each station's old and new coordinates, ``status`` and ``silver_rows`` count.
    """
    changes = checkpoint(
        diff_master_versions(warehouse.read(tables.STATION_MASTER), new_master)
    )
    update_station_coordinates(warehouse, new_master)
    station_counts = rows_per_station(warehouse.read(tables.OD_ENRICHED))
    report = changes.join(station_counts, "station_id", "left")
    return checkpoint(
        report.select(*changes.columns, F.zeroifnull("od_rows").alias("silver_rows"))
    )


def overwrite_keyed_history(warehouse: Warehouse, rides: DataFrame) -> int:
    """Overwrite the keyed history with rides deduplicated by OD key; return the row count."""
    finish_pending_rewrites(warehouse)
    deduplicated = drop_sparse_duplicates(rides).withColumn("outcome", F.lit("kept"))
    return warehouse.replace(tables.OD_KEYED, deduplicated).rows


def merge_delivery(warehouse: Warehouse, rides: DataFrame) -> None:
    """Upsert rides into the keyed history, rewriting the affected months via a staging table.

    A row's ``outcome`` reflects the most recent merge into its month.
    """
    finish_pending_rewrites(warehouse)
    updates = checkpoint(deduplicate(rides))
    existing = warehouse.read(
        tables.OD_KEYED, F.col("month").isin(*_get_distinct_months(updates))
    )
    rewrite_partitions(warehouse, tables.OD_KEYED, upsert(existing, updates))
