"""The bronze history of raw OD rows, partitioned by source file."""

from __future__ import annotations

import logging
import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.file_names import KIND_PATTERNS, extract_period
from spokeflow.functions.lookup import broadcast_if_small
from spokeflow.functions.periods import RETENTION_DAYS, retention_cutoff
from spokeflow.plans.rewrites import (
    finish_pending_rewrites,
    rewrite_partitions,
    with_labels,
)
from spokeflow.session import checkpoint
from spokeflow.sources.tables import OD_HISTORY, SHARED_KEY, Table, file_key
from spokeflow.sources.warehouse import Warehouse, WriteResult

log = logging.getLogger(__name__)

# Reserved load name for files that were stored or re-delivered in full.
WHOLE_FILES = "whole"


def overwrite_history(warehouse: Warehouse, raw: DataFrame) -> int:
    """Overwrite the history with ``raw`` and return the row count."""
    finish_pending_rewrites(warehouse)
    return warehouse.replace(OD_HISTORY, raw, load=WHOLE_FILES).rows


def validate_load_name(load_name: str) -> None:
    """Raise ``ValueError`` if the load name is empty or reserved."""
    if load_name in ("", WHOLE_FILES):
        raise ValueError(f"a load cannot be called {load_name!r}")


def append_delivery(warehouse: Warehouse, delivery: DataFrame, load_name: str) -> int:
    """Append rows under ``load_name``. Reruns with the same name are idempotent."""
    validate_load_name(load_name)
    finish_pending_rewrites(warehouse)
    return warehouse.append(OD_HISTORY, delivery, load=load_name).rows


def get_file_partition_keys(df: DataFrame) -> set[str]:
    """Collect the source files' partition keys, whose number is bounded by the date range."""
    file_names = df.select("source_file").distinct()
    return {key for (key,) in file_names.select(file_key()).distinct().collect()}


def write_whole_files(
    warehouse: Warehouse, table: Table, df: DataFrame, raw: DataFrame
) -> WriteResult:
    """Write ``df``, derived from the complete files in ``raw``, to a table partitioned by file.

    Other files that share a partition key are rewritten alongside them through a staged copy. Any
    partition under these keys that is not written therefore holds only superseded rows.
    """
    finish_pending_rewrites(warehouse)
    existing_keys = {partition["file_key"] for partition in warehouse.partitions(table)}
    if shared_keys := {key for key in existing_keys if key.startswith(SHARED_KEY)}:
        shared_keys &= get_file_partition_keys(raw)
    if not shared_keys:
        return warehouse.replace_partitions(table, df, load=WHOLE_FILES)
    file_names = broadcast_if_small(
        raw.select(F.col("source_file").alias("name")).distinct()
    )
    retained_rows = warehouse.read(
        with_labels(table), F.col("file_key").isin(*shared_keys)
    ).join(file_names, F.col("source_file").eqNullSafe(F.col("name")), "left_anti")
    new_rows = df.withColumn("load", F.lit(WHOLE_FILES))
    return rewrite_partitions(warehouse, table, new_rows.unionByName(retained_rows))


def replace_files(warehouse: Warehouse, redelivery: DataFrame) -> int:
    """Replace all stored rows of each re-delivered ``source_file``, preserving other files' rows.

    Returns the number of rows written, including those of files that share the same partitions.
    """
    write_result = write_whole_files(warehouse, OD_HISTORY, redelivery, redelivery)
    file_keys = {partition["file_key"] for partition in write_result.partitions}
    unwritten = write_result.left_out(warehouse.partitions(OD_HISTORY))
    warehouse.drop_partitions(
        OD_HISTORY, [p for p in unwritten if p["file_key"] in file_keys]
    )
    return write_result.rows


def drop_expired_periods(
    warehouse: Warehouse, run_date: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop the partitions of period files older than the retention cutoff, keeping all others.

    Returns each stored file's ``period``, ``rows_before`` and ``rows_after``.
    """

    def count_rows_per_file(alias: str) -> DataFrame:
        return checkpoint(
            warehouse.read(OD_HISTORY)
            .groupBy("source_file")
            .agg(F.count("*").alias(alias))
        )

    finish_pending_rewrites(warehouse)
    cutoff = retention_cutoff(run_date, retention_days)
    counts_before = count_rows_per_file("rows_before")
    expired = [
        partition
        for partition in warehouse.partitions(OD_HISTORY)
        if (match := re.fullmatch(KIND_PATTERNS["period"], partition["file_key"]))
        and match[1] < cutoff
    ]
    warehouse.drop_partitions(OD_HISTORY, expired)
    log.info("%s: dropped %d partitions before %s", OD_HISTORY, len(expired), cutoff)
    return counts_before.join(
        count_rows_per_file("rows_after"), "source_file", "left"
    ).select(
        "source_file",
        extract_period("source_file").alias("period"),
        "rows_before",
        F.zeroifnull("rows_after").alias("rows_after"),
    )
