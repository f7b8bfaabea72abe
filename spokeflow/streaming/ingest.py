"""Streaming jobs that append incoming rows to bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.file_names import (
    extract_file_name,
    period_file_name,
    extract_period,
)
from spokeflow.functions.lookup import split_by_keys
from spokeflow.operators.landing_reports import build_inventory, filter_by_kind
from spokeflow.operators.rides import enrich, rejected_rows, parse_valid_rides
from spokeflow.plans.bronze import read_with_header_check
from spokeflow.plans.layers import build_position_lookup
from spokeflow.schemas import OD_COLUMNS, OD_HEADER
from spokeflow.session import run_concurrently
from spokeflow.sources import tables
from spokeflow.sources.inputs import FILES_PER_BATCH, arrival_options
from spokeflow.sources.landing import LandingZone
from spokeflow.sources.storage import escape_glob
from spokeflow.sources.warehouse import Warehouse
from spokeflow.streaming.runner import run_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BEFORE_ANY_BATCH = -1


def ingest_period_files(
    landing: LandingZone,
    warehouse: Warehouse,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Load each new period file into bronze exactly once, or record why it was rejected.

    The stream contains only file paths. Contents are read the same way as in other loads, so the
    same header validation applies and large files are split across tasks. As in any file stream,
    directories whose names start with a dot or an underscore are ignored.
    """
    file_stream = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=period_file_name("[0-9]" * 6))
        .options(**arrival_options(files_per_batch))
        .load(escape_glob(str(landing.root)))
        .select(landing.file_path_of(F.col("_metadata.file_path")))
    )

    def load_batch(files: DataFrame, batch_id: int) -> None:
        # Spark's file source duplicates a batch's files when their paths contain glob characters.
        df, rejected_files = read_with_header_check(
            landing, files.distinct(), "period", OD_HEADER
        )
        df = df.withColumn("period", extract_period(extract_file_name("file_path")))
        warehouse.append(tables.OD_PERIODS, df, batch_id=batch_id)
        warehouse.append(tables.REFUSED_PERIOD_FILES, rejected_files, batch_id=batch_id)

    # Spark's file scans skip zero-byte files, so check for them separately on each startup.
    empty_files = filter_by_kind(build_inventory(landing), "period").filter(
        F.col("size_bytes") == 0
    )
    rejected_files = empty_files.select("file_path", F.lit("empty").alias("status"))
    warehouse.append(
        tables.REFUSED_PERIOD_FILES, rejected_files, batch_id=_BEFORE_ANY_BATCH
    )
    run_stream(file_stream, warehouse, tables.OD_PERIODS, load_batch, every)


def enrich_deliveries(
    deliveries: DataFrame,
    master: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Append enriched valid rows to the live silver table and quarantine the rest with a reason."""
    positions = build_position_lookup(master)

    def enrich_batch(raw_df: DataFrame, batch_id: int) -> None:
        enriched = enrich(parse_valid_rides(raw_df), positions)
        rejected = rejected_rows(raw_df)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                tables.LIVE_OD_ENRICHED, enriched, batch_id=batch_id
            ),
            lambda: warehouse.append(
                tables.LIVE_OD_REJECTS, rejected, batch_id=batch_id
            ),
        )

    run_stream(deliveries, warehouse, tables.LIVE_OD_ENRICHED, enrich_batch, every)


def deduplicate_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append new OD rows, deduplicating across all files and batches.

    Duplicates can arrive arbitrarily late, so a state store could never evict a row. Instead, each
    batch is compared against the target table, reading only the days present in the batch.
    """

    def deduplicate_batch(raw_df: DataFrame, batch_id: int) -> None:
        new_df = filter_new_lines(
            raw_df, _read_duplicate_candidates(warehouse, raw_df, batch_id)
        )
        warehouse.append(
            tables.OD_UNIQUE, new_df.hint("rebalance", "base_date"), batch_id=batch_id
        )

    run_stream(deliveries, warehouse, tables.OD_UNIQUE, deduplicate_batch, every)


def filter_new_lines(raw_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct OD rows of ``raw_df`` that are not in ``existing_df``.

    A row with a unique hash cannot be a duplicate, so hashes are counted first and only the few
    remaining candidates are shuffled for a full comparison.
    """
    columns = [*OD_COLUMNS, F.xxhash64(*OD_COLUMNS).alias("line_hash")]
    new_df = raw_df.select(*columns, F.lit(True).alias("is_new"))
    old_df = existing_df.select(*columns, F.lit(False).alias("is_new"))
    duplicate_hashes = (
        new_df.union(old_df).groupBy("line_hash").count().filter(F.col("count") > 1)
    )
    candidates_df, unique_df = split_by_keys(new_df, duplicate_hashes, ["line_hash"])
    deduped_df = (
        candidates_df.union(old_df)
        .groupBy(*OD_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    return unique_df.select(*OD_COLUMNS).union(
        deduped_df.filter("is_new").drop("is_new")
    )


def _read_duplicate_candidates(
    warehouse: Warehouse, raw_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the rows from earlier batches that may duplicate a row in this batch."""
    if batch_id == 0:
        return warehouse.read(tables.OD_UNIQUE, F.lit(False))
    days = (
        raw_df.select("base_date")
        .distinct()
        .select(tables.text_day())
        .distinct()
        .collect()
    )
    is_batch_day = F.col("day").isin([day for (day,) in days])
    existing_df = warehouse.read(
        tables.OD_UNIQUE, is_batch_day & (F.col("batch_id") < batch_id)
    )
    return split_by_keys(existing_df, raw_df, OD_COLUMNS)[0]
