"""Readers for input tables, each a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.schemas import (
    DELIVERY_COLUMNS,
    MASTER_COLUMNS,
    SHEET_CELLS,
    build_string_schema,
    require_columns,
)
from spokeflow.sources.storage import escape_glob

REQUIRED_COLUMNS = {
    "od_raw": DELIVERY_COLUMNS,
    "od_snapshot": DELIVERY_COLUMNS,
    "od_reissue": DELIVERY_COLUMNS,
    "station_master": MASTER_COLUMNS,
    "station_master_next": MASTER_COLUMNS,
    "station_sheet": ("workbook", "row_no", *SHEET_CELLS),
    "landing_files": ("file_path", "modified_at", "file_bytes"),
    "landing_workbooks": ("file_path", "file_bytes"),
    "lineitem": ("l_orderkey", "l_suppkey", "l_quantity", "l_shipdate"),
    "orders": ("o_orderkey", "o_custkey"),
    "customer": ("c_custkey", "c_nationkey"),
    "supplier": ("s_suppkey", "s_nationkey"),
}

FILES_PER_BATCH = 10_000


def read_input(
    spark: SparkSession, data_dir: str, table: str, *, exact: bool = False
) -> DataFrame:
    """Read an input table and select its required columns.

    Raises if a required column is missing or, with ``exact``, if the table has extra columns.
    """
    df = spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")
    require_columns(df, REQUIRED_COLUMNS[table], table, exact=exact)
    return df.select(*REQUIRED_COLUMNS[table])


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw OD rows from Parquet files as they arrive at ``path``."""
    reader = spark.readStream.schema(build_string_schema(DELIVERY_COLUMNS))
    return reader.options(**arrival_options(files_per_batch)).parquet(path)


def stream_input(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read one or more OD input tables as a single stream."""
    for table in tables:
        read_input(spark, data_dir, table)
    return stream_deliveries(
        spark, f"{escape_glob(data_dir)}/{{{','.join(tables)}}}.parquet"
    )


def arrival_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that pick up files regardless of modification time."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
