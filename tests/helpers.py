"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.operators.rides import parse_valid_rides
from spokeflow.schemas import DELIVERY_COLUMNS, MASTER_COLUMNS, build_string_schema


def od_row(origin="A", dest="B", trips=1, day="20260302", time=800, **overrides):
    """Build a raw OD row. The default date, 2 March 2026, is a Monday."""
    row = {
        "base_date": day,
        "base_time": time,
        "agg_basis": "출발시간",
        "origin_id": origin,
        "origin_name": origin,
        "dest_id": dest,
        "dest_name": dest,
        "trips": trips,
        "ride_minutes": 10,
        "meters": 2000,
        "source_file": "od_202603.csv",
    }
    return {
        key: None if value is None else str(value)
        for key, value in (row | overrides).items()
    }


def text_table(rows, columns):
    """Build an Arrow table of string columns from dictionaries."""
    return pa.Table.from_pylist(
        rows, pa.schema([(column, pa.string()) for column in columns])
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_raw_df(spark, rows):
    return spark.createDataFrame(text_table(rows, DELIVERY_COLUMNS))


def make_rides_df(spark, rows):
    return parse_valid_rides(make_raw_df(spark, rows))


def make_master_df(spark, rows):
    return make_df(spark, rows, build_string_schema(MASTER_COLUMNS))


def records(rows):
    """Collect a DataFrame's rows as dictionaries."""
    return rows.toArrow().to_pylist()


def bag(rows, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting specific columns."""
    return Counter(tuple(row.values()) for row in records(rows.select(*columns or "*")))


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-15, err_msg=name
        )


def root_mean_square(errors):
    errors = list(errors)
    return math.sqrt(sum(error * error for error in errors) / len(errors))


def final_plan(rows):
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def data_files(warehouse, table):
    """Return the paths of a table's data files, relative to its folder."""
    table_dir = Path((warehouse.location / table.layer / table.name).path)
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*")}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_write(monkeypatch, warehouse, table, *, after=False):
    """Make the next write to a table raise, just before it starts or just after it completes."""
    original_write = warehouse.replace_partitions
    pending = [table]

    def write_with_crash(target, *args, **kwargs):
        if target not in pending:
            return original_write(target, *args, **kwargs)
        pending.clear()
        if after:
            original_write(target, *args, **kwargs)
        raise SimulatedCrash(f"stopped at {target}")

    monkeypatch.setattr(warehouse, "replace_partitions", write_with_crash)


def read_archived_files(data_dir):
    """Read a dataset's landing files as {path: bytes}."""
    archive = pq.read_table(f"{data_dir}/landing_files.parquet").to_pydict()
    return dict(zip(archive["file_path"], archive["file_bytes"]))


def write_files(folder, files):
    """Write {relative path: bytes} under a folder and return the folder."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def read_files(folder):
    """Read a folder recursively as {relative path: bytes}, the inverse of :func:`write_files`."""
    paths = [path for path in folder.rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}
