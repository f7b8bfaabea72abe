"""Read and write the bronze, silver and gold tables registered in the Spark catalog."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeflow.schemas import require_columns
from spokeflow.session import scratch_path, use_sql_defaults, unique_name
from spokeflow.sources.storage import Location
from spokeflow.sources.tables import LAYERS, Table

log = logging.getLogger(__name__)

PartitionValues = dict[str, str]

# Empty marker file written to the directory of a dropped partition.
DROPPED_MARKER = "_DROPPED"


@dataclass(frozen=True)
class WriteResult:
    """The row count and partitions produced by a single write."""

    rows: int
    partitions: list[PartitionValues]

    def left_out(self, partitions: Iterable[PartitionValues]) -> list[PartitionValues]:
        """Return the subset of ``partitions`` that this write did not touch."""
        written_ids = set(map(_partition_id, self.partitions))
        return [
            values for values in partitions if _partition_id(values) not in written_ids
        ]


def _partition_id(values: PartitionValues) -> frozenset:
    return frozenset(values.items())


def partition_months(partitions: Iterable[PartitionValues]) -> set[int]:
    """Return the distinct months (yyyyMM) in ``partitions`` of a month-partitioned table."""
    return {int(values["month"]) for values in partitions}


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(values: PartitionValues) -> str:
    return f"PARTITION ({', '.join(f'{key} = {_sql_literal(values[key])}' for key in values)})"


def _parse_partition_path(path: str) -> PartitionValues:
    return {
        key: unquote(value)
        for key, value in (part.split("=") for part in path.split("/"))
    }


def _collect_partition_keys(table: Table, keys: dict[str, Column]) -> Column:
    """Build an aggregate that collects the distinct partition ``keys`` as an array of structs.

    Building and hashing a struct per row is slow, so if only one key is dynamic, it is collected
    on its own and the static partition values are added afterwards.
    """
    dynamic_keys = [key.name for key in table.partitions if key.derive]
    if len(dynamic_keys) != 1:
        return F.collect_set(F.struct(*keys))

    def add_static_keys(value: Column) -> Column:
        return F.struct(
            *[
                key.alias(name)
                for name, key in (keys | {dynamic_keys[0]: value}).items()
            ]
        )

    return F.transform(F.collect_set(dynamic_keys[0]), add_static_keys)


class Warehouse:
    """Tables under ``location``, in the namespaces ``<prefix>bronze``, ``silver`` and ``gold``.

    Namespaces and tables are created on first use, and existing tables at the location are
    re-registered, so a new session can resume even without a metastore. A write that fails while
    computing its rows leaves the table unchanged. The tables are external: dropping a partition
    unregisters it and marks its directory, but file cleanup is left to the owner of the location.
    Concurrent writes to the same table are not supported.
    """

    owns_files = False

    def __init__(
        self,
        spark: SparkSession,
        location: str | os.PathLike,
        prefix: str = "",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self._prefix = prefix
        self._file_format = file_format
        self._layers: set[str] = set()
        self._tables: set[Table] = set()

    def create_namespaces(self, layers: Iterable[str] = LAYERS) -> None:
        """Create the namespace for each layer if it does not exist."""
        for layer in set(layers) - self._layers:
            namespace = f"`{self._prefix}{layer}`"
            layer_dir = self.location / layer
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_sql_literal(layer_dir)}"
            )
            actual_dir = unquote(self.spark.catalog.getDatabase(namespace).locationUri)
            if str(Location(self.spark, actual_dir)) != str(layer_dir):
                raise ValueError(
                    f"namespace {namespace} lies at {actual_dir}; use another prefix"
                )
            self._layers.add(layer)

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name, creating the table if it does not exist."""
        table_name = f"`{self._prefix}{table.layer}`.`{table.name}`"
        if table not in self._tables:
            self.create_namespaces([table.layer])
            if not self.spark.catalog.tableExists(table_name):
                self._create(table, table_name)
            self._tables.add(table)
        return table_name

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse, without creating it."""
        return table in self._tables or self._folder(table).exists()

    def read(self, table: Table, condition: Column | None = None) -> DataFrame:
        """Read the table. ``condition`` may reference partition columns for partition pruning."""
        table_name = self.name(table)
        self.spark.catalog.refreshTable(table_name)
        df = self.spark.table(table_name)
        return (df if condition is None else df.filter(condition)).select(
            *table.columns
        )

    def replace(self, table: Table, df: DataFrame, **label: object) -> WriteResult:
        """Overwrite the entire table with ``df``."""
        return self.replace_partitions(table, df, lambda _: True, **label)

    def append(self, table: Table, df: DataFrame, **label: object) -> WriteResult:
        """Append ``df`` under the static partition values in ``label``, such as ``batch_id=7``.

        Existing rows with the same label are replaced, so the append is idempotent. Other
        partitions are not rewritten.
        """
        if not label:
            raise ValueError("an append needs a label")
        existing_ids = set(map(_partition_id, self.partitions(table, **label)))
        replace_where = (
            (lambda values: _partition_id(values) in existing_ids)
            if existing_ids
            else None
        )
        return self.replace_partitions(table, df, replace_where, **label)

    def replace_months(
        self, table: Table, df: DataFrame, months: Iterable[int]
    ) -> WriteResult:
        """Overwrite the given months (yyyyMM) of a month-partitioned table with ``df``."""
        months = set(months)
        return self.replace_partitions(
            table, df, lambda values: int(values["month"]) in months
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        replace_where: Callable[[PartitionValues], bool] | None = None,
        **label: object,
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and drop others matching ``replace_where``.

        ``label`` supplies the static partition values, which are not derived from the rows. Columns
        are matched by name, and ``df`` is rejected if its columns differ from the table's.
        """
        require_columns(df, table.columns, str(table), exact=True)
        if set(label) != {key.name for key in table.partitions if not key.derive}:
            raise ValueError(f"{table} is not labelled by {sorted(label)}")
        to_replace = (
            list(filter(replace_where, self.partitions(table))) if replace_where else []
        )
        keys = {
            key.name: (
                key.derive() if key.derive else F.lit(label[key.name]).cast(key.type)
            )
            for key in table.partitions
        }
        result = self._overwrite(table, df, keys)
        self.drop_partitions(table, result.left_out(to_replace))
        log.info("%s: wrote %d rows", table, result.rows)
        return result

    def partitions(self, table: Table, **label: object) -> list[PartitionValues]:
        """List registered partitions, optionally filtered by ``label``, with values as strings."""
        return list(self._partition_folders(self.name(table), label).values())

    def drop_partitions(
        self, table: Table, partitions: Iterable[PartitionValues]
    ) -> None:
        """Drop the given partitions in a single statement, without scanning any data."""
        table_name = self.name(table)
        partitions = list(partitions)
        if partitions and not self.owns_files:
            dropped_ids = set(map(_partition_id, partitions))
            table_dir = self._folder(table)
            for path, values in self._partition_folders(table_name).items():
                if _partition_id(values) in dropped_ids:
                    (table_dir / f"{path}/{DROPPED_MARKER}").touch()
        self._unregister(table_name, partitions)

    def _folder(self, table: Table) -> Location:
        return self.location / f"{table.layer}/{table.name}"

    def _partition_folders(
        self, table_name: str, label: PartitionValues | None = None
    ) -> dict[str, PartitionValues]:
        """Map each partition's path, relative to the table directory, to its partition values."""
        clause = _partition_clause(label) if label else ""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {table_name} {clause}"
        ).collect()
        return {path: _parse_partition_path(path) for (path,) in partition_rows}

    def _unregister(
        self, table_name: str, partitions: Iterable[PartitionValues]
    ) -> None:
        if clauses := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {clauses}")

    def _create(self, table: Table, table_name: str) -> None:
        table_dir = self._folder(table)
        already_exists = self.holds(table)
        fields = ", ".join(
            f"{column} {dtype}" for column, dtype in table.stored_columns.items()
        )
        keys = ", ".join(key.name for key in table.partitions)
        location = "" if self.owns_files else f"LOCATION {_sql_literal(table_dir)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({fields}) USING {self._file_format} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({keys}) {location}"
        )
        if already_exists:
            self.spark.catalog.recoverPartitions(table_name)
            recovered = self._partition_folders(table_name)
            dropped = [
                path
                for path in recovered
                if (table_dir / f"{path}/{DROPPED_MARKER}").exists()
            ]
            self._unregister(table_name, map(recovered.get, dropped))

    def _overwrite(
        self, table: Table, df: DataFrame, keys: dict[str, Column]
    ) -> WriteResult:
        """Write ``df``, collecting its row count and partition values in the same pass."""
        df = df.withColumns(keys).select(*table.stored_columns)
        metric_exprs = (
            F.count(F.lit(1)).alias("rows"),
            _collect_partition_keys(table, keys).alias("partitions"),
        )
        observation = Observation()
        with use_sql_defaults(df.sparkSession):
            df.observe(observation, *metric_exprs).write.insertInto(
                self.name(table), overwrite=True
            )
        metrics = observation.get
        partitions = [
            {key: str(value) for key, value in values.asDict().items()}
            for values in metrics["partitions"]
        ]
        return WriteResult(metrics["rows"], partitions)


class ScratchWarehouse(Warehouse):
    """A warehouse in a new scratch directory, with uniquely named namespaces.

    All of its files are created by this run, so its tables are managed: dropping a partition also
    deletes its files.
    """

    owns_files = True

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, scratch_path(spark, "warehouse"), f"{unique_name('scratch')}_"
        )
