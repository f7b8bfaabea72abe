"""Crash-safe partition overwrites for jobs that read from and write to the same table.

New rows are written to a staging table before they overwrite the target partitions, so one of the
two tables always holds a complete copy. Jobs that write to such a table must first finish any
interrupted rewrite.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.plans.journal import Journal
from spokeflow.sources.tables import Partition, Table, all_tables
from spokeflow.sources.warehouse import Warehouse, WriteResult

_JOB = "staged_rewrite"


@cache
def with_labels(table: Table) -> Table:
    """Return the table definition with static partition keys (e.g. ``batch_id``) as columns."""
    static_keys = [key for key in table.partitions if not key.derive]
    schema = ", ".join(
        [table.schema, *(f"{key.name} {key.type}" for key in static_keys)]
    )
    partition_keys = [
        (
            Partition(key.name, key.type, partial(F.col, key.name))
            if key in static_keys
            else key
        )
        for key in table.partitions
    ]
    return Table(table.layer, table.name, schema, tuple(partition_keys))


def _get_staging_table(table: Table) -> Table:
    return Table(table.layer, f"{table.name}_staged", with_labels(table).schema)


def _publish(warehouse: Warehouse, table: Table, journal: Journal) -> WriteResult:
    result = warehouse.replace_partitions(
        with_labels(table), warehouse.read(_get_staging_table(table))
    )
    journal.close()
    warehouse.drop_partitions(
        _get_staging_table(table), warehouse.partitions(_get_staging_table(table))
    )
    return result


def rewrite_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> WriteResult:
    """Overwrite the partitions present in ``df``, which must include static partition columns."""
    warehouse.replace(_get_staging_table(table), df)
    journal = Journal(warehouse, _JOB)
    journal.mark(str(table))
    return _publish(warehouse, table, journal)


def finish_pending_rewrites(warehouse: Warehouse) -> None:
    """Publish any fully staged rewrites to their target tables."""
    journal = Journal(warehouse, _JOB)
    staged = journal.steps()
    for table in (table for table in all_tables() if str(table) in staged):
        _publish(warehouse, table, journal)
