"""Run streaming queries that write to the warehouse.

Spark checkpoints the files in each micro-batch and retries an unfinished batch with the same ID.
Every job writes its rows under that batch ID, overwriting any earlier attempt. Together, these
give exactly-once processing of each file across stops, restarts and executor failures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeflow.session import use_sql_defaults
from spokeflow.sources.tables import Table
from spokeflow.sources.warehouse import Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    target: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of new rows since the last run for ``target``.

    By default, returns once all available data is processed. With a trigger interval such as
    ``every="5 minutes"``, keeps polling for new files instead.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = warehouse.location / "streams" / str(target)
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with use_sql_defaults(stream.sparkSession):
        query = writer.option("checkpointLocation", str(checkpoint_dir)).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
