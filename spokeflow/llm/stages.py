"""Run a pipeline of stages, checkpointing each to Parquet so an interrupted run can resume.

Each stage attempt writes to a new directory, then adds a success marker identifying its input
path. Nothing is overwritten: an attempt is ignored if it has no marker or if its upstream stage
has been recomputed.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeflow.session import unique_name
from spokeflow.sources.storage import Location, escape_glob

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def read_folder(spark: SparkSession, location: Location) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.parquet(escape_glob(str(location)))


def _success_marker_name(source: Location) -> str:
    return f"_FROM_{hashlib.sha256(source.uri.encode()).hexdigest()[:16]}"


def _find_completed_attempt(stage_dir: Location, source: Location) -> Location | None:
    attempts = (stage_dir / name for name in sorted(stage_dir.names()))
    return next(
        (
            attempt
            for attempt in attempts
            if (attempt / _success_marker_name(source)).exists()
        ),
        None,
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | os.PathLike,
) -> dict[str, Location]:
    """Run named stages in order on the documents in ``data_dir`` and return their output paths.

    Stages completed by an earlier run in ``output_dir`` are skipped. Inputs are identified by path
    only, so use a new ``output_dir`` when the tables or the stage code change.
    """
    source = Location(spark, data_dir) / "documents.parquet"
    outputs = {}
    for name, stage in stages:
        stage_dir = Location(spark, output_dir) / name
        attempt_dir = _find_completed_attempt(stage_dir, source)
        if attempt_dir is None:
            attempt_dir = stage_dir / unique_name("attempt")
            stage(spark, read_folder(spark, source), data_dir).write.parquet(
                str(attempt_dir)
            )
            (attempt_dir / _success_marker_name(source)).touch()
        log.info("%s: finished in %s", name, attempt_dir)
        source = outputs[name] = attempt_dir
    return outputs
