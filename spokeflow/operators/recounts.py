"""Deduplication and upserts for redelivered rows: exact duplicates or recounts of an OD key.

Keys are matched by aggregation, which is null-safe and combines duplicates map-side before the
shuffle. Even a heavily duplicated key therefore shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.lookup import split_by_keys
from spokeflow.functions.ranking import sort_hash
from spokeflow.session import checkpoint_to_parquet

OD_KEY = ("base_date", "base_time", "agg_basis", "origin_id", "dest_id")
MEASURES = ("trips", "ride_minutes", "meters")

# For each key, keep the row with the greatest values in these columns, compared in order.
_PRECEDENCE = ("source_file", "trips", "meters", "ride_minutes")
_WINNER = [f"winner.{column}" for column in (*MEASURES, "source_file")]


def deduplicate(rides: DataFrame) -> DataFrame:
    """Keep one row per OD key, from the latest file, with the key's row count as ``copies``."""
    latest = F.max(F.struct(*_PRECEDENCE)).alias("winner")
    deduped = rides.groupBy(sort_hash(*OD_KEY), *OD_KEY).agg(
        latest, F.count("*").alias("copies")
    )
    return deduped.select(*OD_KEY, *_WINNER, "copies")


def drop_sparse_duplicates(rides: DataFrame) -> DataFrame:
    """Return the rows of :func:`deduplicate` without ``copies``, optimized for rare duplicates.

    A row with a unique key hash cannot be a duplicate, so hashes are counted first and only the
    remaining rows are shuffled for a full comparison. The three passes this requires read a narrow
    Parquet checkpoint, so the input is computed only once.
    """
    checkpointed = checkpoint_to_parquet(rides.select(*OD_KEY, *_PRECEDENCE))
    hashed = checkpointed.withColumn("od_hash", F.xxhash64(*OD_KEY))
    duplicate_hashes = hashed.groupBy("od_hash").count().filter(F.col("count") > 1)
    duplicate_candidates, unique_rows = split_by_keys(
        hashed, duplicate_hashes, ["od_hash"]
    )
    deduped = deduplicate(duplicate_candidates).drop("copies")
    return unique_rows.select(*deduped.columns).unionByName(deduped)


def _union_history_and_delivery(
    history: DataFrame, delivery: DataFrame, *columns: str
) -> DataFrame:
    existing_rows = history.select(*columns, F.lit(False).alias("delivered"))
    return existing_rows.unionByName(
        delivery.select(*columns, F.lit(True).alias("delivered"))
    )


def upsert(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into a history with unique OD keys; incoming rows always take precedence.

    ``outcome`` records whether each key was ``inserted``, ``updated`` or ``kept``.
    """
    outcome = (
        F.when(F.bool_and("delivered"), "inserted")
        .when(F.bool_or("delivered"), "updated")
        .otherwise("kept")
    )
    matched_rows, unmatched_rows = split_by_keys(history, delivery, OD_KEY)
    merged = (
        _union_history_and_delivery(matched_rows, delivery, *OD_KEY, *_PRECEDENCE)
        .groupBy(sort_hash(*OD_KEY), *OD_KEY)
        .agg(
            F.max(F.struct("delivered", *_PRECEDENCE)).alias("winner"),
            outcome.alias("outcome"),
        )
        .select(*OD_KEY, *_WINNER, "outcome")
    )
    unchanged_rows = unmatched_rows.withColumn("outcome", F.lit("kept"))
    return unchanged_rows.select(*merged.columns).unionByName(merged)


def overlap_by_date(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Count incoming rows and trips whose OD key already exists in the history, per date.

    An overlapping row is *recounted* if no existing row with its key has the same measures.
    """
    is_incoming = F.col("delivered")
    matched_rows, _ = split_by_keys(history, delivery, OD_KEY)
    versions = (
        _union_history_and_delivery(matched_rows, delivery, *OD_KEY, *MEASURES)
        .groupBy(*OD_KEY, *MEASURES)
        .agg(
            F.count_if(is_incoming).alias("copies"),
            F.bool_or(~is_incoming).alias("stored"),
        )
    )
    copies = F.col("copies")
    is_stored = F.col("stored")
    key_stats = versions.groupBy(*OD_KEY).agg(
        F.bool_or(is_stored).alias("stored"),
        F.sum(copies).alias("overlap_rows"),
        F.sum(copies * F.col("trips")).alias("overlap_trips"),
        F.sum(F.when(is_stored, 0).otherwise(copies)).alias("recounted_rows"),
    )
    overlap_sums = [
        F.sum(F.when(is_stored, F.col(name)).otherwise(0)).alias(name)
        for name in ("overlap_rows", "overlap_trips", "recounted_rows")
    ]
    return (
        key_stats.filter(F.col("overlap_rows") > 0)
        .groupBy("base_date")
        .agg(F.sum("overlap_rows").alias("snapshot_rows"), *overlap_sums)
    )
