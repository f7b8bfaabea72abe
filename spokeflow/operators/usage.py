"""Usage summaries: exact where sums suffice, and approximated with sketches otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.rides import speed_kmh
from spokeflow.session import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def usage_by_day_part(rides: DataFrame) -> DataFrame:
    """Aggregate rows, trips, distinct origins, distance and mean speed by weekday and day part."""
    has_duration = F.col("ride_minutes") > 0
    timed_meters, timed_minutes = (
        F.sum(F.when(has_duration, F.col(measure)))
        for measure in ("meters", "ride_minutes")
    )
    return rides.groupBy("dow", "day_part").agg(
        F.count("*").alias("od_rows"),
        F.sum("trips").alias("trips"),
        F.count_distinct("origin_id").alias("origins"),
        (F.sum("meters") / 1000).alias("total_km"),
        speed_kmh(timed_meters, timed_minutes).alias("mean_kmh"),
    )


def ride_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate quantiles of speed and distance per trip by day part, weighting rows equally."""
    meters = F.col("meters")
    measures = {
        "kmh": speed_kmh(meters, F.col("ride_minutes")),
        "km_per_trip": meters / 1000 / F.col("trips"),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in measures
    ]
    quantiles = [
        F.col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        rides.withColumns(measures)
        .groupBy("day_part")
        .agg(F.array(*summaries).alias("summaries"))
        .select("day_part", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("day_part", "measure", "value_count", *quantiles)
    )


def busiest_origins(rides: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the origins with at least ``min_percent`` of a day part's trips.

    Each task holds one sum per station and day part, which costs no more than a frequent-items
    sketch, so ``estimated_trips`` is exact.
    """
    origins = (
        rides.filter(F.col("origin_id").isNotNull())
        .groupBy("day_part", F.col("origin_id").alias("station_id"))
        .agg(F.sum("trips").alias("estimated_trips"))
    )
    totals = origins.groupBy("day_part").agg(
        F.sum("estimated_trips").alias("total_trips")
    )
    # Safe to broadcast: there are four day parts, so the totals have at most four rows.
    with_totals = origins.join(F.broadcast(totals), "day_part")
    return with_totals.filter(
        F.col("estimated_trips") * 100 >= F.col("total_trips") * min_percent
    )


def _build_sketch(condition: Column, *columns: str) -> Column:
    """Build an HLL sketch of the columns, hashing them first so that empty strings are counted."""
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(*columns)), SKETCH_BITS)


def _estimate_distinct_count(sketch: str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes it independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(sketch)


def estimate_coverage(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Estimate distinct origins, origins in the station master and routes per ``source_file``.

    The row with a null ``source_file`` covers all files and is merged from the per-file sketches.
    """
    has_origin = F.col("origin_id").isNotNull()
    routes = raw.groupBy("source_file").agg(
        F.count("*").alias("od_rows"),
        _build_sketch(
            has_origin & F.col("dest_id").isNotNull(), "origin_id", "dest_id"
        ).alias("routes"),
    )
    master_ids = master.select("station_id").distinct()
    origins = (
        raw.select("source_file", "origin_id")
        .distinct()
        .join(master_ids, F.col("origin_id") == F.col("station_id"), "left")
        .groupBy("source_file")
        .agg(
            _build_sketch(has_origin, "origin_id").alias("origins"),
            _build_sketch(F.col("station_id").isNotNull(), "origin_id").alias(
                "in_master"
            ),
        )
    )
    sketch_cols = ("origins", "in_master", "routes")
    per_file = checkpoint(routes.join(origins.hint("merge"), "source_file"))
    overall = per_file.agg(
        F.zeroifnull(F.sum("od_rows")).alias("od_rows"),
        *[F.hll_union_agg(sketch).alias(sketch) for sketch in sketch_cols],
    )
    combined = per_file.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        "source_file", "od_rows", *map(_estimate_distinct_count, sketch_cols)
    )
