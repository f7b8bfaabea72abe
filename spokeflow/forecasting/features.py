"""Feature tables, categorical encoding and the train/test split for the demand models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import DAY_PARTS, with_calendar
from spokeflow.functions.ranking import ascending, add_row_index
from spokeflow.operators.flows import outflow

FEATURE_KEY = ("station_id", "station_name", "base_date", "hour")
DEMAND_COLUMNS = (
    "station_id",
    "station_name",
    "base_date",
    "dow",
    "hour",
    "day_part",
    "outflow",
)

TEST_FRACTION = 0.2
SEED = 42
_SPLIT_BUCKETS = 1_000_000


def build_feature_table(net_flow: DataFrame) -> DataFrame:
    """Sort net-flow rows by station, date and hour.

    They are already at the feature table's grain, so no aggregation is needed.
    """
    return net_flow.orderBy(*ascending("station_id", "base_date", "hour"))


def build_demand_features(rides: DataFrame) -> DataFrame:
    """Build features directly from rides, for callers that need neither inflow nor coordinates."""
    return with_calendar(outflow(rides)).select(*DEMAND_COLUMNS)


def join_null_safe(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``keys`` with null-safe equality, matching the feature table's key semantics."""
    right_keys = {key: f"other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys), join_conditions, "left"
    ).drop(*right_keys.values())


def station_codes(features: DataFrame) -> DataFrame:
    """Assign each station id an ordinal ``station_code`` in lexicographic order, nulls last."""
    stations = features.select("station_id").distinct()
    return add_row_index(stations, ascending("station_id"), "station_code")


def day_part_code() -> Column:
    """Return the zero-based index of ``day_part`` in ``DAY_PARTS``, or null if it is unknown."""
    position = F.array_position(F.lit(list(DAY_PARTS)), F.col("day_part"))
    return (F.nullifzero(position) - 1).cast("int")


def encode(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the columns of ``codes`` (null for unmatched stations) and ``day_part_code``."""
    encoded = join_null_safe(features, codes, "station_id")
    return encoded.withColumn("day_part_code", day_part_code())


def with_holdout(
    features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag based on a hash of each row's key.

    The split is deterministic and independent of outflow, other rows and partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *FEATURE_KEY), F.lit(_SPLIT_BUCKETS))
    return features.withColumn(
        "is_test", bucket < round(test_fraction * _SPLIT_BUCKETS)
    )
