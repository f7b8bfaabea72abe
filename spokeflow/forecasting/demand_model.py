"""Gradient-boosted trees that predict a station's hourly outflow."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.forecasting.features import SEED, encode, station_codes
from spokeflow.functions.lookup import broadcast_if_small
from spokeflow.session import checkpoint, checkpoint_with_metrics
from spokeflow.sources.storage import Location, escape_glob

MODEL_INPUTS = ("station_code", "dow", "hour", "day_part_code")

_CELLS_PER_TASK = 16_000
# Every task serializes the trees since the last checkpoint, and each tree runs one job per level.
_CHECKPOINT_INTERVAL = 4
_MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``max_bins`` limits the number of split candidates per feature."""

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    max_bins: int = 1024
    seed: int = SEED


def _with_feature_vector(df: DataFrame) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df)


def _compute_bin_bounds(
    cells: DataFrame, feature_col: str, boosting: BoostingParams
) -> DataFrame:
    """Map each value of a feature to ``ends``, the minimum and maximum values in its bin.

    To recover MLlib's binning, fit a tree that predicts the feature from itself. It splits at
    every candidate threshold, so its leaves are the bins.
    """
    value_weights = checkpoint(
        cells.groupBy(feature_col).agg(F.sum("weight").alias("weight"))
    )
    vectors = VectorAssembler(inputCols=[feature_col], outputCol="features").transform(
        value_weights
    )
    regressor = DecisionTreeRegressor(
        labelCol=feature_col,
        weightCol="weight",
        maxDepth=_MAX_TREE_DEPTH,
        maxBins=boosting.max_bins,
        seed=boosting.seed,
    )
    binned = regressor.fit(vectors).transform(vectors).select(feature_col, "prediction")
    bounds = F.array_distinct(F.array(F.min(feature_col), F.max(feature_col))).alias(
        "ends"
    )
    return binned.join(binned.groupBy("prediction").agg(bounds), "prediction").drop(
        "prediction"
    )


def _aggregate_by_bin(
    cells: DataFrame, feature_col: str, boosting: BoostingParams
) -> DataFrame:
    """Aggregate cells that share a bin of ``feature_col`` and match on all other features.

    Each sum is divided evenly between the bin's bounds, which preserves the split thresholds on
    the original feature values. A split between two equal halves never beats one between bins.
    """
    other_cols = [column for column in MODEL_INPUTS if column != feature_col]
    sum_cols = ("weight", "total")
    return (
        cells.join(_compute_bin_bounds(cells, feature_col, boosting), feature_col)
        .groupBy("ends", *other_cols)
        .agg(*[(F.sum(column) / F.size("ends")).alias(column) for column in sum_cols])
        .select(F.explode("ends").alias(feature_col), *other_cols, *sum_cols)
    )


def _fit_gbt(cells: DataFrame, boosting: BoostingParams) -> GBTRegressionModel | None:
    """Fit a GBT to cells of ``MODEL_INPUTS``, ``weight`` and ``total``. Return None if empty."""
    cells, metrics = checkpoint_with_metrics(cells, cells=F.count("*"))
    if metrics["cells"] == 0:
        return None
    values_by_feature = (
        cells.unpivot([], list(MODEL_INPUTS), "name", "value")
        .distinct()
        .groupBy("name")
    )
    high_cardinality_features = (
        values_by_feature.count().filter(F.col("count") > boosting.max_bins).collect()
    )
    for feature_col, _ in sorted(high_cardinality_features):
        cells, metrics = checkpoint_with_metrics(
            _aggregate_by_bin(cells, feature_col, boosting), cells=F.count("*")
        )
    bounds_per_bin = 2 if high_cardinality_features else 1
    num_partitions = math.ceil(metrics["cells"] / (_CELLS_PER_TASK * bounds_per_bin))
    train_df = cells.select(
        *MODEL_INPUTS, "weight", (F.col("total") / F.col("weight")).alias("label")
    )
    partitioned = train_df.repartition(
        num_partitions, *MODEL_INPUTS
    ).sortWithinPartitions(*MODEL_INPUTS)
    regressor = GBTRegressor(
        lossType="squared",
        weightCol="weight",
        maxIter=boosting.n_estimators,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        maxBins=boosting.max_bins * bounds_per_bin,
        seed=boosting.seed,
        checkpointInterval=_CHECKPOINT_INTERVAL,
    )
    return regressor.fit(checkpoint(_with_feature_vector(partitioned)))


@dataclass(frozen=True)
class DemandModel:
    """Station codes and the fitted GBT model. ``trees`` is None if there were no training rows."""

    codes: DataFrame
    trees: GBTRegressionModel | None

    @classmethod
    def train(
        cls, features: DataFrame, boosting: BoostingParams = BoostingParams()
    ) -> DemandModel:
        """Encode every station in ``features`` and train on the rows not marked ``is_test``.

        Under squared error, rows with the same station, weekday and hour are equivalent to their
        mean weighted by row count, so they are aggregated into such cells in one pass. MLlib would
        aggregate the cells by bin at each level of each tree; doing so once gives the same trees.
        Boosting cost thus grows with neither history length nor, past ``max_bins``, station count.
        """
        train_outflow = F.when(~F.col("is_test"), F.col("outflow"))
        slot_totals = checkpoint(
            features.groupBy("station_id", "dow", "hour", "day_part").agg(
                F.count(train_outflow).alias("weight"),
                F.sum(train_outflow).alias("total"),
            )
        )
        codes = station_codes(slot_totals)
        cells = encode(slot_totals.filter(F.col("weight") > 0), codes)
        return cls(
            codes, _fit_gbt(cells.select(*MODEL_INPUTS, "weight", "total"), boosting)
        )

    @cached_property
    def _joinable_codes(self) -> DataFrame:
        return broadcast_if_small(self.codes)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``known_station`` and the unrounded ``prediction`` (null for unknown stations)."""
        encoded = _with_feature_vector(encode(features, self._joinable_codes))
        if self.trees is None:
            scored = encoded.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored = self.trees.transform(encoded)
        is_known_station = F.col("station_code").isNotNull()
        return scored.select(
            *features.columns,
            is_known_station.alias("known_station"),
            F.when(is_known_station, F.col("prediction")).alias("prediction"),
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.codes.write.parquet(f"{path}/station_codes")
        if self.trees is not None:
            self.trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DemandModel:
        """Load a model written by :meth:`save`."""
        has_trees = Location(spark, f"{path}/trees").exists()
        escaped_path = escape_glob(path)
        trees = GBTRegressionModel.load(f"{escaped_path}/trees") if has_trees else None
        return cls(spark.read.parquet(f"{escaped_path}/station_codes"), trees)
