"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from spokeflow.operators.usage import QUANTILES, estimate_coverage
from spokeflow.queries.common_sql import LAYER_CTES
from spokeflow.queries.flows import approx_ride_quantiles, approx_station_coverage
from tests.helpers import bag, records, run_sql

ALL_DATASETS = pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "empty_dir"]
)

EXACT_COVERAGE = """
SELECT source_file, count(*) AS od_rows, count(DISTINCT origin_id) AS origins,
    count(DISTINCT origin_id) FILTER (origin_id IN (SELECT station_id FROM station_master))
        AS in_master,
    count(DISTINCT (origin_id, dest_id)) FILTER (origin_id || dest_id IS NOT NULL) AS routes
FROM od_raw GROUP BY ROLLUP (source_file)"""

SORTED_MEASURES = f"""{LAYER_CTES}
SELECT day_part, measure, list(value ORDER BY value) AS ordered
FROM (SELECT day_part, 'km_per_trip' AS measure, meters / 1000 / trips AS value FROM rides
      UNION ALL
      SELECT day_part, 'kmh', meters / 1000 / (ride_minutes / 60) FROM rides WHERE ride_minutes > 0)
GROUP BY ALL"""


@ALL_DATASETS
def test_approx_coverage_is_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = records(approx_station_coverage(spark, data_dir))
    approx = {row.pop("source_file"): row for row in estimates}
    exact = {
        row.pop("source_file"): row
        for row in run_sql(data_dir, EXACT_COVERAGE).to_pylist()
    }
    assert approx.keys() == exact.keys()
    for source_file, row in exact.items():
        assert approx[source_file]["od_rows"] == row["od_rows"]
        assert approx[source_file] == pytest.approx(row, rel=0.05)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    numbers = spark.range(0, 60_000, numPartitions=1)
    ids = numbers.select(F.col("id").cast("string").alias("station_id"))
    raw_df = ids.selectExpr(
        "'file' AS source_file", "station_id AS origin_id", "'' AS dest_id"
    )
    baseline = bag(estimate_coverage(raw_df, ids).drop("od_rows"))
    with_duplicates = estimate_coverage(
        raw_df.union(raw_df).repartition(7), ids.union(ids)
    )
    assert bag(with_duplicates.drop("od_rows")) == baseline
    assert all(
        counts == pytest.approx([60_000] * 3, rel=0.05) for _, *counts in baseline
    )


@ALL_DATASETS
def test_approx_quantiles_are_input_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(data_dir, SORTED_MEASURES).to_pylist()
    groups = {(row["day_part"], row["measure"]): row["ordered"] for row in exact}
    for row in records(approx_ride_quantiles(spark, data_dir)):
        values = groups.pop((row["day_part"], row["measure"]))
        assert row["value_count"] == len(values)
        tolerance = 0.001 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not groups
