import math
import random
from contextlib import ExitStack
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from spokeflow.functions import clock, file_names, periods
from spokeflow.functions.geo import join_nearby
from spokeflow.functions.lookup import Lookup, broadcast_if_small, split_by_keys
from spokeflow.functions.ranking import ascending, add_row_index
from spokeflow.functions.readings import read_date, read_integer, read_number
from spokeflow.session import (
    SQL_DEFAULTS,
    checkpoint_to_parquet,
    temporary_settings,
    use_sql_defaults,
)
from tests.brute_force import great_circle_metres
from tests.helpers import bag, final_plan, make_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def evaluate(spark, values, data_type, expression):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "read, readable, unreadable",
    [
        (
            read_date,
            {
                " 20240229 ": date(2024, 2, 29),
                "00010101": date.min,
                "15821010": date(1582, 10, 10),
            },
            [
                "20260229",
                "20261301",
                "00000101",
                "2026-03-02",
                "2026032",
                "202603021",
                "20260302\n",
            ],
        ),
        (
            read_integer,
            {"0740": 740, " +5 ": 5, "-2147483648": -(2**31), "0000000000007": 7},
            ["2.0", "7:40", "2147483648", "\t5", "5\n", "1 2", "٣", "+", "1e3"],
        ),
        (
            read_number,
            {"1.25e3": 1250.0, "5.": 5.0, " .5": 0.5, "-1E-2": -0.01, "1e-999": 0.0},
            [
                "NaN",
                "Infinity",
                "inf",
                "1,250",
                "1e999",
                "-1e999",
                "5d",
                "0x1p3",
                ".",
                "1e",
                "\\N",
            ],
        ),
    ],
)
def test_strict_parsers_return_null_for_invalid_input(
    spark, ansi, read, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", " ", None])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, expected, "string", read("value")) == expected


def test_temporary_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.legacy.javaCharsets"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(temporary_settings(spark, {key: "true"}))
    first.close()
    assert spark.conf.get(key) == "true"
    second.close()
    assert spark.conf.get(key) == "false"


def test_sql_defaults_respect_session_overrides_and_restore_conf(spark):
    session = spark.newSession()
    overrides = {"spark.sql.files.maxPartitionBytes": "1g"}
    with temporary_settings(session, overrides):
        original_conf = session.conf.getAll
        with use_sql_defaults(session):
            assert {
                key: session.conf.get(key) for key in SQL_DEFAULTS
            } == SQL_DEFAULTS | overrides
        assert session.conf.getAll == original_conf


def test_day_part_hour_boundaries(spark):
    labels = evaluate(spark, range(-1, 26), "bigint", clock.classify_day_part("value"))
    hours = {
        part: [hour for hour in labels if labels[hour] == part]
        for part in clock.DAY_PARTS
    }
    assert hours == {
        "출근": [7, 8, 9],
        "퇴근": [18, 19, 20],
        "심야": [0, 1, 2, 3, 4, 5, 23, 24],
        "기타": [-1, 6, *range(10, 18), 21, 22, 25],
    }


def test_custom_day_parts_use_first_match(spark):
    day_part = clock.classify_day_part(
        "value", {"early": [1, 2], "late": [2, 3]}, "rest"
    )
    assert evaluate(spark, [2, 3, 4], "bigint", day_part) == {
        2: "early",
        3: "late",
        4: "rest",
    }


def test_working_day_numbers_are_consecutive(spark):
    days = [date(1969, 12, 15) + timedelta(offset) for offset in range(40)]
    weekdays = [day for day in days if day.weekday() < 5]
    numbers = evaluate(spark, weekdays, "date", clock.working_day_number("value"))
    assert [numbers[day] - numbers[weekdays[0]] for day in weekdays] == list(
        range(len(weekdays))
    )


@pytest.mark.parametrize(
    "run_date, previous, cutoff",
    [
        (date(2026, 6, 11), "202605", "202512"),
        (date(2026, 10, 1), "202609", "202604"),
        (date(2026, 1, 31), "202512", "202507"),
    ],
)
def test_retention_periods_are_derived_from_run_date(run_date, previous, cutoff):
    retained = periods.retained_periods(run_date)
    assert periods.previous_period(run_date) == previous == retained[-1]
    assert periods.retention_cutoff(run_date) == cutoff == retained[0]
    assert len(retained) == 6


def test_extract_period_requires_full_file_name_match(spark):
    invalid_names = [
        "od_2025.csv",
        "OD_202509.CSV",
        "od_202510.csv.bak",
        "od_202509.csv\n",
    ]
    expected = {"od_209913.csv": "209913"} | dict.fromkeys(
        [*invalid_names, "20250930.csv"]
    )
    assert (
        evaluate(spark, expected, "string", file_names.extract_period("value"))
        == expected
    )


def test_row_index_is_consecutive_across_partitions(spark):
    ids = [f"ST-{number}" for number in range(500)]
    df = make_df(spark, [(None,), *[(name,) for name in ids]], "id string").repartition(
        5
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        indexed_df = add_row_index(df, ascending("id"), "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert dict(indexed_df.collect()) == {
        name: n for n, name in enumerate([*sorted(ids), None])
    }


def test_lookup_over_broadcast_limit_salts_skewed_key(spark):
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, value int"
    )
    keys = ["hot"] * 3000 + ["cold", "absent", None]
    df = make_df(spark, enumerate(keys), "row int, id string")
    broadcast_lookup = Lookup(lookup_df, "key")
    salted_lookup = Lookup(lookup_df, "key", broadcast_limit=10)
    assert broadcast_lookup.is_broadcast and not salted_lookup.is_broadcast
    with temporary_settings(spark, NO_COALESCE_CONF):
        salted_df = salted_lookup.attach(df, "id", found="value")
        assert "Broadcast" not in final_plan(salted_df)
        assert (
            max(bag(salted_df.select(F.spark_partition_id())).values()) < len(keys) / 3
        )
    assert bag(salted_df) == bag(broadcast_lookup.attach(df, "id", found="value"))
    assert bag(salted_df, "found") == {(1,): 3000, (2,): 1, (None,): 2}
    assert "hot" in final_plan(salted_df) and "cold" not in final_plan(salted_df)


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_byte_limit(spark, limit, join):
    right_df = make_df(spark, [("x" * 1000,)], "id string")
    left_df = make_df(spark, [("x" * 1000,), ("y",)], "id string")
    joined_df = left_df.join(broadcast_if_small(right_df, limit), "id", "left_anti")
    assert join in final_plan(joined_df) and bag(joined_df) == {("y",): 1}


def test_split_by_keys_has_no_false_negatives(spark):
    df = make_df(
        spark, [("a", None), ("a", None), ("a", 1), ("b", 1)], "id string, no int"
    )
    keys_df = make_df(spark, [("a", None), ("a", None), ("c", 1)], "id string, no int")
    candidates, unmatched = map(bag, split_by_keys(df, keys_df, ["id", "no"]))
    assert (candidates, unmatched) == ({("a", None): 2}, {("a", 1): 1, ("b", 1): 1})
    candidates, unmatched = map(bag, split_by_keys(df, keys_df, ["id", "no"], limit=1))
    assert candidates == bag(df) and not unmatched


def test_split_by_keys_over_broadcast_limit_prunes_most_unmatched_rows(spark):
    keys = [(f"ST-{number}", number % 3 or None) for number in range(5000)]
    matching_keys = keys[:1000] * 2 + [(None, None)]
    df = make_df(spark, matching_keys + keys[1000:], "id string, no int")
    keys_df = make_df(spark, matching_keys, "id string, no int")
    candidates, unmatched = map(
        bag, split_by_keys(df, keys_df, ["id", "no"], limit=2400)
    )
    assert candidates + unmatched == bag(df) and not set(matching_keys) & set(unmatched)
    assert unmatched.total() > 3800


def test_parquet_checkpoint_bounds_size_estimates_in_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df = checkpoint_to_parquet(df.join(df, "id"))
    assert df.count() == 100
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 10**6
    )


@pytest.mark.parametrize(
    "lat, lon", [(37.5, 127.0), (0.0, 180.0), (89.99, 0.0), (-70.0, -45.0)]
)
def test_spatial_join_matches_brute_force_at_any_location(spark, lat, lon):
    rng = random.Random(1)
    lon_radius = 0.02 / math.cos(math.radians(lat))
    offsets = [
        (rng.uniform(-0.02, 0.02), rng.uniform(-lon_radius, lon_radius))
        for _ in range(150)
    ]
    points = [
        (min(lat + dlat, 90), (lon + dlon + 180) % 360 - 180) for dlat, dlon in offsets
    ]
    rows = [(1, point_id, float(a), b) for point_id, (a, b) in enumerate(points)]
    left_df = make_df(spark, rows, "day int, a int, a_lat double, a_lon double")
    right_df = left_df.toDF("day", "b", "b_lat", "b_lon")
    pairs = join_nearby(
        left_df, ("a_lat", "a_lon"), right_df, ("b_lat", "b_lon"), "day", 1000
    )
    distances = [
        (a, b, great_circle_metres(p, q))
        for a, p in enumerate(points)
        for b, q in enumerate(points)
    ]
    assert bag(pairs, "a", "b", "distance_m") == {
        pair: 1 for pair in distances if pair[2] <= 1000
    }
