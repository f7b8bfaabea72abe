"""Ranking helpers that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.session import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort keys, the tie-breaking order used by all reports."""
    return [F.asc_nulls_last(column) for column in columns]


def sort_hash(*keys: Column | str) -> Column:
    """Return a hash to prepend to ``keys`` to speed up windows and sort-based aggregations.

    Spark sorts on an eight-byte key prefix and only compares full rows when prefixes are equal.
    Dates and ids often share a prefix, whereas a hash of all the keys rarely does.
    """
    return F.xxhash64(*keys)


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def top_rows_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Groups are limited before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.select(row_number.alias(rank_column), "*").filter(F.col(rank_column) <= n)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column], index_column: str
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Rows are range partitioned and numbered within each partition, then offset by the total size
    of the preceding partitions. Only one row count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(index_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_column, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.lit(list(accumulate(preceding_sizes, initial=0)))
    local_index = F.col(index_column).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(index_column, offsets[partition_id] + local_index)
