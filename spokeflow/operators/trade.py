"""Net flow in another origin-destination domain: goods shipped between nations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.lookup import Lookup
from spokeflow.operators.flows import balance


def build_shipments(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame
) -> DataFrame:
    """Convert line items to OD rows of whole units (``trips``) from supplier to customer nation.

    Lines are dropped unless they have both nations, a ship date and a quantity in [1, 2**31).
    Each order is pre-aggregated by nation and day, so that large orders do not skew the join.
    """
    quantity = F.col("l_quantity")
    valid_lines = lineitem.filter((quantity >= 1) & (quantity < 2**31)).select(
        F.col("l_orderkey").alias("o_orderkey"),
        "l_suppkey",
        F.to_date("l_shipdate").alias("ship_date"),
        F.floor(quantity).alias("trips"),
    )
    order_totals = (
        Lookup(supplier, "s_suppkey")
        .attach(valid_lines, "l_suppkey", origin_id="s_nationkey")
        .groupBy("o_orderkey", "origin_id", "ship_date")
        .agg(F.sum("trips").alias("trips"))
    )
    destinations = Lookup(customer, "c_custkey").attach(
        orders, "o_custkey", dest_id="c_nationkey"
    )
    shipments = order_totals.join(destinations, "o_orderkey")
    return shipments.select("origin_id", "dest_id", "ship_date", "trips").dropna()


def nation_net_flow(shipments: DataFrame) -> DataFrame:
    """Compute each nation's daily inflow and outflow, keeping only days with outflow."""
    flows = balance(shipments, ["ship_date"]).filter(F.col("outflow") > 0)
    return flows.withColumnRenamed("station_id", "nation_key")
