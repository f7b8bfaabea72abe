"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions import graph_tasks
from spokeflow.functions.lookup import Lookup
from spokeflow.session import checkpoint_with_metrics, checkpoint_to_parquet

cloudpickle.register_pickle_by_value(graph_tasks)

EDGES_PER_TASK = 500_000


def _contract_partitions(
    edges: DataFrame, priority: Callable[[str], Column]
) -> DataFrame:
    """Return (node, label) per partition, labelling each component by its min-priority node."""
    node_type = edges.schema["a"].dataType.simpleString()
    prioritized = edges.withColumns({"draw_a": priority("a"), "draw_b": priority("b")})
    return prioritized.mapInArrow(
        graph_tasks.contract, f"node {node_type}, label {node_type}"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return (node, label) for each node, where the label is the smallest node in its component.

    ``edges`` is a two-column edge list. Each task contracts about ``links_per_task`` edges. If
    tasks assign a node different roots, those roots are connected and the smaller graph is
    contracted recursively. Roots are chosen by random priority, so the number of rounds is
    logarithmic in the graph size regardless of its diameter. Edges are range partitioned on both
    endpoints, which spreads the edges of a high-degree node across several tasks.
    """
    edges, metrics = checkpoint_with_metrics(
        edges.toDF("a", "b").distinct(), links=F.count("*")
    )
    num_tasks = math.ceil(metrics["links"] / links_per_task)
    if num_tasks <= 1:
        return _contract_partitions(edges.coalesce(1), lambda node: F.lit(0))

    def priority(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    local_roots = checkpoint_to_parquet(
        _contract_partitions(edges.repartitionByRange(num_tasks, "a", "b"), priority)
    )
    best_root = F.min(F.struct(priority("label"), "label"))["label"]
    roots = checkpoint_to_parquet(
        local_roots.groupBy("node").agg(best_root.alias("root"))
    )
    conflicts = local_roots.join(roots, "node").filter(F.col("root") != F.col("label"))
    root_labels = connected_components(
        conflicts.select("root", "label"), links_per_task, seed + 1
    )
    merged = Lookup(root_labels, "node").attach(roots, "root", merged="label")
    members = checkpoint_to_parquet(
        merged.select("node", F.coalesce("merged", "root").alias("root"))
    )
    min_nodes = Lookup(members.groupBy("root").agg(F.min("node").alias("node")), "root")
    return min_nodes.attach(members, "root", label="node").drop("root")
