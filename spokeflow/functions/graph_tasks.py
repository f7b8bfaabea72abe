"""In-memory connected components for the edges of a single Spark partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _label_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (a, b, draw_a, draw_b) edges to (node, label) rows.

    The label is the component's first node, ordered by priority (``draw_*``) and then by value.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate(
        [edges["draw_a"].to_numpy(), edges["draw_b"].to_numpy()]
    )
    order = pc.sort_indices(
        pa.table({"draw": priorities, "node": endpoints.dictionary}),
        [("draw", "ascending"), ("node", "ascending")],
    )
    nodes = endpoints.dictionary.take(order)
    ranks = np.argsort(order.to_numpy())
    labels = _label_components(*np.split(ranks[codes], 2), len(nodes))
    yield pa.record_batch({"node": nodes, "label": nodes.take(labels)})
