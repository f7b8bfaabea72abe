"""Random projections and kd-trees for nearest-neighbour search of one vector block in a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEAF_ROWS = 128
# Tolerance for rounding error when comparing projected distances with true distances.
_EPSILON = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF for ``dof`` degrees of freedom by bisection."""

    def cdf(x: float) -> float:
        half_x = x / 2
        exponents = (dof / 2 + i for i in range(200 + int(x)))
        return sum(
            math.exp(n * math.log(half_x) - half_x - math.lgamma(n + 1))
            for n in exponents
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow array of length-``dim`` lists to a matrix with one row per list."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by a power of two to avoid overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree, stored as per-level splits and per-leaf bounding boxes."""

    axes: list[np.ndarray]
    cuts: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, min_leaves: float) -> KdTree:
        """Build at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        unbounded = np.full((1, points.shape[1]), np.inf)
        tree, nodes = cls([], [], -unbounded, unbounded), [points]
        while len(nodes) < min_leaves:
            axes = [node.var(axis=0).argmax() if len(node) else 0 for node in nodes]
            node_coords = [node[:, axis] for node, axis in zip(nodes, axes)]
            splits = [
                np.median(coords) if len(coords) else 0.0 for coords in node_coords
            ]
            low = tree.low.repeat(2, axis=0)
            high = tree.high.repeat(2, axis=0)
            left = 2 * np.arange(len(nodes))
            high[left, axes] = np.minimum(high[left, axes], splits)
            low[left + 1, axes] = np.maximum(low[left + 1, axes], splits)
            tree = cls(
                [*tree.axes, np.array(axes)], [*tree.cuts, np.array(splits)], low, high
            )
            nodes = [
                node[mask]
                for node, coords, split in zip(nodes, node_coords, splits)
                for mask in (coords <= split, coords > split)
            ]
        return tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        leaves = np.zeros(len(points), np.int32)
        rows = np.arange(len(points))
        for axes, splits in zip(self.axes, self.cuts):
            leaves = 2 * leaves + (points[rows, axes[leaves]] > splits[leaves])
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return np.square(
            np.maximum(np.maximum(self.low - point, point - self.high), 0)
        ).sum(axis=1)


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection (one direction per column) and its distortion bound.

    A projected squared distance equals the true one times a chi-square variable. If it exceeds
    ``stretch`` times a threshold, the true squared distance very likely exceeds that threshold.
    """

    directions: np.ndarray
    stretch: float

    @classmethod
    def draw(
        cls, input_dim: int, output_dim: int, confidence: float, seed: int
    ) -> Projection:
        """Sample a projection whose bound holds for a neighbour with probability ``confidence``."""
        directions = np.random.default_rng(seed).standard_normal(
            (input_dim, output_dim)
        )
        return cls(directions, chi_square_quantile(confidence, output_dim))

    def apply(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-normalised vectors and their projections."""
        unit_vectors = normalize_rows(as_matrix(vectors, len(self.directions)))
        return unit_vectors, np.einsum("ij,jk->ik", unit_vectors, self.directions)

    def reach(self, cosine: float) -> float:
        """Return the squared search radius in projected space for a cosine similarity.

        Vectors outside this radius are unlikely to have a higher similarity.
        """
        return self.stretch * (2 - 2 * cosine + _EPSILON)


class VectorBlock:
    """A block of vectors sorted by id and indexed by a kd-tree over their projections."""

    def __init__(self, table: pa.Table, projection: Projection):
        table = table.sort_by("id")
        self._ids = table["id"]
        self._projection = projection
        self._units, self._points = projection.apply(table["vector"])
        self._tree = KdTree.build(self._points, table.num_rows / LEAF_ROWS)
        self._leaves = self._tree.leaves_of(self._points)

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` neighbours as (query_id, id, score), excluding itself.

        ``queries`` has columns (id, vector, floor); ``floor`` is the minimum cosine similarity.
        """
        ids = self._ids.to_numpy()
        query_indices = []
        neighbour_rows = []
        scores = []
        vectors, points = self._projection.apply(queries["vector"])
        query_ids = queries["id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        for i, (vector, point, query_id, min_score) in enumerate(
            zip(vectors, points, query_ids, min_scores)
        ):
            rows, similarities = self._best(
                vector, point, ids != query_id, k, min_score
            )
            query_indices += [i] * len(rows)
            neighbour_rows.append(rows)
            scores.append(similarities)
        return pa.table(
            {
                "query_id": queries["id"].take(np.array(query_indices, int)),
                "id": self._ids.take(np.concatenate(neighbour_rows)),
                "score": np.concatenate(scores),
            }
        )

    def _best(
        self,
        unit_vector: np.ndarray,
        point: np.ndarray,
        allowed: np.ndarray,
        k: int,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their exact cosine similarities.

        Candidates are scored in order of projected distance, until the next one falls outside the
        search radius for ``min_score`` or the current k-th best score.
        """
        top_rows, scores = np.empty(0, int), np.empty(0)
        for rows, distances, next_distance in self._nearest_first(point, 4 * k):
            rows = rows[
                allowed[rows] & (distances <= self._projection.reach(min_score))
            ]
            top_rows = np.concatenate([top_rows, rows])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self._units[rows], unit_vector)]
            )
            selected = np.flatnonzero(scores >= min_score)
            selected = selected[np.lexsort((top_rows[selected], -scores[selected]))[:k]]
            top_rows = top_rows[selected]
            scores = scores[selected]
            if len(top_rows) == k:
                min_score = scores[-1]
            if next_distance > self._projection.reach(min_score):
                break
        return top_rows, scores

    def _nearest_first(
        self, point: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield growing batches of rows in order of projected squared distance.

        Each batch is (row indices, distances, lower bound on the remaining distances). Leaves are
        visited lazily in order of bounding-box distance, only once no buffered row is closer than
        the next box.
        """
        leaf_bounds = self._tree.gaps(point)
        row_bounds = leaf_bounds[self._leaves]
        bounds = np.append(np.unique(leaf_bounds), np.inf)
        rows = np.empty(0, int)
        distances = np.empty(0)
        cursor = 0
        while cursor < len(bounds) - 1:
            lower_bound = bounds[cursor]
            cursor = min(8 * cursor + 1, len(bounds) - 1)
            new_rows = np.flatnonzero(
                (row_bounds >= lower_bound) & (row_bounds < bounds[cursor])
            )
            deltas = self._points[new_rows] - point
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            order = np.argsort(distances)
            rows = np.concatenate([rows, new_rows])[order]
            distances = distances[order]
            while True:
                n_rows = min(
                    batch_size, np.searchsorted(distances, bounds[cursor], side="right")
                )
                next_distance = distances[n_rows : n_rows + 1].min(
                    initial=bounds[cursor]
                )
                yield rows[:n_rows], distances[:n_rows], next_distance
                rows = rows[n_rows:]
                distances = distances[n_rows:]
                if n_rows < batch_size:
                    break
                batch_size *= 4
