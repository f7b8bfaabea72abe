import math

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import queries
from spokeflow.llm.neighbours import ProjectionIndex
from spokeflow.llm.projections import VectorBlock, Projection, chi_square_quantile
from tests.helpers import bag, make_df
from tests.llm.corpus import read_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def recall(result_df, vectors, query_ids, k):
    """Return recall@k against a brute-force search, asserting that scores and ranks are exact."""
    ids = np.array(list(vectors))
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows, hits = sorted(bag(result_df).elements()), 0
    assert [row[:2] for row in rows] == [
        (q, n + 1) for q in sorted(query_ids) for n in range(k)
    ]
    for start in range(0, len(rows), k):
        (query_id, *_), _, neighbours, scores = zip(*rows[start : start + k])
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids == query_id][0])) | {
            query_id: -9
        }
        assert list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[vec_id] for vec_id in neighbours], abs=1e-12
        )
        hits += len(set(neighbours) & set(sorted(cosines, key=cosines.get)[-k:]))
    return hits / len(rows)


@pytest.mark.parametrize(
    "chance, degrees, value", [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.99, 16, 32)]
)
def test_chi_square_quantiles(chance, degrees, value):
    assert chi_square_quantile(chance, degrees) == pytest.approx(value, abs=0.001)


def test_block_orders_rows_by_projected_distance_and_search_stops_early(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((100, 32)).repeat(30, axis=0) + rng.normal(
        0, 0.05, (3000, 32)
    )
    table = pa.table(
        {"id": range(3000), "vector": list(vectors), "floor": [-2.0] * 3000}
    )
    projection = Projection.draw(32, 8, 0.99, seed=0)
    block = VectorBlock(table, projection)
    points = projection.apply(table["vector"])[1]
    batches = list(block._nearest_first(points[0], 10))
    order = np.concatenate([batch for batch, _, _ in batches])
    assert (
        order.tolist() == np.argsort(np.square(points - points[0]).sum(axis=1)).tolist()
    )
    remaining_batches = iter(batches)
    monkeypatch.setattr(block, "_nearest_first", lambda *_: remaining_batches)
    assert max(block.search(table[:1], 5)["id"].to_pylist()) < 30
    assert sum(len(batch) for batch, _, _ in remaining_batches) > 2700


def test_partitioned_search_maintains_recall(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((3000, 24)).tolist())
    )
    df = embeddings(spark, vectors.items())
    index = ProjectionIndex(df, block_rows=100, sample_rows=100)
    result_df = index.search(df.filter("vec_id % 20 = 0"), 5, queries_per_task=50)
    assert recall(result_df, vectors, range(0, 3000, 20), 5) >= 0.95


def test_ties_are_broken_by_smallest_id(spark):
    vectors = {n: [2.0 ** (n % 3), 0.0] if n % 2 else [1, n] for n in range(1, 400)}
    df = embeddings(spark, vectors.items())
    result_df = ProjectionIndex(df, block_rows=16).search(df.filter("vec_id = 3"), 3)
    assert bag(result_df) == {(3, 1, 1, 1.0): 1, (3, 2, 5, 1.0): 1, (3, 3, 7, 1.0): 1}


def test_invalid_rows_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [(10, [1e300, 0.0]), (11, [0.0, 1e-300]), (12, [-3.0]), (12, [-3.0])]
    df = embeddings(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    )
    result_df = ProjectionIndex(df).search(df.filter("vec_id <= 10"), 5)
    assert bag(result_df) == {(10, 1, 11, 0.0): 1, (10, 2, 12, -1.0): 1}


def test_empty_index_returns_no_neighbours(spark):
    index = ProjectionIndex(embeddings(spark, []))
    assert not bag(index.search(embeddings(spark, [(1, [1.0, 2.0])]), 5))


def test_nearest_embeddings_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert (
        recall(queries.nearest_embeddings(spark, sample_dir), vectors, query_ids, 5)
        >= 0.9
    )
