"""Approximate nearest neighbours by cosine similarity, using low-dimensional stable projections.

Unit vectors are projected onto a few Gaussian directions and indexed in a kd-tree. A search scans
candidates by increasing projected distance, computes their exact cosine similarity, and stops once
a chi-square test shows that a closer neighbour is unlikely to remain (Sun et al., 2014).

The top levels of the tree partition the rows into cells, and oversized cells are hash-partitioned
into blocks; each task builds the rest of the tree for one block. A query first probes one block in
its own cell, then only the cells whose bounding boxes the test cannot prune given those results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.ranking import top_rows_per_group
from spokeflow.llm.documents import deterministic_rand
from spokeflow.llm.projections import VectorBlock, KdTree, Projection, as_matrix
from spokeflow.session import checkpoint_with_metrics, checkpoint_to_parquet

DIMENSIONS = 16
CONFIDENCE = 0.98
BLOCK_ROWS = 4096
QUERIES_PER_TASK = 1024
SAMPLE_ROWS = 2**17

_SAMPLES_PER_CELL = 8
_NO_SIMILARITY_THRESHOLD = -2.0


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return valid (id, vector) rows deduplicated by id, their count and the maximum dimension."""
    vector = F.col("vector")
    typed_df = df.select(id_column, F.col(vector_column).cast("array<double>")).toDF(
        "id", "vector"
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists(vector, lambda v: v != 0)
    )
    deduped_df, metrics = checkpoint_with_metrics(
        valid_df.groupBy("id").agg(F.max(vector).alias("vector")),
        vectors=F.count("*"),
        width=F.max(F.size(vector)),
    )
    return deduped_df, metrics["vectors"], metrics["width"] or 1


def _pad_vectors(df: DataFrame, width: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0.0), width - F.size("vector"))
    return df.withColumn("vector", F.concat("vector", zeros))


def _points(projection: Projection) -> Column:
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(projection.apply(vectors)[1]), pa.list_(pa.float64()))

    return F.arrow_udf(project, "array<double>")("vector")


def _assign_cell(projection: Projection, tree: KdTree) -> Column:
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(projection.apply(vectors)[1]), pa.int32())

    return F.arrow_udf(find_leaves, "int")("vector")


def _find_candidate_cells(projection: Projection, tree: KdTree) -> Column:
    def find_cells_in_range(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        range_queries = zip(
            projection.apply(vectors)[1], projection.reach(min_scores.to_numpy())
        )
        cells = [
            np.flatnonzero(tree.gaps(point) <= limit) for point, limit in range_queries
        ]
        return pa.array(cells, pa.list_(pa.int32()))

    return F.arrow_udf(find_cells_in_range, "array<int>")("vector", "floor")


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


class ProjectionIndex:
    """An index over all rows of ``vectors``, persisted to shared storage for reuse across searches.

    Rows are skipped if their id or vector is null, or the vector is all zeros or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically largest vector, and
    shorter vectors are zero-padded. Other columns are ignored.

    Each true neighbour is found with a probability of at least ``confidence``. Only the top levels
    of the tree are fitted on a sample, of at most ``sample_rows`` rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        dimensions: int = DIMENSIONS,
        confidence: float = CONFIDENCE,
        block_rows: int = BLOCK_ROWS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 0,
    ):
        self._id_column = id_column
        self._vector_column = vector_column
        valid_df, self._size, self._width = _select_valid_vectors(
            vectors, id_column, vector_column
        )
        valid_df = _pad_vectors(valid_df, self._width)
        self._projection = Projection.draw(self._width, dimensions, confidence, seed)
        sampled_df = valid_df.filter(
            deterministic_rand("id") * self._size < sample_rows
        )
        points = sampled_df.select(
            deterministic_rand("id").alias("draw"),
            _points(self._projection).alias("point"),
        )
        sample = as_matrix(
            points.orderBy("draw").limit(sample_rows).toArrow()["point"], dimensions
        )
        num_cells = min(self._size / block_rows, len(sample) / _SAMPLES_PER_CELL)
        self._tree = KdTree.build(sample, num_cells)

        vectors_with_cell = checkpoint_to_parquet(
            valid_df.withColumn("cell", _assign_cell(self._projection, self._tree))
        )
        block_counts = vectors_with_cell.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        # There are fewer cells than sampled rows, so per-cell tables are small enough to broadcast.
        self._cells = F.broadcast(checkpoint_to_parquet(block_counts))
        self._rows = self._in_own_block(vectors_with_cell)

    def search(
        self, queries: DataFrame, k: int, queries_per_task: int = QUERIES_PER_TASK
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, id and ``score``.

        Queries use the same columns and validation rules as the indexed rows; a vector longer than
        the index dimension raises ``ValueError``. The row with the query's own id is excluded. The
        score is the exact cosine similarity, with ties broken by ascending id. An empty index
        returns no rows.
        """
        queries, _, width = _select_valid_vectors(
            queries, self._id_column, self._vector_column
        )
        if self._size and width > self._width:
            raise ValueError(
                f"a query has {width} components, and the index {self._width}"
            )
        queries = _pad_vectors(queries.filter(F.lit(self._size > 0)), self._width)

        queries_with_cell = queries.withColumn(
            "cell", _assign_cell(self._projection, self._tree)
        )
        initial_probes = self._in_own_block(queries_with_cell).withColumn(
            "floor", F.lit(_NO_SIMILARITY_THRESHOLD)
        )
        initial_matches = checkpoint_to_parquet(
            self._visit(initial_probes, k, queries_per_task)
        )
        min_scores = initial_matches.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )

        bounded_queries = queries_with_cell.withColumnRenamed("cell", "home").join(
            min_scores, "id", "left"
        )
        remaining_probes = (
            bounded_queries.fillna(_NO_SIMILARITY_THRESHOLD, "floor")
            .withColumn(
                "cell", F.explode(_find_candidate_cells(self._projection, self._tree))
            )
            .transform(self._in_own_block)
            .withColumnRenamed("block", "own_block")
            .withColumn("block", _explode_range("blocks"))
            .filter(
                (F.col("cell") != F.col("home"))
                | (F.col("block") != F.col("own_block"))
            )
        )
        matches = initial_matches.union(
            self._visit(remaining_probes, k, queries_per_task)
        )
        sort_order = [F.desc("score"), F.asc("id")]
        ranked_df = top_rows_per_group(matches, "query_id", sort_order, k, "rank")
        return ranked_df.select(
            "query_id", "rank", F.col("id").alias(self._id_column), "score"
        )

    def _in_own_block(self, df: DataFrame) -> DataFrame:
        return df.join(self._cells, "cell").withColumn(
            "block", F.pmod(F.hash("id"), "blocks")
        )

    def _visit(self, probes: DataFrame, k: int, queries_per_task: int) -> DataFrame:
        """Search each probed block, salting hot cells by ``lane`` to spread them across tasks."""
        probes = checkpoint_to_parquet(probes)
        salt_counts = F.ceil(F.count("*") / (F.col("blocks") * queries_per_task)).alias(
            "lanes"
        )
        salt_counts = F.broadcast(
            probes.groupBy("cell", "blocks").agg(salt_counts).drop("blocks")
        )
        group_keys = ["cell", "block", "lane"]
        salt = F.pmod(F.xxhash64("id", "cell"), "lanes")
        replicated_vectors = self._rows.join(salt_counts, "cell").withColumn(
            "lane", _explode_range("lanes")
        )
        salted_probes = probes.join(salt_counts, "cell").withColumn("lane", salt)
        projection = self._projection
        id_type = probes.schema["id"].dataType.simpleString()

        def search_block(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if rows.num_rows and queries.num_rows:
                return VectorBlock(rows, projection).search(queries, k)
            return pa.table({})

        blocks = replicated_vectors.select(*group_keys, "id", "vector").groupBy(
            *group_keys
        )
        cogrouped = blocks.cogroup(
            salted_probes.select(*group_keys, "id", "vector", "floor").groupBy(
                *group_keys
            )
        )
        return cogrouped.applyInArrow(
            search_block, f"query_id {id_type}, id {id_type}, score double"
        )
