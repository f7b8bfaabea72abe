"""Near-duplicate detection using sketches, LSH banding, exact verification and connected components.

1. Sketch every text in one scan. Texts with identical shingle sets are linked immediately, and only
   the one with the smallest id continues to the next step.
2. The smallest id in an LSH bucket is its *pivot*. Buckets with the same pivot are merged into one
   *star*, so a text is shuffled once per star instead of once per band, and no pairs are listed.
3. Verify each star in one task using the full shingle sets. Oversized stars are split into blocks,
   each verified together with the pivot. This connects large near-duplicate clusters in linear time.
4. Compare members of a large star that are still outside its main component with all its other
   blocks, unless they have too many unique shingles to reach the similarity threshold.

The resulting components match those from verifying all candidate pairs, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.graph import connected_components
from spokeflow.functions.lookup import Lookup
from spokeflow.llm.documents import (
    KeyFilter,
    select_id_and_text,
    filter_by_decisions,
    text_version_hash,
)
from spokeflow.llm.sketches import SKETCH_TYPE, SimilarityConfig
from spokeflow.llm.texts import chunks, map_texts, counts_to_text_indices
from spokeflow.session import checkpoint, checkpoint_with_metrics, checkpoint_to_parquet

BLOCK_ROWS = 256
BLOCK_BYTES = 4 * 1024 * 1024
_MIN_BLOCK_ROWS = 4
_ROW = ["id", "version"]


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Compute each row's sketch and ``load``, the fraction of a block's capacity that it uses."""
    byte_load = F.least(
        F.octet_length("text") / BLOCK_BYTES, F.lit(1 / _MIN_BLOCK_ROWS)
    )
    load = F.greatest(byte_load, F.lit(1 / block_rows)).alias("load")
    sketch = map_texts(F.col("text"), lambda: similarity.sketch, SKETCH_TYPE).alias(
        "sketch"
    )
    return checkpoint_to_parquet(
        texts.select(*_ROW, load, sketch).select(*_ROW, "load", "sketch.*")
    )


def _with_group_min_id(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the minimum id per key, or null if the key has only one distinct id."""
    id_ranges = df.groupBy(key).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared_keys = id_ranges.filter(F.col("low") < F.col("high")).drop("high")
    return Lookup(shared_keys, key).attach(df, key, **{output_column: "low"})


def _stars(sketches: DataFrame) -> DataFrame:
    """Return the rows that share an LSH bucket with another id, once per pivot."""
    bucketed_df = sketches.select(
        *_ROW, "n_shingles", "load", F.explode("buckets").alias("bucket")
    )
    members = _with_group_min_id(bucketed_df, "bucket", "pivot").filter(
        F.col("pivot").isNotNull()
    )
    return checkpoint_to_parquet(members.drop("bucket").distinct())


def _join_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the members' deduplicated texts, prefiltered so few non-members reach the shuffle."""
    return KeyFilter(members.select("id")).possible(texts).dropDuplicates(_ROW)


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges (a, b) between members of each ``pivot`` and ``tile`` group."""
    id_type = texts.schema["id"].dataType.simpleString()
    tiles = (
        members.join(texts, _ROW)
        .select("pivot", "tile", "id", "text")
        .groupBy("pivot", "tile")
    )
    return tiles.applyInArrow(
        lambda tile: similarity.link(tile), f"a {id_type}, b {id_type}"
    )


def _block(blocks: Column) -> Column:
    """Hash a member to a block, salting by pivot so stars with equal members split differently."""
    return F.pmod(F.xxhash64("pivot", *_ROW), blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _with_component(df: DataFrame, labels: Lookup) -> DataFrame:
    labelled_df = labels.attach(df, "id", component_id="label")
    return labelled_df.withColumn("component_id", F.coalesce("component_id", "id"))


def _count_shingle_docs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (id, version, text) to per-chunk shingles with a document count and one source row."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            hashes, counts = similarity.hashes(batch["text"][chunk])
            shingles, first_indices, doc_counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            shingle_batch = (
                batch[chunk]
                .select(_ROW)
                .take(counts_to_text_indices(counts)[first_indices])
            )
            shingle_batch = shingle_batch.append_column(
                "shingle", pa.array(shingles.view(np.int64))
            )
            yield shingle_batch.append_column("holders", pa.array(doc_counts))


def _prune_candidates(
    crowd: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members with enough shared shingles to possibly match another in their star.

    Pages that only share a template land in the same buckets without being near duplicates. This
    prunes them in linear time, using an upper bound on similarity that never drops a true match.
    """
    schema = f"{texts.select(*_ROW).schema.toDDL()}, shingle bigint, holders bigint"
    shingles = (
        texts.mapInArrow(partial(_count_shingle_docs, similarity), schema)
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"), *[F.max(key).alias(key) for key in _ROW]
        )
    )
    unique_counts_df = shingles.filter(F.col("holders") == 1).groupBy(*_ROW).count()
    num_unique = F.coalesce("count", F.lit(0))
    max_intersection = F.col("n_shingles") - num_unique
    min_union = num_unique + F.greatest(max_intersection, "fewest_shingles")
    candidates_df = crowd.join(unique_counts_df, _ROW, "left")
    return candidates_df.filter(similarity.reached(max_intersection, min_union)).drop(
        "count"
    )


def _tiles_across_components(crowd: DataFrame) -> DataFrame:
    """Replicate members into tiles (block pairs) so that every cross-component pair is compared.

    The blocks of a star's largest component by load are numbered last and are not paired together.
    """
    component_loads = crowd.groupBy("pivot", "component_id").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("pivot").agg(
        F.max_by("component_id", "load").alias("main"),
        F.ceil(F.max("load")).alias("inner"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer"),
    )
    members = Lookup(layouts, "pivot").attach(
        crowd, "pivot", main="main", inner="inner", outer="outer"
    )
    main_blocks = F.col("inner")
    other_blocks = F.col("outer")
    is_main = F.col("component_id") == F.col("main")
    block = F.when(is_main, other_blocks + _block(main_blocks)).otherwise(
        _block(other_blocks)
    )
    paired_block = F.explode(
        _index_range(
            F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
        )
    )
    replicated_df = members.filter(other_blocks > 0).select(
        "pivot", *_ROW, block.alias("block"), paired_block.alias("partner")
    )
    tile_id = F.shiftleft(F.least("block", "partner"), 32) + F.greatest(
        "block", "partner"
    )
    return replicated_df.filter(F.col("block") != F.col("partner")).withColumn(
        "tile", tile_id
    )


def _compute_dedup_decisions(
    texts: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return (id, version, n_shingles, component_id, kept) for each (id, text) row."""
    texts = texts.select("id", text_version_hash(), "text")
    sketches = _compute_sketches(texts, similarity, block_rows)
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    )
    with_canonical_id = _with_group_min_id(valid_sketches, "fingerprint", "twin")
    is_duplicate = F.coalesce(F.col("twin") != F.col("id"), F.lit(False))
    stars = _stars(with_canonical_id.filter(~is_duplicate))

    star_sizes = stars.groupBy("pivot").agg(
        F.ceil(F.sum("load")).alias("blocks"), F.min("n_shingles").alias("fewest")
    )
    large_stars, metrics = checkpoint_with_metrics(
        star_sizes.filter(F.col("blocks") > 1), stars=F.count("*")
    )
    members = Lookup(large_stars, "pivot").attach(
        stars, "pivot", blocks="blocks", fewest_shingles="fewest"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    pivot_tiles = F.when(F.col("id") == F.col("pivot"), _index_range(num_blocks))
    tiled_members = members.withColumn(
        "tile", F.explode(pivot_tiles.otherwise(F.array(_block(num_blocks))))
    )
    verified_edges = _verify_candidates(
        tiled_members, _join_member_texts(stars, texts), similarity
    )
    edges = checkpoint(
        verified_edges.union(
            with_canonical_id.filter(is_duplicate).select("twin", "id")
        )
    )
    labels = Lookup(connected_components(edges), "node")

    if metrics["stars"]:
        large_star_members = _with_component(
            members.filter(F.col("blocks") > 1), labels
        )
        member_texts = checkpoint_to_parquet(
            _join_member_texts(large_star_members, texts)
        )
        large_star_members = checkpoint_to_parquet(
            _prune_candidates(large_star_members, member_texts, similarity)
        )
        extra_edges = _verify_candidates(
            _tiles_across_components(large_star_members), member_texts, similarity
        )
        labels = Lookup(connected_components(edges.union(extra_edges)), "node")
    labelled_df = _with_component(sketches.select(*_ROW, "n_shingles"), labels)
    return labelled_df.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (minimum connected id) and ``kept``.

    Rows with null text, no words or a null id are never matched and are always kept. Rows with the
    same id share a component. Other columns are ignored, and empty input returns an empty result.
    ``block_rows`` limits how many texts a task compares at once; it does not affect the result.
    """
    decisions = _compute_dedup_decisions(
        select_id_and_text(docs, id_column, text_column), similarity, block_rows
    )
    return decisions.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one unchanged copy of each row kept by :func:`find_near_duplicates`."""
    decisions = _compute_dedup_decisions(
        select_id_and_text(docs, id_column, text_column), similarity, block_rows
    )
    return filter_by_decisions(docs, decisions, id_column, text_column)
