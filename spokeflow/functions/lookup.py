"""Skew-tolerant lookup joins that choose a join strategy based on table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.session import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALTS = 256
MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_FIELD_OVERHEAD_BYTES = 24
_BLOOM_BLOCK_WORDS = 8
_BLOOM_BLOCK_BYTES = 8 * (_BLOOM_BLOCK_WORDS + 1) + _FIELD_OVERHEAD_BYTES
# Maximum Bloom filter size, as a fraction of the size of the hashes it replaces.
_BLOOM_FILTER_FRACTION = 0.125


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a flat DataFrame and return it with its estimated size in a join, in bytes."""
    var_width_columns = [
        column for column, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    overhead = _FIELD_OVERHEAD_BYTES * len(df.columns)
    row_bytes = F.octet_length(F.concat_ws("", *var_width_columns)) + overhead
    checkpointed, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
    return checkpointed, metrics["size"] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Materialize one side of a join and mark it for broadcast if it fits in ``limit`` bytes.

    Spark assumes an aggregate of a large table is also large, and adaptive execution only corrects
    this after shuffling the other side. Above the limit, a sort-merge join is the right plan.
    """
    checkpointed, size = _materialize_with_size(df)
    return F.broadcast(checkpointed) if size <= limit else checkpointed.hint("merge")


def _split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass a Bloom filter of ``hashes`` and those that do not.

    The filter is a table with one row per block. Each hash selects one block and one bit in each
    of that block's words.
    """
    block = F.pmod("key_hash", F.lit(num_blocks))
    bits = {
        f"key_word_{n}": F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(key_hash), {6 * n}) & 63))"
        )
        for n in range(_BLOOM_BLOCK_WORDS)
    }
    by_block = (
        hashes.withColumn("key_block", block)
        .repartition("key_block")
        .groupBy("key_block")
    )
    bloom = checkpoint(
        by_block.agg(*[F.bit_or(bit).alias(word) for word, bit in bits.items()])
    )
    hashed = rows.withColumn("key_hash", key_hash).withColumn("key_block", block)
    probed = hashed.join(F.broadcast(bloom), "key_block", "left")
    passes = F.least(
        *[F.zeroifnull(word).bitwiseAND(bit) != 0 for word, bit in bits.items()]
    )
    return probed.filter(passes).select(*rows.columns), probed.filter(~passes).select(
        *rows.columns
    )


def split_by_keys(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    limit: int = BROADCAST_LIMIT_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``others`` on ``keys``.

    Matching is null-safe. Only possible matches need to be shuffled to join with ``others``, so a
    small incoming batch avoids shuffling most of a stored table. The split broadcasts the key
    hashes. If they exceed ``limit`` bytes, it uses a Bloom filter within that limit instead, whose
    false positive rate rises as it fills up.
    """
    key_hash = F.xxhash64(*keys)
    hashes, size = _materialize_with_size(
        others.select(key_hash.alias("key_hash")).distinct()
    )
    if size > limit:
        if num_blocks := int(
            min(size * _BLOOM_FILTER_FRACTION, limit) // _BLOOM_BLOCK_BYTES
        ):
            return _split_by_bloom_filter(rows, key_hash, hashes, num_blocks)
        return rows, rows.filter(F.lit(False))
    lookup = F.broadcast(hashes)
    condition = key_hash == F.col("key_hash")
    return rows.join(lookup, condition, "left_semi"), rows.join(
        lookup, condition, "left_anti"
    )


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    """Estimate the most frequent keys from a sample. Missing one only affects performance."""
    sample = (
        rows.select(F.col(key).alias("key")).dropna().sample(_SAMPLE_FRACTION, seed=0)
    )
    frequent = sample.groupBy("key").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    return [row.key for row in frequent.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins.

    A table within ``broadcast_limit`` bytes is broadcast, which avoids shuffling the other side.
    Larger tables use a salted sort-merge join. Only entries for the other side's hot keys are
    replicated ``NUM_SALTS`` times, spreading each hot key across many tasks. Exact duplicate rows
    get the same salt; adaptive execution handles the remaining skew.
    """

    def __init__(
        self, table: DataFrame, key: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ):
        self.table, size = _materialize_with_size(table)
        self.is_broadcast = size <= broadcast_limit
        self._key = key

    def attach(self, rows: DataFrame, on: str, **columns: str) -> DataFrame:
        """Left join ``columns`` (alias=source column) on the key ``on``; null if unmatched."""
        values = self.table.select(
            F.col(self._key).alias(on),
            *[F.col(old).alias(new) for new, old in columns.items()],
        )
        if self.is_broadcast:
            return rows.join(F.broadcast(values), on, "left")
        is_hot = F.col(on).isNull() | F.col(on).isin(_find_hot_keys(rows, on))
        num_salts = F.when(is_hot, NUM_SALTS).otherwise(1)
        replicated = values.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), num_salts))
        return salted.join(replicated.hint("merge"), [on, "salt"], "left").drop("salt")
