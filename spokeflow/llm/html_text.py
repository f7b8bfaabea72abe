"""Main-text extraction with shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is flattened into text blocks. A decision tree classifies each block using its own and its
neighbours' word counts and link densities, plus the type of its enclosing element. The tree is
compiled to a column expression that filters each page's block array, so pages are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.html_blocks import FEATURES, text_blocks
from spokeflow.llm.html_examples import MAIN, generate_example_pages
from spokeflow.llm.texts import map_texts, text_or_empty

MAX_DEPTH = 8
MIN_BLOCKS_PER_LEAF = 10

_BLOCK = pa.struct(
    [("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]
)
_BLOCKS_TYPE = (
    f"array<struct<text string, {', '.join(f'{name} double' for name in FEATURES)}>>"
)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(map(text_blocks, pages.to_pylist()), pa.list_(_BLOCK))


def extract_blocks(html_column: str = "html") -> Column:
    """Parse each page into an array of ``text`` and feature structs. Explode it to label blocks."""
    return map_texts(text_or_empty(html_column), lambda: _parse_pages, _BLOCKS_TYPE)


def build_example_blocks(spark: SparkSession) -> DataFrame:
    """Build a training set of a few thousand labelled blocks from common page layouts."""
    blocks = pa.Table.from_struct_array(
        _parse_pages(pa.array(generate_example_pages())).flatten()
    )
    labelled = blocks.append_column("is_main", pc.starts_with(blocks["text"], MAIN))
    return spark.createDataFrame(labelled.drop_columns("text"))


@dataclass(frozen=True)
class BlockTree:
    """A fitted decision tree, stored as the human-readable ``rules`` from MLlib's debug string."""

    rules: str

    def is_main(self, block: Column) -> Column:
        """Return a boolean column that predicts from its features whether a block is main text."""

        def parse_subtree(lines: Iterator[str]) -> Column:
            line = next(lines)
            split = re.search(r"feature (\d+) <= (\S+)\)", line)
            if not split:
                return F.lit(line.endswith("1.0"))
            left = parse_subtree(lines)
            _ = next(lines)
            right = parse_subtree(lines)
            feature = block[FEATURES[int(split[1])]]
            threshold = float(split[2])
            return F.when(feature <= threshold, left).otherwise(right)

        return parse_subtree(iter(self.rules.splitlines()))


def fit_block_tree(
    labelled: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_blocks_per_leaf: int = MIN_BLOCKS_PER_LEAF,
) -> BlockTree:
    """Fit a tree on the feature columns and boolean ``is_main`` label, skipping rows with nulls."""
    train_df = labelled.select(
        *FEATURES, F.col("is_main").cast("double").alias("label")
    ).dropna()
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_blocks_per_leaf, maxBins=128, seed=0
    )
    return BlockTree(classifier.fit(train_df).toDebugString.partition("\n")[2])


def extract_main_text(
    pages: DataFrame,
    tree: BlockTree | None = None,
    *,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add each page's main text as ``output_column``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with blank lines. Null, empty and boilerplate-only pages produce an empty
    string, and malformed HTML is parsed on a best-effort basis. All rows and other columns are
    preserved. If ``tree`` is omitted, one is fitted on :func:`build_example_blocks`.
    """
    tree = tree or fit_block_tree(build_example_blocks(pages.sparkSession))
    main_texts = F.filter(output_column, tree.is_main)["text"]
    parsed_df = pages.withColumn(output_column, extract_blocks(html_column))
    return parsed_df.withColumn(output_column, F.array_join(main_texts, "\n\n"))
