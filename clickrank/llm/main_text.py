"""Extract main text from web pages using shallow text features (Kohlschütter et al., 2010).

Each page is split into blocks. A decision tree classifies each block using its word count and link
density, those of the adjacent blocks, and a few markup features. The tree is trained with MLlib
and then applied as a single SQL expression per page row, so inference requires no shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.llm.expressions import let
from clickrank.llm.html_blocks import BLOCK_FIELDS, split_blocks
from clickrank.llm.texts import TEXT, sanitize_text
from clickrank.llm.workers import arrow_type, make_arrow_udf
from clickrank.runtime.scratch import cached

SHALLOW_FEATURES = ("words", "link_density")
MARKUP_FEATURES = (
    "is_title",
    "in_furniture",
    "in_article",
    "is_article_marked",
    "container_share",
)
NEIGHBOURS = {"previous": -1, "next": 1}
FEATURES = (
    *SHALLOW_FEATURES,
    *(f"{side}_{name}" for side in NEIGHBOURS for name in SHALLOW_FEATURES),
    *MARKUP_FEATURES,
)


class Split(NamedTuple):
    """A decision tree split: follow ``low`` if ``feature <= threshold``, otherwise ``high``."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


# A leaf is a boolean indicating whether the block is main text.
BlockTree = Split | bool


def _extract_blocks(pages_df: DataFrame, html_col: str) -> Column:
    return_type = f"array<struct<{BLOCK_FIELDS}>>"
    list_type = arrow_type(return_type)

    def split_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(split_blocks, html_batch.to_pylist()), list_type)

    return make_arrow_udf(pages_df.sparkSession, split_pages, return_type)(
        sanitize_text(html_col)
    )


def _build_block_features(
    blocks: Column, block: Column, index: Column
) -> dict[str, Column]:
    """Build a block's feature columns. Neighbor features default to zero at page boundaries."""
    features = {name: block[name] for name in (*SHALLOW_FEATURES, *MARKUP_FEATURES)}
    for side, offset in NEIGHBOURS.items():
        neighbor = F.get(blocks, index + offset)
        features |= {
            f"{side}_{name}": F.zeroifnull(neighbor[name]) for name in SHALLOW_FEATURES
        }
    return {name: features[name].cast("double") for name in FEATURES}


def _to_tree(node: JavaObject) -> BlockTree:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    low = _to_tree(node.leftChild())
    high = _to_tree(node.rightChild())
    return Split(
        FEATURES[node.split().featureIndex()], node.split().threshold(), low, high
    )


def _evaluate_tree(tree: BlockTree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, _evaluate_tree(tree.low, features)).otherwise(
        _evaluate_tree(tree.high, features)
    )


def fit_block_tree(
    labelled_df: DataFrame, max_depth: int = 7, min_leaf_blocks: int = 8
) -> BlockTree:
    """Fit the block classifier on a small table of ``html`` and ``main_text`` (one block per line)."""

    def build_examples(blocks: Column) -> Column:
        def build_example(block: Column, index: Column) -> Column:
            feature_values = F.array(
                *_build_block_features(blocks, block, index).values()
            )
            is_main = F.array_contains(
                F.split(sanitize_text("main_text"), "\n"), block[TEXT]
            )
            return F.struct(
                feature_values.alias("numbers"), is_main.cast("double").alias("label")
            )

        return F.transform(blocks, build_example)

    # MLlib samples split points per partition, so use one to get the same tree on every cluster.
    pages_df = labelled_df.coalesce(1).select(
        "main_text", _extract_blocks(labelled_df, "html").alias("blocks")
    )
    examples_df = pages_df.select(
        F.inline_outer(build_examples(F.col("blocks")))
    ).filter(F.isnotnull("label"))
    with cached(
        examples_df.select(array_to_vector("numbers").alias("features"), "label")
    ) as training_df:
        if training_df.isEmpty():
            raise InputError("The labelled pages hold no text to learn from")
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks
        )
        return _to_tree(classifier.setSeed(0).fit(training_df)._to_java().rootNode())


def extract_main_text(
    pages_df: DataFrame, tree: BlockTree, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the blocks classified as main text, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    pages, and pages without an article, yield an empty string. Pages are never truncated and
    malformed markup is tolerated. Duplicate blocks and rows are preserved.
    """

    def join_main_blocks(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks,
            lambda block, index: _evaluate_tree(
                tree, _build_block_features(blocks, block, index)
            ),
        )
        return F.array_join(main_blocks[TEXT], "\n")

    return pages_df.withColumn(
        TEXT, let(_extract_blocks(pages_df, html_col), join_main_blocks)
    )
