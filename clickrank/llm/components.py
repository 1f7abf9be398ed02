"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.operators.lookup import look_up
from clickrank.runtime.scratch import store

NODE = "node"
ROOT = "root"


def _canonicalize_edges(
    edges_df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger ID to the smaller, drop self-loops, deduplicate and materialize."""
    endpoints = F.greatest(src, dst).alias(NODE), F.least(src, dst).alias(ROOT)
    deduplicated_df = (
        edges_df.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    )
    return store(deduplicated_df, "links")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the smallest ID in its component.

    ``edges_df`` has two ID columns. Each iteration redirects the edge to a node's smallest neighbor
    to that neighbor's own smallest neighbor (pointer jumping), and reattaches the node's other
    edges to its smallest neighbor. Path lengths halve and the edge count never grows. Every
    iteration is materialized, so losing an executor costs at most part of one iteration.
    """
    links_df = _canonicalize_edges(
        edges_df, *map(F.col, edges_df.columns), moved=F.lit(True)
    )
    while not links_df.filter("moved").isEmpty():
        min_neighbors_df = store(
            links_df.groupBy(NODE).agg(F.min(ROOT)).toDF(NODE, "lowest"), "lowest-links"
        )
        joined_df = look_up(
            look_up(links_df, min_neighbors_df, [NODE]),
            min_neighbors_df.toDF(ROOT, "beyond"),
            [ROOT],
        )
        is_min_neighbor = F.col(ROOT) == F.col("lowest")
        src = F.when(is_min_neighbor, F.col(NODE)).otherwise(F.col("lowest"))
        moved = ~is_min_neighbor | F.isnotnull("beyond")
        links_df = _canonicalize_edges(
            joined_df, src, F.coalesce("beyond", ROOT), moved
        )
    return links_df.drop("moved")
