"""Connected components via iterative joins (Liu and Tarjan 2019, "Simple concurrent labeling algorithms")."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import checkpoint_table
from barlytics.operators.joins import lookup_join
from barlytics.sources.scratch import ScratchScope


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given ``left``-``right`` edges, map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as parent and shortcuts to its grandparent, while its other
    edges move to the parents of their endpoints. Path lengths halve until the graph is a star forest. To limit skew,
    high-degree nodes are only keys in aggregations with a map-side combine or in lookup joins that Spark can split.
    """
    with ScratchScope() as scratch:
        edges_df = checkpoint_table(
            _orient_edges(pairs_df, F.col("left"), F.col("right")), "links"
        )
        while not _is_star_forest(edges_df):
            parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
            joined_df = lookup_join(
                lookup_join(edges_df, parents_df, ["node"]),
                parents_df.toDF("root", "beyond"),
                ["root"],
            )
            src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
                F.col("parent")
            )
            edges_df = checkpoint_table(
                _orient_edges(joined_df, src, F.coalesce("beyond", "root")), "links"
            )
            scratch.keep_newest()
    return edges_df


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the root of its component."""
    joined_df = lookup_join(
        df, components_df.select(F.col("node").alias(column), "root"), [column]
    )
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    nodes_df = edges_df.selectExpr("stack(2, node, 1, 0, root, 0, 1) AS (id, down, up)")
    return (
        nodes_df.groupBy("id")
        .agg((F.sum("down") + F.max("up")).alias("roles"))
        .filter(F.col("roles") > 1)
        .isEmpty()
    )
