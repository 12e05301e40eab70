"""Compute connected components without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from topicyard.operators.joins import broadcast_if_small
from topicyard.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Rewrite edges (``high``, ``low``) until each points directly to its component's minimum id.

    ``high`` must exceed ``low``. In each iteration, every node picks its smallest neighbour as its
    parent, shortcuts to its grandparent and moves its other edges to the parents (based on Liu and
    Tarjan, 2019). Path lengths halve each iteration, and the edge count never grows. A high-degree
    node's edges are combined only in a partial aggregation and in broadcast or skew-split joins.
    """
    edges = scratch.store(edges)
    while True:
        parents = scratch.store(
            edges.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent"), count("*").alias("n_links")
            )
        )
        lookup = broadcast_if_small(parents)
        with_parents = edges.join(
            lookup.toDF("high", "high_parent", "n_links"), "high"
        ).join(lookup.select("node", "parent").toDF("low", "low_parent"), "low", "left")
        if with_parents.filter("n_links > 1 OR low_parent IS NOT NULL").count() == 0:
            return edges
        src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        dst = coalesce("low_parent", "low")
        new_edges = with_parents.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
        edges = scratch.store(new_edges.filter("high > low").distinct())
