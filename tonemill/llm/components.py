"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tonemill.runtime import Materializer, materialize, temporary_tables


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, checkpoint: Materializer
) -> DataFrame:
    """Add `lowest`, the minimum neighbour of each edge's `endpoint_col` node, or null if none is smaller than it.

    The minima are materialized first, because Spark only splits a skewed join if neither side is an aggregation.
    """
    min_neighbours = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return edges.join(checkpoint(min_neighbours), endpoint_col, "left")


def _large_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    return _with_min_neighbour(edges, "root", checkpoint).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges, "node", checkpoint).select(
        new_node.alias("node"), col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_on", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_on").alias("points_on"), count("*").alias("edges")
    )
    return degrees.filter((col("points_on") == 1) & (col("edges") > 1)).count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for the graph with edges (`a`, `b`), where `root` is the component's smallest node.

    Roots have no row of their own. The edge count never grows, and neighbours are reduced with a partial min
    aggregation, never collected. Each step is materialized and kept until the last one finishes, so losing an
    executor recomputes at most one step.
    """
    oriented_edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b"), least("a", "b")
    )
    with temporary_tables(input_edges.sparkSession, "component-steps") as checkpoint:
        edges = checkpoint(oriented_edges.toDF("node", "root").distinct())
        while not _has_converged(edges):
            edges = checkpoint(
                _small_star(
                    checkpoint(_large_star(edges, checkpoint)), checkpoint
                ).distinct()
            )
        return materialize(edges, "components")
