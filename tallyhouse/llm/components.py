"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyhouse.llm.totals import join_totals
from tallyhouse.workspace import Materializer


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_totals(edges, min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        join_totals(edges, _get_min_neighbours(edges), "node")
        .select(source.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter(col("leaf") & (col("degree") > 1)).count() == 0


def find_component_roots(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. The algorithm alternates large-star and small-star steps
    (Kiveris et al., 2014). Each is a min aggregation and a join, so no task has to collect the
    neighbours of a high-degree node.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "edges")
    return edges
