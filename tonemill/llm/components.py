"""Distributed connected components using hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tonemill.llm.tables import materialize
from tonemill.operators.joins import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, label each non-root ``node`` with its ``component`` root, the smallest node in it.

    Each iteration hooks every node to its smallest neighbour, shortcuts the hooks by one step, and
    rewires all other edges to the hooks of their endpoints, until only stars remain. The edge count never
    grows, path lengths halve each iteration, and no node's adjacency list is collected in one place.
    """
    while True:
        oriented = edges.filter(col("a") != col("b")).select(
            greatest("a", "b"), least("a", "b")
        )
        parent_edges = materialize(oriented.toDF("node", "parent").distinct())
        endpoints = parent_edges.union(parent_edges.select("parent", lit(None)))
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("hook"), count("*").alias("degree")
        )
        hooks = materialize(node_stats.filter(col("hook").isNotNull()))
        if hooks.filter(col("degree") > 1).isEmpty():
            return parent_edges.withColumnRenamed("parent", "component")
        parent_hooks = hooks.select(
            col("node").alias("parent"), col("hook").alias("onward")
        )
        edges = salted_join(
            salted_join(parent_edges, hooks, "node"), parent_hooks, "parent", "left"
        ).select(
            when(col("parent") == col("hook"), col("node"))
            .otherwise(col("hook"))
            .alias("a"),
            coalesce("onward", "parent").alias("b"),
        )
