"""Distributed connected components using only joins and aggregations."""

import contextlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tabmill.operators.joins import join_with_known_sizes
from tabmill.scratch import Store, materialized


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Returns each ``node`` that is connected to a smaller id, with the smallest such id as ``component``.

    Edges point to the smaller id. In each iteration, a node keeps its smallest parent, attaches its other parents to
    that one, and jumps to its grandparent, halving path lengths. Adjacency lists are never collected: the edges of
    high-degree nodes are partially aggregated before the shuffle and salted by degree in the joins.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = edges.filter("node != parent")
    with contextlib.ExitStack() as previous_iteration:
        while True:
            with contextlib.ExitStack() as current_iteration:
                with materialized(_find_min_parents(edges)) as min_parents:
                    edges = current_iteration.enter_context(
                        materialized(_compress_paths(edges, min_parents))
                    )
                if edges.filter("moved").isEmpty():
                    return store(edges.select("node", col("parent").alias("component")))
                previous_iteration.close()
                previous_iteration.push(current_iteration.pop_all())


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and its smallest parent as ``best``, which is null for a root."""
    endpoints = edges.select("node", "parent").union(edges.select("parent", lit(None)))
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("best"), count("*").alias("degree")
    )


def _compress_paths(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    is_non_min = col("parent") != col("best")
    reparented = join_with_known_sizes(
        edges, min_parents, ["node"], "degree", "inner"
    ).select(
        when(is_non_min, col("parent")).otherwise(col("node")).alias("node"),
        "best",
        is_non_min.alias("moved"),
    )
    with_grandparent = join_with_known_sizes(
        reparented, min_parents.toDF("best", "above", "degree"), ["best"], "degree"
    )
    return with_grandparent.groupBy(
        "node", coalesce("above", "best").alias("parent")
    ).agg(bool_or(col("moved") | col("above").isNotNull()).alias("moved"))
