"""Distributed connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.operators.lookup import LookupTable
from groundstop.runtime import release_staged, stage


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component.

    ``links`` is an edge list with columns ``high`` and ``low``, where ``high > low``. No step increases the edge
    count or collects a node's neighbours, so it is safe for one component to contain most of the graph.
    """
    edges = stage(links.select("high", "low").distinct())
    while not _is_star_forest(edges):
        for contract in (_small_star, _large_star):
            previous_edges = edges
            edges = stage(contract(edges).distinct())
            release_staged(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (task-local union-find). ``roots`` maps each node to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = links.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return LookupTable(min_neighbours, ["node"]).attach(
        links.select("high", "low"), [join_key]
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(links, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(links, "high").select(
        high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where("is_high = 1 AND degree > 1").count() == 0
