"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.llm.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. Each iteration links every node to its smallest
    neighbor and contracts the resulting trees. Every two iterations at least halve the number of
    nodes that still have edges. High-degree nodes are only aggregated or joined; their adjacency
    lists are never collected.
    """
    edges = scratch.table(_canonicalize_edges(input_edges))
    roots = None
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root")), scratch
        )
        roots = (
            parents
            if roots is None
            else scratch.table(_advance_pointers(roots, parents).union(parents))
        )
        half_contracted = (
            _advance_pointers(edges, parents)
            .select("root", "node")
            .toDF("node", "root")
        )
        edges = scratch.table(
            _canonicalize_edges(_advance_pointers(half_contracted, parents))
        )
    return edges if roots is None else roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node > root``, dropping self-loops and duplicates."""
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node != root").distinct()


def _advance_pointers(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each pointer's ``root`` with that node's parent, if it has one."""
    joined = pointers.join(parents.toDF("root", "next"), "root", "left")
    return joined.select("node", F.coalesce("next", "root").alias("root"))


def _compress_paths(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Point every node of a forest directly at its root using pointer jumping."""
    parents = scratch.table(parents)
    while not parents.select("root").intersect(parents.select("node")).isEmpty():
        parents = scratch.table(_advance_pointers(parents, parents))
    return parents
