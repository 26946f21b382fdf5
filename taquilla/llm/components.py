"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taquilla.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to.

    ``links`` has the long columns ``a`` and ``b``; nodes without a link to
    another one are left out. Each turn points the larger neighbours of every
    node at the smallest one, then the smaller ones too, until every node
    points at its component's smallest. Turns grow with the logarithm of the
    longest path. Each is written down, so that no lost executor makes earlier
    turns run again. The smallest neighbour of a node
    is an aggregate, so no task ever gathers the neighbours of a hub.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        edges = saved(_to_smallest(_to_smallest(edges, larger=True), larger=False), "links")
        last, state = state, _state(edges)
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest of its neighbours and itself."""
    if larger:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    smallest = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    moved = sides.where("other > node") if larger else sides.select("node", "other").union(sides.select("node", "node").distinct())
    return (
        moved.join(smallest, "node")
        .select(F.col("other").alias("a"), F.col("smallest").alias("b"))
        .where("a != b")
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
