"""Connected components of a graph given as edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """For each node u of (u, v) edges, the smallest of u and its v's."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest reachable node of every node that has an edge to another: columns node, component.

    Repeats two steps until nothing changes: each node's larger neighbours are
    attached to its smallest neighbour, then its smaller ones are. Every step is a
    grouped minimum and a join, so a node with very many edges is pre-aggregated
    and its join partition can be split. Null nodes and self-loops are ignored.
    """
    links = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.where(F.col("v") > F.col("u")).join(_smallest_neighbour(both), "u")
        attached = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        minimum = _smallest_neighbour(attached)
        links = stored(attached.join(minimum, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(minimum.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct())
        previous, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == previous:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
