"""Connected components of a graph given by its edges, with no more than an edge in hand at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored


def star(edges: DataFrame, large: bool) -> DataFrame:
    """One step: hang neighbours on the smallest node around. ``edges`` are (a, b) with a > b.

    The large step moves a node's larger neighbours, the small step its smaller ones and itself."""
    around = edges.union(edges.select("b", "a")) if large else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) for each node but the smallest of its component, b being that smallest node.

    Large and small steps alternate until nothing changes; their number grows with the logarithm of
    the graph. Every step's edges are stored, so a lost executor costs one step at most."""
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "edges")
    before = mark(edges)
    while before[0]:
        edges = stored(star(star(edges, large=True), large=False), "edges")
        if (now := mark(edges)) == before:
            break
        before = now
    return edges
