"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.llm.tables import store


def _stars(edges: DataFrame) -> DataFrame:
    """(node, root) of stored links a > b.

    Each step joins every node's larger neighbours, then its smaller ones, to the least node it knows.  Links turn
    into stars in a number of steps that grows with the logarithm of the longest chain.
    """
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = store(small.union(least).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        mark = now


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); the root is the least node of its component.

    One link a node, to its least neighbour, is followed first.  That joins most of each component, however many links its
    nodes have; the links that are left lead from one such part to another.  A link from a node to itself adds nothing; a null
    end drops the link.
    """
    edges = store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    found = store(_stars(store(edges.groupBy("a").agg(F.min("b").alias("b")), "links")), "link-parts")
    # A node without smaller neighbours may be nobody's least one; it is a part of its own so far.
    others = edges.select(F.col("b").alias("node")).distinct().join(found, "node", "left_anti").select("node", F.col("node").alias("root"))
    parts = store(found.union(others), "link-parts")
    of_a, of_b = (parts.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in ("a", "b"))
    left = edges.join(of_a, "a").join(of_b, "b").where("root_a != root_b")
    left = store(left.select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct(), "links")
    if left.isEmpty():
        return parts
    wholes = _stars(left).select(F.col("node").alias("root"), F.col("root").alias("whole"))
    return parts.join(wholes, "root", "left").select("node", F.coalesce("whole", "root").alias("root"))
