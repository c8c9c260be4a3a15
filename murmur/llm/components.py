"""Connected components of a graph given as an edge table, as a loop of joins and
aggregations whose state is a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); the component is its
    smallest node. Rows may repeat, in either direction; an edge may join a node to itself.

    Each pass points the neighbours of every node, and the node itself, at the smallest of
    them: first the larger neighbours, then the smaller ones. Long chains shrink by half
    with each pass, and no node's neighbours are ever gathered in a list.
    """
    edges = stage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    edges, before = edges.where("a < b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("to").alias("a"), "b").distinct()
        smallest = larger.groupBy("b").agg(F.min("a").alias("to"))
        joined = larger.join(smallest, "b").where("a != to").select(F.col("to").alias("a"), F.col("a").alias("b"))
        pairs = smallest.select(F.col("to").alias("a"), "b").union(joined).distinct()
        edges = stage(pairs, "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
