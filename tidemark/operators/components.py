"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has columns ``a`` and ``b`` of one ordered type. Returns ``node``
    and ``component`` for every node with an edge to another. Each round
    links all larger neighbours of a node to its smallest one, then all
    smaller ones likewise (large-star and small-star), which ends after a number of
    rounds that grows with the square of the logarithm of the nodes, however long the chains.
    No edge is added for a pair that neither step links, so the edge list never grows.
    Most edges soon meet in one hub, so no task may have to hold a node's edges: smallest neighbours, one row a
    node, are the table that a join looks up while the edges stream past it, and edges are dealt by both ends before copies are dropped.
    """
    linked = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = linked.union(linked.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least.hint("shuffle_hash"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.repartition("a", "b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        near = large.join(least.hint("shuffle_hash"), "a")
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least)
        linked = small.repartition("a", "b").distinct().checkpoint()
        state = linked.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return linked.select(F.col("a").alias("node"), F.col("b").alias("component")).union(linked.select("b", "b").distinct())
        before = state
