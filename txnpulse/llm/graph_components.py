"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnpulse.llm.shared_tables import written


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the smallest among the node and its neighbours ``b``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.join(smallest, "a")
    linked = linked.where("b > a").select("b", "m") if keep_larger else linked.select("b", "m").union(smallest.select("a", "m"))
    return linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``node`` and ``component``.

    ``edges`` has two columns of one orderable type.  Alternates the large-star
    step (every node links its larger neighbours to its smallest) and the
    small-star step (every node links itself and its smaller neighbours to the
    smallest) until the links stay as they are; every node then links to its
    component's smallest.  Nodes without a link to another are left out.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = written(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
        both_ways = links.union(links.select("b", "a"))
        links = written(_to_smallest(_to_smallest(both_ways, True), False), "links")
