"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Links are rewired until every one points to the smallest node of its component. In each
    pass, nodes first hand their larger neighbours to their smallest neighbour, then do the same with the
    smaller ones. Distances at least halve, so few passes are needed. Every pass is
    stored, and a node with very many links is aggregated before it is joined. Links from a node to
    itself are dropped; an empty table gives no rows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _digest(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = links.join(smallest, "a").select("a", F.col("m").alias("b"))
        links = larger.unionByName(kept).where("a != b").distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _digest(links)
        if state == before:
            break
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
