"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import materialize


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of an edge.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Chains shrink by
    a constant factor in each round, so the rounds grow with the logarithm of the
    longest chain, and the edges never grow in number. Edges with a null end are
    ignored; a node linked only to itself is its own component.
    """
    pairs = edges.select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("root")
    ).where(F.col(first).isNotNull() & F.col(second).isNotNull())
    loops = pairs.where("node = root").select("node", "root")
    links = materialize(pairs.where("node != root").distinct())
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        links = materialize(
            small.select("root", "low").where("root != low").unionAll(lowest.select("node", "low")).distinct()
            .toDF("node", "root")
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("root").alias("node"), "root").unionAll(loops)
    return links.unionAll(roots).groupBy("node").agg(F.min("root").alias("component"))
