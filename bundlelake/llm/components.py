"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``): for each node of ``edges`` (``a``, ``b``) the smallest node it reaches.

    Alternates two steps until nothing changes. Each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself to the smallest one. Every component shrinks to a star around its
    smallest node within a few iterations, long chains included. Edges from a
    node to itself are ignored. The smallest neighbours are written before they
    are joined, so that Spark can split the edges of a node that has very many.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("high"),
                                               F.least("a", "b").alias("low")).distinct(),
                  "component-links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        links = saved(_relink(both.withColumnsRenamed({"high": "centre", "low": "other"}),
                              "other > centre"), "component-links")
        smaller = links.withColumnsRenamed({"high": "centre", "low": "other"})
        links = saved(_relink(smaller, "other < centre", itself=True), "component-links")
        previous, state = state, links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == previous:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _relink(pairs: DataFrame, moved: str, itself: bool = False) -> DataFrame:
    """Link the neighbours of each centre that fulfil ``moved`` to the smallest node around it."""
    smallest = saved(pairs.groupBy("centre").agg(F.least("centre", F.min("other")).alias("low")),
                     "component-smallest")
    out = pairs.where(moved).join(smallest, "centre").select(F.col("other").alias("high"), "low")
    if itself:
        out = out.unionByName(smallest.select(F.col("centre").alias("high"), "low"))
    return out.where("high != low").distinct()
