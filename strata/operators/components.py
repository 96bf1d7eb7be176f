"""Connected components of a link table, by alternating star contractions.

Each half-step points the neighbours of a node at the smallest of them (Kiveris et al., "Connected
Components in MapReduce and Beyond"). The number of steps grows with the logarithm of the longest
chain, and links only ever get fewer. Minima are combined before the shuffle, and the links of a node
stream through the join with its minimum, so memory doesn't depend on how many a node has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``, the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").select("a", "b", F.least("a", "m").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    out = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    out = _with_least(down).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
    return out.select("x.*").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on a link of ``links`` (columns a, b, any order).

    The component is the smallest node reachable. Links to oneself, repeated links and links with
    a null end are ignored; without links the result is empty.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        links = materialize(_small_star(materialize(_large_star(links), "stars")), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
