"""Connected components of a link table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each node of ``links`` with the smallest node reachable from it: (node, component).

    ``a`` and ``b`` are the ends of the links, as integers. Links may repeat, run either way or
    join a node to itself; links with a null end are ignored. Each round hangs every node's
    neighbours on its smallest neighbour, first the larger ones, then the smaller ones, until every
    component is a star. The links stay in tables throughout, cut off by reliable checkpoints.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    edges = (links.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(high.alias("u"), low.alias("v")).distinct().checkpoint())
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
