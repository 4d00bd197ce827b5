"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``: BIGINT node ids), where
    ``component`` is the smallest node id that can be reached.

    Alternating star rounds: each node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones, until every node hangs on its component's
    smallest. The number of rounds grows with the logarithm of the longest path, links
    never grow in number, and each round is written to the checkpoint folder, so a lost
    executor costs at most one round. The smallest neighbours are aggregated before the
    shuffle and joined back, so a node with very many links is never sorted in one task.
    """
    checkpoint_root(links.sparkSession)
    ordered = lambda df: (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a > b").distinct())
    with_least = lambda df: df.join(df.groupBy("a").agg(F.min("b").alias("m")), "a")
    edges = ordered(links).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        seen = state
        both = with_least(edges.union(edges.select("b", "a")))
        large = (both.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .where("a > b").distinct())
        small = with_least(large)
        edges = ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(small.select("a", "m"))).checkpoint()
