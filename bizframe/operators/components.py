"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.session import shared_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of itself and its partners ``b``."""
    return pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest node reachable) for every node with a link.

    ``links`` has two comparable columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  Alternates two steps until nothing
    changes: every node hands its larger partners to its smallest partner, then
    its smaller ones.  Each step keeps at most one link per old link, so a
    group of any size never becomes a list of all its pairs, and the number of
    rounds grows with the logarithm of the longest chain.  Every round is kept in
    the shared checkpoint folder.  An empty input gives an empty result.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = (large.join(_to_smallest(large), "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
                 .select("x.*").where("a <> b").distinct())
        links = small.checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
