"""Fewest links from some starting points, for graphs that hold long chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written


def shortcuts(chains: DataFrame) -> list[DataFrame]:
    """``parent, child`` links to ``parent, child, links`` tables for 1, 2, 4, ... links at once.

    Every table is joined with itself, so a chain of n links takes log2(n) rounds. In a circle, no way is followed that
    is longer than the number of its links.
    """
    hops = written(chains.where("parent != child").select("parent", "child").distinct().withColumn("links", F.lit(1)), "hops")
    tables, most = [], hops.count()
    while not hops.isEmpty() and 2 ** len(tables) <= most:
        tables.append(hops)
        onward = hops.select(F.col("parent").alias("middle"), F.col("child").alias("end"))
        joined = hops.join(onward, F.col("child") == F.col("middle")).where("parent != end")
        hops = written(joined.select("parent", F.col("end").alias("child"), (2 * F.col("links")).alias("links")).distinct(), "hops")
    return tables


def depths(links: DataFrame, starts: DataFrame, chains: DataFrame) -> DataFrame:
    """``node, depth`` for each node that ``parent, child`` links reach from the ``node`` column of ``starts``.

    ``chains`` names those of the links that may follow each other many times, such as from one listing page to the next.
    They are also taken several at a time, so the number of rounds grows with the logarithm of the longest chain. A round
    follows only the links of nodes whose depth has just been found or lowered.
    """
    ways = reduce(DataFrame.unionByName, shortcuts(chains), links.select("parent", "child").withColumn("links", F.lit(1)))
    found = changed = written(starts.select("node", F.lit(0).alias("depth")).distinct(), "depths")
    while not changed.isEmpty():
        reached = changed.join(ways, F.col("node") == F.col("parent")).groupBy("child").agg(F.min(F.col("depth") + F.col("links")).alias("through"))
        known = found.groupBy("node").agg(F.min("depth").alias("depth"))
        lower = reached.join(known, F.col("child") == F.col("node"), "left").where("depth is null or through < depth")
        changed = written(lower.select(F.col("child").alias("node"), F.col("through").alias("depth")), "depths")
        found = found.unionByName(changed)
    return found.groupBy("node").agg(F.min("depth").alias("depth"))
