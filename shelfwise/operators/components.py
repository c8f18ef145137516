"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import fresh_dir


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``a, b`` edges to ``node, component``: the smallest node each node can reach.

    Every node tells its neighbours the smallest node it knows, in turn upwards and downwards, until
    each node's only edge leads to its component's smallest. This takes about log(n) rounds, each
    written to shared storage. A node with many neighbours is reduced to one minimum per input
    partition first.
    """

    def written(table: DataFrame) -> tuple[DataFrame, tuple]:
        folder = fresh_dir(spark, "components")
        table.write.parquet(folder)
        table = spark.read.parquet(folder)
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    def star(table: DataFrame, upwards: bool) -> DataFrame:
        """Link neighbours above (or not above) each node to the smallest node it knows."""
        both = table.union(table.select("b", "a")) if upwards else table
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        joined = both.join(least, F.col("a") == F.col("of"))
        if upwards:
            linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("of", "least"))
        return linked.where("a != b").distinct()

    current, state = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        following, after = written(star(star(current, True), False))
        if after == state:
            return following.select(F.col("a").alias("node"), F.col("b").alias("component"))
        current, state = following, after
