"""Mix document sources to target weights.

Tokens are summed per source. Sources in code-point order (null last) get cyclic weights that
share out the corpus size; a target stops at ``max_repeats`` times its source's size and the
excess goes to the others by weight. A source's repetition rate is target / size. Each document
is taken floor(rate) times, plus once more with probability equal to the rate's fraction, drawn
from a hash of its key, so reruns take the same copies.

The per-source table is written once and read back: Spark then knows its real size and joins it
by broadcast or by shuffle accordingly. A source that holds most rows is summed in every input
partition before anything is shuffled. Null texts have size 0. Repeated rows draw alike.
An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import free_name, word_count
from shelfwise.session import fresh_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size`` to ``source, source_size, target``.

    Targets are min(cap, level x weight) with the one level that makes them add up to the total.
    Sources are visited by cap / weight; those before the level are capped. Of sources with an equal ratio, the first
    one visited fixes the level, which is the highest.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    cap = max_repeats * F.col("source_size")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(order) - 1) % len(weights))
    before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumns({"weight": weight, "cap": cap.cast("double")})
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
        .withColumn("level", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", -F.col("level")))).over(everything)["col2"])
        .select("source", "source_size", F.least("cap", F.coalesce(-F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.xxhash64(key.cast("string"), F.lit(seed)).bitwiseAND((1 << 53) - 1) / F.lit(float(1 << 53))


def plan_mix(
    spark: SparkSession,
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """The input columns plus ``size``, ``source_size``, ``target`` and ``copies`` per document."""
    taken = documents.columns
    size, source_size, target, copies = (free_name(taken, c) for c in ("size", "source_size", "target", "copies"))
    sized = documents.withColumn(size, word_count(F.col(f"`{text}`")))
    sums = sized.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(F.col(f"`{size}`")).alias("source_size"))
    folder = fresh_dir(spark, "source-targets")
    source_targets(sums, weights, max_repeats).write.parquet(folder)
    joined_on = free_name([*taken, size], "mix_source")
    targets = spark.read.parquet(folder).select(
        F.col("source").alias(joined_on), F.col("source_size").alias(source_size), F.col("target").alias(target)
    )
    rate = F.coalesce(F.col(f"`{target}`") / F.nullif(F.col(f"`{source_size}`"), F.lit(0)), F.lit(0.0))
    whole = F.floor(rate)
    extra = (uniform(F.col(f"`{key}`"), seed) < rate - whole).cast("long")
    return (
        sized.join(targets, F.col(f"`{source}`").eqNullSafe(F.col(f"`{joined_on}`")))
        .drop(joined_on)
        .withColumn(copies, whole + extra)
    )


def mix(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, in the input's columns."""
    planned = plan_mix(spark, documents, **options)
    copies = F.col(f"`{planned.columns[-1]}`")
    repeated = free_name(planned.columns, "copy")
    return planned.withColumn(repeated, F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(
        *(F.col(f"`{c}`") for c in documents.columns)
    )
