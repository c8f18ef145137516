"""Number the rows of a table in sort order, however large it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import fresh_dir

#: ``monotonically_increasing_id`` puts the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def number_rows(rows: DataFrame, *keys: str, name: str = "position", shared: bool = False) -> DataFrame:
    """``rows`` with ``name``: how many rows come before each in ascending order of ``keys``.

    One range shuffle sorts the rows. Each then knows its partition and its place in it, and the
    sorted table is written to shared storage, so that one count per partition turns places into
    positions. Rows with equal keys are numbered in any order, or all get the first one's number if
    ``shared``. Nulls come first.
    """
    spark = rows.sparkSession
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(name, F.monotonically_increasing_id())
    if shared:
        # Equal keys lie side by side in one partition, so this window needs neither shuffle nor sort.
        placed = placed.withColumn(name, F.min(name).over(Window.partitionBy(*keys)))
    folder = fresh_dir(spark, "numbered")
    placed.write.parquet(folder)
    placed = spark.read.parquet(folder)
    part, before = f"{name}_part", f"{name}_before"
    sizes = placed.groupBy(F.shiftright(name, _PLACE_BITS).alias(part)).agg(F.count("*").alias(before))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    # One row per partition of the sort, so its size never depends on the number of rows.
    joined = placed.join(F.broadcast(starts), F.shiftright(name, _PLACE_BITS) == F.col(part))
    return joined.withColumn(name, F.col(name).bitwiseAND((1 << _PLACE_BITS) - 1) + F.col(before)).drop(part, before)
