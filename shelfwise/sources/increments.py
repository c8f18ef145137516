"""Tables derived from landed files, in which each file is processed once.

Results are kept in parts below a store folder. A part holds the rows derived from some files, and a manifest that names
each of them with its size and time of change. The manifest is written last, so a part that a failed run left unfinished is
never read. Each call compares the manifests with the files that lie there now and derives a further part from the new and changed ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

FILE = ["path", "length", "modificationTime"]
_MANIFEST = "path string, length bigint, modificationTime timestamp, part string"
#: Parts that a session has found to be complete, by store and state of the landed files.
_KNOWN: dict[tuple, list[str]] = {}


def landed_files(spark: SparkSession, *tables: str) -> DataFrame:
    """Path, length and time of change of the Parquet files of the given tables; no content is read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return reader.load(list(tables)).select(*FILE)


def files_digest(files: DataFrame) -> tuple:
    """A value that changes with any file."""
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*FILE).cast("decimal(20,0)"))).first())


def _compare(spark: SparkSession, store: str, landed: DataFrame) -> tuple[list[str], list[Row]]:
    """The parts that still hold, and the landed files that are in none of them.

    A part holds if none of its files changed or went away, nor was derived again by a later part.
    """
    spark.createDataFrame([], _MANIFEST).write.mode("ignore").parquet(f"{store}/none/files")
    known = spark.read.schema(_MANIFEST).parquet(f"{store}/*/files")
    intact = known.join(landed.withColumn("lies", F.lit(True)), FILE, "left").groupBy("part").agg(F.every(F.col("lies").isNotNull()).alias("whole"))
    latest = known.join(intact.where("whole"), "part").withColumn("latest", F.max("part").over(Window.partitionBy(*FILE)))
    parts = [r["part"] for r in latest.groupBy("part").agg(F.every(F.col("part") == F.col("latest")).alias("holds")).where("holds").collect()]
    new = landed.join(known.where(F.col("part").isin(parts)), FILE, "left_anti")
    # Spark's reader takes paths from the driver, which lists a table's files in any case.
    return sorted(parts), new.collect()


def derived(spark: SparkSession, table: str, store: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``derive`` makes of the landed ``table``, of which only new and changed files are read.

    ``derive`` must treat every row on its own. Give each version of it its own ``store``.
    """
    landed = landed_files(spark, table)
    state = (store, *files_digest(landed))
    if state not in _KNOWN:
        parts, new = _compare(spark, store, landed)
        if new:
            part = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            rows = spark.read.schema(spark.read.parquet(table).schema).parquet(*(f["path"] for f in new))
            derive(rows).write.parquet(f"{store}/{part}/rows")
            spark.createDataFrame([(*f, part) for f in new], _MANIFEST).coalesce(1).write.parquet(f"{store}/{part}/files")
            parts.append(part)
        _KNOWN[state] = parts
    return spark.read.parquet(*(f"{store}/{part}/rows" for part in _KNOWN[state]))
