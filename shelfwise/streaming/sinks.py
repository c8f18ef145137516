"""Streaming sources and idempotent micro-batch sinks.

Micro-batch outputs are written to ``<path>/batch_id=<n>`` with overwrite, so a batch that is
replayed after a restart replaces its own output instead of adding a second copy: the sink is
append-only in effect and exactly-once together with the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` landing in ``folder``.

    ``<name>.parquet`` and ``<name>-*.parquet`` (one per landed batch) are read; each may be a file
    or a folder of part files, as Spark writes tables.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{name}{{.parquet,-*.parquet}}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in this context keep their state in RocksDB instead of executor memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All micro-batch outputs under ``path`` (optionally only batches before ``before``)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch table at ``path`` unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")


#: Every so many micro-batches, a keyed table is written in full, and readers need no earlier ones.
FULL_EVERY = 100


def upsert(batch: DataFrame, batch_id: int, path: str, keys: list[str], schema: T.StructType) -> None:
    """Add a micro-batch's changed rows to the change log of a keyed table.

    A batch writes only its own rows, but for every :data:`FULL_EVERY`-th, which writes the whole table. One that runs again
    replaces its own folder.
    """
    rows = batch.select(*schema.fieldNames())
    if batch_id % FULL_EVERY == 0:
        earlier = keyed_table(batch.sparkSession, path, keys, schema, before=batch_id)
        rows = earlier.join(rows.select(*keys), keys, "left_anti").select(*schema.fieldNames()).unionByName(rows)
    write_batch(rows, path, batch_id)


def keyed_table(spark: SparkSession, path: str, keys: list[str], schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest row of each key in a change log written by :func:`upsert`."""
    ensure_table(spark, path, schema)
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).option("basePath", path).parquet(path)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    # A global aggregate has exactly one row.
    full = log.filter(F.col("batch_id") % FULL_EVERY == 0).agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("full"))
    recent = log.join(F.broadcast(full), F.col("batch_id") >= F.col("full"))
    return recent.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("r")).select("r.*")
