"""Parquet sinks: plain Snappy tables and the retailer-day partitioned snapshot.

The snapshot root holds one folder per table (``details``, ``list``, ``rejects``), each
partitioned by ``retailer_locale_name`` and ``scrape_date``. Writes use dynamic partition
overwrite, so a rerun replaces exactly the retailer-days it contains and keeps all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.schemas import PARTITION_COLUMNS


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Snappy-compressed Parquet (the format's default codec, stated explicitly)."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` under ``path`` by retailer and day, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*(partition_by or PARTITION_COLUMNS))
        .parquet(path)
    )


def partition_folder(path: str, retailer: str, day: str) -> str:
    """The folder of one retailer-day, with the escapes Spark uses in partition names."""

    def escaped(value: str) -> str:
        return "".join(f"%{ord(c):02X}" if ord(c) < 32 or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)

    return "/".join([path, *(f"{c}={escaped(v)}" for c, v in zip(PARTITION_COLUMNS, (retailer, day)))])


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published table back with its declared schema and original column order.

    Partition columns come back last from the file layout; the schema types them (so a
    ``yyyy-MM-dd`` folder stays text where the table says text) and the select restores order.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def publish_snapshot(details: DataFrame, listing: DataFrame | None, root: str) -> None:
    """Store details (and the product list, when given) by retailer and day under ``root``."""
    publish(details, f"{root}/details")
    if listing is not None:
        publish(listing, f"{root}/list")
