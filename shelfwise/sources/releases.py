"""Publish several tables together, so that readers see all of a retailer's day changed or none of it.

A release writes its rows below folders of its own, ``<root>/<table>/release=<name>``, by retailer and day. Its last step is one small
file below ``<root>/releases`` that names its retailer-days. Readers take each retailer-day from the latest release that names
it. A run that stops earlier therefore changes nothing for them, and runs for several shops may publish at the same time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import PARTITION_COLUMNS
from shelfwise.sources.snapshot import partition_folder

_DAYS = "retailer_locale_name string, scrape_date string"


def release_name() -> str:
    """A name that sorts after those of all earlier releases."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def release(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], days: DataFrame | Iterable[tuple[str, str]]) -> None:
    """Publish the rows of the given retailer-days in all ``tables`` at once.

    The tables hold rows of these retailer-days only. A retailer-day without rows in a table is empty there from now on.
    """
    name = release_name()
    for table, rows in tables.items():
        rows.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/{table}/release={name}")
    if not isinstance(days, DataFrame):
        days = spark.createDataFrame(sorted(set(days)), _DAYS)
    # One file, which appears as a whole or not at all.
    days.select(*(F.col(c).cast("string") for c in PARTITION_COLUMNS)).distinct().coalesce(1).write.parquet(f"{root}/releases/release={name}")


def current_days(spark: SparkSession, root: str) -> DataFrame:
    """Each published retailer-day with the release that holds it."""
    spark.createDataFrame([], _DAYS).write.mode("ignore").parquet(f"{root}/releases/release=none")
    named = spark.read.schema(f"{_DAYS}, release string").parquet(f"{root}/releases")
    return named.groupBy(*PARTITION_COLUMNS).agg(F.max("release").alias("release"))


def read_released(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` that are published now, in the columns of ``schema``.

    Spark reads only the folders of current releases: the join is on the columns that the files are laid out by.
    """
    whole = T.StructType([*schema.fields, T.StructField("release", T.StringType())])
    # An empty folder of the usual depth, so that a table can be read before its first release.
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS]))
    empty.write.mode("ignore").parquet(partition_folder(f"{root}/{table}/release=none", "none", "1970-01-01"))
    rows = spark.read.schema(whole).option("basePath", f"{root}/{table}").parquet(f"{root}/{table}")
    current = current_days(spark, root).select("release", *(F.col(c).cast(schema[c].dataType) for c in PARTITION_COLUMNS))
    return rows.join(current, ["release", *PARTITION_COLUMNS]).select(*schema.fieldNames())


def released_folders(spark: SparkSession, root: str, table: str, since: str = "") -> dict[tuple[str, str], str | None]:
    """The folder of each retailer-day whose current release is named after ``since``; None if the day has no rows.

    One entry per retailer and day, so the driver can hold them.
    """
    out = {}
    for r in current_days(spark, root).where(F.col("release") > since).collect():
        day = (r["retailer_locale_name"], r["scrape_date"])
        folder = partition_folder(f"{root}/{table}/release={r['release']}", *day)
        place = spark._jvm.org.apache.hadoop.fs.Path(folder)
        out[day] = folder if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place) else None
    return out
