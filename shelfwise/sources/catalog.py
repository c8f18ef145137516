"""Make the published details queryable by SQL as one partitioned table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.schemas import DETAILS_COLUMNS, PARTITION_COLUMNS
from shelfwise.sources.releases import released_folders


def register_catalog(spark: SparkSession, details_root: str, name: str) -> None:
    """Create (once) a Parquet table over ``details_root`` and load its partitions.

    The table is partitioned by retailer and day like the folders under the root; call
    :func:`refresh_catalog` after each publish so new days become visible.
    """
    _create(spark, details_root, name)
    refresh_catalog(spark, name)


def register_release(spark: SparkSession, root: str, name: str, since: str = "") -> None:
    """Point SQL table ``name`` to the details that releases have published below ``root``.

    Only retailer-days released after ``since`` are added or moved, whatever else lies under the root. A
    table that is new, or that showed another root, gets all of them.
    """
    new = _create(spark, f"{root}/details", name)
    parts = {}
    for day, folder in released_folders(spark, root, "details", "" if new else since).items():
        values = (v.replace("\\", "\\\\").replace("'", "\\'") for v in day)
        part = "PARTITION ({})".format(", ".join(f"{c} = '{v}'" for c, v in zip(PARTITION_COLUMNS, values)))
        if folder is None:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
        else:
            parts[part] = f"LOCATION '{folder}'"
    if parts:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'{part} {place}' for part, place in parts.items())}")
    for part, place in parts.items() if not new else ():
        spark.sql(f"ALTER TABLE {name} {part} SET {place}")
    spark.catalog.refreshTable(name)


def _create(spark: SparkSession, details_root: str, name: str) -> bool:
    """Make sure that ``name`` is an external table over ``details_root``; True if it was created now."""
    current = table_location(spark, name)
    if current == qualified(spark, details_root):
        return False
    if current is not None:
        # Only an external table may be pointed elsewhere: dropping a managed one deletes its files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table; choose another name for {details_root}")
        spark.sql(f"DROP TABLE {name}")
    data_cols = [c for c in DETAILS_COLUMNS if c not in PARTITION_COLUMNS]
    cols = ", ".join(f"`{c}` STRING" for c in data_cols + PARTITION_COLUMNS)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{details_root}'")
    return True


def refresh_catalog(spark: SparkSession, name: str) -> None:
    """Pick up partitions published since the table was registered or last refreshed."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme and authority, as the catalogue stores it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of table ``name``, or None when there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/") if rows else None
