"""Session helpers: a configured SparkSession, shared work folders and code shipping."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHIPPED_CONF = "spark.shelfwise.codeShipped"
#: Number of tasks that pages are dealt out to before they are parsed; unset, they are parsed where they are read.
PARSE_TASKS_CONF = "spark.shelfwise.parseTasks"
# Checkpoint folder used when the session names none (local runs only).
_LOCAL_ROOT: str | None = None


def build_session(
    app: str = "shelfwise", master: str | None = None, partitions: int | None = None, checkpoint_dir: str | None = None,
    parse_tasks: int | None = None,
) -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE on, no UI.

    ``partitions`` sets the shuffle partition count (left to the cluster's setting when not
    given; adaptive execution coalesces small stages). ``checkpoint_dir`` sets
    ``spark.checkpoint.dir`` (shared storage on a cluster). ``parse_tasks`` deals pages out to that
    many tasks before they are parsed, for landed tables of fewer splits than cores.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if parse_tasks:
        builder = builder.config(PARSE_TASKS_CONF, str(parse_tasks))
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (at submit time) to shared storage. When it is unset, the
    SparkContext's checkpoint folder is used. Failing that, a local run gets a fresh local folder
    for this application, and a cluster run raises an error.
    """
    global _LOCAL_ROOT
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if _LOCAL_ROOT is None and sc.getCheckpointDir() is None and not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that driver and executors share")
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="shelfwise-ckpt-")
        root = _LOCAL_ROOT
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, computed once into a fresh folder of shared storage and read from there."""
    folder = fresh_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers once per application.

    Workers that run ``mapInArrow`` import :mod:`shelfwise`. When the application was not
    launched with the package on ``--py-files`` it is zipped and added here.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="shelfwise-code-"), "shelfwise.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_CONF, "true")
