"""Near-duplicate vectors: an exact join of all pairs whose cosine reaches a threshold.

The angle between vectors is a metric. Pivots divide the vectors into cells, each vector belonging to its nearest pivot.
Two linked vectors are at most ``reach`` apart. By the triangle inequality, a vector can therefore have partners in another
cell only if that pivot is at most 2 ``reach`` farther away than its own, and at most ``reach`` beyond the cell's outermost
vector. It is copied to exactly those cells, of each two cells only from the first to the second. Then every cell is joined
alone. Large cells are cut into tiles of at most about ``tile`` x ``tile`` vectors, each one call of bounded size. A call
returns link counts and one edge per linked vector, never pairs.

Equal vectors are compared once. They link with each other and share all other links, so a vector repeated any number of times
costs no more than one. Where vectors have no structure (random directions in many dimensions), no inequality separates the cells,
and each is copied to most of them: the work then grows with the square of the number of different vectors.

Vectors that are null, all zero or hold null or non-finite values link with nothing, as do rows without an id. Missing last
components count as zero. Rows that share an id share their links. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.neighbours import usable
from shelfwise.operators.components import components
from shelfwise.session import ship_package, written

#: Vectors per cell and side of a tile, and the most pivots that are sent to the tasks.
TILE, MOST_PIVOTS = 4096, 4096
#: Vectors compared at a time with the other side of a tile.
ROWS = 128
#: More than the rounding error of an angle, and of a cosine.
ANGLE_ERROR, COSINE_ERROR = 1e-6, 1e-12


def directions(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosine(x: np.ndarray, y: np.ndarray) -> float:
    """The cosine with correctly rounded sums, which no order of additions can change."""
    x, y = x.astype(float), y.astype(float)
    return math.fsum(x * y) / math.sqrt(math.fsum(x * x) * math.fsum(y * y))


def angles(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions(vectors) @ pivots.T, -1, 1))


def linked(owners: pd.DataFrame, members: pd.DataFrame, least: float) -> pd.DataFrame:
    """Link counts of some vectors of a cell and some that may have partners there: ``id, n, root``.

    Vectors that the links connect have the same ``root``, one of their ids.
    """
    if not len(owners) or not len(members):
        return pd.DataFrame({"id": [], "n": [], "root": []}).astype("int64")
    left, right = directions(owners["embedding"]), directions(members["embedding"])
    ids, other_ids = owners["id"].to_numpy(), members["id"].to_numpy()
    copies, other_copies = owners["copies"].to_numpy(), members["copies"].to_numpy()
    inner = (members["home"] == members["cell"]).to_numpy()
    n, other_n = np.zeros(len(ids), "int64"), np.zeros(len(other_ids), "int64")
    partner, group = np.full(len(ids), -1), np.arange(len(other_ids))
    for start in range(0, len(ids), ROWS):
        score = left[start : start + ROWS] @ right.T
        # Few vectors come this close to any other, so only their rows and columns are looked at further.
        near = score >= least - 2 * COSINE_ERROR
        rows, columns = (np.flatnonzero(near.any(axis=axis)) for axis in (1, 0))
        if not len(rows):
            continue
        score = score[np.ix_(rows, columns)]
        rows += start
        link = score >= least
        for i, j in zip(*np.nonzero(np.abs(score - least) <= COSINE_ERROR)):
            link[i, j] = cosine(owners["embedding"].iat[rows[i]], members["embedding"].iat[columns[j]]) >= least
        # A pair within the cell appears twice, once from each side.
        own, other = ids[rows, None], other_ids[columns]
        link &= np.where(inner[columns], other < own, other != own)
        n[rows] = link @ other_copies[columns]
        other_n[columns] += copies[rows] @ link
        for i in np.flatnonzero(link.any(axis=1)):
            met = columns[link[i]]
            partner[rows[i]] = met[0]
            groups = np.unique(group[met])
            if len(groups) > 1:
                renamed = np.arange(len(group))
                renamed[groups] = groups[0]
                group = renamed[group]
    some, others = np.flatnonzero(n), np.flatnonzero(other_n)
    return pd.DataFrame({
        "id": np.concatenate([ids[some], other_ids[others]]), "n": np.concatenate([n[some], other_n[others]]),
        "root": other_ids[group[np.concatenate([partner[some], others])]],
    })


def link_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.9, tile: int = TILE, most_pivots: int = MOST_PIVOTS) -> DataFrame:
    """``vec_id, embedding`` to ``vec_id, n_links, component_id, kept``, one row per vector.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the vector with that id.
    """
    ship_package(spark)
    good = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = F.concat("embedding", F.array_repeat(F.lit(0).cast(vectors.schema["embedding"].dataType.elementType), F.lit(width) - F.size("embedding")))
    vectors = vectors.select("vec_id", F.when(good, padded).alias("embedding"))
    distinct = vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = written(distinct, "vectors")
    n_pivots = min(most_pivots, -(-distinct.count() // tile))
    chosen = [r["embedding"] for r in distinct.orderBy(F.xxhash64("id"), "id", "embedding").limit(n_pivots).collect()]
    pivots = directions(pd.Series([np.array(v) for v in chosen])) if chosen else np.zeros((0, width))
    reach = math.acos(least) + ANGLE_ERROR

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            away = angles(frame["embedding"], pivots)
            yield frame.assign(home=away.argmin(axis=1), away=away.min(axis=1))

    schema = f"embedding {distinct.schema['embedding'].dataType.simpleString()}, id bigint, copies bigint, home int"
    homes = written(distinct.mapInPandas(dealt, f"{schema}, away double"), "vector-homes")
    radius = np.full(len(pivots), -np.inf)
    # One row per pivot, whose number is limited.
    for row in homes.groupBy("home").agg(F.max("away").alias("radius")).collect():
        radius[row["home"]] = row["radius"]

    def copied(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            away, home = angles(frame["embedding"], pivots), frame["home"].to_numpy()[:, None]
            near = (away <= frame["away"].to_numpy()[:, None] + 2 * reach) & (away <= radius + reach)
            cell = np.arange(len(pivots))
            meets = near & (cell > home) | (cell == home)
            yield frame.drop(columns="away").assign(cells=[np.flatnonzero(m) for m in meets])

    placed = written(homes.mapInPandas(copied, f"{schema}, cells array<int>"), "vector-cells")
    members = placed.withColumn("cell", F.explode("cells")).drop("cells")
    owners = placed.withColumn("cell", F.col("home")).drop("cells")
    sizes = members.groupBy("cell").agg(F.count("*").alias("members"), F.sum((F.col("home") == F.col("cell")).cast("long")).alias("owners"))
    sizes = written(sizes.select("cell", *(F.ceil(F.col(c) / tile).alias(c) for c in ("members", "owners"))), "vector-tiles")

    def tiled(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector in one part of its own side, met by every part of the other side."""
        parts = F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
        spread = rows.join(sizes, "cell").withColumn(f"{own}_part", F.pmod(F.xxhash64("id", F.lit(own)), F.col(own)))
        spread = spread.withColumn(f"{other}_part", F.explode(parts)).drop("members", "owners")
        # Both sides come from one table: new column names keep Spark from mixing them up.
        return spread.toDF(*spread.columns).groupBy("cell", "owners_part", "members_part")

    found = tiled(owners, "owners", "members").cogroup(tiled(members, "members", "owners")).applyInPandas(
        lambda a, b: linked(a, b, least), "id bigint, n bigint, root bigint"
    )
    found = written(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    answers = distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("embedding").alias("vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return vectors.join(answers, F.col("embedding") == F.col("vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
