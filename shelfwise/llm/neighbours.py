"""Nearest neighbours by cosine through a permutation index.

A vector is represented by the order of the pivots nearest to it. It is posted under each of its
``prefix`` nearest pivots with its place in that order. A query reads the posting lists of its own
nearest pivots and adds up, per vector, the footrule distance between the two orders. Vectors
within ``reach`` of the largest possible footrule distance are reranked by exact cosine.

Pivots are a fixed number of vectors chosen by key hash; every vector is indexed. The index is
kept in blocks of about ``block`` vectors, each with its own posting lists. Queries meet every block
in groups, and each pair of group and block is one task of bounded size, whatever the vectors'
distribution. Only the best ``k`` of each block leave it.

Vectors that are null, all zero, or hold null or non-finite values take no part. Ties go to the
smaller id, and repeated vectors count each. With fewer candidates than ``k`` all are returned. Rows
without an id take no part, and without candidates or queries there are no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import ship_package

PIVOTS, PREFIX, REACH = 128, 32, 0.8
BLOCK, QUERY_GROUP = 16_384, 4_096


def usable(vector: Column) -> Column:
    """Whether a vector can be compared."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each unit vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def footrule(query: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Footrule distances of a query's pivot order to all posted vectors.

    A pivot missing from an order counts as ranked last. Orders without a common pivot are
    farthest apart; each common pivot takes off twice its distance from the last rank.
    """
    n = len(query)
    rows = np.concatenate([lists[p][0] for p in query])
    gain = np.concatenate([2 * (n - np.maximum(place, lists[p][1])) for place, p in enumerate(query)])
    return n * (n + 1) - np.bincount(rows, weights=gain, minlength=size)


def search(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5,
    pivots: int = PIVOTS, prefix: int = PREFIX, reach: float = REACH, block: int = BLOCK, query_group: int = QUERY_GROUP,
) -> DataFrame:
    """The ``k`` nearest ``vec_id, embedding`` rows of each query row, without the query's own id."""
    ship_package(spark)
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    asked = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    chosen = np.array([r["vector"] for r in good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()], dtype=float)
    chosen = chosen.reshape(len(chosen), chosen.shape[-1])
    chosen /= np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), 1e-300)
    depth = min(prefix, max(1, len(chosen) // 2))
    farthest = reach * depth * (depth + 1)
    blocks, groups = (max(1, -(-d.count() // n)) for d, n in ((good, block), (asked, query_group)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            q, v = (np.stack(x["vector"].to_numpy()) for x in (left, right))
            ids = right["vec_id"].to_numpy()
            q_long, v_long = (np.sqrt((x * x).sum(axis=1)) for x in (q, v))
            orders = pivot_orders(v / v_long[:, None], chosen, depth)
            by_pivot = np.argsort(orders.ravel(), kind="stable")
            edges = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(chosen) + 1))
            lists = [(by_pivot[a:b] // depth, by_pivot[a:b] % depth) for a, b in zip(edges, edges[1:])]
            for i, order in enumerate(pivot_orders(q / q_long[:, None], chosen, depth)):
                far = footrule(order, lists, len(v))
                own = ids == left["vec_id"].iat[i]
                far[own] = np.inf
                enough = min(k, len(v) - int(own.sum()))
                if not enough:
                    continue
                near = np.flatnonzero(far <= max(farthest, np.partition(far, enough - 1)[enough - 1]))
                near = near[~own[near]]
                score = (v[near] * q[i]).sum(axis=1) / (v_long[near] * q_long[i])
                best = np.lexsort((ids[near], -score))[:k]
                out["query_id"] += [left["vec_id"].iat[i]] * len(best)
                out["vec_id"] += ids[near][best].tolist()
                out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        spread = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    left = dealt(asked, "query_group", groups, "block", blocks).groupBy("query_group", "block")
    right = dealt(good, "block", blocks, "query_group", groups).groupBy("query_group", "block")
    found = left.cogroup(right).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
