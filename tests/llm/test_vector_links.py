"""Links between vectors against the cosine of every pair."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from shelfwise.llm import queries, vector_links

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, cell string"


def expected(rows, least=0.9):
    ids = [i for i, _ in rows]
    good = {}
    for at, (i, v) in enumerate(rows):
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v):
            good[at] = np.array(v, np.float32).astype(float)
    beside = {at: [] for at in range(len(rows))}
    for a, x in good.items():
        for b, y in good.items():
            if a != b and x @ y / math.sqrt((x @ x) * (y @ y)) >= least:
                beside[a].append(b)
    out = []
    for at, i in enumerate(ids):
        seen, todo = {at}, [at]
        while todo:
            new = set(beside[todo.pop()]) - seen
            seen |= new
            todo += new
        smallest = None if i is None else min(ids[a] for a in seen)
        out.append((i, len(beside[at]), smallest, i is not None and smallest == i))
    return sorted(out, key=repr)


def groups(spark, folder, rows, **options):
    spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    found = queries.vector_groups(spark, folder, **options)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.mark.parametrize("tile", [25, 4096])
def test_links_equal_all_pairs(spark, workdir, tile):
    random = np.random.default_rng(7)
    centres = random.normal(size=(12, 8))
    rows = [centres[i % 12] + random.normal(scale=random.choice([0.05, 0.3, 1.0]), size=8) for i in range(400)]
    rows += [rows[3]] * 60 + [rows[3] * 7] * 2 + [random.normal(size=8) for _ in range(60)]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(random.permutation(len(rows)), rows)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [math.nan] + [1.0] * 7), (2003, [None] + [1.0] * 7), (2004, [math.inf] * 8), (2005, []), (None, rows[0][1])]
    assert groups(spark, workdir, rows, tile=tile) == expected(rows)


def test_exact_threshold_short_vectors_and_chains(spark, workdir):
    # 0.9 = 9 / sqrt(100): the sum of squares of (9, 4, 1, 1, 1) is 100.
    rows = [(5, [9.0, 4.0, 1.0, 1.0, 1.0]), (4, [1.0]), (3, [0.0, 1.0]), (2, [0.0, 1.0, 0.3]), (1, [0.0, 1.0, 0.7])]
    got = {r[0]: r[1:] for r in groups(spark, workdir, rows)}
    assert got == {5: (1, 4, False), 4: (1, 4, True), 3: (1, 1, False), 2: (2, 1, False), 1: (1, 1, True)}


def test_no_vectors(spark, workdir):
    assert groups(spark, workdir, []) == []
    assert groups(spark, f"{workdir}/null", [(1, None)]) == [(1, 0, 1, True)]


def test_vectors_without_links_take_little_memory():
    """Only scores are held for all pairs of some rows; a tile has no other arrays of that size."""
    random = np.random.default_rng(3)
    vectors = pd.DataFrame({"embedding": list(random.normal(size=(4096, 32)).astype(np.float32)), "id": range(4096), "copies": 1, "home": 0, "cell": 0})
    vectors.at[4000, "embedding"] = vectors.at[7, "embedding"] * 2
    tracemalloc.start()
    found = vector_links.linked(vectors, vectors, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(found["id"], found["n"])) == [(7, 1), (4000, 1)] and set(found["root"]) == {7}
    assert peak < 8 * 512 * 4096
