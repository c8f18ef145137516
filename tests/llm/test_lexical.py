"""Ranked search against scores of every document for every item, by plain loops."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

from shelfwise.llm import queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def expected(documents, items, k=20):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in documents]
    n_documents, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    spread = Counter(t for _, c, _ in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in spread.items()}
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in held:
            length = 75 + 25 * n * n_documents // max(total, 1)
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * length)) for t in terms(text) if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, folder, documents, items, **options):
    spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id bigint, text string, id int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, item int").write.parquet(f"{folder}/benchmark.parquet")
    result = queries.benchmark_search(spark, folder, **options)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in result.collect())


def test_equals_scoring_every_document(spark, workdir):
    random = Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "ß", "日本", "A1", "a1"]

    def text(n):
        return random.choice([" ", ", ", "\n"]).join(random.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))

    documents = [(i, text(random.choice([1, 5, 40, 400]))) for i in range(600)]
    documents += [(1000 + i, "same Text w7 w7") for i in range(60)] + [(5, None), (6, ""), (7, "?!"), (None, "w299 w298 same"), (8, text(30000)), (9, "w1"), (9, "w1")]
    items = [(i, text(random.choice([1, 10, 60]))) for i in range(40)] + [(100, None), (101, "unseen"), (102, "same W7"), (102, "same W7"), (103, text(9000))]
    want = expected(documents, dict.fromkeys(items))
    assert found(spark, workdir, documents, items, items_at_once=16) == want


def test_empty_tables(spark, workdir):
    assert found(spark, f"{workdir}/a", [], [(1, "x")]) == []
    assert found(spark, f"{workdir}/b", [(1, "x")], []) == []


def test_landed_documents(spark, sf0001):
    rows = {name: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert sorted(tuple(r) for r in queries.benchmark_search(spark, sf0001).collect()) == expected(rows["documents"], rows["benchmark"])
