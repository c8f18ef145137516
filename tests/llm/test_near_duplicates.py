"""Texts that near-duplicate groups read again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates


@pytest.mark.parametrize("buckets, most", [(near_duplicates.BUCKETS, 10), (1, 2005)])
def test_only_texts_asked_for_are_moved(spark, monkeypatch, buckets, most):
    monkeypatch.setattr(near_duplicates, "BUCKETS", buckets)
    # made-up texts; some rows have no id or text, one row comes twice and one id has two texts
    rows = [(i, f"text {i}") for i in range(2000)] + [(None, "text 5"), (None, None), (7, "text 7"), (7, "other"), (2001, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_key", near_duplicates.text_key())
    wanted = (F.col("doc_id") == 7) | F.col("doc_id").isNull()
    ends = documents.where(wanted).select(F.col("doc_id").alias("keeper"), F.col("text_key").alias("keeper_key"))
    found = near_duplicates._asked_for(documents, ends)
    moved = [(r["doc_id"], r["text"]) for r in found.collect()]
    assert found.columns == documents.columns
    assert sorted(r for r in moved if r[0] == 7) == [(7, "other"), (7, "text 7"), (7, "text 7")]
    assert sorted((r for r in moved if r[0] is None), key=repr) == [(None, "text 5"), (None, None)]
    assert len(moved) <= most
    # no exchange of the documents: only the buckets are dealt out and broadcast
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
