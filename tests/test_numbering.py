"""Row numbers across range partitions equal those of a plain sort."""

from __future__ import annotations

from random import Random

import pytest

from shelfwise.operators.numbering import number_rows


@pytest.mark.parametrize("shared", [False, True])
def test_positions_equal_a_plain_sort(spark, shared):
    random = Random(5)
    rows = [(random.choice(["a", "B", "é", None, ""]), random.randrange(40), i) for i in range(3000)]
    frame = spark.createDataFrame(rows, "name string, seq int, row int").repartition(7)
    got = {r.row: r.position for r in number_rows(frame, "name", "seq", shared=shared).collect()}
    order = sorted(((n is not None, (n or "").encode(), s), i) for n, s, i in rows)
    if shared:
        first = {}
        for at, (key, _) in enumerate(order):
            first.setdefault(key, at)
        assert got == {i: first[key] for key, i in order}
    else:
        assert sorted(got.values()) == list(range(len(rows)))
        keys = dict((i, key) for key, i in order)
        numbered = [keys[i] for i, _ in sorted(got.items(), key=lambda x: x[1])]
        assert numbered == [key for key, _ in order]


def test_no_rows(spark):
    assert number_rows(spark.createDataFrame([], "name string, seq int"), "name").count() == 0
