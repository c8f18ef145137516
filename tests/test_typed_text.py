"""Numbers followed by a line end are not plain numbers."""

from __future__ import annotations

from shelfwise.operators.details import current_price


def test_a_line_end_after_a_price_gives_null(spark):
    rows = spark.createDataFrame([("12.50\n", "N", ""), ("12.50", "N", ""), ("1", "Y", "7\n")], "price string, sale string, sale_price string")
    assert [None if r[0] is None else float(r[0]) for r in rows.select(current_price(rows)).collect()] == [None, 12.5, None]
