"""Column expressions for shop text rules, on small hand-picked inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.sizes import size_from_text, size_from_unit_price
from shelfwise.functions.text import non_empty_stripped_join, strip, title_case
from shelfwise.operators.dk import normalize_dk_price
from shelfwise.operators.requests import canonical_json, canonical_url


def one(spark, expr, *values):
    """Evaluate ``expr`` (a function of columns a, b, ...) on one row of ``values``."""
    names = [chr(ord("a") + i) for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{n} string" for n in names))
    return df.select(expr(*[F.col(n) for n in names]).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("l'oreal 3ina", "L'Oreal 3Ina"), ("veldaltra quen", "Veldaltra Quen"), ("äBC-déF", "Äbc-Déf"), ("", "")],
)
def test_title_case_capitalises_each_letter_run(spark, text, expected):
    assert one(spark, title_case, text) == expected


def test_strip_removes_unicode_space(spark):
    assert one(spark, strip, "  x y \n") == "x y"


@pytest.mark.parametrize(
    "text,profile,expected",
    [
        ("Serum 1,5 ml Duo", "dk", "1,5 ml "),
        ("Serum 1,5 ml Duo", "de", "1,5 ml "),
        ("Serum 1,5 ml Duo", "uk", "5 ml"),
        ("No 2 Gel", "uk", "2 G"),
        ("No 2 Gel", "dk", None),
        ("Creme 50 ML", "dk", "50 ML"),
        ("Plaster 10 stk.", "dk", "10 stk."),
        ("Set 3 St. extra", "de", "3 St."),
        ("Duft 1.7 fl. oz", "uk", "1.7 fl. oz"),
        ("Nothing here", "de", None),
        ("Badesalt 1,25 kg", "dk", "1,25 kg"),
        ("Sæt 30 mlx", "dk", None),
        ("Olie 15 g Mini 30 ml", "de", "15 g "),
        ("Pack of 3 stk.", "uk", None),
        ("", "uk", None),
        (None, "dk", None),
    ],
)
def test_size_patterns(spark, text, profile, expected):
    assert one(spark, lambda c: size_from_text(c, profile), text) == expected


@pytest.mark.parametrize(
    "price,unit,expected",
    [
        ("£5.00", "£2.00 per 100ml", "250.0ml"),
        ("£1.50", "60p per 100ml", "250ml"),
        ("£1.00", "£1.00 per kg", None),
        ("£1.00", "£0.00 per 100ml", None),
        ("£1.00", "no unit price", None),
    ],
)
def test_size_from_unit_price(spark, price, unit, expected):
    assert one(spark, size_from_unit_price, price, unit) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1.299,95 kr.", "1299.95"), ("99 kr", "99 kr"), ("Medlemspris 49,95 kr.", "49.95"), (" 129,00 kr. ", "129.00")],
)
def test_dk_price_text(spark, text, expected):
    assert one(spark, normalize_dk_price, text) == expected


def test_joined_text_drops_empty_nodes(spark):
    df = spark.createDataFrame([([" a ", "", "  ", "b\n"],)], "x array<string>")
    assert df.select(non_empty_stripped_join(F.col("x"), " ").alias("r")).first()["r"] == "a b"


@pytest.mark.parametrize(
    "url,expected",
    [
        ("https://s.example/p?b=2&a=1#top", "https://s.example/p?a=1&b=2"),
        ("https://s.example/P/", "https://s.example/P/"),
        ("https://s.example/p?", "https://s.example/p"),
    ],
)
def test_request_url_identity(spark, url, expected):
    assert one(spark, canonical_url, url) == expected


def test_json_body_identity_ignores_spacing_escapes_and_key_order(spark):
    a = one(spark, canonical_json, '{"urlPart": "b\\u00e4", "pageSize": 24}')
    b = one(spark, canonical_json, '{"pageSize":24,"urlPart":"bä"}')
    assert a == b
    assert one(spark, canonical_json, "not json") == "not json"


from hypothesis import given, settings
from hypothesis import strategies as st

BRANDISH = st.text(alphabet="abcXYZ éÄøß'-_ 019.&", max_size=24)


@settings(max_examples=60, deadline=None)
@given(st.lists(BRANDISH, min_size=1, max_size=20))
def test_title_case_equals_python_title(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["r"] for r in df.select(title_case(F.col("t")).alias("r")).collect()]
    assert got == [t.title() for t in texts]


import re as _re

# The shops' size patterns as Python regular expressions (case-insensitive, Unicode classes).
PY_SIZE = {
    "dk": r"\d+[.,]?\d*\s?(ml(\s|$)|fl\.\s?oz|g(\s|$)|oz\.|kg(\s|$)|stk($|\s|\.))",
    "de": r"\d+[.,]?\d*\s?(ml(\s|$)|fl\.\s?oz|g(\s|$)|oz\.|kg(\s|$)|St\.)",
    "uk": r"\d+[.]?\d*\s?(ml|fl\.\s?oz|g|oz\.)",
}
SIZE_TEXT = st.text(alphabet="0123456789١٢., \n\tmlgkozsStTfLM", max_size=16)


@settings(max_examples=40, deadline=None)
@given(st.lists(SIZE_TEXT, min_size=1, max_size=25))
def test_size_patterns_equal_python_regex(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cols = [size_from_text(F.col("t"), p).alias(p) for p in ("dk", "de", "uk")]
    for t, row in zip(texts, df.select("t", *cols).collect()):
        assert row["t"] == t
        for p in ("dk", "de", "uk"):
            m = _re.search(PY_SIZE[p], t, flags=_re.IGNORECASE)
            assert row[p] == (m.group(0) if m else None), (p, t)


import json as _json

from shelfwise.sources.json_payloads import is_json_object

JSON_CASES = ['{"a":1} x', '{"a":1}{"b":2}', '  {"a":1}  ', '{"a":1,}', "{} {}", '{"a": [1, 2}', "[1]", '{"a":1}\n',
              "{'a':1}", '{"a":1} }', '{"a": {"b": [1, {"c": null}]}, "d": "x"}', '{"a":"\\u00e4"}', "", '{"url": "/x/p/1", "na']


def _python_object(text: str) -> bool:
    try:
        return isinstance(_json.loads(text), dict)
    except ValueError:
        return False


def test_json_object_check_equals_python_json(spark):
    df = spark.createDataFrame([(c,) for c in JSON_CASES], "t string")
    got = [r[0] for r in df.select(is_json_object(F.col("t"))).collect()]
    assert got == [_python_object(c) for c in JSON_CASES]
