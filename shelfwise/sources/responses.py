"""Reading landed crawl tables and decoding response bodies (UTF-8, one BOM dropped)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def utf8_text(body: Column) -> Column:
    """The body as text with exactly one leading U+FEFF removed; null if null or not UTF-8."""
    valid = F.coalesce(F.is_valid_utf8(body), F.lit(False))
    raw = F.decode(body, "UTF-8")
    return F.when(valid, F.when(raw.startswith("\ufeff"), F.substr(raw, F.lit(2))).otherwise(raw))


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per response: ``seq``, ``text`` and ``is_valid_utf8``."""
    valid = F.coalesce(F.is_valid_utf8("body"), F.lit(False))
    return responses.select("seq", utf8_text(F.col("body")).alias("text"), valid.alias("is_valid_utf8"))


def payloads(
    responses: DataFrame,
    profile: str | None,
    kind: str | list[str],
    extra: list[str] | None = None,
    keep_undecodable: bool = False,
) -> DataFrame:
    """Status-200 responses of a profile and kind(s), decoded.

    Undecodable bodies (null text) are dropped unless ``keep_undecodable``. The filter runs
    before the body is read, so Parquet skips other shops' row groups.
    """
    kinds = [kind] if isinstance(kind, str) else list(kind)
    cond = (F.col("status") == 200) & F.col("kind").isin(kinds)
    if profile is not None:
        cond = cond & (F.col("profile") == profile)
    cols = ["seq", "request_id", "profile", "kind", "url", "fetched_at"] + list(extra or [])
    out = (
        responses.filter(cond)
        .select(*cols, utf8_text(F.col("body")).alias("text"))
    )
    return out if keep_undecodable else out.filter(F.col("text").isNotNull())
