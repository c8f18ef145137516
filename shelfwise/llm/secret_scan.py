"""Secret scans over every stored version of a document, with an incremental ledger.

A version's content is addressed by its SHA-256, so equal contents are one blob however many
paths hold them. The ledger is a folder with two Parquet tables: ``scans`` (blob, rule) says
which rule versions have seen a blob, ``findings`` holds the spans. A run scans only pairs of
blob and rule version that the ledger lacks, appends them, and joins the findings of the current
rules back to all paths. Raising a rule's version scans every blob again with that rule alone.
The ledger is asked by content address alone, so texts that it knows are not moved.

Matches are located without Python: the pieces between matches come from splitting on the
pattern, and a running sum of piece and match lengths gives each match's place in code points.
Null text is an empty blob. Repeated rows share a blob and get equal findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.columns import free_name
from shelfwise.session import written

PLACEHOLDER = "<secret>"


@dataclass(frozen=True)
class Rule:
    """A pattern, the group whose length must reach ``least``, and a cheap test every hit passes."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", 1, _ASSIGN + "+)", 2, 8, _ASSIGN + "{8})"),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
)
RULES = BASE_RULES + (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", 1, r"\bgh[pousr]_[A-Za-z0-9]+", 0, 40, r"\bgh[pousr]_[A-Za-z0-9]{36}"),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 32, r"\beyJ[A-Za-z0-9_-]+\.eyJ"),
)


def blob_id(text: Column) -> Column:
    """The content address of a text: its SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _hits(text: Column, rule: Rule) -> Column:
    """Every match of a rule's pattern with the length of the text before it since the last match."""
    pattern = F.lit(rule.pattern)
    pieces = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x))
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x))
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x) >= rule.least)
    return F.arrays_zip(pieces.alias("gap"), matches.alias("long"), judged.alias("counts"))


def find_spans(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``blob, text, pending`` to ``blob, rule, kind, start, end``; ``pending`` lists rule keys to apply."""
    text = F.col("text")
    per_rule = F.array(
        *(
            F.struct(
                F.lit(r.key).alias("rule"),
                F.lit(r.kind).alias("kind"),
                F.when(F.array_contains("pending", r.key) & text.rlike(r.hint), _hits(text, r)).alias("hits"),
            )
            for r in rules
        )
    )
    through = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (
        blobs.select("blob", F.explode(per_rule).alias("r"))
        .where(F.col("r.hits").isNotNull())
        .select("blob", "r.rule", "r.kind", F.posexplode("r.hits").alias("pos", "hit"))
        .where(F.col("hit.long").isNotNull())
        .withColumn("end", F.sum(F.col("hit.gap") + F.col("hit.long")).over(through))
        .where("hit.counts")
        .select("blob", "rule", "kind", (F.col("end") - F.col("hit.long")).alias("start"), "end")
    )


def _table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A ledger table; a ledger that has none yet reads as empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))
    return spark.read.schema(schema).parquet(folder)


def update_ledger(spark: SparkSession, versions: DataFrame, ledger: str, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger has not seen, append it, and return the current rules' findings by blob."""
    scans, findings = f"{ledger}/scans", f"{ledger}/findings"
    keys = [r.key for r in rules]
    seen = _table(spark, scans, "blob binary, rules array<string>").groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lacking = F.array_except(F.array(*map(F.lit, keys)), F.coalesce("seen", F.array().cast("array<string>")))
    # Only ids meet the ledger. Written, their table tells Spark how few texts it has to fetch.
    new = written(
        versions.select(blob_id(content).alias("blob")).distinct().join(seen, "blob", "left").select("blob", lacking.alias("rules")).where(F.size("rules") > 0),
        "unseen-blobs",
    )
    pending = (
        versions.select(blob_id(content).alias("blob"), content.alias("text"))
        .join(new.withColumnRenamed("rules", "pending"), "blob")
        .dropDuplicates(["blob"])
    )
    # Findings come first: a run that stops in between scans these pairs again and repeats no finding.
    find_spans(pending, rules).write.mode("append").parquet(findings)
    new.write.mode("append").parquet(scans)
    kept = _table(spark, findings, "blob binary, rule string, kind string, start bigint, end bigint")
    return kept.where(F.col("rule").isin(keys)).distinct()


def scan(spark: SparkSession, versions: DataFrame, ledger: str, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The input columns plus ``spans``: the findings of each row's text, by start and rule order."""
    found = update_ledger(spark, versions, ledger, text, rules)
    order = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    blob, spans = free_name(versions.columns, "blob"), free_name(versions.columns, "spans")
    by_blob = found.groupBy(F.col("blob").alias(blob)).agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("nth"), "end", "kind"))).alias(spans)
    )
    none = F.array().cast(by_blob.schema[spans].dataType)
    return (
        versions.withColumn(blob, blob_id(F.col(f"`{text}`")))
        .join(by_blob, blob, "left")
        .withColumn(spans, F.coalesce(F.col(f"`{spans}`"), none))
        .drop(blob)
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each stretch of findings, overlapping ones together, replaced by a placeholder."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<from:bigint,to:bigint>>").alias("gaps"))

    def step(state: Column, span: Column) -> Column:
        gap = F.struct(state["end"].alias("from"), span["start"].alias("to"))
        gaps = F.when(span["start"] >= state["end"], F.concat(state["gaps"], F.array(gap))).otherwise(state["gaps"])
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), gaps.alias("gaps"))

    def finish(state: Column) -> Column:
        tail = F.struct(state["end"].alias("from"), F.length(text).cast("long").alias("to"))
        return F.concat(state["gaps"], F.array(tail))

    def cut(gap: Column) -> Column:
        return F.substr(text, (gap["from"] + 1).cast("int"), (gap["to"] - gap["from"]).cast("int"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.array_join(F.transform(F.aggregate(spans, start, step, finish), cut), PLACEHOLDER)
    )


def redact(
    spark: SparkSession, documents: DataFrame, ledger: str, text: str = "text", length: str | None = "n_chars", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The documents with secrets replaced by a placeholder, in the input's columns."""
    found = scan(spark, documents, ledger, text, rules)
    safe = free_name(found.columns, "safe")
    new_text = F.col(f"`{safe}`")
    return found.withColumn(safe, masked(F.col(f"`{text}`"), F.col(f"`{found.columns[-1]}`"))).select(
        *(
            new_text.alias(c) if c == text
            else F.when(new_text.isNull(), F.col(f"`{c}`")).otherwise(F.length(new_text)).cast(documents.schema[c].dataType).alias(c) if c == length
            else F.col(f"`{c}`")
            for c in documents.columns
        )
    )
