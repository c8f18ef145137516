"""Turn raw documents into tokenised training text: clean, deduplicate, redact, mix, encode.

``STAGES`` lists the stages in order. Each takes the documents its predecessor kept and returns
documents with the same columns; the last one returns tokens. ``run`` writes each stage's result
under the session's checkpoint folder and reads it back for the next, so a lost executor costs at
most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import byte_bpe, mixing, near_duplicates, quality, secret_scan
from shelfwise.llm.queries import vocabulary_path
from shelfwise.session import fresh_dir


def clean_text(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    return quality.clean(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(spark, documents)


def redact_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with each secret replaced by a placeholder."""
    return secret_scan.redact(spark, documents, fresh_dir(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix(spark, documents)


def encode(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode_texts(spark, documents, vocabulary_path(), keep=["doc_id", "source", "lang"])


STAGES = [
    ("quality", clean_text),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, f"corpus-{name}")
        stage(spark, documents, root).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
