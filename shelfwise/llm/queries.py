"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, chat, language, lexical, manifest, mixing, near_duplicates, neighbours, quality, repeats, secret_scan, vector_links, warc
from shelfwise.session import fresh_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from every participant's side."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and the verdict of the line-first quality rules for each document."""
    judged = quality.judge(_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded bytes."""
    return byte_bpe.encode_texts(spark, _table(spark, root, "documents"), vocabulary_path(), keep=["doc_id"], with_ids=False)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(spark, documents, with_text=False)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, found through a new ledger."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.scan(spark, documents, fresh_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["nth"] <= len(secret_scan.BASE_RULES))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest document."""
    return near_duplicates.near_duplicates(spark, _table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(language.sample_texts(documents.where(~held_out)))
    return language.identify(spark, documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.search(spark, vectors, vectors.where("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "source")
    planned = mixing.plan_mix(spark, documents)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    folder = fresh_dir(spark, "warc")
    warc.write_archives(spark, _table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder)


def document_manifest(spark: SparkSession, root: str, **options) -> DataFrame:
    """Merkle proofs of all documents, half of them checked against a copy that lost its line breaks."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = _table(spark, root, "documents").select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), manifest.leaf_digest([*values, F.col("text")]).alias("leaf"),
        F.when(altered, manifest.leaf_digest([*values, F.replace("text", F.lit("\n"), F.lit(""))])).alias("candidate"),
    )
    return manifest.prove(leaves, **options).withColumnRenamed("key", "doc_id")


def benchmark_search(spark: SparkSession, root: str, **options) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    documents = _table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return lexical.search(spark, documents, _table(spark, root, "benchmark"), **options).withColumnRenamed("id", "doc_id")


def vector_groups(spark: SparkSession, root: str, **options) -> DataFrame:
    """The groups of near-duplicate vectors, named by their smallest vector."""
    return vector_links.link_vectors(spark, _table(spark, root, "embeddings").select("vec_id", "embedding"), **options)
