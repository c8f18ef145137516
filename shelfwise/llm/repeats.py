"""Remove passages that repeat an earlier document, found with suffix trees split by prefix.

A suffix starts at every word and matters for its first ``window`` words at least. Of documents that
share such a run of words, the one with the smallest id keeps it.

1. *Filter.* The least-hashed short word run of a window is its *anchor*. Equal windows have equal
   anchors. Neighbouring windows with one anchor travel as one row, a *segment*. Segments whose
   anchor lies in one document end here; of equal segments only the first goes on.
2. *Branching starts.* Suffixes that follow different words are starts of maximal repeats. Only
   those enter a tree, each with its words up to the next such start. All others lie inside them.
3. *Trees.* A suffix goes to the group of its first words: few words where few suffixes share them,
   more where many do, so that a group fits into one task. Sorted, with the number of words that
   neighbours share, the suffixes of a group are its tree. The deepest node above a suffix that also
   holds a smaller document gives the longest repeat. Words are compared as they are.
4. Where even the longer prefix is shared by too many suffixes, the prefix grows to a whole window.
   Such a group is a single node, and an aggregation finds its smallest document.

The filter compares hashes of 64 bits. Texts of fewer than ``window`` words (null and empty ones too)
have no window. Repeats inside one document stay. Repeated rows of one document are one
document. Every row of the input gives one row of the result; a row without an id keeps its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import Texts, mix, run_hashes, slices
from shelfwise.session import fresh_dir, ship_package, written

WINDOW = 50
ANCHOR = 12
#: Words of the prefixes that split suffixes into groups, and the suffixes that one group may hold.
PREFIXES = (12, 30)
GROUP_ROWS = 100_000
#: Suffixes that a task hands over at once.
BATCH_ROWS = 10_000


def _anchors(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of one text: first and last window start with one anchor, and the anchor's place."""
    n = len(words) - window + 1
    starts = np.arange(len(words) - anchor + 1)
    grams = run_hashes(words, starts, starts + anchor)
    width = window - anchor + 1
    # Least value of each stretch of ``width``, from least values of shorter, overlapping stretches.
    least, size = grams, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    # A window's anchor is the first place at or after it with its least value.
    change = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first, last, place = [], [], []
    for a, b in zip(change.tolist(), np.r_[change[1:], n].tolist()):
        value = least[a]
        at = np.searchsorted(ranked, value)
        places = order[at : np.searchsorted(ranked, value, side="right")]
        while a < b:
            p = int(places[np.searchsorted(places, a)])
            stop = min(b, p + 1)
            first.append(a), last.append(stop - 1), place.append(p)
            a = stop
    return np.array(first), np.array(last), np.array(place)


def segments(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, text`` to one row per segment: partition hash, path hash, document and bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = Texts(part.column(1))
                columns: list[list[np.ndarray]] = [[], [], [], [], []]
                for i, doc in enumerate(part.column(0).to_pylist()):
                    words = texts.words[texts.bounds[i] : texts.bounds[i + 1]]
                    if len(words) < window:
                        continue
                    first, last, place = _anchors(words, window, anchor)
                    paths = run_hashes(words, first, last + window) ^ run_hashes(words, first, place)
                    prefixes = run_hashes(words, place, place + anchor)
                    for column, values in zip(columns, (prefixes, paths, np.full(len(first), doc), first, last)):
                        column.append(values.view(np.int64))
                if columns[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, ("i8", "i8", "i8", "i4", "i4"))],
                        ["prefix", "path", "doc_id", "first", "last"],
                    )

    return documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "prefix bigint, path bigint, doc_id bigint, first int, last int"
    )


def _suffixes(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, text, open`` to one row per suffix of the open segments: its window's hash and the word before.

    A suffix without an open one right before it gets a value of its own as the word before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = Texts(part.column(1))
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for i, (doc, spans) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist())):
                    words = texts.words[texts.bounds[i] : texts.bounds[i + 1]]
                    at = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans]))
                    alone = mix(np.full(len(at), doc, np.int64).view(np.uint64) ^ mix(at.astype(np.uint64)))
                    before = np.where(np.r_[True, np.diff(at) > 1], alone, words[at - 1])
                    values = (run_hashes(words, at, at + window), np.full(len(at), doc), at, before)
                    for column, value in zip(columns, values):
                        column.append(value.view(np.int64))
                if columns[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c).astype(k)) for c, k in zip(columns, ("i8", "i8", "i4", "i8"))],
                        ["node", "doc_id", "first", "before"],
                    )

    return documents.mapInArrow(run, "node bigint, doc_id bigint, first int, before bigint")


def _branches(documents: DataFrame, window: int, prefixes: tuple[int, int]) -> DataFrame:
    """``doc_id, text, starts`` to one row per branching start, with its words up to the next one's window.

    ``starts`` holds the shared suffixes, each with a mark if it branches. ``short`` and ``long`` are
    hashes of the two prefixes. Every word in ``words`` ends with a space.
    """

    names = ["doc_id", "first", "words", "short", "long"]
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[], [], [], [], []]
        for batch in batches:
            for part in slices(batch, 1):
                texts = Texts(part.column(1))
                for i, (doc, text, starts) in enumerate(zip(*(part.column(c).to_pylist() for c in range(3)))):
                    hashes = texts.words[texts.bounds[i] : texts.bounds[i + 1]]
                    shared = np.sort(np.array(starts, np.int64))
                    at, branch = shared >> 1, (shared & 1).astype(bool)
                    cuts = np.flatnonzero(branch | np.r_[True, np.diff(at) > 1])
                    bounds = zip(at[cuts].tolist(), at[np.r_[cuts[1:], len(at)] - 1].tolist())
                    short, long = (run_hashes(hashes, at[cuts], at[cuts] + min(size, window)).view(np.int64).tolist() for size in prefixes)
                    words = _words(text)
                    for (first, last), *keys in zip(bounds, short, long):
                        for column, value in zip(columns, (doc, first, " ".join(words[first : last + window]) + " ", *keys)):
                            column.append(value)
                        if len(columns[0]) == BATCH_ROWS:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
                            columns = [[], [], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return documents.mapInArrow(run, "doc_id bigint, first int, words string, short bigint, long bigint")


def shared_words(a: bytes, b: bytes) -> int:
    """Number of words at the beginning of both texts; every word ends with a space."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return a.count(b" ", 0, size - (differs.bit_length() + 7) // 8)


def longest_earlier(docs: list[int], depths: list[int]) -> list[int]:
    """For each of the sorted suffixes, the most words that it shares with one of a smaller document.

    ``depths[i]`` is the number of words that suffixes ``i - 1`` and ``i`` share. Of the suffixes of
    smaller documents, the nearest on either side shares most.
    """
    best = [0] * len(docs)
    for order in (range(len(docs)), range(len(docs) - 1, -1, -1)):
        back = order.step < 0
        above: list[tuple[int, int]] = []  # documents in rising order, each with the words shared since the one below it
        for i in order:
            depth = depths[i + 1] if back and i + 1 < len(docs) else 0 if back else depths[i]
            while above and above[-1][0] >= docs[i]:
                depth = min(depth, above.pop()[1])
            if above:
                best[i] = max(best[i], depth)
            above.append((docs[i], depth))
    return best


def _deep_nodes(groups: DataFrame, window: int) -> DataFrame:
    """Suffixes, sorted by group and words, to the spans that repeat a smaller document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, previous = None, b""
        docs, firsts, depths = [], [], []

        def spans() -> pa.RecordBatch:
            found = [(d, f, f + n - window) for d, f, n in zip(docs, firsts, longest_earlier(docs, depths)) if n >= window]
            columns = list(zip(*found)) or [(), (), ()]
            kinds = (pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "first", "last"])

        for batch in batches:
            keys, ids, starts = (batch.column(c).to_pylist() for c in range(3))
            for key, doc, first, words in zip(keys, ids, starts, batch.column(3).cast(pa.binary()).to_pylist()):
                depth = shared_words(previous, words) if key == group else 0
                # Below the depth of a window nothing repeats, so a tree's deep parts stand alone.
                if depth < window and docs:
                    if len(docs) > 1:
                        yield spans()
                    docs, firsts, depths = [], [], []
                docs.append(doc), firsts.append(first), depths.append(depth)
                group, previous = key, words
        if len(docs) > 1:
            yield spans()

    return groups.mapInArrow(run, "doc_id bigint, first int, last int")


def _tree_spans(branches: DataFrame, window: int, group_rows: int) -> DataFrame:
    """Repeated spans among branching suffixes, by trees of the groups of their prefixes."""

    def crowded(prefix: str) -> DataFrame:
        # At most one row in ``group_rows``; once written, Spark knows the table's size and picks the join by it.
        sizes = branches.groupBy(prefix).agg(F.count("*").alias("rows")).where(F.col("rows") > group_rows)
        return written(sizes.select(prefix, F.lit(True).alias(f"{prefix}_crowded")), "crowded")

    placed = branches.join(crowded("short"), "short", "left").join(crowded("long"), "long", "left")
    whole = F.col("short_crowded").isNotNull() & F.col("long_crowded").isNotNull()
    key = F.when(F.col("short_crowded").isNull(), F.col("short")).otherwise(F.col("long"))
    groups = placed.where(~whole).select(key.alias("key"), "doc_id", "first", "words")
    trees = _deep_nodes(groups.repartition("key").sortWithinPartitions("key", "words"), window)

    parts = F.split(F.rtrim("words"), " ")
    single = (
        placed.where(whole)
        .select("doc_id", "first", parts.alias("parts"))
        .select("doc_id", "first", "parts", F.explode(F.sequence(F.lit(0), F.size("parts") - window)).alias("skip"))
        .select("doc_id", (F.col("first") + F.col("skip")).alias("first"), F.array_join(F.slice("parts", F.col("skip") + 1, window), " ").alias("words"))
    )
    nodes = single.groupBy("words").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("latest")).where("keeper < latest")
    late = single.join(nodes, "words").where("doc_id > keeper")
    return trees.union(late.select("doc_id", "first", F.col("first").alias("last")))


def repeated_spans(
    spark: SparkSession, documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR,
    prefixes: tuple[int, int] = PREFIXES, group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Word spans of each document that repeat a document with a smaller id: ``doc_id, first, last``.

    ``first`` and ``last`` are the first and last start of windows that repeat.
    """
    ship_package(spark)
    folder = fresh_dir(spark, "repeats")
    segments(documents, window, anchor).write.parquet(f"{folder}/segments")
    found = spark.read.parquet(f"{folder}/segments")
    paths = found.groupBy("prefix", "path").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("latest"))
    branches = (
        paths.groupBy("prefix")
        .agg(F.count("*").alias("paths"), F.min("keeper").alias("least"), F.max("latest").alias("most"))
        .where("least < most")
    )
    grown = paths.join(branches, "prefix").select("prefix", "path", "keeper", (F.col("paths") > 1).alias("open"))
    judged = found.join(grown, ["prefix", "path"]).where(F.col("open") | (F.col("doc_id") > F.col("keeper")))
    judged.select("doc_id", "first", "last", (F.col("doc_id") > F.col("keeper")).alias("whole")).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")

    unsettled = judged.where("not whole").groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("open"))
    texts = documents.select("doc_id", "text").join(unsettled, "doc_id").select("doc_id", "text", "open")
    _suffixes(texts, window).write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    shared = (
        suffixes.groupBy("node")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.min("before") != F.max("before")).cast("int").alias("branch"))
        .where("least < most")
    )
    starts = (
        suffixes.join(shared.select("node", "branch"), "node")
        .groupBy("doc_id")
        .agg(F.collect_set(F.col("first").cast("bigint") * 2 + F.col("branch")).alias("starts"))
    )
    texts = documents.select("doc_id", "text").join(starts, "doc_id").select("doc_id", "text", "starts")
    _branches(texts, window, prefixes).write.parquet(f"{folder}/branches")
    repeats = _tree_spans(spark.read.parquet(f"{folder}/branches"), window, group_rows)
    return judged.where("whole").select("doc_id", "first", "last").union(repeats)


def remove_repeats(spark: SparkSession, documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and, if asked for, ``kept_text`` of each row."""
    spans = repeated_spans(spark, documents, window, anchor).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string" + ", kept_text string" * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = [_kept(*row, window) for row in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2).to_pylist())]
                columns = list(zip(*rows))[: 5 if with_text else 4]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(columns)])

    return texts.mapInArrow(run, schema)


def _words(text: str) -> list[str]:
    return [w for w in text.translate(_TO_SPACE).split(" ") if w]


def _kept(doc: int, text: str, spans: list[dict] | None, window: int) -> tuple[int, int, int, str, str]:
    """A document without its repeated words."""
    words = _words(text)
    total = len(words)
    kept, at = [], 0
    for span in sorted(spans or [], key=lambda s: s["first"]):
        if span["first"] > at:
            kept += words[at : span["first"]]
        at = max(at, span["last"] + window)
    kept += words[at:]
    joined = " ".join(kept)
    return doc, total, total - len(kept), hashlib.sha256(joined.encode()).hexdigest(), joined


_TO_SPACE = dict.fromkeys(map(ord, "\t\n\x0b\f\r"), " ")
