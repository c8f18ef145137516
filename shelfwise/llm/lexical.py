"""Ranked full-text search over bit-sliced Bloom signatures.

A term is a run of ASCII letters and digits or other characters above ASCII, A-Z lower-cased. A document's score for an
item adds up, per term of the item (repeats included), the term's rarity times a gain that grows with its
count in the document and falls with the document's length.

Documents are searched where they lie, in blocks. Each document's terms set bits of its Bloom signature; a term that
occurs twice or four times sets further ones. Signatures are kept as slices: one bitmap over the block's documents
per bit. The slices of an item's terms, joined by AND, show which documents may hold each of them, never
too few. Weighted sums of these bitmaps are upper bounds of all scores in the block. Documents are scored exactly, from their
text, in descending order of the bound, until no bound reaches the worst of the ``k`` best scores so far. Each
partition returns its ``k`` best per item, and the best of those are the result, so nothing is left out.

Items are searched in parts of about ``items_at_once`` so that a task's memory does not grow with their number.
Null texts and texts without terms match nothing. Documents without an id count in the statistics but are not
returned. Equal items are answered once. Equal scores are ranked by ascending id. Empty tables give no rows.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.llm.hashing import Texts, mix, slices
from shelfwise.operators.numbering import number_rows
from shelfwise.session import ship_package, written

#: ASCII characters that separate terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits of a signature, bits that a term sets, and documents in a block.
BITS, HASHES, BLOCK = 8192, 2, 4096
#: Counts from which a term sets further bits, and the largest count if it does not set the next ones.
LEVELS = ((1, 1), (2, 3), (4, None))
#: The gain of a term that a document consists of.
FULL_GAIN = 1_000_000


def terms(text: Column) -> Column:
    """The terms of a text in order; null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def gain(count, length):
    """What a term that occurs ``count`` times in a document of relative ``length`` adds per unit of weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * length)


def relative_length(n_terms, documents: int, total: int):
    """A quarter of a document's length in percent of the mean length, plus three quarters of the mean."""
    return 75 + 25 * n_terms * documents // max(total, 1)


def _plain(column: pa.Array) -> pa.Array:
    """Texts whose terms are separated by spaces; null texts are empty."""
    byte = np.arange(256, dtype=np.uint8)
    kept = (byte >= 0x80) | np.isin(byte, np.frombuffer((UPPER + LOWER + "0123456789").encode(), np.uint8))
    data = column.buffers()[2]
    text = np.where(kept, byte, 32).astype(np.uint8)[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    return pa.StringArray.from_buffers(len(column), column.buffers()[1], pa.py_buffer(text), None, 0, column.offset)


def _bits(hashes: np.ndarray, level: int) -> list[np.ndarray]:
    """The signature bits that terms set on a level."""
    return [(mix(hashes + np.uint64(1 + level * HASHES + i)) % np.uint64(BITS)).astype(np.int64) for i in range(HASHES)]


class Item:
    """The terms of one item with their weights and signature bits."""

    def __init__(self, weights: dict[bytes, int]):
        self.weights = weights
        self._vector = np.array(list(weights.values()), float)
        hashes = Texts(pa.array([b.decode() for b in weights], pa.string())).words
        self._levels = [_bits(hashes, level) for level in range(len(LEVELS))]

    def bounds(self, block: Block) -> np.ndarray:
        """Upper bounds of the scores of a block's documents."""
        total, below = np.zeros(len(block)), 0
        for (_, most), bits in zip(LEVELS, self._levels):
            most_gain = gain(most, block.lengths) if most else FULL_GAIN
            held = np.zeros(len(block))
            for part in range(0, len(self._vector), 1024):
                one = slice(part, part + 1024)
                maybe = np.bitwise_and.reduce([block.slices[b[one]] for b in bits])
                held += self._vector[one] @ np.unpackbits(maybe, axis=1, count=len(block))
            total += held * (most_gain - below)
            below = most_gain
        return total * (1 + 1e-9)

    def score(self, counts: Counter, length: int) -> int:
        return sum(weight * gain(counts[term], length) for term, weight in self.weights.items() if term in counts)


class Block:
    """The signatures of some documents, and their terms."""

    def __init__(self, texts: pa.Array, documents: int, total: int):
        self._texts = found = Texts(texts, lower=True)
        sizes = np.diff(found.bounds)
        self.lengths = relative_length(sizes, documents, total)
        of = np.repeat(np.arange(len(found)), sizes)
        both = mix(found.words ^ mix(of.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(both)
        first = np.flatnonzero(np.diff(both[order], prepend=~both[order[:1]]))
        counts, order = np.diff(first, append=len(order)), order[first]
        marks = np.zeros((BITS, len(found)), bool)
        for level, (least, _) in enumerate(LEVELS):
            often = order[counts >= least]
            for bit in _bits(found.words[often], level):
                marks[bit, of[often]] = True
        self.slices = np.packbits(marks, axis=1)
        self._counts: dict[int, Counter] = {}

    def __len__(self) -> int:
        return len(self._texts)

    def counts(self, i: int) -> Counter:
        """How often each term occurs in document ``i``."""
        if i not in self._counts:
            start, end = self._texts.cuts[i : i + 2]
            self._counts[i] = Counter(self._texts.raw[start:end].tobytes().split())
        return self._counts[i]


def add_best(best: list[tuple], item: Item, block: Block, ids: list, k: int) -> None:
    """Update an item's ``k`` best ``(-score, id)`` pairs with those of a block's documents."""
    bounds = item.bounds(block)
    for i in np.argsort(-bounds, kind="stable"):
        if bounds[i] <= 0 or len(best) == k and bounds[i] < -best[-1][0]:
            break
        score = item.score(block.counts(i), int(block.lengths[i]))
        if score > 0 and ids[i] is not None:
            bisect.insort(best, (-score, ids[i]))
            del best[k:]


def statistics(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each wanted ``term``, the ``documents`` that hold it; for the empty term, those with any term and all their terms' number."""
    found = documents.select(terms(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    # The empty term stands for the document itself, so that one scan counts all.
    each = found.select(F.size("terms").alias("n"), F.explode(F.concat(F.array(F.lit("")), F.array_distinct("terms"))).alias("term"))
    return each.join(wanted, "term", "left_semi").groupBy("term").agg(F.count("*").alias("documents"), F.sum("n").alias("total"))


def search(spark: SparkSession, documents: DataFrame, items: DataFrame, k: int = 20, items_at_once: int = 1024) -> DataFrame:
    """The ``k`` best ``id, text`` documents of each ``item_id, text`` item: ``item_id, rank, id, score``."""
    ship_package(spark)
    items = written(number_rows(items.select("item_id", "text").distinct(), "item_id", "text", name="item"), "search-items")
    asked = items.select("item", F.explode(terms(F.col("text"))).alias("term"))
    wanted = written(asked.select("term").union(spark.createDataFrame([("",)], "term string")).distinct(), "search-terms")
    known = written(statistics(documents, wanted), "search-statistics")
    whole = known.where("term = ''").first()
    n, total = (whole["documents"], whole["total"]) if whole else (0, 0)
    rarity = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("documents") + 1)))
    weighted = asked.join(known, "term").groupBy("item", "term").agg((F.count("*") * F.first(rarity)).alias("weight")).where("weight > 0")
    weighted = written(weighted, "search-weights")
    id_type = to_arrow_type(documents.schema["id"].dataType)

    def searched(weights: dict[int, dict[bytes, int]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prepared = {i: Item(w) for i, w in weights.items()}
            best: dict[int, list[tuple]] = {i: [] for i in prepared}
            for batch in batches:
                batch = pa.RecordBatch.from_arrays([batch.column(0), _plain(batch.column(1))], ["id", "text"])
                for start in range(0, batch.num_rows, BLOCK):
                    for part in slices(batch.slice(start, BLOCK), 1, 4 << 20):
                        block, ids = Block(part.column(1), n, total), part.column(0).to_pylist()
                        for i, item in prepared.items():
                            add_best(best[i], item, block, ids, k)
            rows = [(i, id_, -score) for i, top in best.items() for score, id_ in top]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], id_type), pa.array([r[2] for r in rows], pa.int64())],
                ["item", "id", "score"],
            )

        return run

    schema = f"item bigint, id {documents.schema['id'].dataType.simpleString()}, score bigint"
    found = spark.createDataFrame([], schema)
    for start in range(0, items.count(), items_at_once):
        weights: dict[int, dict[bytes, int]] = {}
        for row in weighted.where(F.col("item").between(start, start + items_at_once - 1)).toLocalIterator():
            weights.setdefault(row["item"], {})[row["term"].encode()] = row["weight"]
        if weights:
            found = found.union(documents.select("id", "text").mapInArrow(searched(weights), schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "id", "score")
