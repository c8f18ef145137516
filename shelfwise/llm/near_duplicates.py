"""Near-duplicate documents by an exact Jaccard join on word shingles, through parity sketches.

A document is its set of distinct ``shingle``-word runs. Two documents link when their sets have a
Jaccard similarity of at least ``percent`` / 100. Linked sets of a and b shingles differ in at most
(a + b)(1 - s)/(1 + s) places. The join uses this bound:

1. *Sketch.* Shingles are dealt to parts by hash, and each part is the XOR of its shingles' 64-bit
   hashes. A differing shingle changes one part, so the number of unequal parts never exceeds the
   symmetric difference.
2. *Pigeonhole.* Per band of set sizes there are more parts than linked sets can differ in, so
   linked sets agree in a part that is not empty. A set with too many empty parts to be sure of
   this is dealt again with another seed, until it is sure. Sets meet by equal parts.
3. *Verify.* Each set is first compared with the set it shares most parts with. Where a part still
   holds sets of several components, they are compared by bit sketches whose Hamming distance also
   bounds the difference. Just enough of the pairs that the sketches allow are verified on the texts
   to join all sets they could join. A part where all of these link is done. The others are compared
   again, in new components, and by all pairs that are left once that finds no more links. So every
   link that could join two components is tested, while copies are never expanded into all pairs.

Equal sets are one node of the graph, however many documents have them. A part shared by very many
sets is read as a sorted stream, and its comparisons are cut into tiles. Documents without words
(or with null text) have an empty set and stay alone. Hashes have 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import free_name
from shelfwise.llm.hashing import Texts, mix, run_hashes, slices
from shelfwise.operators.components import components
from shelfwise.session import fresh_dir, ship_package

SHINGLE = 5
PERCENT = 80
TILE = 4096
#: Most hash buckets by which texts are picked before a join; with far more texts to pick, most pass.
BUCKETS = 1 << 20
_BAND = 1.7


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs; a shorter text is one run."""
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return np.unique(run_hashes(words, starts, np.minimum(starts + size, len(words))))


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mix(np.array([np.sum(mix(shingles)) ^ np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def most_different(a: float, b: float, percent: int) -> int:
    """Largest symmetric difference of linked sets of these sizes."""
    return math.floor((a + b) * (100 - percent) / (100 + percent) + 1e-9)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's non-empty parts, for each band in which it can meet a linked set."""
    n, reach = len(shingles), 100 / percent
    band = int(math.log(n) / math.log(_BAND) + 1e-9)
    found = []
    for b in (band, band - 1):
        top = _BAND ** (b + 1)
        if b < 0 or (b < band and n > top * reach):
            continue
        parts = math.ceil(1.04 * most_different(top, top * reach, percent)) + 3
        differ = most_different(n, n * reach if n <= top else top, percent)
        seed = 0
        while True:
            salt = np.uint64(b * 1_000_003 + seed)
            scrambled = mix(shingles ^ mix(np.array([salt], np.uint64)))
            part = ((scrambled >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part)
            part = part[order]
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            parity = np.bitwise_xor.reduceat(mix(scrambled[order]), first)
            found.append(mix(parity + mix(part[first] * np.uint64(0x9E3779B97F4A7C15) + salt)))
            if len(first) > differ:  # more equal parts than empty ones
                break
            seed += 1
    return np.concatenate(found)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the set's hashes in a power of two of bits, at least two per shingle."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def distances(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Hamming distances of one bit sketch to many that are as long or longer."""
    while many.shape[1] > len(one):
        half = many.shape[1] // 2
        many = many[:, :half] ^ many[:, half:]
    return np.bitwise_count(many ^ one).sum(axis=1, dtype=np.int64)


def shingle_sets(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, text, text_key`` to ``doc_id, text_key, set_id, n_shingles, bits`` per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = Texts(part.column(1), lower=True)
                sets = [shingle_set(texts.words[a:b], shingle) for a, b in zip(texts.bounds, texts.bounds[1:])]
                columns = [
                    part.column(0),
                    part.column(2),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([bit_sketch(s) if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "set_id", "n_shingles", "bits"])

    return documents.mapInArrow(run, "doc_id bigint, text_key bigint, set_id bigint, n_shingles bigint, bits binary")


def _shared_parts(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``part, set_id, hub`` for parts that several sets have; the hub is the part's first set."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                texts = Texts(piece.column(1), lower=True)
                parts, sets, seen = [], [], set()
                for a, b in zip(texts.bounds, texts.bounds[1:]):
                    members = shingle_set(texts.words[a:b], shingle)
                    if len(members) and (name := set_id(members)) not in seen:
                        seen.add(name)
                        parts.append(part_keys(members, percent).view(np.int64))
                        sets.append(np.full(len(parts[-1]), name, np.int64))
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)), pa.array(np.concatenate(sets))], ["part", "set_id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep runs of equal parts with more than one set; only the last row waits for the next batch."""
        part = hub = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if part is not None:
                parts, sets = np.r_[part, parts], np.r_[last, sets]
            begins = np.r_[True, parts[1:] != parts[:-1]]
            starts = np.flatnonzero(begins)
            hubs = sets[starts][np.cumsum(begins) - 1]
            if part is not None:
                # The carried row may belong to a run whose hub came in an earlier batch.
                hubs[: starts[1] if len(starts) > 1 else len(parts)] = hub
            fresh = np.r_[part is None, begins[1:] | (sets[1:] != sets[:-1])]
            other = fresh & (sets != hubs)
            out_parts, out_sets, out_hubs = parts[other], sets[other], hubs[other]
            yield pa.RecordBatch.from_arrays([pa.array(out_parts), pa.array(out_sets), pa.array(out_hubs)], ["part", "set_id", "hub"])
            part, last, hub = parts[-1], sets[-1], hubs[-1]

    dealt = documents.mapInArrow(keys, "part bigint, set_id bigint")
    return dealt.repartition("part").sortWithinPartitions("part", "set_id").mapInArrow(shared, "part bigint, set_id bigint, hub bigint")


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``a, b`` pairs of sets that really link; ``texts`` has ``set_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                left, right = (Texts(part.column(i), lower=True) for i in (2, 3))
                linked = []
                for i in range(part.num_rows):
                    x, y = (shingle_set(t.words[t.bounds[i] : t.bounds[i + 1]], shingle) for t in (left, right))
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = texts.select(F.col("set_id").alias("a"), F.col("text").alias("left"))
    two = texts.select(F.col("set_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint")


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs of sets that their bit sketches don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for _, _, n, m, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
                near.append(distances(short, long[None, :])[0] <= most_different(n, m, percent))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    one = sketches.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n"), F.col("bits").alias("x"))
    two = sketches.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("m"), F.col("bits").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a bigint, b bigint")


def _close_pairs(members: DataFrame, sketches: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of sets in one part and different components that their bit sketches don't rule out.

    Gives ``part, a, b`` and the components ``one, two`` of both: all such pairs if ``every``, else
    as few as join the same sets, closer ones first.
    """

    def compare(rows: list[dict]) -> Iterator[tuple[int, int, int, int, int]]:
        rows.sort(key=lambda r: (len(r["bits"]), r["set_id"]))
        sizes = np.array([r["n_shingles"] for r in rows])
        groups = np.array([r["component"] for r in rows])
        stacks: dict[int, tuple[int, np.ndarray]] = {}
        lengths = np.array([len(r["bits"]) for r in rows])
        for length in np.unique(lengths):
            at = int(np.searchsorted(lengths, length))
            same = [r["bits"] for r in rows[at : int(np.searchsorted(lengths, length, side="right"))]]
            stacks[int(length)] = at, np.frombuffer(b"".join(same), np.uint8).reshape(len(same), -1)
        for i, row in enumerate(rows):
            one = np.frombuffer(row["bits"], np.uint8)
            near, apart = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for length, (at, stack) in stacks.items():
                skip = max(0, i + 1 - at)
                if length < len(one) or skip >= len(stack):
                    continue
                there = np.s_[at + skip : at + len(stack)]
                most = np.floor((sizes[there] + row["n_shingles"]) * (100 - percent) / (100 + percent) + 1e-9)
                possible = np.flatnonzero((groups[there] != groups[i]) & (abs(sizes[there] - row["n_shingles"]) <= most))
                if len(possible):
                    distance = distances(one, stack[skip:][possible])
                    close = distance <= most[possible]
                    near.append(possible[close] + at + skip)
                    apart.append(distance[close])
            left = np.concatenate(near)[np.argsort(np.concatenate(apart), kind="stable")]
            while len(left):
                other = rows[left[0]]
                (a, x), (b, y) = sorted((r["set_id"], r["component"]) for r in (row, other))
                yield row["part"], a, b, x, y
                if every:
                    left = left[1:]
                else:
                    groups[groups == groups[left[0]]] = groups[i]
                    left = left[groups[left] != groups[i]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            found: list[tuple] = []
            for row in batch.to_pylist():
                if held and held[-1]["tile"] != row["tile"]:
                    found += compare(held)
                    held = []
                held.append(row)
            yield _pairs(found)
        yield _pairs(list(compare(held)) if held else [])

    counted = members.groupBy("part").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = counted.where("least < most").select("part", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int")
    tiled = (
        members.join(mixed, "part")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile", F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")))
    )
    return (
        tiled.join(sketches, "set_id")
        .select("tile", "part", "set_id", "component", "n_shingles", "bits")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(run, "part bigint, a bigint, b bigint, one bigint, two bigint")
    )


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "a", "b", "one", "two"])


def text_key() -> Column:
    """Hash of a row's text, which tells rows with one id apart."""
    return F.xxhash64("text")


def _asked_for(documents: DataFrame, ends: DataFrame) -> DataFrame:
    """The documents that may be among the ``keeper, keeper_key`` of ``ends``, and few others.

    Only a small part of all texts is ever compared. The others are dropped where they are read, before a
    join moves them. Hash buckets tell them apart: there are never more than ``BUCKETS`` to broadcast.
    """

    def bucket(*key: str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(BUCKETS))

    asked = ends.select(bucket("keeper", "keeper_key").alias("bucket")).distinct()
    return documents.join(F.broadcast(asked), bucket("doc_id", "text_key") == F.col("bucket"), "left_semi")


def _grouped(spark: SparkSession, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component`` for each row; an empty set has no component."""
    ship_package(spark)
    folder = fresh_dir(spark, "near-duplicates")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    given = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    sets = written(shingle_sets(given, shingle), "sets")
    shared = written(_shared_parts(given, shingle, percent), "parts")

    # One row of each set, with an id if any has one, lends its text.
    lender = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row")
    chosen = sets.where("set_id is not null").groupBy("set_id").agg(lender)
    keepers = written(chosen.select("set_id", F.col("row.doc_id").alias("keeper"), F.col("row.text_key").alias("keeper_key")), "keepers")
    sketches = sets.groupBy("set_id").agg(F.min("n_shingles").alias("n_shingles"), F.min("bits").alias("bits"))

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        ends = written(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(keepers, "set_id"), f"{name}-ends")
        own = F.col("doc_id").eqNullSafe(F.col("keeper")) & (F.col("text_key") == F.col("keeper_key"))
        texts = written(_asked_for(given, ends).join(ends, own).select("set_id", "text").dropDuplicates(["set_id"]), f"{name}-texts")
        return written(_verified(pairs, texts, shingle, percent), name)

    def joined(groups: DataFrame, edges: DataFrame, name: str) -> DataFrame:
        """The ``component`` of each set once the components at both ends of every edge are one."""
        merged = components(spark, edges).select(F.col("node").alias("component"), F.col("component").alias("into"))
        return written(groups.join(merged, "component", "left").select("set_id", F.coalesce("into", "component").alias("component")), name)

    # First each set against the one it shares most parts with.
    ranked = shared.groupBy("set_id", "hub").agg(F.count("*").alias("n"))
    nearest = ranked.groupBy("set_id").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))
    pairs = nearest.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = verified(written(_possible(pairs, sketches, percent), "nearest"), "links")
    groups = joined(keepers.select("set_id", F.col("set_id").alias("component")), links, "groups")

    # Then whatever may still join two components, in the parts that hold such pairs.
    members = shared.select("part", "set_id").union(shared.select("part", F.col("hub").alias("set_id")).distinct())
    turn, every = 0, False
    while True:
        members = written(members.join(groups, "set_id"), f"members-{turn}")
        close = written(_close_pairs(members, sketches, percent, every), f"close-{turn}")
        if not close.take(1):
            break
        more = verified(close.select("a", "b").distinct(), f"links-{turn}")
        found = more.take(1)
        if found:
            ends = close.join(more, ["a", "b"]).select(F.col("one").alias("a"), F.col("two").alias("b"))
            groups = joined(groups, ends, f"groups-{turn}")
        unsettled = written(close.join(more, ["a", "b"], "left_anti").select("part").distinct(), f"unsettled-{turn}")
        if every or not unsettled.take(1):
            break
        members = members.join(unsettled, "part").select("part", "set_id")
        turn, every = turn + 1, not found

    return sets.join(groups, "set_id", "left").select("doc_id", "text_key", "n_shingles", "component")


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``."""
    classed = _grouped(spark, documents, shingle, percent)
    first = classed.groupBy("component").agg(F.min("doc_id").alias("component_id")).where("component is not null")
    return classed.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once.

    Different texts with one id are judged each by its own group. Rows without an id all stay.
    """
    classed = _grouped(spark, documents, SHINGLE, PERCENT).where("doc_id is not null")
    grouped = classed.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    kept = grouped.select("row.*").union(classed.where("component is null").select("doc_id", "text_key")).distinct()
    key = free_name(documents.columns, "text_key")
    named = documents.withColumn(key, text_key()).join(kept.withColumnRenamed("text_key", key), ["doc_id", key])
    return named.dropDuplicates(["doc_id", key]).select(*documents.columns).union(documents.where("doc_id is null"))
