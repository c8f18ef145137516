"""Word-level language identification with a linear-chain conditional random field.

Each word gets a score per language from its affixes, its character n-grams and a lexicon of whole
words, all hashed into one weight table. Learned transition scores tie neighbouring words together,
and forward-backward gives every word's language probabilities, so code-switched text is labelled
word by word. A text's language is the one with the largest expected number of words.

Training uses at most ``per_language`` labelled texts of each language and ``sample_chars``
characters of each, in pieces from all over the text. Pieces of different languages are strung together, so that the model sees
language changes. The fitted table has a fixed size and is sent to the tasks; texts are then
labelled where they are read, whole, without a shuffle.

Text that is null or has no letter is ``und`` with score 0, and so is everything if no labelled text
was given. Repeated rows get equal answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.hashing import Texts, mix, slices
from shelfwise.session import ship_package

UNKNOWN = "und"
PER_LANGUAGE, SAMPLE_CHARS = 200, 2000
SAMPLE_PIECES = 8
_TABLE_BITS = 17
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # feature, language
    moves: np.ndarray  # language before, language after


def _has_letter(text: str) -> bool:
    """Whether a text has a letter; superscripts, fractions and circled digits are none."""
    return any(match.group().isalpha() for match in _MAYBE_LETTER.finditer(text))


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word's affixes and lexicon entry, and of the n-gram at every byte."""
    raw = texts.raw.astype(np.uint64)
    padded = np.r_[np.zeros(3, np.uint64), raw, np.zeros(3, np.uint64)]
    shift = np.uint64(64 - _TABLE_BITS)

    def rows(value: np.ndarray, kind: int) -> np.ndarray:
        return (mix(value * np.uint64(8) + np.uint64(kind)) >> shift).astype(np.int64)

    def run(at: np.ndarray, size: int) -> np.ndarray:
        return sum(padded[at + 3 + k] << np.uint64(8 * k) for k in range(size))

    starts, ends = texts.starts, texts.ends
    words = np.stack(
        [rows(texts.words, 0), rows(run(starts, 2), 1), rows(run(starts, 3), 2), rows(run(ends - 2, 2), 3), rows(run(ends - 3, 3), 4)], axis=1
    )
    return words, rows(run(np.arange(len(raw)) - 1, 3), 5)


def _scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Per word and language, the sum of its features' weights; n-grams count by their mean."""
    if not len(texts.starts):
        return np.zeros((0, weights.shape[1]))
    words, grams = _features(texts)
    total = np.zeros((len(texts.raw) + 1, weights.shape[1]))
    np.cumsum(weights[grams], axis=0, out=total[1:])
    inner = (total[texts.ends] - total[texts.starts]) / (texts.ends - texts.starts)[:, None]
    return inner + sum(weights[words[:, k]] for k in range(words.shape[1]))


def posteriors(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over all sequences ``bounds[i]:bounds[i + 1]`` side by side."""
    lengths = np.diff(bounds)
    longest = int(lengths.max(initial=0))
    if not longest:
        return scores
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    # Rows by place in the sequence, longest sequence first: one step reads and writes plain slices.
    edges = np.r_[0, np.cumsum(active)]
    nth = np.arange(edges[-1]) - np.repeat(edges[:-1], active)
    rows = bounds[:-1][order][nth] + np.repeat(np.arange(longest), active)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))[rows]
    step, ones = np.exp(moves - moves.max()), np.ones((scores.shape[1], 1))
    forward, backward = local.copy(), np.ones_like(local)
    for t in range(1, longest):
        here, before = forward[edges[t] : edges[t + 1]], forward[edges[t - 1] : edges[t - 1] + active[t]]
        here *= before @ step
        here /= here @ ones
    for t in range(longest - 1, 0, -1):
        following = slice(edges[t], edges[t + 1])
        here = (local[following] * backward[following]) @ step.T
        backward[edges[t - 1] : edges[t - 1] + active[t]] = here / (here @ ones)
    both = forward * backward
    both /= both @ ones
    out = np.empty_like(both)
    out[rows] = both
    return out


def fit(samples: list[tuple[str, str]], piece: int = 24, pieces: int = 4, epochs: int = 3, rate: float = 0.5, seed: int = 5) -> Model:
    """Fit weights and transitions to ``(text, language)`` samples by adaptive gradient ascent."""
    languages = sorted({language for _, language in samples})
    n = len(languages)
    weights, moves = np.zeros((1 << _TABLE_BITS, n)), np.zeros((n, n))
    if not samples:
        return Model(languages, weights, moves)
    cut = [(" ".join(words[i : i + piece]), languages.index(language)) for text, language in samples for words in [text.split()] for i in range(0, len(words), piece)]
    random = np.random.default_rng(seed)
    weight_sums, move_sums = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(cut))
        for at in range(0, len(order), 64 * pieces):
            chosen = [cut[i] for i in order[at : at + 64 * pieces]]
            texts = Texts(pa.array([text for text, _ in chosen]), lower=True)
            counts = np.diff(texts.bounds)
            labels = np.repeat([label for _, label in chosen], counts)
            bounds = np.unique(np.r_[texts.bounds[:-1:pieces], texts.bounds[-1]])
            scores = _scores(texts, weights)
            wrong = np.eye(n)[labels] - posteriors(scores, bounds, moves)
            words, grams = _features(texts)
            gradient = np.zeros_like(weights)
            for k in range(words.shape[1]):
                np.add.at(gradient, words[:, k], wrong)
            sizes = texts.ends - texts.starts
            inside = np.arange(sizes.sum()) + np.repeat(texts.starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
            np.add.at(gradient, grams[inside], np.repeat(wrong / sizes[:, None], sizes, axis=0))
            weight_sums += gradient**2
            weights += rate * gradient / np.sqrt(weight_sums)
            # Expected transitions given the neighbours' labels, against those seen.
            follows = np.setdiff1d(np.arange(1, len(labels)), bounds)
            expected = np.exp(scores[follows][:, None, :] + moves[labels[follows - 1]][:, None, :])[:, 0]
            expected /= expected.sum(axis=1, keepdims=True)
            change = np.zeros_like(moves)
            np.add.at(change, labels[follows - 1], np.eye(n)[labels[follows]] - expected)
            move_sums += change**2
            moves += rate * change / np.sqrt(move_sums)
    return Model(languages, weights, moves)


def _excerpt(chars: int) -> Column:
    """At most ``chars`` characters of the text: a longer one gives a piece of each of its stretches.

    The document's hash chooses the place in each stretch. Words cut at a piece's ends are left out.
    """
    pieces = max(1, min(SAMPLE_PIECES, chars // 2))
    size = (chars - pieces + 1) // pieces
    stretch = F.floor(F.length("text") / pieces).cast("int")

    def piece(i: Column) -> Column:
        start = i * stretch + F.pmod(F.xxhash64("doc_id", i), stretch - size + 1).cast("int") + 1
        return F.regexp_replace(F.substring("text", start, F.lit(size)), r"^\S*\s+(?=\S)|(?<=\S)\s+\S*$", "")

    taken = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), piece), " ")
    return F.when(F.length("text") <= chars, F.col("text")).otherwise(taken)


def sample_texts(documents: DataFrame, per_language: int = PER_LANGUAGE, sample_chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """A bounded sample of labelled texts, chosen by key hash: rows of ``doc_id, text, lang``."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        documents.where("lang is not null and text is not null").select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language).select("doc_id").distinct()
    )
    rows = documents.join(chosen, "doc_id").select(_excerpt(sample_chars), "lang").where("lang is not null and text is not null")
    return sorted((text, language) for text, language in rows.collect())


def identify(spark: SparkSession, documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, text`` to ``doc_id, lang_pred, score``; the score is the mean word probability."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, 1, limit=4 << 20):
                texts = Texts(part.column(1), lower=True)
                total = np.zeros((len(texts.starts) + 1, max(1, len(known.languages))))
                if known.languages:
                    np.cumsum(posteriors(_scores(texts, known.weights), texts.bounds, known.moves), axis=0, out=total[1:])
                expected = total[texts.bounds[1:]] - total[texts.bounds[:-1]]
                share = expected.max(axis=1) / np.maximum(1, np.diff(texts.bounds))
                found = [bool(known.languages) and _has_letter(text) for text in part.column(1).to_pylist()]
                names = [known.languages[i] if ok else UNKNOWN for i, ok in zip(expected.argmax(axis=1), found)]
                score = np.where(found, np.clip(share, 0.0, 1.0), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    given = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
