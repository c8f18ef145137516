"""Byte-level BPE as a tree reduction over each text.

A text is cut in halves until a part has at most ``leaf`` characters. Parts are encoded alone and
joined pairwise. Tokens near a cut may be wrong, so a join encodes a window around the cut again.
The window grows until each side starts or ends at a *settled* place: a place where the split
pattern begins a new match whatever surrounds it. The pattern looks at most at the next
character and never back, so tokens outside settled places cannot change. Without such a place
the window grows to the whole part, which is then encoded again as a whole.

Decoding looks up each id's bytes and concatenates halves up the same kind of tree. Null text
counts as empty and gives no ids. Work is per row: nothing is shuffled, one text at a time is held
with its ids, and a lost task only encodes its own rows again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.columns import free_name
from shelfwise.session import ship_package

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A new match always starts between white space and what precedes it, and between a letter or
#: digit and a punctuation mark. The match ends at the settled place.
SETTLED = re.compile(r"\S(?=[ \t\n\r])|[^\W_](?=[,.;:!?()。，、！？])")


class BytePairEncoder:
    """Encodes and decodes whole texts with the ranks of one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int = 4096, window: int = 32):
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line.strip())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._pieces = regex.compile(pattern)
        self._bytes = {rank: token for token, rank in table.items()}
        self._leaf, self._window = leaf, window

    def _flat(self, text: str) -> list[int]:
        """Ids of a text encoded at once; long ones match by match, as one match may be very long."""
        if len(text) <= self._leaf:
            return self._encoding.encode_ordinary(text)
        out: list[int] = []
        for match in self._pieces.finditer(text):
            out += self._encoding._encode_single_piece(match.group())
        return out

    def encode(self, text: str) -> list[int]:
        return self._tree(text, 0, len(text)) if text else []

    def _tree(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf:
            return self._flat(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._tree(text, start, cut), self._tree(text, cut, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        size = self._window
        low = high = None
        while low is None or high is None:
            if low is None:
                low = max((m.end() for m in SETTLED.finditer(text, max(start, cut - size), cut)), default=None)
                if low is None and cut - size <= start:
                    low = start
            if high is None:
                found = SETTLED.search(text, cut, min(end, cut + size))
                high = found.end() if found else end if cut + size >= end else None
            size *= 4
        keep_left = self._tokens_within(reversed(left), len(text[low:cut].encode()))
        keep_right = self._tokens_within(right, len(text[cut:high].encode()))
        return left[: len(left) - keep_left] + self._flat(text[low:high]) + right[keep_right:]

    def _tokens_within(self, ids, n_bytes: int) -> int:
        """How many of the ids make up the next ``n_bytes`` bytes."""
        n = 0
        for i in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self._bytes[i])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(
    spark: SparkSession, documents: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None, with_ids: bool = True
) -> DataFrame:
    """The ``keep`` columns (default: all) plus the tokens of each text.

    ``vocabulary`` is the path of a rank file, read where this is called and sent to the tasks (a
    vocabulary has a fixed size, about 1 MB). New columns: ``n_tokens``, ``ids`` (if ``with_ids``), ``ids_sha256`` over the ids as
    little-endian 32-bit integers and ``decoded_sha256`` over the decoded bytes.
    """
    ship_package(spark)
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    keep = documents.columns if keep is None else keep
    names = {c: free_name(keep, c) for c in ("n_tokens", "ids", "ids_sha256", "decoded_sha256")}
    if not with_ids:
        del names["ids"]
    types = {"n_tokens": "bigint", "ids": "array<int>", "ids_sha256": "string", "decoded_sha256": "string"}
    content = free_name(keep, "content")
    given = documents.select(*(documents[f"`{c}`"] for c in keep), documents[f"`{text}`"].alias(content))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1]] + [f"`{n}` {types[c]}" for c, n in names.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(ranks.value)
        for batch in batches:
            # A few rows at a time bound the ids that are held at once.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made: dict[str, list] = {c: [] for c in names}
                for value in part.column(part.num_columns - 1):
                    ids = coder.encode(value.as_py() or "")
                    made["n_tokens"].append(len(ids))
                    made["ids_sha256"].append(hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest())
                    made["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
                    if with_ids:
                        made["ids"].append(ids)
                kinds = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32()), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
                arrays = [*part.columns[:-1], *(pa.array(made[c], kinds[c]) for c in names)]
                yield pa.RecordBatch.from_arrays(arrays, [*keep, *names.values()])

    return given.mapInArrow(run, schema)


_ENCODERS: dict[int, BytePairEncoder] = {}


def _encoder(ranks: bytes) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = BytePairEncoder(ranks)
    return _ENCODERS[key]
