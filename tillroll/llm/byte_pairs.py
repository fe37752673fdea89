"""Byte-level BPE: encode texts by ranked merges, decode ids to bytes.

A split pattern cuts a text into words.  Each distinct word that a task meets
is encoded once: starting from its single bytes, the neighbours whose union has
the lowest rank are merged again and again, the leftmost of equals first.  All
new words of a batch take each such step together, as rows of an array.  The
rank map has a fixed size and is sent to all tasks.  Decoding joins the ids'
byte strings.

Null texts count as empty and have no ids.  Repeated rows are encoded alike; an
empty table gives an empty table.  Other columns are passed on.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tillroll.llm.tables import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for ASCII texts, in the form that the standard library matches fastest.
ASCII_PATTERN = (
    r" ?[A-Za-z]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
#: Distinct words whose ids a task keeps at once, not counting those of one batch.
KNOWN_WORDS = 300_000
#: Words are merged together with others of up to the same of these lengths.
WIDTHS = (4, 8, 12, 16, 24, 48)
NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word of any length, with candidates in a heap and parts in a linked list."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)

    def offer(start: int) -> None:
        middle = end[start]
        if middle < n and (rank := ranks.get(word[start : end[middle]])) is not None:
            heapq.heappush(heap, (rank, start, middle, end[middle]))

    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if end[start] != middle or end[middle] != stop:
            continue
        end[start], end[middle] = stop, -1
        if stop < n:
            before[stop] = start
            offer(start)
        if before[start] >= 0:
            offer(before[start])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


class Merges:
    """The rank map, arranged for merging many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        unions = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(unions), np.int64)
        self.unions = np.array([unions[pair] for pair in self.pairs.tolist()], np.int32)

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's union, ``NONE`` where it has none or a side is missing (below 0)."""
        pair = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.unions[at], NONE)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        words = [text.encode("utf-8", "surrogatepass") for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids: list[bytes] = [b""] * len(words)
        for width, least in zip(WIDTHS, (0, *WIDTHS), strict=False):
            which = np.flatnonzero((sizes > least) & (sizes <= width))
            for i, row in zip(which.tolist(), self._merge([words[i] for i in which], width), strict=True):
                ids[i] = row
        for i in np.flatnonzero(sizes > WIDTHS[-1]).tolist():
            ids[i] = np.array(merge_long(words[i], self.ranks), "<i4").tobytes()
        for i, word in enumerate(words):
            if (whole := self.ranks.get(word)) is not None:
                ids[i] = whole.to_bytes(4, "little")
        return ids

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(width)
        parts = np.full((len(words), width), -1, np.int32)
        parts[columns < sizes[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        done, active = parts, np.arange(len(words))
        ranks = self.union(parts[:, :-1], parts[:, 1:])
        while len(active):
            row, at = np.arange(len(active)), ranks.argmin(axis=1)
            least = ranks[row, at]
            going = least < NONE
            done[active[~going]] = parts[~going]
            active, parts, ranks, at, least = (x[going] for x in (active, parts, ranks, at, least))
            row = row[: len(active)]
            # The union takes the left part's place, and all later parts move up.
            parts[row, at] = least
            later = columns > at[:, None]
            parts = np.take_along_axis(np.pad(parts, ((0, 0), (0, 1)), constant_values=-1), columns + later, axis=1)
            ranks = np.take_along_axis(
                np.pad(ranks, ((0, 0), (0, 1)), constant_values=NONE), (columns + later)[:, :-1], axis=1
            )
            left = np.maximum(at - 1, 0)
            ranks[row, left] = self.union(parts[row, left], parts[row, left + 1])
            inner = at < width - 1
            row, at = row[inner], at[inner]
            ranks[row, at] = self.union(parts[row, at], parts[row, at + 1])
        flat, ends = done[done >= 0].astype("<i4").tobytes(), np.cumsum((done >= 0).sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False)]


class _Words(dict):
    """Numbers of the words met so far; ``ids`` holds each one's ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.ids, self.new = encode, [], []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def settle(self) -> None:
        """Encode the words met since the last call."""
        self.ids += self.encode(self.new)
        self.new = []

    def forget(self) -> None:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.ids = []


def encode_batches(
    batches: Iterator[list[str | None]], encode: Callable[[list[str]], list[bytes]], pattern: str = PATTERN
) -> Iterator[list[np.ndarray]]:
    """The ids of every text; ``encode`` is asked once for each distinct word."""
    split = regex.compile(pattern).findall
    split_ascii = re.compile(ASCII_PATTERN).findall if pattern == PATTERN else split
    words = _Words(encode)
    for texts in batches:
        numbers = [
            np.fromiter(map(words.__getitem__, (split_ascii if text.isascii() else split)(text)), np.int32)
            for text in (text or "" for text in texts)
        ]
        words.settle()
        yield [np.frombuffer(b"".join(map(words.ids.__getitem__, row.tolist())), "<i4") for row in numbers]
        words.forget()


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, name: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` as an array in column ``name``."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Merges(ranks))

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in encode_batches(map(list, batches), shared.value.encode, pattern):
            yield pd.Series(rows, dtype=object)

    return docs.withColumn(name, ids("text"))


class Pieces:
    """The byte string of every id, end to end."""

    def __init__(self, ranks: dict[bytes, int]):
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[ids] - (ends - sizes), sizes)
        return self.data[at + np.arange(len(at))].tobytes()


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the array ``ids`` stands for in column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(ranks))

    @F.pandas_udf(BinaryType())
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(
                [b"" if row is None or not len(row) else shared.value.join(row) for row in rows], dtype=object
            )

    return docs.withColumn(name, joined(ids))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, name: str = "coded") -> DataFrame:
    """``docs`` with the ``ids`` of ``text`` and the bytes ``decoded`` from them in column ``name``.

    The same as :func:`encode` and :func:`decode` in one pass, with one Python worker for each task.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((Merges(ranks), Pieces(ranks)))

    @F.pandas_udf("ids array<int>, decoded binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merges, pieces = shared.value
        for rows in encode_batches(map(list, batches), merges.encode, pattern):
            yield pd.DataFrame({"ids": rows, "decoded": [pieces.join(row) if len(row) else b"" for row in rows]})

    return docs.withColumn(name, coded("text"))
