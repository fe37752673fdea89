"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when tiles, stretches of at
least ``MIN_TILE`` equal words, cover ``MIN_COVERAGE`` of the item's words.  A
tile may lie anywhere in the document, so passages whose sentences were put in
another order are found as well.  Documents and items are first joined on
shared five-word seeds; only pairs whose seeds could reach the coverage are
tiled.

Words are runs of letters and digits, compared without regard to case.  The
benchmark is a stated query set: it is taken in blocks of at most about
``BLOCK_CHARS`` characters, each sent to all tasks and held against all
documents.

Null and empty texts contain nothing.  Items under ``MIN_TILE`` words cannot be
told from chance and match nothing.  Repeated rows are reported as often as
they come; an empty table on either side gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import small_batches

MIN_TILE = 5
MIN_COVERAGE = 0.8
BLOCK_CHARS = 8_000_000

WORD = re.compile(r"[^\W_]+")
#: An odd multiplier for running hashes, which wrap at 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)


def running_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every stretch of ``length`` codes, by doubling."""
    result, size = None, 0
    power, part, width = BASE, codes, 1
    while length:
        if length & 1:
            if result is None:
                result = part
            else:
                n = len(codes) - size - width + 1
                result = result[: max(n, 0)] * power + part[size : size + max(n, 0)]
            size += width
        length >>= 1
        if length:
            n = max(len(part) - width, 0)
            part = part[:n] * power + part[width : width + n]
            power, width = np.uint64(int(power) ** 2 % 2**64), width * 2
    return result


def tile(item: np.ndarray, doc: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles ``(item start, document start, length)``, longest first, none overlapping.

    Of equally long ones the first in the item, then in the document, is taken.
    A common stretch of some length holds one of every smaller length, so the
    longest one left is found by bisection over the length.
    """
    item_used, doc_used = np.zeros(len(item), bool), np.zeros(len(doc), bool)

    def free(codes: np.ndarray, used: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate(([0], np.cumsum(used)))
        at = np.flatnonzero(taken[length:] == taken[:-length])
        return at, running_hashes(codes, length)[at]

    def common(length: int) -> bool:
        return bool(np.isin(free(item, item_used, length)[1], free(doc, doc_used, length)[1]).any())

    def mark(length: int) -> Iterator[tuple[int, int, int]]:
        (a, a_hash), (b, b_hash) = free(item, item_used, length), free(doc, doc_used, length)
        order = np.argsort(b_hash, kind="stable")
        first = np.searchsorted(b_hash[order], a_hash)
        last = np.searchsorted(b_hash[order], a_hash, side="right")
        places = b[order]
        # Places in the document that were passed over stay taken, so each is looked at once.
        passed: dict[int, int] = {}
        for x, lo, hi in zip(a[first < last].tolist(), first[first < last].tolist(), last[first < last].tolist(), strict=True):
            if item_used[x : x + length].any():
                continue
            at = passed.get(lo, lo)
            while at < hi and doc_used[places[at] : places[at] + length].any():
                at += 1
            passed[lo] = at
            if at < hi and np.array_equal(item[x : x + length], doc[places[at] : places[at] + length]):
                y = int(places[at])
                item_used[x : x + length] = doc_used[y : y + length] = True
                yield x, y, length

    tiles, most = [], min(len(item), len(doc))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            length = (low + high + 1) // 2
            if common(length):
                low = length
            else:
                high = length - 1
        if low >= least:
            tiles += mark(low)
        most = low - 1
    return tiles


class Benchmark:
    """A block of benchmark items with the places of their seeds."""

    def __init__(self, items: list[tuple[object, str]]):
        self.codes: dict[str, int] = {}
        rng = np.random.default_rng(7)
        self.items = []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) >= MIN_TILE:
                self.items.append((item_id, [self.codes.setdefault(w, len(self.codes) + 1) for w in words]))
        # Code 0 stands for every word that no item has.
        self.numbers = rng.integers(1, 2**63, len(self.codes) + 1, dtype=np.uint64)
        coded = [self.numbers[np.array(words)] for _, words in self.items]
        self.items = [(item_id, words) for (item_id, _), words in zip(self.items, coded, strict=True)]
        seeds = [running_hashes(words, MIN_TILE) for words in coded] or [np.array([], np.uint64)]
        seed, number = np.concatenate(seeds), np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds])
        order = np.argsort(seed, kind="stable")
        self.seed, self.number, self.place = seed[order], number[order], place[order]

    def matches(self, text: str | None) -> Iterator[tuple[object, float, list[tuple[int, int, int]]]]:
        words = WORD.findall((text or "").lower())
        if len(words) < MIN_TILE or not len(self.seed):
            return
        get = self.codes.get
        codes = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        gaps = np.concatenate(([0], np.cumsum(codes == 0)))
        at = np.flatnonzero(gaps[MIN_TILE:] == gaps[:-MIN_TILE])
        if not len(at):
            return
        doc = self.numbers[codes]
        seeds = np.unique(running_hashes(doc, MIN_TILE)[at])
        first = np.searchsorted(self.seed, seeds)
        last = np.searchsorted(self.seed, seeds, side="right")
        hits = np.concatenate([np.arange(a, b) for a, b in zip(first, last, strict=True) if a < b] or [[]]).astype(int)
        for number in np.unique(self.number[hits]).tolist():
            item_id, item = self.items[number]
            reach = np.zeros(len(item), bool)
            for start in self.place[hits[self.number[hits] == number]].tolist():
                reach[start : start + MIN_TILE] = True
            if reach.mean() >= MIN_COVERAGE:
                tiles = tile(item, doc)
                covered = sum(length for _, _, length in tiles) / len(item)
                if covered >= MIN_COVERAGE:
                    yield item_id, covered, tiles


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items in blocks of about ``BLOCK_CHARS``, each sent to all tasks."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark([(r["item_id"], r["text"]) for r in rows]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for every document and benchmark item that it contains.

    Columns ``doc_id``, ``item_id``, ``coverage`` (of the item's words) and
    ``tiles`` with their ``item_start``, ``doc_start`` and ``length`` in words.
    """
    small_batches(docs.sparkSession)
    kinds = dict(docs.dtypes) | dict(benchmark.dtypes)
    schema = (
        f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, coverage double, "
        "tiles array<struct<item_start: int, doc_start: int, length: int>>"
    )

    def searched(shared: Broadcast) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, item_id, covered, [dict(zip(("item_start", "doc_start", "length"), t, strict=True)) for t in tiles])
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for item_id, covered, tiles in shared.value.matches(text)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])

        return docs.select("doc_id", "text").mapInPandas(search, schema)

    return reduce(DataFrame.unionByName, map(searched, _blocks(benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item; each row is judged by itself."""
    small_batches(docs.sparkSession)

    def clean(shared: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def judged(texts: pd.Series) -> pd.Series:
            return pd.Series([next(shared.value.matches(text), None) is None for text in texts], dtype=bool)

        return judged("text")

    return reduce(DataFrame.where, map(clean, _blocks(benchmark)), docs)
