"""SimHash near-duplicates by a binary trie self-join.

A text's fingerprint is the bitwise majority of the hashes of its four-word
shingles.  Fingerprints that differ in at most ``MAX_BITS`` bits are linked,
and linked texts form a group.

The join walks a binary trie of the fingerprints with itself.  It visits pairs
of nodes at equal depth, carries the number of bits in which their prefixes
differ, and drops a pair as soon as that number exceeds what its depth allows.
To divide the work, each fingerprint is cut into five blocks and enters five
tries, one for each rotation of the blocks.  If two fingerprints differ in at
most four bits, then in one of the rotations the first ``n`` blocks differ in
at most ``4 * n / 5`` bits for every ``n``; so the first block is equal there,
each trie falls apart by its first block, and the budget grows with the depth.

Null texts count as empty; texts without a word have fingerprint zero and are
linked like others.  Equal fingerprints are joined once, however many rows have
them.  A row without a ``doc_id`` gets the group of its fingerprint.  Repeated
rows get the same group; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.components import components
from tillroll.llm.tables import join_groups, shuffle_partitions, small_batches, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: The short block comes first: then the first ``n`` blocks end here no later
#: than in any rotation, and a budget by these ends is safe in all of them.
BLOCKS = (12, 13, 13, 13, 13)
#: Fingerprints of one first block that are compared in one piece; a larger
#: block is cut into parts of this size, and each pair of parts is a piece.
PIECE = 50_000
#: Fingerprints that one task joins at a time, about.
TASK_ROWS = 500_000
#: Node pairs, or pairs of fingerprints, held in memory at once.
FRONTIER = 1 << 17


def fingerprint(text: str | None) -> int:
    """The majority of each bit over the XXH64 hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE_WORDS, len(words))
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            hash64(joined[a:b], SEED)
            for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
        ],
        dtype="<u8",
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def _allowed() -> np.ndarray:
    """Differing bits allowed after each number of leading bits, in any rotation."""
    ends = np.cumsum(BLOCKS)
    depth = np.arange(65)
    block = np.searchsorted(ends, depth, side="left") + 1
    return np.where(depth == 0, 0, MAX_BITS * np.minimum(block, len(BLOCKS)) // len(BLOCKS))


class _Groups:
    """Roots of a forest over positions; linked positions share a root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            if not len(a):
                return
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def trie_links(prints: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose links join all fingerprints of a group that the budget joins.

    ``prints`` are rotated fingerprints (unsigned, 64 bits) sorted within each
    of the ``groups``, whose members share their first ``BLOCKS[0]`` bits.  A
    trie node is a stretch of this order, so no tree is built.  Returned are a
    forest's edges instead of all pairs.
    """
    n, allowed, found = len(prints), _allowed(), _Groups(len(prints))
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if n else np.array([], int)
    ends = np.append(starts[1:], n)
    stack = [(BLOCKS[0], np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        # Pairs of nodes that are joined already have nothing left to find.
        changes = np.concatenate(([0], np.cumsum(found.root[1:] != found.root[:-1])))
        a, a_end, b, b_end, _ = pairs
        joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        pairs = pairs[:, ~(joined & (found.root[a] == found.root[b]))]
        while pairs.shape[1]:
            a, a_end, b, b_end, differ = pairs
            count = (a_end - a) * (b_end - b)
            small = (count <= 64) | (depth == 64)
            if small.any():
                _compare(prints, pairs[:, small], found)
                pairs = pairs[:, ~small]
                continue
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                stack.append((depth, pairs[:, half:]))
                pairs = pairs[:, :half]
                continue
            ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)))
            a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
            depth += 1
            pairs = np.concatenate(
                [
                    np.stack([a, a_mid, b, b_mid, differ]),
                    np.stack([a_mid, a_end, b_mid, b_end, differ]),
                    np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                    np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, a != b],
                ],
                axis=1,
            )
            a, a_end, b, b_end, differ = pairs
            pairs = pairs[:, (a < a_end) & (b < b_end) & (differ <= allowed[depth])]
    linked = np.flatnonzero(found.root != np.arange(n))
    return linked, found.root[linked]


def _compare(prints: np.ndarray, pairs: np.ndarray, found: _Groups) -> None:
    """Link all close fingerprints of small node pairs, a bounded number of pairs at a time."""
    a, a_end, b, b_end, _ = pairs
    width = b_end - b
    sizes = (a_end - a) * width
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(FRONTIER, sizes.sum() + FRONTIER, FRONTIER), side="right")
    for first, last in zip(np.concatenate(([0], cuts[:-1])), cuts, strict=True):
        last = max(last, first + 1)
        size = sizes[first:last]
        pair = np.repeat(np.arange(first, first + len(size)), size)
        offset = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        left, right = a[pair] + offset // width[pair], b[pair] + offset % width[pair]
        near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= MAX_BITS)
        found.link(left[near], right[near])


def _rotations(prints: DataFrame) -> DataFrame:
    """Five rows for each fingerprint: rotation, rotated fingerprint and its first block."""
    starts = np.concatenate(([0], np.cumsum(BLOCKS)[:-1])).tolist()
    turned = [
        F.struct(
            F.lit(i).alias("turn"),
            (F.shiftleft("print", s).bitwiseOR(F.shiftrightunsigned("print", 64 - s)) if s else F.col("print")).alias("turned"),
        )
        for i, s in enumerate(starts)
    ]
    rows = prints.select(F.explode(F.array(*turned)).alias("r")).select("r.*")
    return rows.withColumn("block", F.shiftrightunsigned("turned", 64 - BLOCKS[0]))


def near_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``print``) within ``MAX_BITS`` bits."""
    spark = prints.sparkSession
    rows = _rotations(prints)
    # At most five times 4096 counts, however many fingerprints there are.
    counts = rows.groupBy("turn", "block").agg(F.count("*").alias("n"))
    parts = counts.select("turn", "block", "n", F.ceil(F.col("n") / PIECE).cast("int").alias("parts"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    tasks = max(shuffle_partitions(spark), total // TASK_ROWS + 1)
    own = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    pieces = (
        rows.join(F.broadcast(parts.select("turn", "block", "parts")), ["turn", "block"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "turn",
            "turned",
            F.xxhash64("turn", "block", F.least("own", "other"), F.greatest("own", "other")).alias("piece"),
        )
        .withColumn("task", F.pmod("piece", F.lit(tasks)).cast("int"))
    )
    starts = np.concatenate(([0], np.cumsum(BLOCKS)[:-1])).astype(np.uint64)

    def join(task: pd.DataFrame) -> pd.DataFrame:
        turned = task["turned"].to_numpy().view(np.uint64)
        order = np.lexsort((turned, task["piece"].to_numpy()))
        turned, piece = turned[order], task["piece"].to_numpy()[order]
        a, b = trie_links(turned, piece)
        back = starts[task["turn"].to_numpy()[order][a]]
        right = (np.uint64(64) - back) % np.uint64(64)
        a, b = ((turned[x] >> back | turned[x] << right).view(np.int64) for x in (a, b))
        return pd.DataFrame({"a": a, "b": b})

    return pieces.groupBy("task").applyInPandas(join, "a long, b long")


def _grouped(docs: DataFrame, *extra: Column) -> tuple[DataFrame, DataFrame]:
    """Fingerprints (``print``) of all rows, and each distinct one with its number of ``copies`` and ``root``."""
    small_batches(docs.sparkSession)
    prints = stored(docs.select("doc_id", *extra, fingerprints(F.col("text")).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.count("*").alias("copies"))
    groups = components(near_prints(distinct.select("print"))).withColumnRenamed("node", "print")
    rooted = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    return prints, stored(rooted, "fingerprint-groups")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the group."""
    prints, rooted = _grouped(docs)
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    parts = rooted.join(firsts, "print")
    ids = parts.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("parts"))
    found = stored(join_groups(parts, ids, "root", "parts", ["print"]).select("print", "copies", "component_id"), "near-duplicates")
    return join_groups(prints, found, "print", "copies", ["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest ``doc_id``, or any if none has one.

    Of several texts under one ``doc_id``, and of texts without one, that with
    the smallest digest counts as the first.  Rows equal in ``doc_id`` and text
    are copies of each other, whatever their other columns hold.
    """
    # Rows without a doc_id sort last.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.md5("text").alias("digest"))
    prints, rooted = _grouped(docs, place.alias("place"))
    firsts = prints.groupBy("print").agg(F.min("place").alias("first"))
    parts = rooted.join(firsts, "print")
    groups = parts.groupBy("root").agg(F.min("first").alias("kept"), F.count("*").alias("parts"), F.sum("copies").alias("rows"))
    several = join_groups(parts, groups.where("rows > 1"), "root", "parts", ["print"]).select("print", "copies", "kept")
    members = join_groups(prints, stored(several, "near-duplicate-groups"), "print", "copies", ["doc_id"])
    members = stored(members.select("place", "kept"), "near-duplicates")
    if members.where("place = kept").groupBy("place").count().where("count > 1").head():
        docs = docs.dropDuplicates(["doc_id", "text"])
    # The list grows with the documents, so it is joined alike at every size and never broadcast.
    dropped = members.where("place <> kept").select("place").distinct().hint("shuffle_hash")
    return docs.join(dropped, place == dropped["place"], "left_anti")
