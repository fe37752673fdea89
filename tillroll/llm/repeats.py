"""Exact removal of long repeated strings by prefix-free parsing.

Every byte that lies in a string of ``LENGTH`` bytes which also starts earlier
(in a document with a smaller ``doc_id``, or further up in the same one) is
removed.  Strings are judged on the input and never cross documents.

A rolling hash cuts texts into phrases: within each string of ``LENGTH`` bytes,
the ``GRAM``-byte piece with the smallest hash is its trigger.  Triggers depend
on the string alone, so equal strings have the same one in the same place.  The
strings that share a trigger form a phrase, a stretch of text of less than
twice ``LENGTH`` bytes.

The phrases are dealt out by trigger and sorted.  Sorting brings equal phrases
together: all but the first are repeats as a whole, however long the repeated
text or many its copies, and the distinct phrases make up the dictionary.  Only
dictionary phrases that share a trigger with a different phrase, which lie at
the edges of repeated text, can have single strings in common.  Their bytes are
dealt out by trigger once more, and their strings sorted the same way; strings
of a trigger with very many phrases are dealt out by their own hash instead.
Repeats found in the dictionary and in the parse together give the bytes to
remove.

Null and empty texts have nothing to remove.  Rows without a ``doc_id`` have no
place in the order and keep their text.  Rows that repeat a ``doc_id`` count as
documents of their own, one after the other, so all but the first of exact
repeats lose their text.  An empty table gives an empty table, and other
columns are passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tillroll.llm.tables import shuffle_partitions, small_batches, stored

LENGTH = 100
GRAM = 32
#: Column for the place of a document in the order.
ROW = "_row"
#: Bytes of text hashed at once.
SLAB = 1 << 20
#: Bytes of text whose phrases one task sorts, about.
TASK_BYTES = 64_000_000
#: Phrases of one trigger whose strings one task compares; those of more are dealt out.
MAX_PHRASES = 10_000

PHRASE = np.dtype([("trigger", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "u1")])
STRING = np.dtype([("high", "<u8"), ("low", "<u4"), ("doc", "<i8"), ("start", "<u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, by doubling."""
    table = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    part, width, power = table[data], 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        part = part[:-width] * np.uint64(power) + part[width:]
        width, power = width * 2, power * power % 2**64
    return _mix(part)


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` neighbours, the leftmost of equals."""
    least, place, size = values, np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        size += step
    return place


def phrases(texts: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of some texts, and the full hashes of their triggers.

    A phrase is the ``count`` strings from ``start`` on that share a trigger.
    """
    found, triggers = [], []
    slab: list[tuple[int, bytes]] = []
    size = 0
    for text in [*texts, None]:
        if text is None or size > SLAB:
            if slab:
                rows, trigger = _slab_phrases(slab)
                found.append(rows)
                triggers.append(trigger)
            slab, size = [], 0
        if text is not None and len(text[1]) >= LENGTH:
            slab.append(text)
            size += len(text[1])
    if not found:
        return np.empty(0, PHRASE), np.empty(0, np.uint64)
    return np.concatenate(found), np.concatenate(triggers)


def _slab_phrases(slab: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(text for _, text in slab)
    sizes = np.array([len(text) for _, text in slab])
    ends = np.cumsum(sizes)
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    place = leftmost_least(hashes, LENGTH - GRAM + 1)
    # A phrase ends where the trigger changes or a string would leave its text.
    owner = np.repeat(np.arange(len(slab)), sizes)[: len(place)]
    inside = np.arange(len(place)) + LENGTH <= ends[owner]
    change = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(np.concatenate(([True], change)))
    counts = np.diff(np.append(starts, len(place)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    rows = np.empty(len(starts), PHRASE)
    trigger = hashes[place[starts]]
    rows["trigger"] = trigger & np.uint64(0xFFFFFFFF)
    hash64 = xxhash.xxh3_64_intdigest
    rows["content"] = [
        hash64(data[a:b]) for a, b in zip(starts.tolist(), (starts + counts + (LENGTH - 1)).tolist(), strict=True)
    ]
    rows["doc"] = np.array([doc for doc, _ in slab], np.int64)[owner[starts]]
    rows["start"] = starts - (ends - sizes)[owner[starts]]
    rows["count"] = counts
    return rows, _mix(trigger)


def strings(doc: int, text: bytes, starts: np.ndarray) -> np.ndarray:
    rows = np.empty(len(starts), STRING)
    digest = xxhash.xxh3_128_digest
    keys = np.frombuffer(b"".join([digest(text[s : s + LENGTH]) for s in starts.tolist()]), "<u8").reshape(-1, 2)
    rows["high"], rows["low"] = keys[:, 0], keys[:, 1] & np.uint64(0xFFFFFFFF)
    rows["doc"], rows["start"] = doc, starts
    return rows


def first_of(rows: np.ndarray, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rows`` by key, document and start; which are the first of their key; and the order taken."""
    order = np.lexsort([rows[k] for k in ("start", "doc", *reversed(keys))])
    rows = rows[order]
    first = np.ones(len(rows), bool)
    if len(rows):
        first[1:] = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
    return rows, first, order


def _packed(rows: np.ndarray, bucket: np.ndarray, seen: bool) -> pd.DataFrame:
    """Rows as one binary value for each bucket, which shuffles in little space."""
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))[: len(rows)]
    parts = [rows[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(rows))[: len(cuts)], strict=True)]
    return pd.DataFrame({"bucket": bucket[cuts].astype(np.int64), "seen": seen, "rows": parts})


PACKED = "bucket long, seen boolean, rows binary"
SPANS = f"{ROW} long, start int, stop int, bucket long"
#: In place of a bucket: strings known to be repeats, and strings to deal out one by one.
REPEATED, SINGLY = -1, -2


def _spans(rows: np.ndarray, counts: np.ndarray | int, bucket: np.ndarray | int) -> pd.DataFrame:
    """Where strings start, from ``start`` up to ``stop``, and the bucket that compares them."""
    start = rows["start"].astype(np.int64)
    return pd.DataFrame({ROW: rows["doc"], "start": start, "stop": start + counts, "bucket": bucket})


def _texts(batch: pd.DataFrame) -> list[tuple[int, bytes]]:
    return [
        (int(row), (text or "").encode("utf-8", "surrogatepass"))
        for row, text in zip(batch[ROW], batch["text"], strict=True)
    ]


def repeated_phrases(texts: DataFrame, buckets: int) -> DataFrame:
    """Spans of strings that are known repeats (``seen``), or may be (not ``seen``)."""
    keys = ["trigger", "content"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, trigger = phrases(_texts(batch))
            # Repeats within a batch are settled here, so a phrase that very many
            # documents share reaches its task once for each batch.
            rows, first, order = first_of(rows, keys)
            bucket = (trigger % np.uint64(buckets))[order]
            yield _packed(rows[first], bucket[first], False)
            yield _packed(rows[~first], bucket[~first], True)

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        known = np.frombuffer(b"".join(task["rows"][task["seen"]]), PHRASE)
        rows, first, _ = first_of(np.frombuffer(b"".join(task["rows"][~task["seen"]]), PHRASE), keys)
        entries = rows[first]
        _, which, number = np.unique(entries["trigger"], return_inverse=True, return_counts=True)
        sharing = number[which]
        edge = entries[sharing > 1]
        home = np.where(sharing[sharing > 1] > MAX_PHRASES, SINGLY, task["bucket"].iloc[0])
        return pd.concat(
            [
                _spans(known, known["count"], REPEATED),
                _spans(rows[~first], rows["count"][~first], REPEATED),
                _spans(edge, edge["count"], home),
            ]
        )

    return texts.mapInPandas(parse, PACKED).groupBy("bucket").applyInPandas(compare, SPANS)


PLACED = "bucket long, seen boolean, rows binary, doc long, start int, bytes binary"


def repeated_strings(docs: DataFrame, spans: DataFrame, buckets: int) -> DataFrame:
    """Spans of the single strings within ``spans`` that start earlier elsewhere."""
    keys = ["high", "low"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            singly, phrases = [np.empty(0, STRING)], []
            for (row, text), spans in zip(_texts(batch), batch["_spans"], strict=True):
                for span in spans:
                    if span["bucket"] == SINGLY:
                        singly.append(strings(row, text, np.arange(span["start"], span["stop"])))
                    else:
                        part = text[span["start"] : span["stop"] + LENGTH - 1]
                        phrases.append((span["bucket"], False, None, row, span["start"], part))
            rows, first, _ = first_of(np.concatenate(singly), keys)
            bucket = rows["high"] % np.uint64(buckets)
            yield pd.DataFrame(phrases, columns=["bucket", "seen", "rows", "doc", "start", "bytes"])
            for part, seen in ((first, False), (~first, True)):
                yield _packed(rows[part], bucket[part], seen).assign(doc=None, start=None, bytes=None)

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        packed, phrases = task[task["bytes"].isna()], task[task["bytes"].notna()]
        known = np.frombuffer(b"".join(packed["rows"][packed["seen"]]), STRING)
        found = [np.frombuffer(b"".join(packed["rows"][~packed["seen"]]), STRING)]
        for doc, start, data in zip(phrases["doc"], phrases["start"], phrases["bytes"], strict=True):
            part = strings(int(doc), data, np.arange(len(data) - LENGTH + 1))
            part["start"] += np.uint32(start)
            found.append(part)
        rows, first, _ = first_of(np.concatenate(found), keys)
        repeats = np.concatenate([known, rows[~first]])
        repeats = repeats[np.lexsort((repeats["start"], repeats["doc"]))]
        # Neighbouring strings become one span.
        begins = np.ones(len(repeats), bool)
        begins[1:] = (repeats["doc"][1:] != repeats["doc"][:-1]) | (repeats["start"][1:] != repeats["start"][:-1] + 1)
        at = np.flatnonzero(begins)
        return _spans(repeats[at], np.diff(np.append(at, len(repeats))), REPEATED)

    wanted = spans.groupBy(ROW).agg(F.collect_list(F.struct("start", "stop", "bucket")).alias("_spans"))
    chosen = docs.join(wanted.hint("shuffle_hash"), ROW)
    return chosen.mapInPandas(cut, PLACED).groupBy("bucket").applyInPandas(compare, SPANS)


def removed_bytes(size: int, spans: list) -> np.ndarray:
    """Which of ``size`` bytes lie in a string that starts in one of ``spans``."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, [s["start"] for s in spans], 1)
    np.add.at(edges, [s["stop"] + LENGTH - 1 for s in spans], -1)
    return np.cumsum(edges[:-1]) > 0


RUN = StructType([StructField("start", IntegerType()), StructField("length", IntegerType())])
CUT = StructType(
    [StructField("n_bytes", LongType()), StructField("kept", BinaryType()), StructField("removed", ArrayType(RUN))]
)


@F.pandas_udf(CUT)
def cut_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The bytes kept of each text, and the runs of bytes removed."""
    rows = []
    for text, own in zip(texts, spans, strict=True):
        data = (text or "").encode("utf-8", "surrogatepass")
        if own is None or not len(own):
            rows.append((len(data), data, []))
            continue
        gone = removed_bytes(len(data), own)
        turns = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).reshape(-1, 2)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append((len(data), kept, [{"start": a, "length": b - a} for a, b in turns.tolist()]))
    return pd.DataFrame(rows, columns=CUT.names)


# So that a filter on the result does not make Spark cut every text twice.
cut_spans = cut_spans.asNondeterministic()


def whole_characters(kept: Column) -> Column:
    """Bytes as text.  Characters of which only a part was kept are dropped, with any replacement characters."""
    text = kept.cast("string")
    return F.coalesce(F.try_validate_utf8(text), F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number in the order of ``doc_id``; repeated ones follow each other.

    Without repeats, ``doc_id`` is that number itself.
    """
    number = F.col("doc_id").cast("long")
    sizes = docs.where("doc_id is not null").groupBy(number.alias("doc_id")).agg(F.count("*").alias("copies"))
    if not sizes.where("copies > 1").head():
        return docs.withColumn(ROW, number)
    ordered = sizes.repartitionByRange("doc_id").select("*", F.spark_partition_id().alias("part"))
    ordered = stored(ordered, "repeated-ids")
    # One row for each part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("copies").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = F.sum("copies").over(Window.partitionBy("part").orderBy("doc_id")) - F.col("copies")
    firsts = ordered.withColumn("within", within).join(F.broadcast(parts), "part")
    firsts = firsts.select("doc_id", (F.col("base") + F.col("within")).alias("_first"))
    # Rows without a doc_id need no number; their texts keep them apart.
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    nth = F.row_number().over(Window.partitionBy("doc_id", unnamed).orderBy("text")) - 1
    return docs.withColumn("_nth", nth).join(firsts, "doc_id", "left").withColumn(ROW, F.col("_first") + F.col("_nth"))


def cut_repeats(docs: DataFrame, name: str = "cut") -> DataFrame:
    """``docs`` with a column ``name`` of ``n_bytes``, ``kept`` (binary) and ``removed`` runs."""
    small_batches(docs.sparkSession)
    # Other columns get plain names on the way, which none of those made here has.
    own = {c: c if c in ("doc_id", "text") else f"other{i}" for i, c in enumerate(docs.columns)}
    numbered = _numbered(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in own.items()))).select(ROW, *own.values())
    texts = numbered.select(ROW, "text").where(F.col(ROW).isNotNull() & (F.octet_length("text") >= LENGTH))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), size // TASK_BYTES + 1)
    phrases = stored(repeated_phrases(texts, buckets), "phrases")
    # Both joins take the documents with all their columns, so that one shuffle serves them.
    single = repeated_strings(numbered, phrases.where(F.col("bucket") != REPEATED), buckets)
    spans = (
        phrases.where(F.col("bucket") == REPEATED)
        .unionByName(single)
        .groupBy(ROW)
        .agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    )
    cut = cut_spans(F.col("text"), F.col("_spans"))
    joined = numbered.join(spans.hint("shuffle_hash"), ROW, "left")
    return joined.select(*(F.col(n).alias(c) for c, n in own.items()), cut.alias(name))
