"""Token ids of a corpus as range-coded binary files, in ascending ``doc_id`` order.

The corpus is dealt out by ranges of ``doc_id``.  Every task encodes its
documents with a tokenizer, ends each with an end id and packs the ids of many
documents into blocks (:mod:`tillroll.llm.range_coder`).  These documents are
one record: where its part begins in the corpus, the documents' ids and sizes,
and the coded blocks.  Records are kept in a Parquet folder, so Spark's commit
leaves whole files only, on any file system it writes to.

Null and empty texts consist of the end id alone.  Rows without a ``doc_id``
come first.  Repeated rows follow each other; an empty table gives an empty
folder that reads as an empty table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import range_coder
from tillroll.llm.byte_pairs import encode_batches
from tillroll.llm.tables import small_batches

RECORD = "part int, start long, n_ids long, docs binary, missing binary, sizes binary, blocks binary"

#: Documents are gathered up to this many ids, as the coder is fastest with all its lanes in use.
RECORD_IDS = range_coder.BLOCK_IDS * range_coder.LANES


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``text`` of all rows and write the ids to the folder ``path``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer of the ``tokenizers``
    library with fewer than 65,536 ids.  It encodes each distinct word once.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(shared.value)
        model.encode_special_tokens = True

        def encode(words: list[str]) -> list[bytes]:
            found = model.encode_batch_fast(words, add_special_tokens=False)
            return [np.array(word.ids, "<u4").tobytes() for word in found]

        part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<i4")
        keys: list[pd.Series] = []

        def texts() -> Iterator[list[str | None]]:
            for batch in batches:
                keys.append(batch["doc_id"])
                yield list(batch["text"])

        def record(held: list[tuple[pd.Series, np.ndarray, np.ndarray]]) -> pd.DataFrame:
            docs, sizes, ids = zip(*held, strict=True)
            own = pd.concat(docs)
            return pd.DataFrame(
                {
                    "part": [part],
                    "start": [start],
                    "n_ids": [sum(map(len, ids))],
                    "docs": [own.fillna(0).to_numpy("<i8").tobytes()],
                    "missing": [own.isna().to_numpy().tobytes()],
                    "sizes": [np.concatenate(sizes).tobytes()],
                    "blocks": [range_coder.pack(np.concatenate(ids))],
                }
            )

        held, count = [], 0
        for rows in encode_batches(texts(), encode):
            ids = np.concatenate([piece for row in rows for piece in (row, end)])
            if held and count + len(ids) > RECORD_IDS:
                yield record(held)
                start, held, count = start + count, [], 0
            held.append((keys.pop(0), np.array([len(row) + 1 for row in rows], "<i8"), ids))
            count += len(ids)
        if held:
            yield record(held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write, RECORD).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32 bits) from a folder."""
    records = spark.read.schema(RECORD).parquet(path)
    # One row for each part of the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = records.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for record in batch.itertuples():
                sizes = np.frombuffer(record.sizes, "<i8")
                ends = np.cumsum(sizes)
                data = range_coder.unpack(record.blocks).tobytes()
                docs = pd.Series(np.frombuffer(record.docs, "<i8")).astype("Int64")
                docs[np.frombuffer(record.missing, bool)] = pd.NA
                yield pd.DataFrame(
                    {
                        "part": record.part,
                        "doc_id": docs,
                        "start": record.start + ends - sizes,
                        "ids": [data[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)],
                    }
                )

    rows = records.mapInPandas(read, "part int, doc_id long, start long, ids binary")
    # The parts are few; without a broadcast, all ids would be shuffled to meet them.
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "ids")
