"""Quality scores by votes of the nearest labelled texts.

A text is described by how often each pair of neighbouring character kinds
occurs in it (letters by case, digits, blanks, each punctuation mark) and by how
many of its words only repeat the word before.  A singular value decomposition
of the labelled texts' description turns these terms into a few latent ones.
All labelled vectors are sent to every task; there each document's cosine with
each of them is computed, a block of documents at a time, and the nearest ones
vote with their label, weighted by similarity.

The labelled texts are a sample of at most ``MAX_LABELLED`` rows, chosen by hash
of ``doc_id``, which bounds the model; everything else covers all rows.  Null
and empty texts have a description too and are scored like others.  Rows
without a label, or whose label is null, teach nothing; without any label every
score is 0.5.  Repeated rows get the same score; an empty table gives an empty
table.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import small_batches

MAX_LABELLED = 4_000
LATENT = 48
NEIGHBOURS = 15
BLOCK = 1_024
#: Weight of the repeated words against the pairs of character kinds.
REPEATS = 30
KINDS = 48


def _kinds() -> np.ndarray:
    """The kind of each byte: one for each punctuation mark, few for all others."""
    kinds, marks = np.zeros(256, np.int64), 8
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            kinds[byte] = 1
        elif char.islower():
            kinds[byte] = 2
        elif char.isupper():
            kinds[byte] = 3
        elif char.isdigit():
            kinds[byte] = 4
        elif char == " ":
            kinds[byte] = 5
        elif char == "\n":
            kinds[byte] = 6
        elif char.isprintable():
            kinds[byte], marks = marks, marks + 1
    return kinds


KIND = _kinds()
TERMS = KINDS * KINDS + 2


def describe(texts: list[str | None]) -> np.ndarray:
    """Log-scaled term shares, a row for each text; the last term is the same for all."""
    rows = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        kinds = KIND[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
        pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)[: KINDS * KINDS]
        row[: KINDS * KINDS] = pairs / max(1, len(kinds))
        words = (text or "").split()
        row[-2] = sum(map(operator.eq, words[1:], words)) / max(1, len(words))
    rows[:, :-2] = np.log1p(1000 * rows[:, :-2])
    rows[:, -2] *= REPEATS
    rows[:, -1] = 1
    return rows


@dataclass
class Voters:
    centre: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> Voters:
        centre = terms.mean(axis=0) if len(terms) else np.zeros(TERMS, np.float32)
        # The constant term stays, so that no vector is zero.
        centre[-1] = 0
        centred = terms - centre
        _, vectors = np.linalg.eigh(centred.T @ centred)
        latent = vectors[:, ::-1][:, :LATENT].astype(np.float32)
        return cls(centre, latent, cls._unit(centred @ latent), labels.astype(np.float32))

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """The share of label 1 in the votes of each row's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        cosine = self._unit((terms - self.centre) @ self.latent) @ self.vectors.T
        most = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 2 + 1e-6
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def learn(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from a bounded sample of ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    small_batches(docs.sparkSession)
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(MAX_LABELLED)
    )

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row.tobytes() for row in describe(list(batch["text"]))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "terms": rows})

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(terms, f"doc_id {dict(docs.dtypes)['doc_id']}, quality double, terms binary")
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["terms"]))
    matrix = np.frombuffer(b"".join(r["terms"] for r in rows), np.float32).reshape(-1, TERMS)
    return Voters.fit(matrix, np.array([r["quality"] for r in rows]))


def score(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` of every document: 0 to 1, higher for likelier label 1."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            scores = [
                shared.value.score(describe(texts[at : at + BLOCK])) for at in range(0, len(texts), BLOCK)
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate(scores or [[]]).astype(float)})

    return docs.select("doc_id", "text").mapInPandas(vote, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
