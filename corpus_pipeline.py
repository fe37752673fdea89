"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
corpus tables, and returns the documents it kept with the columns they came
with.  The last one returns token ids.  :func:`run` writes each stage's result
to the shared work folder and hands it on.

Every stage judges rows, not ids, so documents may share a ``doc_id`` or have
none.  Null texts count as empty; the quality rules reject them.  Equal rows are
copies, of which one stays.  An empty table stays empty, and other columns are
passed on under any name up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_pairs, decontaminate, quality_rules, repeats, simhash
from tillroll.llm.tables import free_name, read_corpus, stored


def keep_good_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines of the others."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 100 bytes or more that stand in an earlier document or further up.

    A document of which nothing is left goes.
    """
    name = free_name(docs, "cut")
    cut = repeats.cut_repeats(docs, name)
    touched = F.size(f"{name}.removed") > 0
    text = F.when(touched, repeats.whole_characters(F.col(f"{name}.kept"))).otherwise(F.col("text"))
    left = cut.withColumn("text", text).where(~touched | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, read_corpus(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    coded = byte_pairs.round_trip(docs.select("doc_id", "text"), ranks)
    whole = F.col("coded.decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", whole.alias("round_trip")
    )


STAGES = [
    ("quality rules", keep_good_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of the folder ``root``."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
