"""The corpus operators applied to a folder of tables, each over all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    archives,
    byte_pairs,
    centroids,
    chat,
    decontaminate,
    quality_rules,
    quality_votes,
    repeats,
    sharding,
    simhash,
    token_files,
    url_filter,
    whitening,
)
from tillroll.llm.tables import read_corpus
from tillroll.session import work_dir

GOOD_SCORE = 0.3
SHARDS = 40
END_ID = 2
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, judged line by line."""
    judged = quality_rules.judge_lines(read_corpus(spark, root, "documents"))
    return judged.drop("clean_text")


def hash_tree_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards, and its shard once there is one more."""
    tree = sharding.even_tree(SHARDS)
    docs = read_corpus(spark, root, "documents")
    placed = sharding.write_shards(docs, tree, work_dir(spark, "llm", "shards", fresh=True))
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharding.with_shard(placed, sharding.grow(tree), "doc_id", "grown_shard").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its words."""
    return url_filter.judge_urls(read_corpus(spark, root, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the words that show it."""
    return decontaminate.contaminated(
        read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark")
    )


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes seen earlier are removed."""
    cut = repeats.cut_repeats(read_corpus(spark, root, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "cut.n_bytes",
        F.coalesce(F.aggregate("cut.removed", F.lit(0).cast("long"), lambda n, run: n + run["length"]), F.lit(0)).alias("n_removed"),
        F.size("cut.removed").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    voters = quality_votes.learn(docs, read_corpus(spark, root, "labels").where(~held_out))
    return quality_votes.score(docs, voters).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    coded = byte_pairs.round_trip(read_corpus(spark, root, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def coded_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from range-coded files."""
    path = work_dir(spark, "llm", "ids", fresh=True)
    token_files.write_ids(read_corpus(spark, root, "documents"), token_files.default_tokenizer(), END_ID, path)
    return token_files.read_ids(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation's turns, repaired to a legal order of roles and rendered."""
    return chat.repair(read_corpus(spark, root, "conversations"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from ZIP packages of web archives."""
    path = work_dir(spark, "llm", "pages", fresh=True)
    archives.write_packages(read_corpus(spark, root, "pages"), path)
    return archives.read_packages(spark, path).select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding among 16, after three rounds of moving their centroids."""
    found = centroids.cluster(read_corpus(spark, root, "embeddings"), count=16, rounds=3, dims=64)
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one row for each."""
    found = whitening.whiten(read_corpus(spark, root, "embeddings"), components=32)
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )
