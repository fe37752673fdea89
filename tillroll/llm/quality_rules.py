"""Line-first quality rules, in Spark's own expressions only.

Every line of a text is judged first: by the share of symbols and exclamation
marks among its characters (markup debris, shouting), by separators that turn
it into a menu or a table row, and by phrases of licences, cookie notices and
other page furniture.  Failing lines are removed.  A document is then rejected
when too little of its text is left, when it is too short, or when most of its
words stand in repeated three-word windows.

Null texts count as empty, and empty texts are rejected for being short.
Repeated rows are judged alike, an empty table gives an empty table, and
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
DEBRIS = r"[#*$%&|<>!]"
NOT_SEPARATORS = r"[^|>»›·•]"
SUSPECT = r"[#*$%&|<>!»›·•]"

#: Phrases of page furniture; a line of at most ``MAX_BOILERPLATE_CHARS`` that
#: holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie",
    "enable javascript",
    "subscribe to our",
    "sign up for",
    "click here",
)
MAX_BOILERPLATE_CHARS = 200

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DEBRIS_SHARE = 0.04
MIN_SEPARATORS = 3
MIN_KEPT_SHARE = 0.5


def has_boilerplate(text: Column) -> Column:
    lower = F.lower(text)
    found = F.lit(False)
    for phrase in BOILERPLATE:
        found = found | lower.contains(phrase)
    return found


def line_fails(line: Column) -> Column:
    """Whether one line is debris, navigation or boilerplate."""
    chars = F.length(line)
    debris = chars - F.length(F.regexp_replace(line, DEBRIS, ""))
    separators = F.length(F.regexp_replace(line, NOT_SEPARATORS, ""))
    return (
        (debris > chars * MAX_DEBRIS_SHARE) & (debris > 1)
        | (separators >= MIN_SEPARATORS) & (separators * 40 > chars)
        | (chars <= MAX_BOILERPLATE_CHARS) & has_boilerplate(line)
    )


def _sorted_codes(words: Column, starts: Column, mask: Column, seed: int) -> Column:
    """The three-word windows from each of ``starts`` on as sorted longs.

    Each window becomes one long: its hash above, its position in the low bits
    that ``mask`` covers.  Sorting them brings equal windows together, so the
    work stays near linear in the length of the text.
    """
    return F.sort_array(
        F.transform(
            starts,
            lambda i: F.xxhash64(F.lit(seed), F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
            .bitwiseAND(F.bitwise_not(mask))
            .bitwiseOR(i.cast("long")),
        )
    )


def _twice(codes: Column, mask: Column) -> Column:
    """Positions of the windows whose hash comes twice or more in sorted ``codes``."""

    def same(x: Column, other: Column) -> Column:
        return x.bitwiseOR(mask) == other.bitwiseOR(mask)

    found = F.filter(codes, lambda x, i: same(x, F.get(codes, i - 1)) | same(x, F.get(codes, i + 1)))
    return F.transform(found, lambda x: x.bitwiseAND(mask).cast("int"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents kept, with failing lines removed from ``text`` and ``n_chars`` to match."""
    own = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    kinds = dict(docs.dtypes)
    # The optimizer would copy the whole of the rules into a filter that it moves
    # down; it leaves a filter above a column that depends on the partition.
    return (
        judge_lines(docs, row="row")
        .withColumn("partition", F.spark_partition_id())
        .where(F.col("kept") & (F.col("partition") >= 0))
        .select(*(own.get(c, F.col("row")[c]).cast(kinds[c]).alias(c) for c in docs.columns))
    )


def judge_lines(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per document with its measures, cleaned text and verdict.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``clean_text``,
    ``kept_share`` (of the word characters, in lines that pass) and ``kept``.
    With ``row``, a column of that name holds the whole input row.
    """
    carried = [row] if row else []
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.select("doc_id", text.alias("text"), *(F.struct(*docs.columns).alias(c) for c in carried))
    split = source.select(
        "doc_id",
        *carried,
        "text",
        F.col("text").rlike(SUSPECT).alias("marked"),
        F.array_remove(F.split("text", GAP), "").alias("words"),
        F.split("text", "\n").alias("lines"),
    )
    sized = split.select(
        "doc_id",
        *carried,
        F.size("words").alias("n_words"),
        "words",
        F.expr("shiftleft(1L, length(bin(size(words)))) - 1L").alias("mask"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.when(
            F.col("marked"), F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))
        )
        .otherwise(0)
        .alias("n_symbols"),
        F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("worded"),
        F.size("lines").alias("n_lines"),
        # A text without such a character or phrase has no line to remove.
        F.when(
            F.col("marked") | has_boilerplate(F.col("text")),
            F.filter("lines", lambda line: ~line_fails(line)),
        )
        .otherwise(F.col("lines"))
        .alias("good"),
    )
    words, mask = F.col("words"), F.col("mask")
    starts = F.when(F.col("n_words") > 2, F.sequence(F.lit(0), F.col("n_words") - 3)).otherwise(F.array().cast("array<int>"))
    # In a very long text little room is left for the hash, and different windows
    # can share one.  Those found are compared once more by another hash.
    ordered = (
        sized.withColumn("codes", _sorted_codes(words, starts, mask, 1))
        .withColumn("again", _sorted_codes(words, _twice(F.col("codes"), mask), mask, 2))
        .withColumn("twice", _twice(F.col("again"), mask))
    )
    covered = F.flatten(F.transform("twice", lambda p: F.array(p, p + 1, p + 2)))
    measured = ordered.select(
        "doc_id",
        *carried,
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        (F.size("good") < F.col("n_lines")).alias("cut"),
        F.array_join("good", "\n").alias("clean_text"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    left = F.when(F.col("cut"), F.length(F.regexp_replace("clean_text", GAP, ""))).otherwise(
        F.col("word_chars")
    )
    return measured.select(
        "*",
        base_failed.alias("base_failed"),
        F.when(F.col("word_chars") > 0, left / F.col("word_chars")).otherwise(0.0).alias("kept_share"),
    ).drop("cut").withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT_SHARE))
