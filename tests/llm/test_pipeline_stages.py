"""Every stage of the corpus pipeline on odd rows, and the operators' rarer cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tillroll.llm import chat, decontaminate, quality_rules, repeats

STAGES = dict(corpus_pipeline.STAGES)
# Columns named like those that operators make on the way.
SCHEMA = "doc_id long, text string, _row string, cut int, _spans int, place string, partition int, print long"


@pytest.fixture
def corpus(spark, tmp_path):
    """Runs one stage on rows of (doc_id, text), beside a benchmark of one item made up for the test."""
    passage = prose(99, 40)
    items = spark.createDataFrame([("item", passage), ("short", "of it"), (None, None)], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")

    def run(name, rows):
        docs = spark.createDataFrame([(i, text, "r", 1, 2, "p", 3, 4) for i, text in rows], SCHEMA).repartition(3)
        done = STAGES[name](spark, docs, str(tmp_path))
        if name != "token ids":
            assert done.dtypes == docs.dtypes
            assert all(r[2:] == ("r", 1, 2, "p", 3, 4) for r in done.collect())
        return sorted(((r["doc_id"], r["text"] if "text" in done.columns else r["n_tokens"]) for r in done.collect()), key=str)

    return run, passage


def test_every_stage_takes_an_empty_table(corpus):
    run, _ = corpus
    assert [run(name, []) for name in STAGES] == [[]] * 5


def test_quality_rules_drop_null_and_short_texts(corpus):
    good = prose(1, 90)
    rows = [(None, good), (1, good), (1, "short"), (2, None), (3, ""), (1, good)]
    assert corpus[0]("quality rules", rows) == sorted([(None, good), (1, good), (1, good)], key=str)


def test_near_duplicates_keep_one_row_of_each_group(corpus):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(5, a), (3, a), (3, b), (None, a), (None, c), (None, c), (None, d), (7, b), (7, b), (9, None), (10, ""), (8, prose(8, 60))]
    kept = corpus[0]("near duplicates", rows)
    assert kept == sorted([(3, a), (3, b), (None, c), (None, d), (8, rows[-1][1]), (9, None)], key=str)


def test_repeated_strings_are_cut_under_shared_missing_and_very_large_ids(corpus):
    a, b = prose(1, 60), prose(2, 60)
    rows = [(2**62, a), (2**62, a), (2**63 - 1, b), (-(2**63), b), (None, a), (None, None), (4, None)]
    kept = corpus[0]("repeated strings", rows)
    assert kept == sorted([(2**62, a), (-(2**63), b), (None, a), (None, None), (4, None)], key=str)


def test_benchmark_leaks_go_whatever_their_id(corpus):
    run, passage = corpus
    clean = prose(3, 60)
    rows = [(None, f"x {passage} y"), (1, passage), (1, clean), (None, clean), (2, None)]
    assert run("benchmark leaks", rows) == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_token_ids_of_null_and_empty_texts(corpus):
    assert corpus[0]("token ids", [(None, None), (1, ""), (2, "a")]) == [(1, 0), (2, 1), (None, 0)]


def slow_tiles(item, doc, least):
    """Greedy tiling by comparing all places."""
    used_item, used_doc, tiles = set(), set(), []
    for length in range(min(len(item), len(doc)), least - 1, -1):
        for x in range(len(item) - length + 1):
            for y in range(len(doc) - length + 1):
                own, other = range(x, x + length), range(y, y + length)
                if item[x : x + length] == doc[y : y + length] and not used_item & set(own) and not used_doc & set(other):
                    used_item |= set(own)
                    used_doc |= set(other)
                    tiles.append((x, y, length))
    return tiles


def test_tiles_equal_a_plain_greedy_tiling():
    rng = random.Random(6)
    for _ in range(300):
        kinds = rng.randint(1, 4)
        item, doc = ([rng.randrange(kinds) for _ in range(rng.randint(0, 25))] for _ in range(2))
        found = decontaminate.tile(np.array(item, np.uint64), np.array(doc, np.uint64), 2)
        assert found == slow_tiles(item, doc, 2)


def test_a_long_text_of_one_word_is_tiled_in_linear_space():
    item, doc = np.full(200, 7, np.uint64), np.full(100_000, 7, np.uint64)
    assert decontaminate.tile(item, doc) == [(0, 0, 200)]


def test_different_windows_of_a_very_long_text_are_not_repeats(spark):
    # Each word comes once, so nothing repeats, however many windows share part of a hash.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: F.conv(i.cast("string"), 10, 36)), " ")
    row = quality_rules.judge_lines(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).drop("clean_text").first()
    assert (row["n_words"], row["n_repeat_words"]) == (3_000_000, 0)


def test_roles_are_read_without_the_space_around_them(spark):
    turns = [(1, 1, "assistant\n", "Hello."), (2, 1, "\t User ", "Hi."), (2, 2, "ASSISTANT\r\n", "Yes?")]  # made-up chats
    found = chat.repair(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert [(r["role"], r["inserted"]) for r in sorted(found)] == [("assistant", ["user"]), ("user", []), ("assistant", [])]


def test_other_columns_may_share_the_name_of_the_result(frame):
    rows = repeats.cut_repeats(frame([(1, "short")]).withColumnRenamed("lang", "_row")).collect()
    assert (rows[0]["_row"], rows[0]["cut"]["removed"]) == ("en", [])
