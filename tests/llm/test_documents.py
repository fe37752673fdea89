"""Operators on documents against brute-force versions, on rows the tests build."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import (
    byte_pairs,
    decontaminate,
    quality_rules,
    quality_votes,
    repeats,
    sharding,
    simhash,
    token_files,
)

GAP = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_line_rules_measure_words_lines_and_repeats(frame, odd_rows):
    shout = "\n".join(["BUY!! NOW!! CHEAP!!"] * 30)
    texts = [*odd_rows, (7, prose(2, 80)), (8, shout), (9, prose(3, 70) + "\nAll rights reserved.\nhome | news | shop | help"), (10, "a b c " * 40)]
    for row in rows_of(quality_rules.judge_lines(frame(texts))):
        text = next(t for i, t in texts if i == row["doc_id"]) or ""
        words, lines = GAP.findall(text), [line for line in text.split("\n") if GAP.search(line)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
        assert row["kept"] == (row["doc_id"] in (7, 9) or len(words) > 1000)


def test_cleaning_removes_failing_lines_and_keeps_other_columns(frame):
    good = prose(3, 70)
    df = frame([(1, good + "\nAll rights reserved.\nhome | news | shop | help"), (2, "short")])
    cleaned = quality_rules.clean_documents(df)
    assert cleaned.columns == df.columns
    assert rows_of(cleaned) == [{"doc_id": 1, "text": good, "lang": "en", "score": "x"}]


def slow_fingerprint(text):
    words = GAP.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_reach_all_linked_documents(frame, odd_rows, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 5)
    base = prose(5, 400).split()
    near = [(20 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(40)]
    texts = [*odd_rows, *near, *((100 + i, prose(50 + i, 30)) for i in range(30))]
    found = rows_of(simhash.near_duplicates(frame(texts)))
    prints = {i: slow_fingerprint(t) for i, t in texts if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert len(found) == len(texts)
    for row in found:
        if row["doc_id"] is not None:
            assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}"
            assert row["component_id"] == group[row["doc_id"]]


def crowded(rng, pair):
    """The pair and fingerprints that fill its trie nodes down to 51 bits in every rotation, none of them near another."""
    full = (1 << 64) - 1
    found = list(pair)
    for start in np.cumsum((0, *simhash.BLOCKS[:-1])).tolist():
        for one in pair:
            turned, added = (one << start | one >> (64 - start)) & full, 0
            for _ in range(5_000):
                other = turned >> 13 << 13 | rng.getrandbits(13)
                other = (other >> start | other << (64 - start)) & full
                if added < 9 and all((other ^ f).bit_count() > 4 for f in found):
                    found.append(other)
                    added += 1
    return found


def test_four_differing_bits_are_found_however_they_lie(spark):
    rng = random.Random(3)
    starts = np.cumsum((0, *simhash.BLOCKS)).tolist()
    pairs = [(0, 0x8004002001000000)]
    for blocks in itertools.combinations_with_replacement(range(5), 4):
        counts = [blocks.count(b) for b in range(5)]
        first = [starts[b] + i for b in range(5) for i in range(counts[b])]
        last = [starts[b + 1] - 1 - i for b in range(5) for i in range(counts[b])]
        for bits in (first, last):
            one = rng.getrandbits(64)
            pairs.append((one, one ^ sum(1 << (63 - bit) for bit in bits)))
    prints = np.array(sorted({f for pair in pairs for f in crowded(rng, pair)}), np.uint64).view(np.int64)
    links = simhash.near_prints(spark.createDataFrame([(p,) for p in prints.tolist()], "print long")).collect()
    found = {frozenset((r["a"] % (1 << 64), r["b"] % (1 << 64))) for r in links}
    assert found == {frozenset(pair) for pair in pairs}


def test_one_document_of_each_group_stays(frame):
    text = prose(7, 60)
    kept = simhash.one_of_each(frame([(3, text), (2, text), (2, text), (9, prose(8, 60))]))
    assert sorted(r["doc_id"] for r in rows_of(kept)) == [2, 9]


def brute_repeats(texts):
    seen, gone = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone[i] = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[i][at : at + 100] = True
            seen.add(data[at : at + 100])
    return gone


@pytest.mark.parametrize("most", [1, 10_000])
def test_repeated_strings_match_brute_force(frame, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_PHRASES", most)
    shared, other = prose(11, 40), prose(12, 30)
    texts = [(i, f"{prose(100 + i, 20)} {shared[i:]} é {prose(200 + i, 9)} {other}") for i in range(12)]
    texts += [(20, "ab" * 400), (21, "ab" * 300 + "c"), (22, shared), (23, shared), (24, None), (25, ""), (26, "x" * 99)]
    gone = brute_repeats(texts)
    for row in rows_of(repeats.cut_repeats(frame(texts))):
        data = np.frombuffer((row["text"] or "").encode(), np.uint8)
        assert row["cut"]["kept"] == data[~gone[row["doc_id"]]].tobytes(), row["doc_id"]
        assert sum(run["length"] for run in row["cut"]["removed"]) == gone[row["doc_id"]].sum()


def test_repeated_ids_lose_all_but_the_first_text(frame, odd_rows):
    text = prose(13, 50)
    rows = rows_of(repeats.cut_repeats(frame([*odd_rows, (8, text), (8, text), (None, text)])))
    left = sorted(len(r["cut"]["kept"]) for r in rows if r["text"] == text)
    assert left == [0, len(text), len(text)]


def test_tiling_finds_reordered_passages_only(frame, odd_rows, spark):
    item = prose(21, 40).split()
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [
        *odd_rows,
        (10, f"{prose(22, 50)} {' '.join(item).upper()}. {prose(23, 50)}"),
        (11, f"{' '.join(item[20:])}! {prose(24, 9)} {' '.join(item[:20])}"),
        (12, " ".join(item[:20])),
        (13, " ".join(reversed(item))),
    ]
    found = rows_of(decontaminate.contaminated(frame(texts), benchmark))
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in found) == [(10, 1, 1.0), (11, 1, 1.0)]
    assert decontaminate.contaminated(frame(texts), benchmark.limit(0)).count() == 0


def test_votes_separate_held_out_texts(frame, odd_rows, spark):
    good = [(i, prose(i, 60) + ".") for i in range(100, 200)]
    bad = [(i, prose(i, 60).replace(" ", "%%% ")) for i in range(200, 300)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(100, 300) if i % 5] + [(1, None)], "doc_id long, quality int")
    docs = frame([*odd_rows, *good, *bad])
    scores = rows_of(quality_votes.score(docs, quality_votes.learn(docs, labels)))
    assert len(scores) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in scores)
    held_out = [r for r in scores if r["doc_id"] is not None and r["doc_id"] >= 100 and r["doc_id"] % 5 == 0]
    assert all((r["score"] > 0.5) == (r["doc_id"] < 200) for r in held_out)
    untaught = quality_votes.learn(docs, labels.limit(0))
    assert {r["score"] for r in rows_of(quality_votes.score(docs, untaught))} == {0.5}


def test_byte_pairs_equal_the_tiktoken_library(frame, odd_rows):
    import tiktoken

    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_rows, (7, "don't  stop\r\n 12³ 日本語 " + "ha" * 200), (8, "\x1c\x85 　x")]
    coded = byte_pairs.decode(byte_pairs.encode(frame(texts), ranks), ranks)
    for row in rows_of(coded):
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_token_files_give_back_every_id_in_order(frame, odd_rows, spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [*odd_rows[1:], *((i, prose(i, 200)) for i in range(30, 50))]
    path = f"{tmp_path}/ids"
    token_files.write_ids(frame(texts), token_files.default_tokenizer(), 2, path)
    library, start = Tokenizer.from_file(token_files.default_tokenizer()), 0
    found = sorted(rows_of(token_files.read_ids(spark, path)), key=lambda r: r["start"])
    for (doc_id, text), row in zip(sorted(texts, key=lambda t: t[0]), found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_token_ids_are_gathered_into_few_records_and_read_without_a_shuffle(frame, spark, tmp_path):
    path = f"{tmp_path}/ids"
    token_files.write_ids(frame([(7, f"text {i}") for i in range(2_500)]), token_files.default_tokenizer(), 2, path)
    assert spark.read.parquet(path).count() == 1
    found = token_files.read_ids(spark, path)
    assert found.count() == 2_500
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(part#" not in plan.split("BroadcastExchange")[0]


def test_shards_have_gapless_slots_and_growth_moves_rows_into_the_new_shard_only(frame, odd_rows, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 20)
    tree = sharding.even_tree(9)
    texts = [*odd_rows, *((i, f"text {i}") for i in range(10, 2000))]
    placed = sharding.write_shards(frame(texts), tree, f"{tmp_path}/shards")
    rows = rows_of(sharding.with_shard(placed, sharding.grow(tree), "doc_id", "grown"))
    assert len(rows) == len(texts)
    for shard in range(9):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
        assert 150 < len(slots) < 300
    assert {r["grown"] for r in rows if r["grown"] != r["shard"]} == {9}


def test_weights_set_the_size_of_a_shard(spark):
    tree = (sharding.Shard("a", "r", 0, 3.0), sharding.Shard("a", "r", 1), sharding.Shard("b", "r", 2, 4.0))
    counts = sharding.with_shard(spark.range(8000), tree, "id", "shard").groupBy("shard").count().collect()
    assert {r["shard"]: round(r["count"] / 1000) for r in counts} == {0: 3, 1: 1, 2: 4}


def test_empty_tables_give_empty_results(frame, tmp_path):
    none = frame([])
    ranks = byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    assert quality_rules.judge_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.cut_repeats(none).count() == 0
    assert byte_pairs.encode(none, ranks).count() == 0
    assert sharding.write_shards(none, sharding.even_tree(3), f"{tmp_path}/none").count() == 0
    token_files.write_ids(none, token_files.default_tokenizer(), 2, f"{tmp_path}/ids")
    assert token_files.read_ids(none.sparkSession, f"{tmp_path}/ids").count() == 0


def test_digests_of_the_round_trip_query(spark, tiny):
    from tillroll.llm import queries

    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    for row in rows_of(queries.byte_pair_round_trip(spark, tiny)):
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
    for row in rows_of(queries.hash_tree_shards(spark, tiny).withColumn("n", F.lit(1))):
        assert row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
