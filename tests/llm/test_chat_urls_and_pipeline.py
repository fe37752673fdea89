"""Chat repair, URL verdicts, the range coder and the pipeline, on rows the tests build."""

import itertools

import numpy as np
import pytest

from tillroll.llm import chat, range_coder, url_filter

TURNS = "conv_id long, turn long, role string, text string"


def best_cost(roles):
    """Cheapest repair by trying every choice for every turn."""
    best = np.inf
    for picks in itertools.product(range(4), repeat=len(roles)):
        state, cost = 0, 0.0
        for role, pick in zip(roles, picks, strict=True):
            cost += chat.TURNS[chat._role(role)][0][state, pick]
            state = pick
        best = min(best, cost + chat.ENDINGS[state])
    return best


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repair_has_the_least_cost_in_any_pieces(length):
    for roles in itertools.product(["system", "user", "assistant", None], repeat=length):
        pieces = [chat.reduce_turns([role]) for role in roles]
        states = chat.piece_states(pieces)
        whole = chat.reduce_turns(list(roles))
        assert (whole[0] + chat.ENDINGS).min() == best_cost(roles)
        cost = sum(chat.TURNS[chat._role(r)][0][a, b] for r, (a, b) in zip(roles, states, strict=True))
        assert cost + chat.ENDINGS[states[-1][1]] == best_cost(roles)


def test_conversations_are_repaired_and_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat, "PIECE", 3)
    # Made-up turns for this test.
    rows = [(1, 0, " User ", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "hello")]
    rows += [(2, i, ("user", "assistant")[i % 2], str(i)) for i in range(20)]
    rows += [(3, 0, "assistant", "first"), (None, None, None, None), (4, 0, "user", None), (4, 0, "user", None)]
    found = chat.repair(spark.createDataFrame(rows, TURNS)).collect()
    assert len(found) == len(rows)
    whole = {}
    for row in sorted(found, key=lambda r: (r["conv_id"] or 0, r["position"])):
        whole[row["conv_id"]] = whole.get(row["conv_id"], "") + row["rendered"]
    turn = "<|im_start|>{}\n{}<|im_end|>\n".format
    assert whole[1] == turn("user", "hi\nthere") + turn("assistant", "hello")
    assert whole[2] == "".join(turn(("user", "assistant")[i % 2], i) for i in range(20))
    assert whole[3] == turn("user", "") + turn("assistant", "first")
    assert whole[None] == turn("user", "") + turn("assistant", "")
    assert chat.repair(spark.createDataFrame([], TURNS)).count() == 0


def test_urls_follow_rules_then_words(spark):
    plain = [f"https://{name}.example.org/en/{i}" for i in range(40) for name in ("rivergarden", "stonehouse", "winterlab")]
    topic = [f"http://www.{name}.example.org/de/{i}" for i in range(5) for name in ("cheap-pills", "casinowin")]
    odd = [None, "", "no scheme", "HTTP://Shop.NET/fr?x#y", "http://net/fr/", "http://a.net", "x://:80//"]
    pages = spark.createDataFrame(list(enumerate([*plain, *topic, *odd])), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, ("shop.net/",), ("net/fr", "net/")).collect()}
    urls = [*plain, *topic, *odd]
    verdicts = {url: found[i]["verdict"] for i, url in enumerate(urls)}
    assert {verdicts[u] for u in plain} == {"allow"}
    assert {verdicts[u] for u in topic} == {"block"}
    assert [(found[urls.index(u)]["host"], found[urls.index(u)]["path"], found[urls.index(u)]["rule"]) for u in odd] == [
        ("", "", None), ("", "", None), ("", "", None), ("shop.net", "/fr", "shop.net/"),
        ("net", "/fr/", "net/fr"), ("a.net", "", None), (":80", "//", None),
    ]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("hosts", [30, 40_000])
def test_url_verdicts_do_not_change_with_the_number_of_other_hosts(spark, hosts):
    # Made-up hosts, each with a word of its own.
    letters = str.maketrans("0123456789", "qrvfzjkwyh")
    clean = [f"https://{str(i).translate(letters)}q.example.org/en/{i}" for i in range(hosts)]
    topic = [f"https://poker-slots.example.org/en/{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate([*topic, *clean])), "page_id long, url string")
    blocked = url_filter.judge_urls(pages).where("verdict = 'block'").select("page_id").collect()
    assert sorted(r["page_id"] for r in blocked) == [0, 1, 2, 3, 4]


def test_host_names_split_by_words_of_other_urls(spark):
    urls = [f"https://{name}.example.org/{i}" for i, name in enumerate(["roulette", "my-roulette", "old-blackjack"])]
    urls += ["https://stone.example.org/blackjack/rules", "https://www.rouletteblackjack.com/a", "https://rouletteblackjack.com/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    words = {r["page_id"]: r["words"] for r in url_filter.judge_urls(pages).collect()}
    assert words[4] == ["www", "roulette", "blackjack", "a"]
    assert words[5] == ["roulette", "blackjack", "b"]
    assert words[1] == ["my", "roulette", "example"]


def test_segments_split_known_words():
    costs = {"cheap": 4.0, "pills": 4.0, "the": 3.0}
    assert url_filter.segment("cheappills", costs, 8.0, 3.2) == ["cheap", "pills"]
    assert url_filter.segment("xyzpills", costs, 8.0, 3.2) == ["xyz", "pills"]
    assert url_filter.segment("", costs, 8.0, 3.2) == []


@pytest.mark.parametrize("kinds", [1, 40, 65_536])
@pytest.mark.parametrize("count", [0, 1, 4_097, 20_000])
def test_range_coder_round_trip(count, kinds):
    ids = np.random.default_rng(count).integers(0, kinds, count)
    packed = range_coder.pack(ids)
    assert np.array_equal(range_coder.unpack(packed), ids)


def test_range_coder_notices_damage():
    packed = bytearray(range_coder.pack(np.arange(5_000) % 300))
    packed[-40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.unpack(bytes(packed))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tiny):
    import corpus_pipeline

    source = spark.read.parquet(f"{tiny}/documents.parquet")
    docs = source
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.dtypes == source.dtypes
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tiny}/labels.parquet").collect()}
    tokens = corpus_pipeline.run(spark, tiny).collect()
    assert all(r["round_trip"] for r in tokens)
    assert all(labels.get(r["doc_id"], 1) == 1 for r in tokens)
    assert 0.5 * source.count() < len(tokens) < source.count()
