"""URL filter: rules first, then a word model of host and path.

Host names run words together (``cheappills``).  A Viterbi search over unigram
costs splits each host label into known words and unknown stretches; the costs
come from how many sites of the table use a word by itself in a host or path.
A multinomial naive Bayes model then scores the words of host and path.  It
learns from the whole table: URLs whose host holds a word of a blocked topic
are its examples of one class, all others of the other.  Every word is counted
by itself, so a verdict does not hang on how many other words there are.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is allowed.  Repeated rows are judged alike and count as often as they
come; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Words that mark a host of a blocked topic: gambling, pills, adult sites,
#: advertising, loans and link spam.
BLOCKED_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "bingo", "bonus", "casino", "cheap", "clickbait",
    "diet", "escort", "free", "gambling", "jackpot", "loan", "loans", "lottery", "pharma",
    "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "tracker",
    "viagra", "win", "xxx",
)
#: One of these words alone does not make a host an example of the blocked class.
WEAK_WORDS = ("bonus", "cheap", "diet", "free", "loan", "loans", "win")
#: Everyday words of host names.  Like blocked words they count as used by one
#: site more, so that they split off in small tables too.
COMMON_WORDS = (
    "app", "art", "blog", "book", "books", "business", "city", "club", "data", "docs", "farm",
    "food", "forum", "games", "garden", "health", "help", "home", "house", "info", "lab", "learn",
    "library", "life", "live", "mail", "media", "music", "net", "news", "online", "open", "page",
    "paper", "photo", "press", "radio", "school", "science", "shop", "site", "sports", "store",
    "tech", "the", "times", "track", "travel", "university", "weather", "web", "wiki", "work",
    "world", "www",
)
#: Letters of a word that can split off: shorter ones are mostly codes, and a host label has no more than 63.
SHORTEST, LONGEST = 3, 63
#: Added to both classes for each distinct word, and dealt to the words by how often they occur.
SMOOTHING = 0.5
#: Log odds of blocking before any word is seen; everyday words alone come near 0 by chance.
START = -1.0
#: A key with more than this part of all rows is joined by broadcast; there are fewer than 1,000 of them.
HOT_SHARE = 0.001


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` whose host is this one or above it and whose path starts this one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segment(label: str, costs: dict[str, float], unknown: float, per_letter: float) -> list[str]:
    """The cheapest split of ``label`` into known words and unknown stretches.

    An unknown stretch costs ``unknown`` once and ``per_letter`` for each
    letter, so it is never cheaper in pieces.
    """
    longest = max(map(len, costs), default=0)
    # Best cost up to each place, once ending in a word and once in an unknown stretch.
    known, stray = [0.0], [math.inf]
    came: list[tuple[int, int]] = [(0, 0)]
    for end in range(1, len(label) + 1):
        best, start = math.inf, 0
        for begin in range(max(0, end - longest), end):
            cost = costs.get(label[begin:end])
            if cost is not None and min(known[begin], stray[begin]) + cost < best:
                best, start = min(known[begin], stray[begin]) + cost, begin
        opened, extended = known[end - 1] + unknown, stray[end - 1]
        known.append(best)
        stray.append(min(opened, extended) + per_letter)
        came.append((start, end - 1 if opened < extended else came[end - 1][1]))
    words, end = [], len(label)
    while end:
        start = came[end][0] if known[end] <= stray[end] else came[end][1]
        words.append(label[start:end])
        end = start
    return words[::-1]


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key once and, as ``n``, how many of the rows have it.

    Frequent keys are broadcast, so no task of the join gathers their rows.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(table.where(F.col("n") > total * HOT_SHARE))
    rest = rows.join(hot.select(key), key, "left_anti").join(table.where(F.col("n") <= total * HOT_SHARE), key)
    return rows.join(hot, key).unionByName(rest).drop("n")


def lexicon(parts: DataFrame) -> DataFrame:
    """Columns ``word`` and ``sites``, the number of sites that use the word by itself; ``www.`` makes no other site."""
    site = F.regexp_replace("host", r"^www\.", "").alias("site")
    used = parts.select(site, F.explode(F.concat("names", "path_words")).alias("word")).distinct().select("word")
    listed = parts.sparkSession.createDataFrame([(w,) for w in sorted({*BLOCKED_WORDS, *COMMON_WORDS})], "word string")
    words = used.where(F.length("word").between(SHORTEST, LONGEST)).unionByName(listed)
    return words.groupBy("word").agg(F.count("*").alias("sites"))


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Adds ``pieces``, the words of each distinct ``name``, by the lexicon ``words``.

    One site that uses the whole name is left out: a host is no proof that its
    own name is a single word.
    """
    total = math.log(words.agg(F.sum("sites")).first()[0])
    starts = names.where(F.length("name") >= SHORTEST).select(
        "name", F.explode(F.expr(f"sequence(1, length(name) - {SHORTEST - 1})")).alias("at")
    )
    ends = f"sequence({SHORTEST}, least({LONGEST}, length(name) - at + 1))"
    inside = starts.select("name", F.explode(F.expr(f"transform({ends}, n -> substring(name, at, n))")).alias("word")).distinct()
    table = stored(inside.groupBy("word").agg(F.count("*").alias("n")).join(words, "word"), "url_name_words")
    others = F.col("sites") - F.when(F.col("word") == F.col("name"), 1).otherwise(0)
    known = looked_up(inside, table, "word").withColumn("sites", others).where("sites > 0")
    found = known.groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("sites").alias("sites"))

    @F.pandas_udf("array<string>")
    def pieces(name: pd.Series, known: pd.Series, sites: pd.Series) -> pd.Series:
        split = []
        for one, words, counts in zip(name, known, sites, strict=True):
            costs = {} if words is None else {w: total - math.log(n) for w, n in zip(words, counts, strict=True)}
            split.append(segment(one, costs, total, math.log(26)))
        return pd.Series(split, dtype=object)

    return names.join(found, "name", "left").select(*names.columns, pieces("name", "known", "sites").alias("pieces"))


def with_words(parts: DataFrame) -> DataFrame:
    """Adds ``host_words`` and ``path_words``; top-level domains are left out."""
    names = F.array_remove(F.split(F.regexp_extract("host", r"(?s)^(.*)\.", 1), r"\P{L}+"), "")
    path = F.array_remove(F.split(F.lower("path"), "[^a-z]+"), "")
    parts = stored(parts.withColumn("names", names).withColumn("path_words", path), "url_parts")
    hosts = stored(parts.groupBy("host", "names").agg(F.count("*").alias("n")), "url_hosts")
    each = hosts.select("host", F.posexplode("names").alias("at", "name"))
    split = stored(split_names(each.groupBy("name").agg(F.count("*").alias("n")), stored(lexicon(parts), "url_lexicon")), "url_names")
    in_order = F.array_sort(F.collect_list(F.struct("at", "pieces")))
    words = looked_up(each, split, "name").groupBy("host").agg(F.flatten(in_order["pieces"]).alias("host_words"))
    no_words = F.array().cast("array<string>")
    table = hosts.join(words, "host", "left").select("host", "n", F.coalesce("host_words", no_words).alias("host_words"))
    return looked_up(parts.drop("names"), stored(table, "url_host_words"), "host")


def bayes_weights(words: DataFrame) -> DataFrame:
    """Columns ``word``, ``n`` (how often it occurs) and ``weight``, its log odds of the blocked class.

    Words that are as common in both classes weigh nothing, whatever the sizes
    of the classes.  A word that no example holds always speaks against blocking.
    """
    strong = [w for w in BLOCKED_WORDS if w not in WEAK_WORDS]
    weak_found = F.size(F.array_intersect("host_words", F.array(*map(F.lit, WEAK_WORDS))))
    example = F.arrays_overlap("host_words", F.array(*map(F.lit, strong))) | (weak_found > 1)
    marked = words.select(example.alias("blocked"), F.explode(F.concat("host_words", "path_words")).alias("word"))
    counts = stored(
        marked.groupBy("word").agg(F.count_if("blocked").alias("yes"), F.count_if(~F.col("blocked")).alias("no")),
        "url_word_counts",
    )
    kinds, yes, no = counts.agg(F.count("*"), F.coalesce(F.sum("yes"), F.lit(0)), F.coalesce(F.sum("no"), F.lit(0))).first()
    added = SMOOTHING * kinds
    share = (F.col("yes") + F.col("no")) / F.lit(max(yes + no, 1))
    odds = F.log((F.col("yes") + added * share) / (F.col("no") + added * share) * F.lit((no + added + 1) / (yes + added + 1)))
    weight = F.when(F.col("yes") == 0, F.least(odds, F.log(SMOOTHING / (F.col("no") + SMOOTHING)))).otherwise(odds)
    return counts.select("word", (F.col("yes") + F.col("no")).alias("n"), weight.alias("weight"))


def judge_urls(pages: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = ()) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule``, ``words``, ``score`` and ``verdict``.

    ``score`` is the model's log odds that the URL is to be blocked.  They start
    at ``START`` and not at the share of blocked pages: blocked hosts are rare,
    and a missed one costs more than their share would say.  A fitting rule
    overrules it; of several, the longest counts.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    words = stored(with_words(parts).withColumn("row", F.monotonically_increasing_id()), "url_words")
    each = words.select("row", F.explode(F.concat("host_words", "path_words")).alias("word"))
    # Added in order of size, so that the sum is the same in every run.
    weights = F.array_sort(F.collect_list("weight"))
    scores = looked_up(each, bayes_weights(words), "word").groupBy("row").agg(
        F.aggregate(weights, F.lit(START), lambda total, weight: total + weight).alias("score")
    )
    judged = words.join(scores, "row", "left").select(
        "page_id",
        "host",
        "path",
        longest_rule(F.col("host"), F.col("path"), [*allow, *block]).alias("rule"),
        F.concat("host_words", "path_words").alias("words"),
        F.coalesce("score", F.lit(START)).alias("score"),
    )
    by_rule = F.when(F.col("rule").isin(*allow), "allow") if allow else F.when(F.lit(False), "allow")
    return judged.withColumn(
        "verdict",
        by_rule.when(F.col("rule").isNotNull(), "block").when(F.col("score") > 0, "block").otherwise("allow"),
    )
