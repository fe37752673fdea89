"""Time frames, purchase sequences, shifts and duplicate names against plain versions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tillroll.operators import duplicates, frames, sequences, shifts

SALES = "receipt_id long, sold_at timestamp_ntz, shop_id long, customer_id long, product_id long, quantity int, amount double"


def _at(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def test_estimates_from_small_summaries_stay_close(spark):
    rng = random.Random(2)
    rows = [(i, _at(rng.randrange(60)), 1, int(rng.paretovariate(0.4)) % 20_000, 1, 1, 1.0) for i in range(60_000)]
    summaries = frames.daily_customers(spark.createDataFrame(rows, SALES), size=1_000).cache()
    assert summaries.groupBy("sale_date").count().agg({"count": "max"}).first()[0] < 1_200
    days = [_at(d).date() for d in (0, 1, 20, 59, 80, 90)]
    wanted = list(itertools.combinations(days, 2))
    for row in frames.repeat_rate_in_frames(summaries, wanted, size=1_000).collect():
        orders = {}
        for _, at, _, customer, *_ in rows:
            if row["frame_start"] <= at.date() < row["frame_end"]:
                orders[customer] = orders.get(customer, 0) + 1
        assert row["customers_estimate"] == pytest.approx(len(orders), rel=0.15)
        if orders:
            assert row["repeat_rate_pct"] == pytest.approx(100 * sum(n > 1 for n in orders.values()) / len(orders), abs=6)
        else:
            assert row["repeat_rate_pct"] is None


def follows(visits, sequence):
    rest = iter(visits)
    return all(any(step <= visit for visit in rest) for step in sequence)


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(3)
    histories = {c: [frozenset(rng.sample(range(4), rng.randint(1, 2))) for _ in range(rng.randint(1, 3))] for c in range(20)}
    rows = [(10 * c + i, _at(i), 1, c, p, 1, 1.0) for c, visits in histories.items() for i, visit in enumerate(visits) for p in visit]
    rows += [(900, _at(9), 1, 1, 3, -1, 1.0), (901, _at(9), 1, None, 3, 1, 1.0), (902, _at(9), 1, 50, 77, 1, 1.0)]
    sets = [frozenset(s) for n in (1, 2) for s in itertools.combinations(range(4), n)]
    expected = {}
    for length in (1, 2, 3):
        for sequence in itertools.product(sets, repeat=length):
            count = sum(follows(visits, sequence) for visits in histories.values())
            if count / 21 >= 0.2:
                expected[tuple(tuple(sorted(s)) for s in sequence)] = (count, count / 21)
    found = sequences.purchase_sequences(spark.createDataFrame(rows, SALES), 0.2).collect()
    assert {tuple(map(tuple, r["sequence"])): (r["customers"], r["support"]) for r in found} == expected
    assert len(found) == len(expected) and any(len(s) > 1 for s in expected)
    assert sequences.purchase_sequences(spark.createDataFrame([], SALES)).collect() == []


def slow_total(series, cuts):
    edges = [0, *cuts, len(series)]
    noise = np.mean(np.diff(series) ** 2) / 2
    return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + 3 * np.log(len(series)) * noise * len(cuts)


def test_cuts_equal_a_search_of_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(40):
        series = rng.normal(size=rng.integers(3, 19)) + np.repeat([0, rng.choice([0, 4]), 1], 9)[: rng.integers(3, 19)].mean()
        series[len(series) // 2 :] += rng.choice([0, 5])
        choices = [c for n in range(3) for c in itertools.combinations(range(1, len(series)), n)]
        choices = [c for c in choices if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, len(series)]))]
        least = min(choices, key=lambda c: slow_total(series, c)) if len(series) >= 6 else ()
        found = shifts.stretches(series, least=3)
        assert slow_total(series, [a for a, _ in found[1:]]) <= slow_total(series, least) + 1e-9
    assert shifts.stretches(np.full(40, 0.1)) == [(0, 40)]


def test_a_planted_shift_is_found_and_a_steady_shop_has_none(spark):
    rng = random.Random(5)
    rows = []
    for week in range(60):
        season = 1 + week % 52 / 52
        for shop, level in ((1, 100), (2, 40 if week < 30 else 80), (3, 200)):
            if (shop, week) != (1, 10):
                rows.append((week, _at(7 * week + rng.randrange(7)), shop, 1, 1, 1, season * (level + rng.random())))
    found = shifts.shop_sales_shifts(spark.createDataFrame(rows, SALES).where("shop_id > 1")).orderBy("shop_id", "from_week").collect()
    assert [(r["shop_id"], r["from_week"]) for r in found] == [(s, _at(d).date()) for s, d in ((2, 0), (2, 210), (3, 0), (3, 210))]
    assert found[0]["shift"] is None and found[1]["shift"] == pytest.approx(100 * (80 / 280 - 40 / 240), abs=0.5)
    steady = spark.createDataFrame(rows, SALES).where("shop_id = 3").collect()
    assert len(shifts.shop_sales_shifts(spark.createDataFrame(steady, SALES)).collect()) == 1


def test_names_are_compared_by_their_parts(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("abc ") for _ in range(rng.randint(0, 9))) for _ in range(150)] + ["AB", "ab ", "a  b", "Ünï \U0001f600", "ünï  \U0001f600", None]

    def parts(name):
        name = " ".join((name or "").lower().split())
        return {name[i : i + 3] for i in range(max(len(name) - 2, 1))} if name else set()

    expected = []
    for (i, a), (j, b) in itertools.combinations(enumerate(map(parts, names)), 2):
        if a and b and len(a & b) / len(a | b) >= 0.6:
            expected.append((i, j, len(a & b) / len(a | b)))
    found = duplicates.duplicate_products(spark.createDataFrame(list(enumerate(names)), "product_id long, product_name string"))
    assert sorted(tuple(r) for r in found.collect()) == expected
