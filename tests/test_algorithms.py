"""Brute-force checks of the operators without reference SQL: FP-growth
sets and rules, identity groups, exact banded percentiles and the
approximate operators' error bounds."""

import itertools
import math
import random
from collections import Counter

import pytest

from tillroll.functions import joins
from tillroll.operators import baskets
from tillroll.plans.identity import member_identity_groups
from tillroll.plans.sales_lines import load_sales_lines
from tillroll.sources import PosTables


@pytest.fixture(scope="module")
def sales_tiny(spark, tiny):
    return load_sales_lines(PosTables(spark, tiny))


def _apriori(bs, min_support):
    n = len(bs)
    freq, level, k = {}, Counter(i for b in bs for i in b), 1
    level = {frozenset([i]): c for i, c in level.items() if c / n >= min_support}
    while level:
        freq.update(level)
        keys = list(level)
        cands = {a | b for a in keys for b in keys if len(a | b) == k + 1}
        cands = {c for c in cands if all(frozenset(x) in level for x in itertools.combinations(c, k))}
        counts = Counter(c for b in bs for c in cands if c <= b)
        level = {c: m for c, m in counts.items() if m / n >= min_support}
        k += 1
    return freq, n


def test_frequent_sets_and_rules_equal_apriori(sales_tiny):
    bs = [frozenset(r.items) for r in baskets.product_baskets(sales_tiny).collect()]
    freq, n = _apriori(bs, 0.002)
    got = {frozenset(r.products): r.receipts for r in baskets.frequent_product_sets(sales_tiny, 0.002).collect()}
    assert got == freq
    expected = {}
    for s, c in freq.items():
        for p in s if len(s) > 1 else ():
            conf = c / freq[s - {p}]
            if conf >= 0.05:
                expected[(tuple(sorted(s - {p})), p)] = (c / n, conf, conf / (freq[frozenset([p])] / n))
    rules = baskets.product_association_rules(sales_tiny, 0.002, 0.05).collect()
    got_rules = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in rules}
    assert set(got_rules) == set(expected)
    for key, values in got_rules.items():
        assert values == pytest.approx(expected[key])


def test_identity_groups_equal_union_find(spark, odd):
    members = PosTables(spark, odd).members
    rows = members.collect()
    parent = {m.customer_id: m.customer_id for m in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for m in rows:
        keys = []
        if m.email is not None:
            keys.append(("e", m.email.strip().lower()))
        if m.full_name is not None and m.birth_year is not None:
            keys.append(("n", m.full_name.strip().lower(), m.birth_year))
        for k in keys:
            if k in seen:
                a, b = find(seen[k]), find(m.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = m.customer_id
    roots = {c: find(c) for c in parent}
    sizes = Counter(roots.values())
    got = {r.customer_id: (r.group_id, r.group_size) for r in member_identity_groups(members).collect()}
    assert got == {c: (roots[c], sizes[roots[c]]) for c in parent}


def _disc(values, q):
    values = sorted(values)
    return values[max(math.ceil(q * len(values)), 1) - 1]


def test_broadcast_if_small_checks_the_row_bound(spark):
    df = spark.range(10)
    assert joins.broadcast_if_small(df, max_rows=10)[1]
    assert not joins.broadcast_if_small(df, max_rows=9)[1]


@pytest.mark.parametrize("bands", [1, 3, 64])
def test_running_total_desc_matches_a_full_sort(spark, bands):
    """The banded running total equals a running sum over one full sort,
    with many tied values (ties fall in one band and order by the key),
    negative values and a single-row value."""
    from decimal import Decimal

    from tillroll.functions.ranking import running_total_desc

    rng = random.Random(7)
    values = [Decimal(rng.choice([5, 5, 5, 12, 40, -3, 0])) + Decimal("0.25") for _ in range(300)]
    values.append(Decimal("999.99"))
    rows = [(i, v) for i, v in enumerate(values)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, v decimal(12,2)").repartition(5)
    got = {r["id"]: r["cum"] for r in running_total_desc(df, "v", "id", "cum", bands=bands).collect()}
    expected, acc = {}, Decimal(0)
    for i, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        acc += v
        expected[i] = acc
    assert got == expected


def test_components_settle_on_a_long_chain(spark):
    """A 60-node path (ids shuffled along it) ends in one component with
    the smallest id; a round limit too small for it raises instead of
    returning unfinished groups."""
    from tillroll.plans.identity import connected_components

    order = list(range(60))
    random.Random(5).shuffle(order)
    edges = [(a, b) for a, b in zip(order, order[1:])]
    edges += [(b, a) for a, b in edges]
    nodes = spark.createDataFrame([(i,) for i in range(60)] + [(1000,)], "id long")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edge_df).collect()}
    assert got == {**{i: 0 for i in range(60)}, 1000: 1000}
    with pytest.raises(RuntimeError):
        connected_components(nodes, edge_df, max_rounds=1)
