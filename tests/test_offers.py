"""Recommendations, returns after rewards, breakdowns, campaigns and mapped deliveries on hand-built rows."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from tillroll.operators import breakdowns, campaigns, returning
from tillroll.sources.mapping import mapped_sales_lines

LINES = (
    "receipt_id long, line_no int, sold_at timestamp_ntz, shop_id long, customer_id long, segment string, "
    "product_id long, category string, quantity int, amount decimal(12,2)"
)


@pytest.fixture(scope="module")
def lines(spark):
    def build(rows):
        """Rows of (receipt, time, customer, product, quantity, amount)."""
        data = [
            (r, i, dt.datetime.fromisoformat(at), 1, customer, "retail", product, "toys", n, Decimal(amount))
            for i, (r, at, customer, product, n, amount) in enumerate(rows)
        ]
        return spark.createDataFrame(data, LINES)

    return build


def slow_similar(baskets, keep):
    products = sorted({p for own in baskets.values() for p in own})
    buyers = {p: {c for c, own in baskets.items() if p in own} for p in products}
    found = {}
    for a in products:
        close = [(-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b) for b in products if b != a and buyers[a] & buyers[b]]
        found[a] = [(b, -s) for s, b in sorted(close)[:keep]]
    return found


def test_a_return_after_exactly_ninety_days_counts(spark, lines):
    sales = lines([
        (1, "2023-01-01T10:00", 1, 1, 1, 1), (2, "2023-04-01T10:00", 1, 1, 1, 1), (3, "2023-06-30T10:00:01", 1, 1, 1, 1),
        (4, "2024-09-30T12:00", 2, 1, 1, 1), (5, "2024-09-30T12:00", 2, 1, 1, 1), (6, "2024-12-01", 2, 1, 1, 1),
        (7, "2023-05-01", 3, 1, 1, 1), (8, "2023-05-02", None, 1, 1, 1),
    ])
    joined = [(1, dt.datetime(2023, 1, 1, 10)), (2, dt.datetime(2020, 1, 1)), (3, dt.datetime(2023, 5, 1, 0, 0, 1))]
    members = spark.createDataFrame(joined, "customer_id long, registered_at timestamp_ntz")
    entries = spark.createDataFrame([(1, " Redeem", 5), (1, "redeem", 5), (2, "redeem", -5), (4, "redeem", 1), (3, "earn", 9)], "receipt_id long, kind string, points int")
    found = {(r["year"], r["redeemed"]): (r["orders"], r["returned"], r["return_pct"]) for r in returning.reward_return_rate(sales, members, entries).collect()}
    assert found == {(2023, True): (1, 1, 100.0), (2023, False): (2, 0, 0.0), (2024, True): (1, 1, 100.0), (2024, False): (1, 1, 100.0)}


def test_the_waiting_curve_counts_customers_still_waiting(lines):
    sales = lines([
        (1, "2024-12-01", 1, 1, 1, 1), (2, "2024-12-03", 1, 1, 1, 1), (3, "2024-12-03", 1, 1, 1, 1),
        (4, "2024-12-01", 2, 1, 1, 1), (5, "2024-12-11", 2, 1, 1, 1), (6, "2024-12-30", 3, 1, 1, 1),
    ])
    # Waits: 2 and 10 days; 0 between the receipts of one moment; 29, 21 and 2 days still waiting.
    found = [(r["day"], r["at_risk"], r["returned"], round(r["waiting_pct"], 9)) for r in returning.next_purchase_curve(sales).orderBy("day").collect()]
    assert found == [(0, 6, 1, round(500 / 6, 9)), (2, 5, 1, round(400 / 6, 9)), (10, 3, 1, round(800 / 18, 9))]


def test_breakdowns_take_any_fields(spark, lines):
    sales = lines([(1, "2024-03-04T09:00", 1, 1, 1, 10), (1, "2024-03-04T09:00", 1, 2, 1, 30), (2, "2024-04-04T17:00", None, 1, 1, 60)])
    sales = sales.selectExpr("*", "'store' AS channel", "CAST(NULL AS string) AS payment_type")
    shops = spark.createDataFrame([(1, "North", "mall")], "shop_id long, region_name string, format string")
    found = {(r["breakdown"], *r["group_values"]): tuple(r)[2:] for r in breakdowns.breakdown_pack(sales, shops, {"a": ["payment_type", "hour"], "b": []}).collect()}
    assert found == {
        ("a",): (100, 2, 1, None, None), ("b",): (100, 2, 1, None, None), ("a", "unknown"): (100, 2, 1, 100.0, 100.0),
        ("a", "unknown", "9"): (40, 1, 1, 40.0, 100.0), ("a", "unknown", "17"): (60, 1, 0, 60.0, 0.0),
    }
    with pytest.raises(ValueError, match="colour"):
        breakdowns.breakdown_pack(sales, shops, {"a": ["colour"]})


def test_breakdowns_read_the_sales_once(spark, lines, capsys):
    sales = lines([(1, "2024-03-04T09:00", 1, 1, 1, 10)]).selectExpr("*", "'store' AS channel", "'card' AS payment_type")
    shops = spark.createDataFrame([(1, "North", "mall")], "shop_id long, region_name string, format string")
    breakdowns.breakdown_pack(sales, shops, {"a": ["category", "hour"]}).explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 2


MEMBERS = "customer_id long, full_name string, email string, birth_year int"


def test_one_mail_for_each_person_and_a_lasting_control_group(spark, lines):
    people = [(i, f"name {i}", f"made-up-{i}@example.org", 1980) for i in range(10, 5_010)]
    shared = [(1, "A", " Twin@example.org ", 1), (2, "B", "twin@EXAMPLE.org", 2), (3, "b", "", 2), (4, "none", None, 3)]
    sales = lines([(1, "2024-01-01", 2, 1, 1, 5), (2, "2024-01-02", 3, 1, 1, 7), (2, "2024-01-02", 3, 1, 1, 1), (3, "2024-01-03", 4, 1, 1, 1)])
    found = {r["person_id"]: r for r in campaigns.campaign_audience(spark.createDataFrame(shared + people, MEMBERS), sales).collect()}
    twin = found[1]
    assert (twin["email"], twin["members"], twin["orders"], twin["sales"], twin["last_sold_at"]) == ("twin@example.org", 3, 2, 13, dt.datetime(2024, 1, 2))
    assert len(found) == 5_001
    held_back = {p for p, r in found.items() if r["in_control"]}
    assert 0.08 < len(held_back) / len(found) < 0.12
    fewer = campaigns.campaign_audience(spark.createDataFrame(people[::3], MEMBERS), sales).where("in_control").collect()
    assert {r["person_id"] for r in fewer} == held_back & {p[0] for p in people[::3]}


def test_deliveries_with_other_names_give_equal_rows(spark, tmp_path):
    """One made-up delivery as Parquet and, under other names, as CSV."""
    lines = [(1, 1, 7, 2, "9.99", "0.10"), (1, 1, 7, 2, "9.99", "0.10"), (2, 1, None, 1, "5.00", "0.00"), (3, 1, 7, 1, "5.00", "0.00"), (4, 1, 7, 1, None, "0.00"), (5, 1, 8, 1, "1.00", "0.00")]
    receipts = [(1, dt.datetime(2024, 1, 1), 4, 11), (2, dt.datetime(2024, 1, 2), 4, None), (3, None, 4, 11), (4, dt.datetime(2024, 1, 1), 4, 11)]
    kinds = {"p": "bon long, pos int, item long, n long, price string, off string", "r": "bon long, at timestamp_ntz, store long, who long"}
    folders = {"parquet": str(tmp_path / "one"), "csv": str(tmp_path / "two")}
    tables = {"p": lines, "r": receipts, "i": [(7, " Toys ")], "m": [(11, "RETAIL")]}
    kinds |= {"i": "item long, kind string", "m": "who long, class string"}
    results = []
    for fmt, folder in folders.items():
        tail = "_x" if fmt == "csv" else ""

        def part(table, tail=tail, **columns):
            schema = ", ".join(f"{c.split()[0]}{tail} {c.split()[1]}" for c in kinds[table].split(", "))
            return {"table": table + tail, "schema": schema, "columns": {k: v.replace("@", tail) for k, v in columns.items()}}

        for name, rows in tables.items():
            df = spark.createDataFrame(rows, kinds[name])
            df.toDF(*(c + tail for c in df.columns)).write.format(fmt).option("header", "true").save(f"{folder}/{name}{tail}")
        mapping = {
            "lines": part("p", receipt_id="bon@", line_no="pos@", product_id="item@", quantity="n@", amount="cast(price@ as decimal(12,2)) * (1 - cast(off@ as decimal(4,2)))"),
            "receipts": part("r", receipt_id="bon@", sold_at="at@", shop_id="store@", customer_id="who@"),
            "products": part("i", product_id="item@", category="kind@"),
            "members": part("m", customer_id="who@", segment="class@"),
        }
        found = mapped_sales_lines(spark, folder, json.loads(json.dumps(mapping)), fmt)
        results.append(sorted((tuple(r) for r in found.collect()), key=str))
    assert results[0] == results[1]
    first = (1, 1, dt.datetime(2024, 1, 1), 4, 11, "retail", 7, "toys", 2, Decimal("8.9910"), None)
    assert results[0][:2] == [first, first]
    assert sorted((r[0], r[-1]) for r in results[0] if r[-1]) == [(3, "null_sold_at"), (4, "missing_amount"), (5, "orphan")]
    with pytest.raises(ValueError, match="colour"):
        mapped_sales_lines(spark, folders["parquet"], {**mapping, "lines": {"table": "p", "columns": {"colour": "bon"}}})
