"""Planning, reward and feedback analyses on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from tillroll.operators import baskets, loyalty, models

LINES = (
    "receipt_id long, line_no int, sold_at timestamp_ntz, shop_id long, customer_id long, segment string, "
    "product_id long, category string, quantity int, amount decimal(12,2)"
)


@pytest.fixture(scope="module")
def lines(spark):
    def build(rows):
        """Rows of (receipt, day, shop, customer, product, category, quantity, amount)."""
        data = [
            (r, i, dt.datetime.fromisoformat(day), shop, customer, "retail", product, category, n, Decimal(amount))
            for i, (r, day, shop, customer, product, category, n, amount) in enumerate(rows)
        ]
        return spark.createDataFrame(data, LINES)

    return build


def test_reward_balance_runs_over_months(spark):
    at = dt.datetime.fromisoformat
    rows = [(1, 7, " Earn", 50, at("2024-01-03")), (1, 7, " Earn", 50, at("2024-01-03")), (2, 7, "redeem", 20, at("2024-03-01")), (3, 7, "gift", 9, at("2024-03-01"))]
    found = loyalty.member_reward_redemptions(spark.createDataFrame(rows, "entry_id long, customer_id long, kind string, points int, booked_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [(7, "2024-01", 50, 0, 0, 50), (7, "2024-03", 0, 20, 1, 30)]


def test_feedback_words_count_once_an_answer(spark):
    rows = [(1, 5, "Große AUSWAHL, große Freude!"), (1, 5, "Große AUSWAHL, große Freude!"), (2, 1, "große-Wut ab"), (3, 0, "große"), (4, 3, None)]
    found = loyalty.feedback_terms(spark.createDataFrame(rows, "feedback_id long, score int, comment string"))
    assert {r.word: (r.answers, r.mean_score, r.low_pct) for r in found.collect()} == {
        "große": (2, 3.0, 50.0), "auswahl": (1, 5.0, 0.0), "freude": (1, 5.0, 0.0), "wut": (1, 1.0, 100.0),
    }


def test_forecast_uses_partial_years(lines):
    def history(last):
        days = [dt.date(2023, 2, 1) + dt.timedelta(days=n) for n in range(303)]
        return lines([(i, str(d), 1, 1, 1, "toys", 1, last if d.month == 11 else 10) for i, d in enumerate(days)])

    plain = {r.year_month: float(r.forecast_sales) for r in models.next_year_sales_forecast(history(10)).collect()}
    assert plain["2024-03"] == pytest.approx(310) and plain["2024-01"] == pytest.approx(310) and len(plain) == 12
    more = {r.year_month: float(r.forecast_sales) for r in models.next_year_sales_forecast(history(20)).collect()}
    assert more["2024-11"] > plain["2024-11"] * 1.5


def test_affinity_with_a_thousand_categories(lines):
    rows = [(i, "2024-01-01", 1, 1, 1, f"c{c}", 1, 1) for i in range(1_000) for c in (i, (i + 1) % 1_000)]
    found = baskets.category_pair_affinity(lines(rows))
    assert found.count() == 2_000
    row = found.where("category_a = 'c0' and category_b = 'c1'").first()
    assert (row.pair_receipts, row.support, row.confidence, row.lift) == (1, 0.001, 0.5, 250.0)
