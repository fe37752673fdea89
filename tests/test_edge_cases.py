"""Operators on a small hand-built sales frame with the awkward cases:
anonymous sales, a receipt spanning shops' categories, ties, frame edges,
a missing month and zero denominators."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import kpis, shops, trends

COLUMNS = "receipt_id long, line_no int, sold_at timestamp_ntz, shop_id long, customer_id long, " \
    "segment string, product_id long, category string, quantity int, amount decimal(12,2)"

# Made-up sales lines for the tests (not real data).
ROWS = [
    (1, 1, "2022-08-03 10:00:00", 1, 1, "retail", 10, "toys and gift", 1, "100"),
    (2, 1, "2023-06-30 23:59:59", 1, 1, "retail", 20, "electronics", 1, "50"),
    (3, 1, "2023-08-01 00:00:00", 1, 2, "retail", 10, "toys and gift", 1, "100"),
    (3, 2, "2023-08-01 00:00:00", 1, 2, "retail", 10, "toys and gift", 1, "100"),
    (4, 1, "2023-08-02 09:00:00", 1, 3, "corporate", 11, "toys and gift", 2, "300"),
    (4, 2, "2023-08-02 09:00:00", 1, 3, "corporate", 30, "pet shop", 1, "50"),
    (5, 1, "2023-08-02 18:00:00", 2, 3, "corporate", 40, "fashion", 2, "120"),
    (6, 1, "2023-08-06 12:00:00", 2, None, "unknown", 99, "unknown", 1, "110"),
    (7, 1, "2023-08-06 13:00:00", 2, None, "unknown", 40, "fashion", 1, "70"),
    (8, 1, "2023-09-01 00:00:00", 1, 2, "retail", 10, "toys and gift", 1, "100"),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (r, n, dt.datetime.fromisoformat(t), s, c, seg, p, cat, q, Decimal(a))
        for r, n, t, s, c, seg, p, cat, q, a in ROWS
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_average_order_value_counts_receipts_not_lines(sales):
    row = kpis.average_order_value(sales).first()
    assert row.sales == Decimal("1100.00") and row.orders == 8 and row.aov == pytest.approx(137.5)


@pytest.mark.parametrize(
    "start,end,customers,repeat,rate",
    [
        ("2023-08-01", "2023-09-01", 2, 1, 50.0),
        ("2023-01-01", "2024-01-01", 3, 2, 200 / 3),
        ("2023-07-01", "2023-08-01", 0, 0, None),
    ],
)
def test_repeat_purchase_rate_frames(sales, start, end, customers, repeat, rate):
    row = kpis.repeat_purchase_rate(sales, start, end).first()
    assert (row.customers, row.repeat_customers) == (customers, repeat)
    assert row.repeat_rate_pct == (pytest.approx(rate) if rate is not None else None)


def test_sales_trend_fills_missing_months(sales):
    rows = {r.year_month: r for r in trends.sales_trend(sales).collect()}
    assert len(rows) == 14
    aug = rows["2023-08"]
    assert aug.mom_pct is None  # July had no sales
    assert aug.yoy_pct == pytest.approx(750.0)
    assert aug.moving_avg_3m == pytest.approx(300.0)
    assert rows["2023-09"].running_sales == Decimal("1100.00")


def test_seasonality_counts_empty_months(sales):
    aug = {r.month: r for r in trends.seasonality_index(sales).collect()}[8]
    assert aug.months_observed == 2 and aug.avg_sales == pytest.approx(475.0)
    assert aug.seasonal_index == pytest.approx(475.0 / (1100.0 / 14))


def test_shop_orders_count_each_receipt_once(sales):
    got = {r.shop_id: (r.sales, r.orders) for r in shops.shop_performance(sales).collect()}
    assert got == {1: (Decimal("800.00"), 5), 2: (Decimal("300.00"), 3)}


def test_category_growth_keeps_new_categories(sales):
    got = {r.category: r for r in trends.category_growth(sales, year=2023).collect()}
    assert got["toys and gift"].prior_sales == Decimal("100.00")
    assert got["toys and gift"].sales == Decimal("600.00")
    assert got["toys and gift"].growth_pct == pytest.approx(500.0)
    assert got["fashion"].growth_pct is None and got["toys and gift"].change_rank == 1


def test_time_frame_is_half_open(sales):
    framed = kpis.time_frame_filter(sales, "2023-08-01", "2023-09-01")
    assert sorted({r.receipt_id for r in framed.collect()}) == [3, 4, 5, 6, 7]
    assert kpis.time_frame_filter(sales, None, "2022-08-04").count() == 1


def test_channel_repeat_rate_groups_customers_by_any_web_order(spark):
    # Made-up receipts for the test: customer 1 mixes shop and web orders,
    # customer 2 buys twice in shops (one with no channel), customer 3 once
    # online, and an anonymous web order is left out.
    rows = [
        (1, 1, "2023-01-05 10:00:00", 1, 1, " Store ", "10"),
        (2, 1, "2023-02-05 10:00:00", 1, 1, "ONLINE", "20"),
        (3, 1, "2023-03-05 10:00:00", 1, 2, "store", "30"),
        (3, 2, "2023-03-05 10:00:00", 1, 2, "store", "30"),
        (4, 1, "2023-04-05 10:00:00", 1, 2, None, "40"),
        (5, 1, "2023-05-05 10:00:00", 1, 3, "click_collect", "50"),
        (6, 1, "2023-06-05 10:00:00", 1, None, "online", "60"),
        (7, 1, "2024-01-05 10:00:00", 1, 1, "store", "70"),
    ]
    sales = spark.createDataFrame(
        [(r, n, dt.datetime.fromisoformat(t), s, c, ch, Decimal(a)) for r, n, t, s, c, ch, a in rows],
        "receipt_id long, line_no int, sold_at timestamp_ntz, shop_id long, customer_id long, "
        "channel string, amount decimal(12,2)",
    )
    got = {
        (r.year, r.buyer_group): (r.customers, r.repeat_customers, r.repeat_rate_pct)
        for r in kpis.channel_repeat_rate(sales).collect()
    }
    assert got == {
        (2023, "web"): (2, 1, 50.0),
        (2023, "shop_only"): (1, 1, 100.0),
        (2024, "shop_only"): (1, 0, 0.0),
    }
