"""Retention, cross-selling, reordering and bookkeeping checks on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bizlens.operators import planning

D = dt.date


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        ("t", "o1", D(2026, 1, 9), "ann", "lamp", 2, 10), ("t", "o1", D(2026, 1, 9), "ann", "lamp", 1, 5), ("t", "o1", D(2026, 1, 9), "ann", "desk", 1, 50),
        ("t", "o2", D(2026, 1, 20), "bob", "lamp", 4, 20), ("t", "o3", D(2026, 3, 1), "ann", "desk", 1, 50), ("t", "o4", D(2026, 4, 9), "cy", "lamp", 3, 15),
    ]
    rows = [(*r[:-1], Decimal(r[-1])) for r in rows]
    return spark.createDataFrame(rows, "organization_id string, order_id string, order_date date, customer_id string, product_id string, quantity int, line_revenue decimal(28,2)")


def test_months_without_buyers_are_listed(fact):
    found = {(r.cohort.month, r.month.month): (r.customers, r.active, r.revenue, r.retained_pct) for r in planning.customer_retention(fact).collect()}
    assert found == {
        (1, 1): (2, 2, 85, 100), (1, 2): (2, 0, 0, 0), (1, 3): (2, 1, 50, 50), (1, 4): (2, 0, 0, 0), (4, 4): (1, 1, 15, 100),
    }


def test_a_product_counts_once_an_order(fact):
    pairs = [tuple(r)[1:] for r in planning.products_bought_together(fact).collect()]
    assert pairs == [("desk", "lamp", 1, 2, 3, pytest.approx(4 / 6))]


def test_units_to_buy(spark, fact):
    products = spark.createDataFrame(
        [("t", "lamp", "Lamp", 5, True), ("t", "desk", "Desk", 0, False), ("t", "sofa", "Sofa", 3, True)],
        "organization_id string, id string, name string, reorder_level int, is_active boolean",
    )
    stock = spark.createDataFrame([("t", "lamp", 9, 1), ("t", "lamp", 0, 2), ("t", "desk", 0, 1)], "organization_id string, product_id string, quantity_on_hand int, quantity_reserved int")
    found = {r.product_id: tuple(r)[3:] for r in planning.stock_replenishment(products, stock, fact, 90, 30).collect()}
    # The 90 days end on April 9, so January 9 is just outside: 7 lamps, of which 30 days take 2.33.
    assert found == {"lamp": (6, 7, 77, 2), "desk": (-1, 1, 0, 0), "sofa": (0, 0, None, 3)}


def test_each_kind_of_booking(spark):
    orders = spark.createDataFrame(
        [("t", x, "EUR", "cancelled" if x == "void" else "paid") for x in ("full", "part", "more", "none", "usd", "void", "free")],
        "organization_id string, id string, currency string, status string",
    )
    items = spark.createDataFrame(
        [("t", x, 2, Decimal(10), Decimal(5)) for x in ("full", "part", "more", "none", "usd", "void")],
        "organization_id string, sales_order_id string, quantity int, unit_price decimal(14,2), discount_amount decimal(14,2)",
    )
    posted = [("full", 20, "credit", "EUR", "r"), ("full", 5, "debit", "EUR", "r"), ("part", 14, "credit", "EUR", "r"), ("part", 1, "credit", "EUR", "cash"),
              ("more", 16, "credit", "EUR", "r"), ("usd", 15, "credit", "EUR", "r"), ("usd", 1, "credit", "USD", "r"), ("ghost", 3, "credit", "USD", "r"), (None, 9, "credit", "EUR", "r")]
    transactions = spark.createDataFrame(
        [("t", o, Decimal(a), kind, c, account) for o, a, kind, c, account in posted],
        "organization_id string, sales_order_id string, amount decimal(16,2), transaction_type string, currency string, account_id string",
    )
    accounts = spark.createDataFrame([("t", "r", "revenue"), ("t", "cash", "asset")], "organization_id string, id string, account_type string")
    found = {r.order_id: tuple(r)[2:] for r in planning.revenue_reconciliation(orders, items, transactions, accounts).collect()}
    assert found == {
        "full": (15, 15, 2, 0, "matched"), "part": (15, 14, 1, 0, "short"), "more": (15, 16, 1, 0, "over"), "none": (15, 0, 0, 0, "missing"),
        "usd": (15, 15, 2, 1, "currency"), "void": (0, 0, 0, 0, "matched"), "free": (0, 0, 0, 0, "matched"), "ghost": (0, 3, 1, 0, "unknown_order"),
    }
