"""What large tables go through on their way to a result."""

from __future__ import annotations

import datetime as dt
import re

from plans import fixed_plans, joins_above

from bizlens.catalog import BUSINESS_TABLES, Tables
from bizlens.operators import ingest, planning, sales
from bizlens.plans import reports
from bizlens.plans import planning as planning_jobs
from bizlens.sources.store import apply_import


def test_items_meet_orders_and_products_alone(spark, sf0001):
    t = Tables(spark, sf0001)
    fact = sales.sales_fact(t.sales_orders, t.sales_order_items, t.products, t.customers)
    assert joins_above(fact, "discount_amount") == 2


def test_only_daily_units_are_kept_for_reordering(spark, sf0001, monkeypatch):
    kept, store = [], planning.store
    monkeypatch.setattr(planning, "store", lambda df, kind: kept.append(df.columns) or store(df, kind))
    assert planning_jobs.stock_replenishment(spark, sf0001).count() > 0
    assert kept == [["organization_id", "product_id", "order_date", "quantity"]]


def test_a_searched_dashboard_joins_the_sales_once(spark, sf0001, monkeypatch):
    calls, fact = [], sales.sales_fact
    monkeypatch.setattr(sales, "sales_fact", lambda *args: calls.append(args) or fact(*args))
    reports.searched_dashboard(Tables(spark, sf0001), dt.date(2026, 1, 1), dt.date(2026, 12, 31), "or")
    assert len(calls) == 1


def test_uploaded_lines_are_not_sorted_before_they_are_shuffled(spark, sf0001):
    with fixed_plans(spark) as plan:
        before_shuffle = plan(ingest.row_verdicts(Tables(spark, sf0001).sales_uploads)).rpartition("Exchange")[2]
    assert "Scan" in before_shuffle and "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_imported_lines_look_up_customers_and_products_once(spark, sf0001):
    t = Tables(spark, sf0001)
    lines = ingest.replay(t.sales_uploads, t.dataset_imports, t.sales_orders, t.customers, t.products)
    # The longest way leads through the files, the stored customers, then both lookups of the lines.
    assert joins_above(lines, "line_no") == 4


def test_tables_are_not_shuffled_to_take_out_the_few_emptied_tenants(spark, sf0001):
    t, written = Tables(spark, sf0001), {}

    class Versions:
        def publish(self, tables):
            written.update(tables)

    with fixed_plans(spark, broadcast_up_to="10k") as plan:
        apply_import({name: getattr(t, name) for name in BUSINESS_TABLES}, t.sales_uploads, t.dataset_imports, Versions())
        transactions = plan(written["finance_transactions"])
    assert "LeftAnti" in transactions and "SortMergeJoin" not in transactions
