"""Small hand-built inputs with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.functions import text
from bizlens.operators import encode
from bizlens.operators import flat, positions, prepare, sales, sentiment, timeseries

D = dt.date


def _flat(spark, rows, rating=True):
    cols = "organization_id string, import_id string, seq int, line_no int, Date string, Revenue string, Orders string, " \
           "Cancelled string, Region string, Product string, Customer string, Rating string, Feedback string"
    data = [("org-a", "imp-1", 1, i + 2, *r, None) if rating else ("org-a", "imp-1", 1, i + 2, *r[:7], None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, cols)


RISK_ROWS = [
    ("2026-08-01", "1000", "10", "0", "North", "Core", "Acme", "1"),
    ("2026-08-02", "800", "10", "1", "North", "Core", "Acme", "2"),
    ("2026-08-03", "400", "10", "2", "South", "Core", "Acme", "2"),
    ("2026-08-04", "200", "10", "3", "South", "Edge", "Beta", "1"),
]


def test_rating_sentiment_fixture(spark):
    live = _flat(spark, RISK_ROWS)
    s = sentiment.rating_sentiment(live).collect()[0]
    assert (s.available, s.score, s.label, s.positive, s.negative, s.sample_count) == (True, 12.5, "Negative", 0, 4, 4)


def test_exact_totals_fixture(spark):
    rows = [("2026-08-01", "250000", "25", "2", "North", "Core", "Acme"), ("2026-08-02", "100000", "10", "1", "South", "Edge", "Beta")]
    live = _flat(spark, [r + (None,) for r in rows], rating=False)
    valid = flat.valid_flat_rows(live)
    t = valid.agg(F.sum("revenue"), F.sum("orders"), F.sum("cancelled")).collect()[0]
    assert (t[0], t[1], t[2]) == (Decimal("350000.000000"), 35, 3)
    top = flat.top_group(valid, "region").collect()[0]
    assert top.top_region == "North"
    assert sentiment.sentiment_summary(live).collect()[0].available is False


def _model(spark):
    orders = spark.createDataFrame(
        [("o1", "org-a", "c1", D(2026, 8, 1), "completed"), ("o2", "org-b", "c2", D(2026, 8, 1), "completed")],
        "id string, organization_id string, customer_id string, order_date date, status string",
    )
    items = spark.createDataFrame(
        [("i1", "org-a", "o1", "p1", 1, Decimal("100.00"), Decimal("0")), ("i2", "org-b", "o2", "p2", 1, Decimal("900.00"), Decimal("0"))],
        "id string, organization_id string, sales_order_id string, product_id string, quantity int, unit_price decimal(14,2), discount_amount decimal(14,2)",
    )
    products = spark.createDataFrame(
        [("p1", "org-a", "Core", Decimal("10.00")), ("p2", "org-b", "Core", Decimal("10.00"))],
        "id string, organization_id string, name string, unit_cost decimal(14,2)",
    )
    customers = spark.createDataFrame([("c1", "org-a", "North"), ("c2", "org-b", "South")], "id string, organization_id string, region string")
    return orders, items, products, customers


def test_two_tenants_kpis(spark):
    orders, items, products, customers = _model(spark)
    fact = sales.sales_fact(orders, items, products, customers)
    k = {r.organization_id: r for r in sales.kpi_totals(fact, orders).collect()}
    assert (k["org-a"].revenue, k["org-a"].profit, k["org-a"].margin_pct) == (Decimal("100.00"), Decimal("90.00"), Decimal("90.00"))
    assert (k["org-b"].revenue, k["org-b"].profit, k["org-b"].margin_pct) == (Decimal("900.00"), Decimal("890.00"), Decimal("98.89"))
    g = timeseries.period_growth(sales.daily_revenue(fact), "month").collect()
    assert all(r.previous_period is None and r.growth_pct is None for r in g)
    assert timeseries.revenue_forecast(sales.daily_revenue(fact)).count() == 0


def test_start_after_end_is_an_error(spark):
    orders, *_ = _model(spark)
    with pytest.raises(ValueError):
        sales.recognized_orders(orders, D(2026, 2, 1), D(2026, 1, 1))


def test_growth_with_gap_month_and_sunday(spark):
    daily = spark.createDataFrame(
        [("t", D(2026, 6, 14), Decimal("50.00")), ("t", D(2026, 8, 2), Decimal("100.00")), ("t", D(2026, 8, 9), Decimal("30.00"))],
        "organization_id string, order_date date, revenue decimal(28,2)",
    )
    m = timeseries.period_growth(daily, "month").collect()[0]
    assert (m.current_period, m.previous_period, m.previous_revenue, m.growth_pct) == (D(2026, 8, 31), D(2026, 7, 31), Decimal("0.00"), None)
    w = timeseries.period_growth(daily, "week").collect()[0]
    # 2026-08-09 is a Sunday and ends its own week; the week before ends on 2026-08-02.
    assert (w.current_period, w.previous_period, w.current_revenue, w.previous_revenue, w.growth_pct) == (
        D(2026, 8, 9), D(2026, 8, 2), Decimal("30.00"), Decimal("100.00"), Decimal("-70.00"))


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("string").alias("organization_id"), (F.col("id") * 7919 % 1000).alias("v"), F.col("id")
    )
    got = positions.number_rows(df, ["organization_id"], [F.col("v").desc(), F.col("id").asc()], "p", partitions=7)
    from pyspark.sql import Window

    want = df.withColumn("q", F.row_number().over(Window.partitionBy("organization_id").orderBy(F.col("v").desc(), F.col("id"))))
    bad = got.join(want, ["organization_id", "id"]).where(F.col("p") != F.col("q")).count()
    assert got.count() == 5000 and bad == 0


def test_dirty_customers_score(spark):
    # Made-up customer rows: padding, a duplicate, a null email and a malformed phone.
    cols = "id string, organization_id string, customer_number string, company_name string, email string, phone string, region string, status string, created_at timestamp"
    ts = dt.datetime(2026, 1, 1)
    rows = [
        ("1", "org-a", "C1", "  acme corp  ", " SALES@ACME.COM ", "(212) 555-0100", "north", "active", ts),
        ("2", "org-a", "C2", "Beta ltd", None, "invalid", "south", "active", ts),
        ("2", "org-a", "C2", "Beta ltd", None, "invalid", "south", "active", ts),
    ]
    df = spark.createDataFrame(rows, cols).select("organization_id", "id", "customer_number", "company_name", "email", "phone", "region", "status", "created_at")
    rules = prepare.CUSTOMER_RULES
    no_key = type(rules)(columns={k: (v if k != "id" else type(v)("string", True, False, False)) for k, v in rules.columns.items()})
    run = prepare.prepare_dataset(df, no_key)
    data = {r.id: r for r in run.data.collect()}
    assert len(data) == 2 and data["1"].company_name == "Acme Corp" and data["1"].email == "sales@acme.com"
    assert data["1"].phone == "+12125550100" and data["2"].phone == "unknown" and data["1"].region == "North"
    rep = run.report.collect()[0]
    assert (rep.rows_read, rep.duplicates, rep.rows_out) == (3, 1, 2)
    # 2 null emails and 1 padded email as read, 1 duplicate, 1 email still missing, 16 cells out.
    assert (rep.invalid_cells, rep.missing_cells, rep.quality_score) == (3, 1, Decimal("68.75"))
    filled = prepare.prepare_dataset(df, no_key, fills={"phone": "unknown", "email": "unknown@example.com"}).report.collect()[0]
    assert filled.quality_score == Decimal("75.00")
    with_key = prepare.prepare_dataset(df).issues.select("code").collect()
    assert {"invalid_primary_key", "null_not_allowed"} <= {r.code for r in with_key}


def test_one_hot_takes_any_number_of_values(spark):
    df = spark.range(1500).select(F.concat(F.lit("v"), "id").alias("kind"))
    assert len(encode.encode_one_hot(df, "kind").columns) == 1500


def test_number_and_name_edges(spark):
    row = spark.range(1).select(
        text.parse_number(F.lit("1e999")).alias("huge"),
        text.parse_number(F.lit("1e3")).alias("plain"),
        text.title_case(F.lit("\u00dfeta")).alias("once"),
        text.title_case(text.title_case(F.lit("\u00dfeta"))).alias("twice"),
    ).first()
    assert row.huge is None and row.plain == 1000.0 and row.once == row.twice == "Sseta"
