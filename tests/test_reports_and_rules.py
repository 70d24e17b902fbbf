"""Extracts, published rows, rules and reports on small rows made up for the tests, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bizlens.operators import clean, sentiment
from bizlens.plans import flat as flat_jobs
from bizlens.plans import quality, reports
from bizlens.sources import extract

DAY = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [("t", "a", DAY), ("t", "b", DAY + dt.timedelta(days=1)), ("u", "c", DAY), ("t", "d", None)]
    return spark.createDataFrame(rows, "organization_id string, id string, created_at timestamp")


def test_one_tenant_is_read_from_a_table_or_a_query(spark, customers):
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(extract.read_source(spark, "t", table=customers, columns=["id"])) == ["a", "b", "d"]
    assert extract.read_source(spark, "t", table=customers, max_rows=2).count() == 2
    customers.createOrReplaceTempView("extract_customers")
    query = "select * from extract_customers where id >= :low"
    assert ids(extract.read_source(spark, "t", query=query, params={"low": "a"}, run_params={"low": "b"})) == ["b", "d"]
    for wrong in ({}, {"table": customers, "query": query}):
        with pytest.raises(ValueError):
            extract.read_source(spark, "t", **wrong)
    with pytest.raises(ValueError):
        extract.read_source(spark, " ", table=customers)


def test_cursor_moves_past_the_rows_returned(customers):
    first = extract.read_incremental(customers, "created_at", None).collect()
    assert len(first) == 4 and {r.next_cursor for r in first} == {DAY + dt.timedelta(days=1)}
    later = extract.read_incremental(customers, "created_at", DAY).collect()
    assert [r.id for r in later] == ["b"]
    assert extract.read_incremental(customers, "created_at", first[0].next_cursor).count() == 0


def test_custom_fills(spark):
    df = spark.createDataFrame([(None, "x"), ("a", "y")], "v string, other string")
    assert sorted(r.v for r in clean.fill_custom(df, "v", "from_column", "other").collect()) == ["a", "x"]
    clean.register_handler("shouted", lambda column, value: F.upper(F.lit(value)))
    assert sorted(r.v for r in clean.fill_custom(df, "v", "shouted", "none").collect()) == ["NONE", "a"]
    with pytest.raises(KeyError):
        clean.fill_custom(df, "v", "unheard of")


def test_sentiment_comes_from_ratings_before_texts(spark):
    rows = [("both", "5", "bad"), ("both", None, "bad"), ("text", "n/a", "great"), ("text", None, " "), ("none", None, None), ("constant", "50", "good")]
    live = spark.createDataFrame([(t, "f", i, r, x) for i, (t, r, x) in enumerate(rows)], "organization_id string, import_id string, line_no int, Rating string, Feedback string")
    found = {r.organization_id: (r.available, r.method, r.label, r.sample_count) for r in sentiment.sentiment_summary(live).collect()}
    assert found == {
        "both": (True, "rating", "Positive", 1), "text": (True, "text", "Positive", 1), "none": (False, None, None, 0), "constant": (False, "rating", None, None)
    }


def test_alerts_are_the_first_risks(spark, sf0001):
    shown = lambda df: sorted((r.organization_id, r.position, r.metric) for r in df.collect())
    register = shown(flat_jobs.risk_register(spark, sf0001))
    assert shown(flat_jobs.risk_alerts(spark, sf0001)) == [r for r in register if r[1] <= 4]


def test_preparation_is_published_with_its_report(spark, sf0001, scratch_dir):
    rows = quality.customer_data_preparation(spark, sf0001, f"{scratch_dir}/run")
    report = spark.read.parquet(f"{scratch_dir}/run/preparation_report.parquet").collect()
    assert sum(r.rows_out for r in report) == rows.count()
    assert report[0].steps == [
        "validate", "drop duplicates", "type values", "clean company_name", "clean email", "clean phone", "clean region", "fill phone", "validate again", "encode status"
    ]


def test_executive_report_of_a_period(spark, scratch_dir):
    def table(name, schema, *rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    d, money = dt.date, Decimal
    table("customers", "organization_id string, id string, company_name string, region string", ("t", "c1", "Ann", "North"), ("t", "c2", "Bob", "South"))
    table("products", "organization_id string, id string, name string, sku string, unit_cost decimal(12,2)", ("t", "p1", "Lamp", "L", money(6)), ("t", "p2", "Desk", "D", money(50)))
    table(
        "sales_orders", "organization_id string, id string, order_date date, customer_id string, status string",
        ("t", "o1", d(2026, 1, 5), "c1", "paid"), ("t", "o2", d(2026, 2, 5), "c2", "paid"), ("t", "o3", d(2026, 2, 6), "c1", "cancelled"),
    )
    table(
        "sales_order_items",
        "organization_id string, id string, sales_order_id string, product_id string, quantity int, unit_price decimal(12,2), discount_amount decimal(12,2)",
        ("t", "i1", "o1", "p1", 10, money(10), money(0)), ("t", "i2", "o2", "p2", 1, money(60), money(10)), ("t", "i3", "o3", "p2", 9, money(60), money(0)),
    )
    rows = lambda **period: {(r.section, r["rank"]): r for r in reports.executive_report(spark, scratch_dir, **period).collect()}
    whole = rows()
    assert (whole["overview", 0].revenue, whole["overview", 0].profit, whole["overview", 0].orders) == (150, 40, 2)
    assert [whole["product", i].name for i in (1, 2)] == ["Lamp", "Desk"] and whole["region", 1].percent == Decimal("66.67")
    assert whole["leader", 1].name == "Lamp" and whole["leader", 2].name == "North"
    assert "26.67%" in whole["action", 1].text and "fell 50" in whole["action", 4].text
    february = rows(start=d(2026, 2, 1), end=d(2026, 2, 28))
    assert february["overview", 0].revenue == 50 and february["leader", 1].name == "Desk" and ("product", 2) not in february
