"""Merging customers, searching the dashboard and fitted preparation, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

import pytest

from bizlens.catalog import Tables
from bizlens.operators import fitted, merge
from bizlens.operators.flat import DATA_COLUMNS
from bizlens.plans import customers as customer_jobs
from bizlens.plans import quality, reports


def test_spellings_of_a_company_merge(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    names = [("a", "Acme  Ltd", 3), ("b", " ＡＣＭＥ　ltd ", 2), ("c", "acme ltd", 2), ("d", "Acme, Ltd", 1), ("e", " ", 1), ("f", "", 1)]
    rows = [("t", i, name, day(n)) for i, name, n in names] + [("u", "g", "Acme Ltd", day(1))]
    customers = spark.createDataFrame(rows, "organization_id string, id string, company_name string, created_at timestamp")
    survivors = merge.surviving_customers(customers)
    assert {r.customer_id: r.surviving_id for r in survivors.collect()} == {"a": "b", "b": "b", "c": "b", "d": "d", "e": "e", "f": "f", "g": "g"}
    orders = spark.createDataFrame([("t", "1", "a"), ("t", "2", "b"), ("t", "3", "x"), ("u", "4", "a")], "organization_id string, id string, customer_id string")
    moved = {r.id: r.customer_id for r in merge.point_to_survivors(orders, survivors).collect()}
    assert moved == {"1": "b", "2": "b", "3": "x", "4": "a"}
    fact = spark.createDataFrame([("t", "a", 2), ("t", "c", 5)], "organization_id string, customer_id string, line_revenue int")
    found = {r.customer_id: r for r in merge.merged_customers(customers, survivors, orders, orders.limit(0), fact).collect()}
    assert (found["b"].members, found["b"].orders, found["b"].tickets, found["b"].revenue) == (3, 2, 0, 7) and len(found) == 5


def test_members_add_up(spark, sf0001):
    rows = Tables(spark, sf0001).customers.select("organization_id", "company_name").collect()
    spelled = Counter((r[0], " ".join(unicodedata.normalize("NFKC", r[1]).lower().split())) for r in rows)
    found = customer_jobs.customer_merge(spark, sf0001).collect()
    assert sum(r.members for r in found) == len(rows) and sorted(r.members for r in found) == sorted(spelled.values())


def test_dashboard_search(spark, sf0001):
    start, end = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    t = Tables(spark, sf0001)
    rows = lambda search: {(r.organization_id, r.section, r["rank"]): r for r in reports.searched_dashboard(t, start, end, search).collect()}
    everything, some, nothing = rows(""), rows(" NORTH "), rows("100%_")
    assert set(some) < set(everything) and all(everything[key] == row for key, row in some.items())
    wanted = {key for key, r in everything.items() if key[1] == "Region" and "north" in r.region.lower()}
    assert wanted and {key for key in some if key[1] == "Region"} == wanted
    assert {key[1] for key in nothing} == {"Overview"} and all(r.region is None and r.name == "Revenue" for r in nothing.values())
    with pytest.raises(ValueError):
        reports.searched_dashboard(t, end, start, "")


def flat_lines(spark, *rows):
    shape = "organization_id string, import_id string, seq int, line_no int, " + ", ".join(f"{x} string" for x in DATA_COLUMNS)
    return spark.createDataFrame([("t", "i", 0, n, *row) for n, row in enumerate(rows, 2)], shape)


def test_prepared_lines(spark, scratch_dir):
    live = flat_lines(
        spark,
        ("2026-01-01", "$10", "2", "0", "north", "lamp", "ann", "4", None), ("2026-01-01", "$10", "2", "0", "north", "lamp", "ann", "4", None),
        ("2026-01-02", "30 USD", "1", "1", " ", "Lamp", "Bob", None, None), ("2026-01-03", "20", "1", "0", "South", "Lamp", "Bob", "1", None),
        ("02/30", "5", "1", "0", "South", "Lamp", "Bob", "5", None), ("2026-01-04", "-10", "1", "0", "South", "Lamp", " ", "5", None),
        ("2026-01-05", "0", "1", "0", "South", "Lamp", "Cy", "2", None),
    )
    found = {r.line_no: r for r in quality.prepare_sales_lines(live, f"{scratch_dir}/out").collect()}
    assert sorted(found) == [2, 4, 5, 8]
    assert [(found[i].region, found[i].rating, round(found[i].revenue_scaled, 4)) for i in (2, 4, 5, 8)] == [
        ("North", 4.0, 0.3333), ("South", 2.0, 1.0), ("South", 1.0, 0.6667), ("South", 2.0, 0.0)
    ]
    report = spark.read.parquet(f"{scratch_dir}/out/preparation_report.parquet").first()
    assert (report.rows_read, report.duplicates, report.rows_dropped, report.rows_out, report.remaining) == (7, 1, 2, 4, 0)
    assert report.steps[0] == "validate" and 0 < report.quality_score < 100
    # The values kept from that run give the same results for new lines.
    values = fitted.FittedValues.load(spark, f"{scratch_dir}/out/fitted_values.parquet")
    fresh = fitted.complete_lines(fitted.clean_lines(flat_lines(spark, ("2026-02-01", "15", "1", "0", None, "Lamp", "Di", "n/a", None))))
    new = values.scale(values.fill(fresh)).first()
    assert (new.region, new.rating, new.revenue_scaled) == ("South", 2.0, 0.5)
