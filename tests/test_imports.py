"""Import replay and file screening on small made-up files."""

from __future__ import annotations

import datetime as dt

from bizlens.catalog import Tables
from bizlens.operators import ingest

CSV = "text/csv"
XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
IMPORT_COLS = "id string, organization_id string, original_name string, content_type string, size_bytes bigint, head_bytes binary, mode string, status string, created_at timestamp, total_rows bigint, processed_rows bigint"
UPLOAD_COLS = "organization_id string, import_id string, line_no int, Date string, Revenue string, Orders string, Cancelled string, Region string, Product string, Customer string, Rating string, Feedback string"


def _imports(spark, rows):
    return spark.createDataFrame(rows, IMPORT_COLS)


def test_screen_files(spark):
    ts = dt.datetime(2026, 1, 1)
    # Made-up file heads: a workbook without its zip signature, a PDF without its marker,
    # a CSV with a NUL byte, one with invalid UTF-8 and one cut inside a character.
    rows = [
        ("a", "t", "ok.csv", CSV, 10, b"Date,Revenue", "append", "completed", ts, 1, 1),
        ("b", "t", "bad.xlsx", XLSX, 10, b"NOTZIP", "append", "completed", ts, 1, 1),
        ("c", "t", "bad.pdf", "application/pdf", 10, b"%PDX", "append", "completed", ts, 1, 1),
        ("d", "t", "nul.csv", CSV, 10, b"Date\x00x", "append", "completed", ts, 1, 1),
        ("e", "t", "enc.csv", CSV, 10, b"Date\xff\xfe", "append", "completed", ts, 1, 1),
        ("f", "t", "cut.csv", CSV, 10, "Daté".encode()[:-1], "append", "completed", ts, 1, 1),
        ("g", "t", "big.CSV", CSV, 11 * 1024 * 1024, b"Date", "append", "completed", ts, 1, 1),
        ("h", "t", "empty.csv", CSV, 0, b"", "append", "completed", ts, 1, 1),
        ("i", "t", "type.csv", XLSX, 10, b"PK", "append", "completed", ts, 1, 1),
    ]
    got = {r.import_id: r.reason for r in ingest.screen_files(_imports(spark, rows)).collect()}
    assert got == {"a": None, "b": "signature", "c": "signature", "d": "binary", "e": "encoding", "f": None,
                   "g": "too_large", "h": "empty", "i": "type"}


def _line(imp, n, date, rev, orders, cancelled, customer="Acme", product="Core", region="North"):
    return ("t", imp, n, date, rev, orders, cancelled, region, product, customer, None, None)


def test_replay_modes(spark):
    ts = dt.datetime(2026, 1, 1)
    head = b"Date,Revenue,Orders,Cancelled,Region,Product,Customer"
    imports = _imports(spark, [
        ("i1", "t", "a.csv", CSV, 10, head, "initial", "completed", ts, 1, 1),
        ("i2", "t", "b.csv", CSV, 10, head, "initial", "completed", ts + dt.timedelta(hours=1), 1, 1),
        ("i3", "t", "c.csv", CSV, 10, head, "append", "failed", ts + dt.timedelta(hours=2), 1, 1),
        ("i4", "t", "d.csv", CSV, 10, head, "replace", "completed", ts + dt.timedelta(hours=3), 1, 1),
        ("i5", "t", "e.csv", CSV, 10, head, "append", "completed", ts + dt.timedelta(hours=4), 2, 2),
    ])
    uploads = spark.createDataFrame([
        _line("i1", 2, "2026-08-03", "250", "5", "0"),
        _line("i2", 2, "2026-08-04", "100", "1", "0"),                    # refused: tenant already has data
        _line("i3", 2, "2026-08-05", "n/a", "1", "0"),                    # bad line rejects the file
        _line("i4", 2, "2026-08-03", "100", "3", "0", region="South"),    # replace empties the tenant
        _line("i5", 2, "2026-08-06", "40", "2", "0"),
        _line("i5", 2, "2026-08-06", "40", "2", "0"),                     # the same line delivered twice
        _line("i5", 3, "2026-08-07", "10", "2", "2"),                     # fully cancelled: skipped
    ], UPLOAD_COLS)
    empty = spark.createDataFrame([], "organization_id string, id string")
    customers = spark.createDataFrame([], "organization_id string, id string, company_name string, region string")
    products = spark.createDataFrame([], "organization_id string, id string, name string, unit_cost decimal(14,2)")
    out = {(r.import_id, r.line_no): r for r in ingest.replay(uploads, imports, empty, customers, products).collect()}
    assert set(out) == {("i4", 2), ("i5", 2)}
    assert str(out[("i4", 2)].unit_price) == "33.33" and str(out[("i4", 2)].line_revenue) == "99.99"
    assert out[("i5", 2)].customer_region == "South"          # first live line naming the customer
    assert str(out[("i5", 2)].unit_cost) == "20.00"           # 60% of the first price for Core (33.33)
    fv = {r.import_id: r for r in ingest.file_verdicts(uploads, imports).collect()}
    assert fv["i3"].file_ok is False and fv["i3"].first_error == "invalid" and fv["i3"].first_error_line == 2
    assert (fv["i5"].rows, fv["i5"].accepted_lines, fv["i5"].skipped_lines) == (2, 1, 1)


def test_kept_live_lines_change_nothing(spark):
    ts = dt.datetime(2026, 1, 1)
    imports = _imports(spark, [
        ("i1", "t", "a.csv", CSV, 10, b"Date", "append", "completed", ts, 1, 1),
        ("i2", "t", "b.csv", CSV, 10, b"Date", "append", "completed", ts, 1, 1),
        ("i3", None, "c.csv", CSV, 10, b"Date", "append", "completed", ts, 1, 1),
    ])
    # Made up for the test: no line number, no region, no tenant, and stored names that repeat or lack their values.
    uploads = spark.createDataFrame([
        _line("i1", None, "2026-08-03", "250", "5", "0", region=None),
        _line("i1", 2, "2026-08-03", "", "5", "1", region="East"),
        _line("i2", 2, "2026-08-04", "100", "3", "0", customer="Known", product="Known"),
        _line("i2", 2, "2026-08-04", "100", "3", "0", customer="Known", product="Known"),
        _line("i2", 3, "2026-08-04", "100", "3", "3", customer=None),
        (None, *_line("i3", 2, "2026-08-04", "100", "3", "0")[1:]),
    ], UPLOAD_COLS)
    orders = spark.createDataFrame([("t", "o1")], "organization_id string, id string")
    customers = spark.createDataFrame(
        [("t", "c2", "Known", "West"), ("t", "c1", "Known", None), ("t", "c3", None, "West")], "organization_id string, id string, company_name string, region string"
    )
    products = spark.createDataFrame([("t", "p1", "Known", None), ("t", "p2", None, None)], "organization_id string, id string, name string, unit_cost decimal(14,2)")
    verdicts = ingest.screened_verdicts(uploads, imports)
    outcomes = ingest.import_outcomes(ingest.line_counts(verdicts), imports, orders)
    plain, kept = (sorted(map(str, ingest.order_lines(verdicts, outcomes, customers, products, keep_live=x).collect())) for x in (False, True))
    assert len(plain) == 3 and kept == plain


def test_purge_leaves_other_tenants_alone(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "organization_id string, n int")
    gone = spark.createDataFrame([("a",)], "organization_id string")
    left = ingest.purge_tenants({"customers": table}, gone)["customers"]
    assert sorted((r.organization_id or "", r.n) for r in left.collect()) == [("", 3), ("b", 2), ("b", 2)]


def test_replay_parses_uploads_once(spark, sf0001):
    t = Tables(spark, sf0001)
    lines = ingest.replay(t.sales_uploads, t.dataset_imports, t.sales_orders, t.customers, t.products)
    # What comes after the parsing reads its result, not the uploads.
    assert lines.count() > 0 and not any("sales_uploads" in path for path in lines.inputFiles())
