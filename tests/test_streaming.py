"""The streaming import: files in any order, in pieces and delivered twice give what a batch import gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.operators import flat, ingest
from bizlens.streaming import landing


def test_nothing_has_landed(spark, scratch_dir):
    state = landing.LandingState(spark, f"{scratch_dir}/state")
    assert landing.daily_totals(state).count() == 0
    empty = spark.createDataFrame([], "organization_id string, id string")
    lines = landing.imported_lines(state, empty, empty, empty)
    assert lines.count() == 0 and lines.columns == list(ingest.PUBLIC_LINE_COLUMNS)


def test_batches_in_any_order_equal_the_batch_import(spark, sf0001, scratch_dir, monkeypatch):
    t = Tables(spark, sf0001)
    state = landing.LandingState(spark, f"{scratch_dir}/state")
    parsed = []
    parse = ingest.row_verdicts
    monkeypatch.setattr(ingest, "row_verdicts", lambda lines: parsed.append(lines.select("import_id").distinct().count()) or parse(lines))
    uploads = t.sales_uploads
    late = F.crc32("import_id") % 2 == 0
    half = F.col("line_no") % 2 == 0
    # Late files first, then the others in two pieces, and a repeated delivery of one piece.
    for number, lines in enumerate((uploads.where(late), uploads.where(~late & half), uploads.where(~late & ~half), uploads.where(~late & half))):
        state.add_lines(lines, number)
    files = uploads.select("import_id", late.alias("late")).distinct().groupBy("late").count().collect()
    count = {r.late: r["count"] for r in files}
    assert parsed[0] == count[True] and max(parsed[1:]) <= count[False]
    state.add_imports(t.dataset_imports.where("created_at >= '2026-06-01'"), 0)
    state.add_imports(t.dataset_imports.where("created_at < '2026-06-01'"), 1)
    found = landing.imported_lines(state, t.sales_orders, t.customers, t.products)
    wanted = ingest.replay(uploads, t.dataset_imports, t.sales_orders, t.customers, t.products).select(*ingest.PUBLIC_LINE_COLUMNS)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).count() == 0


def test_imported_lines_take_the_parsed_lines_once(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    state = landing.LandingState(spark, f"{scratch_dir}/state")
    state.add_lines(t.sales_uploads, 0)
    state.add_imports(t.dataset_imports, 0)
    lines = landing.imported_lines(state, t.sales_orders, t.customers, t.products)
    # Live lines have been picked from the parsed ones; all that follows starts from these.
    assert lines.count() > 0 and not any(path.startswith(f"file://{state.verdicts_path}") for path in lines.inputFiles())


def files_of_one_batch(spark, folder, scratch_dir, table):
    """How many files a batch leaves in a state table when it brings 400 sales files of one line each, made up for the test."""
    line = Tables(spark, folder).sales_uploads.where("Date rlike '^[0-9]{4}-' and Orders > Cancelled").limit(1)
    many = line.withColumn("import_id", F.explode(F.sequence(F.lit(1), F.lit(400)).cast("array<string>")))
    state = landing.LandingState(spark, f"{scratch_dir}/state")
    state.add_lines(many, 0)
    assert getattr(state, table)().count() == 400
    return len(spark.read.parquet(f"{state.state_dir}/{table}").inputFiles())


def test_daily_totals_of_many_files_take_few_files(spark, sf0001, scratch_dir):
    assert files_of_one_batch(spark, sf0001, scratch_dir, "daily") <= 8


def test_parsed_lines_of_many_files_take_few_files(spark, sf0001, scratch_dir):
    assert files_of_one_batch(spark, sf0001, scratch_dir, "verdicts") <= 8


def test_a_batch_sorts_out_copies_of_its_lines_once(spark, sf0001, scratch_dir, monkeypatch):
    calls = []
    once = flat.distinct_lines
    for module in (flat, ingest):
        monkeypatch.setattr(module, "distinct_lines", lambda lines: calls.append(1) or once(lines))
    state = landing.LandingState(spark, f"{scratch_dir}/state")
    uploads = Tables(spark, sf0001).sales_uploads
    state.add_lines(uploads, 0)
    assert len(calls) == 1
    valid = flat.valid_flat_rows(once(uploads).withColumn("seq", F.lit(0))).where("sale_date is not null")
    columns = ["import_id", "sale_date", "revenue", "orders", "cancelled"]
    wanted = valid.groupBy("import_id", "sale_date").agg(*[F.sum(x).cast(t).alias(x) for x, t in (("revenue", "decimal(38,6)"), ("orders", "long"), ("cancelled", "long"))])
    found = state.daily().select(*columns)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted.select(*columns)).count() == 0
