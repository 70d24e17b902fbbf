"""Imports that change the stored business tables, version by version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens.catalog import BUSINESS_TABLES, Tables
from bizlens.operators import ingest
from bizlens.plans import quality
from bizlens.sources.store import TableVersions, apply_import


@pytest.fixture(scope="module")
def applied(spark, sf0001, tmp_path_factory):
    t = Tables(spark, sf0001)
    versions = TableVersions(spark, str(tmp_path_factory.mktemp("store")))
    assert apply_import({name: getattr(t, name) for name in BUSINESS_TABLES}, t.sales_uploads, t.dataset_imports, versions) == 1
    return t, versions


def test_emptied_tenants_have_only_imported_rows(applied):
    before, versions = applied
    after = versions.tables()
    counts = ingest.line_counts(ingest.screened_verdicts(before.sales_uploads, before.dataset_imports))
    outcomes = ingest.import_outcomes(counts, before.dataset_imports, before.sales_orders)
    emptied = outcomes.where("not _base_survives").select("organization_id").distinct()
    assert emptied.count() > 0
    for name in BUSINESS_TABLES:
        old, new = getattr(before, name), getattr(after, name)
        left = old.join(emptied, "organization_id", "left_anti")
        assert new.join(old.select("id"), "id", "left_semi").count() == left.count(), name
        assert new.columns == old.columns and new.count() == new.select("id").distinct().count()


def test_new_records_are_whole_and_refer_to_each_other(applied):
    before, versions = applied
    after = versions.tables()
    nullable = {"phone", "description", "manager_id"}
    for name in ("customers", "products", "sales_orders", "sales_order_items", "employees"):
        new = getattr(after, name).join(getattr(before, name).select("id"), "id", "left_anti")
        missing = " or ".join(f"{x} is null" for x in new.columns if x not in nullable)
        assert new.count() > 0 and new.where(missing).count() == 0, name
    links = [("sales_order_items", "sales_order_id", "sales_orders"), ("sales_order_items", "product_id", "products"), ("sales_orders", "customer_id", "customers"), ("sales_orders", "sales_rep_id", "employees")]
    for child, key, parent in links:
        ids = getattr(after, parent).select("organization_id", F.col("id").alias(key))
        assert getattr(after, child).join(ids, ["organization_id", key], "left_anti").count() == 0, (child, key)


def test_a_failed_run_changes_nothing(spark, scratch_dir):
    versions = TableVersions(spark, scratch_dir)
    with pytest.raises(LookupError):
        versions.tables()
    assert versions.publish({"a": spark.range(2)}) == 1
    with pytest.raises(Exception):
        versions.publish({"a": spark.range(3), "b": spark.range(1).select(F.raise_error(F.lit("stop")))})
    assert versions.version() == 1 and versions.tables().a.count() == 2
    assert versions.publish({"a": spark.range(5)}) == 2 and versions.tables().a.count() == 5 and versions.tables(1).a.count() == 2


def test_required_columns_leave_out_the_phone(spark, sf0001):
    row = quality.validation_summary(spark, sf0001).first()
    assert row.required_columns == ["id", "customer_number", "company_name", "email", "region", "status", "created_at"]
    assert "phone" in row.coerced_columns
