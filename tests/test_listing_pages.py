"""Pages of the listings, early and deep ones, against plain sorting."""

from __future__ import annotations

import pytest

from bizlens.catalog import Tables
from bizlens.plans import listing


def plain_page(rows, columns, key, column, descending, page, size):
    """The same page by sorting all rows of each tenant in Python."""
    found = []
    for tenant in {r.organization_id for r in rows}:
        own = sorted((r for r in rows if r.organization_id == tenant), key=lambda r: r[key])
        own.sort(key=lambda r: r[column], reverse=descending)
        for i, r in enumerate(own[(page - 1) * size : page * size], 1):
            found.append((tenant, i, r[key], len(own), -(-len(own) // size)))
    return sorted(found)


@pytest.mark.parametrize("name", listing.LISTINGS)
def test_deep_pages_equal_a_plain_sort(spark, sf001, monkeypatch, name):
    key, sort_keys = listing.LISTINGS[name]
    rows = listing.listing_rows(Tables(spark, sf001), name)
    local = rows.collect()
    sort_by = list(sort_keys)[-1]
    want = plain_page(local, rows.columns, key, sort_keys[sort_by], True, 3, 7)
    for limited in (1000, 0):
        monkeypatch.setattr(listing, "LIMITED_ROWS", limited)
        found = listing.paginate(rows, name, sort_by, "desc", 3, 7).collect()
        assert sorted((r.organization_id, r.row_in_page, r[key], r.total, r.pages) for r in found) == want


def test_ties_across_ranges_and_pages_beyond_the_end(spark, monkeypatch):
    monkeypatch.setattr(listing, "LIMITED_ROWS", 0)
    rows = spark.range(5000).selectExpr(
        "if(id < 4900, 'large', 'small') organization_id", "lpad(id, 5, '0') customer_id", "'c' company_name", "'x' region", "id created_at", "'n' customer_number"
    )
    found = listing.paginate(rows, "customers", "region", "asc", 48, 100).orderBy("row_in_page").collect()
    assert [r.customer_id for r in found] == [f"{i:05}" for i in range(4700, 4800)]
    assert {(r.organization_id, r.total, r.pages) for r in found} == {("large", 4900, 49)}
    assert listing.paginate(rows, "customers", page=50, page_size=100).count() == 0


def test_rejects_unknown_keys(spark, sf001):
    with pytest.raises(ValueError):
        listing.listing_page(spark, sf001, "finance", "revenue")
    with pytest.raises(ValueError):
        listing.listing_page(spark, sf001, "sales", page_size=101)
