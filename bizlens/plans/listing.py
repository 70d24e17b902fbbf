"""Paged and top-k listings: one page of sales, entity search, newest imports and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.operators import operations as ops
from bizlens.operators.positions import numbered_between, top_k

ORG = "organization_id"

# Spark limits each group before the shuffle only up to this many rows (its default setting).
LIMITED_ROWS = 1000

# For each listing: its row id, then the keys it may be sorted by and their columns; the first is the default.
LISTINGS = {
    "sales": ("order_id", {"order_date": "order_date", "order_number": "order_number", "revenue": "revenue", "status": "status"}),
    "finance": (
        "transaction_id",
        {"transaction_date": "transaction_date", "amount": "amount", "account": "account_code", "transaction_type": "transaction_type"},
    ),
    "inventory": (
        "stock_id",
        {"available": "available", "product": "product_name", "quantity_on_hand": "quantity_on_hand", "warehouse": "warehouse_id"},
    ),
    "support": ("ticket_id", {"opened_at": "opened_at", "priority": "priority", "status": "status", "ticket_number": "ticket_number"}),
    "employees": (
        "employee_id",
        {"employee_number": "employee_number", "hire_date": "hire_date", "last_name": "last_name", "salary": "salary"},
    ),
    "customers": (
        "customer_id",
        {"company_name": "company_name", "created_at": "created_at", "customer_number": "customer_number", "region": "region"},
    ),
}


def paginate(rows: DataFrame, listing: str, sort_by: str | None = None, order: str = "desc", page: int = 1, page_size: int = 25) -> DataFrame:
    """One page per tenant of a listing's `rows`, ties by row id, with `row_in_page`, `total` and `pages`.

    Early pages rank only the first rows of each tenant, which Spark limits before the shuffle.
    Later pages sort just the range of values that holds them. A page beyond the end is empty.
    """
    key, sort_keys = LISTINGS[listing]
    sort_by = sort_by or next(iter(sort_keys))
    if sort_by not in sort_keys:
        raise ValueError(f"sort_by must be one of {sorted(sort_keys)}")
    if order not in ("asc", "desc"):
        raise ValueError("order must be asc or desc")
    if page < 1 or not 1 <= page_size <= 100:
        raise ValueError("page must be >= 1 and page_size between 1 and 100")
    column = F.col(sort_keys[sort_by])
    by_value = [column.asc() if order == "asc" else column.desc(), F.col(key).asc()]
    last = page * page_size
    before = last - page_size
    if last <= LIMITED_ROWS:
        totals = rows.groupBy(ORG).agg(F.count(F.lit(1)).alias("total"))
        found = top_k(rows, [ORG], by_value, last, "position").where(F.col("position") > before).join(totals, ORG)
    else:
        found = numbered_between(rows, [ORG], by_value, before + 1, last)
    return found.select(
        ORG,
        (F.col("position") - before).cast("int").alias("row_in_page"),
        *[c for c in rows.columns if c != ORG],
        F.col("total").cast("bigint").alias("total"),
        F.ceil(F.col("total") / page_size).cast("bigint").alias("pages"),
    )


def listing_rows(t: Tables, listing: str) -> DataFrame:
    """The rows of one of the six listings, in no order."""
    if listing == "sales":
        return ops.sales_rows(t.sales_orders, t.sales_order_items, t.customers)
    if listing == "finance":
        return ops.finance_rows(t.finance_transactions, t.finance_accounts)
    if listing == "inventory":
        return ops.inventory_rows(t.inventory_stock, t.products)
    if listing == "support":
        return ops.support_rows(t.support_tickets, t.customers)
    if listing == "employees":
        return ops.employee_rows(t.employees)
    if listing == "customers":
        return ops.customer_rows(t.customers)
    raise ValueError(f"listing must be one of {sorted(LISTINGS)}")


PAGINATED_LISTING_SQL = """
WITH r AS (SELECT organization_id, sales_order_id, sum(quantity * unit_price - discount_amount) AS revenue
           FROM sales_order_items GROUP BY 1, 2),
l AS (SELECT o.organization_id, o.id AS order_id, o.order_date, o.order_number, o.status,
             CAST(r.revenue AS DECIMAL(28,2)) AS revenue
      FROM sales_orders o JOIN r ON r.organization_id = o.organization_id AND r.sales_order_id = o.id
      JOIN customers c ON c.organization_id = o.organization_id AND c.id = o.customer_id),
k AS (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY order_date DESC, order_id) AS n,
             count(*) OVER (PARTITION BY organization_id) AS total FROM l)
SELECT organization_id, n::INT AS row_in_page, order_id, order_date, order_number, status, revenue, total::BIGINT AS total,
       ceil(total / 25)::BIGINT AS pages
FROM k WHERE n <= 25
"""


def listing_page(
    spark: SparkSession, folder: str, listing: str, sort_by: str | None = None, order: str = "desc", page: int = 1, page_size: int = 25
) -> DataFrame:
    """One page of each tenant's sales, finance, inventory, support, employees or customers listing."""
    return paginate(listing_rows(Tables(spark, folder), listing), listing, sort_by, order, page, page_size)


def paginated_listing(spark: SparkSession, folder: str, sort_by: str = "order_date", order: str = "desc", page: int = 1, page_size: int = 25) -> DataFrame:
    """One page of each tenant's sales listing, with total rows and page count."""
    return listing_page(spark, folder, "sales", sort_by, order, page, page_size).select(
        ORG, "row_in_page", "order_id", "order_date", "order_number", "status", "revenue", "total", "pages"
    )


SEARCH_TERM = "north"


def search_entities(products: DataFrame, customers: DataFrame, term: str, limit: int = 8) -> DataFrame:
    """Products, customers and regions whose text contains `term` (literal, any case)."""
    q = term.lower()
    p = products.where(F.lower(F.concat_ws(" ", "name", "sku")).contains(q)).select(
        ORG, F.lit("product").alias("section"), F.lit(0).alias("_s"), "id", F.col("name").alias("label")
    )
    c = customers.where(F.lower(F.concat_ws(" ", "company_name", "region")).contains(q)).select(
        ORG, F.lit("customer").alias("section"), F.lit(1).alias("_s"), "id", F.col("company_name").alias("label")
    )
    r = customers.where(F.lower("region").contains(q)).select(ORG, "region").distinct().select(
        ORG, F.lit("region").alias("section"), F.lit(2).alias("_s"), F.col("region").alias("id"), F.col("region").alias("label")
    )
    hits = p.unionByName(c).unionByName(r)
    return top_k(hits, [ORG], [F.col("_s"), F.col("label"), F.col("id")], limit, "rank").select(ORG, "rank", "section", "id", "label")


ENTITY_SEARCH_SQL = f"""
WITH h AS (
  SELECT organization_id, 'product' AS section, 0 AS s, id, name AS label FROM products
  WHERE contains(lower(name || ' ' || sku), '{SEARCH_TERM}')
  UNION ALL SELECT organization_id, 'customer', 1, id, company_name FROM customers
  WHERE contains(lower(company_name || ' ' || region), '{SEARCH_TERM}')
  UNION ALL SELECT DISTINCT organization_id, 'region', 2, region, region FROM customers WHERE contains(lower(region), '{SEARCH_TERM}')),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY s, label, id) AS rank FROM h)
SELECT organization_id, rank::INT AS rank, section, id, label FROM r WHERE rank <= 8
"""


def entity_search(spark: SparkSession, folder: str, term: str = SEARCH_TERM, limit: int = 8) -> DataFrame:
    """Up to eight products, customers and regions per tenant matching a search term."""
    t = Tables(spark, folder)
    return search_entities(t.products, t.customers, term, limit)


LATEST_IMPORTS_SQL = """
SELECT organization_id, position::INT AS position, id AS import_id, original_name, content_type, size_bytes, status, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY created_at DESC, id DESC) AS position FROM dataset_imports)
WHERE position <= 100
"""


def latest_imports(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Each tenant's newest uploaded files."""
    d = Tables(spark, folder).dataset_imports
    out = top_k(d, [ORG], [F.col("created_at").desc(), F.col("id").desc()], n, "position")
    return out.select(ORG, "position", F.col("id").alias("import_id"), "original_name", "content_type", "size_bytes", "status", "created_at")


LATEST_CONVERSATION_MESSAGES_SQL = """
SELECT organization_id, conversation_id, position::INT AS position, id AS message_id, role, content, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC, id DESC) AS position FROM chat_messages)
WHERE position <= 50
"""


def latest_conversation_messages(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The newest messages of each conversation."""
    m = Tables(spark, folder).chat_messages
    out = top_k(m, ["conversation_id"], [F.col("created_at").desc(), F.col("id").desc()], n, "position")
    return out.select(ORG, "conversation_id", "position", F.col("id").alias("message_id"), "role", "content", "created_at")
