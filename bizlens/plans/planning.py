"""Jobs over the business model that help to plan: retention, cross-selling, reordering and bookkeeping checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.catalog import Tables
from bizlens.functions.numeric import sql_ratio
from bizlens.operators import planning, sales
from bizlens.plans.model import FACT_SQL
from bizlens.session import store


def _fact(t: Tables) -> DataFrame:
    return sales.sales_fact(t.sales_orders, t.sales_order_items, t.products, t.customers)


CUSTOMER_RETENTION_SQL = f"""
WITH f AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM ({FACT_SQL})),
c AS (SELECT organization_id, customer_id, min(month) AS cohort FROM f GROUP BY 1, 2),
s AS (SELECT organization_id, cohort, count(*) AS customers FROM c GROUP BY 1, 2),
l AS (SELECT organization_id, max(month) AS last FROM f GROUP BY 1),
g AS (SELECT organization_id, cohort, customers, unnest(generate_series(cohort, last, INTERVAL 1 MONTH))::DATE AS month FROM s JOIN l USING (organization_id)),
a AS (SELECT organization_id, cohort, month, count(DISTINCT customer_id) AS active, sum(line_revenue) AS revenue
      FROM f JOIN c USING (organization_id, customer_id) GROUP BY 1, 2, 3)
SELECT organization_id, cohort, month, customers, coalesce(active, 0) AS active, coalesce(revenue, 0)::DECIMAL(28,2) AS revenue,
       {sql_ratio("coalesce(active, 0)", "customers", num_scale=0, factor=100, precision=10)} AS retained_pct
FROM g LEFT JOIN a USING (organization_id, cohort, month)
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again in every later one."""
    return planning.customer_retention(store(_fact(Tables(spark, folder)), "sales-fact"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT organization_id, order_id, product_id FROM ({FACT_SQL})),
n AS (SELECT organization_id, count(DISTINCT order_id) AS n FROM b GROUP BY 1),
s AS (SELECT organization_id, product_id, count(*) AS k FROM b GROUP BY 1, 2),
p AS (SELECT x.organization_id, x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.organization_id = y.organization_id AND x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2, 3)
SELECT p.*, sa.k AS baskets_a, sb.k AS baskets_b, baskets * n.n / (sa.k * sb.k)::DOUBLE AS lift
FROM p JOIN n USING (organization_id)
JOIN s sa ON sa.organization_id = p.organization_id AND sa.product_id = product_a
JOIN s sb ON sb.organization_id = p.organization_id AND sb.product_id = product_b
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers order together, and how far beyond chance."""
    return planning.products_bought_together(store(_fact(Tables(spark, folder)), "sales-fact"))


STOCK_REPLENISHMENT_SQL = f"""
WITH f AS ({FACT_SQL}),
l AS (SELECT organization_id, max(order_date) AS last FROM f GROUP BY 1),
s AS (SELECT organization_id, product_id, sum(quantity) AS sold FROM f JOIN l USING (organization_id) WHERE order_date > last - 90 GROUP BY 1, 2),
u AS (SELECT organization_id, product_id, sum(quantity_on_hand - quantity_reserved) AS available FROM inventory_stock GROUP BY 1, 2),
r AS (SELECT p.organization_id, p.id AS product_id, p.name AS product_name, coalesce(available, 0)::BIGINT AS available,
             coalesce(sold, 0)::BIGINT AS sold, reorder_level, is_active
      FROM products p LEFT JOIN s ON s.organization_id = p.organization_id AND s.product_id = p.id
      LEFT JOIN u ON u.organization_id = p.organization_id AND u.product_id = p.id)
SELECT organization_id, product_id, product_name, available, sold,
       CASE WHEN sold > 0 THEN greatest(available, 0) * 90 // sold END AS days_left,
       CASE WHEN is_active THEN greatest(0, ceil(sold * 30 / 90.0 + reorder_level - available)) ELSE 0 END::BIGINT AS order_units
FROM r
"""


def stock_replenishment(spark: SparkSession, folder: str, lookback: int = 90, cover: int = 30) -> DataFrame:
    """Units of every product, days until they run out, and units to buy."""
    t = Tables(spark, folder)
    return planning.stock_replenishment(t.products, t.inventory_stock, _fact(t), lookback, cover)


REVENUE_RECONCILIATION_SQL = """
WITH p AS (SELECT t.organization_id, t.sales_order_id AS order_id, t.currency, CASE WHEN transaction_type = 'debit' THEN -amount ELSE amount END AS amount
           FROM finance_transactions t WHERE sales_order_id IS NOT NULL AND EXISTS (
             SELECT 1 FROM finance_accounts a WHERE a.organization_id = t.organization_id AND a.id = t.account_id AND a.account_type = 'revenue')),
k AS (SELECT organization_id, id AS order_id FROM sales_orders UNION SELECT organization_id, order_id FROM p),
i AS (SELECT organization_id, sales_order_id AS order_id, sum(quantity * unit_price - discount_amount) AS due FROM sales_order_items GROUP BY 1, 2),
b AS (SELECT k.organization_id, k.order_id, any_value(o.status) AS status, count(p.amount) AS postings,
             count(*) FILTER (WHERE p.currency <> o.currency) AS other_currency,
             coalesce(sum(p.amount) FILTER (WHERE o.id IS NULL OR p.currency = o.currency), 0)::DECIMAL(28,2) AS booked
      FROM k LEFT JOIN sales_orders o ON o.organization_id = k.organization_id AND o.id = k.order_id
      LEFT JOIN p ON p.organization_id = k.organization_id AND p.order_id = k.order_id GROUP BY 1, 2),
e AS (SELECT b.*, (CASE WHEN status <> 'cancelled' THEN coalesce(due, 0) ELSE 0 END)::DECIMAL(28,2) AS expected FROM b LEFT JOIN i USING (organization_id, order_id))
SELECT organization_id, order_id, expected, booked, postings, other_currency,
       CASE WHEN status IS NULL THEN 'unknown_order' WHEN other_currency > 0 THEN 'currency' WHEN booked = expected THEN 'matched'
            WHEN postings = 0 THEN 'missing' WHEN booked < expected THEN 'short' ELSE 'over' END AS result
FROM e
"""


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ledger books each order's revenue: in full, in part, too high, in another currency or not at all."""
    t = Tables(spark, folder)
    return planning.revenue_reconciliation(t.sales_orders, t.sales_order_items, t.finance_transactions, t.finance_accounts)
