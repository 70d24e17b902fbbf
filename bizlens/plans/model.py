"""Jobs over the business model: sales KPIs, rankings, growth, forecast, listings.

Each job takes a session and the folder holding the tables, and returns a lazy
DataFrame for every tenant at once. Beside each job sits SQL stating the same
result over the same tables (registered as views under their names), used by the
tests as an independent reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.functions.numeric import sql_ratio
from bizlens.operators import operations as ops
from bizlens.operators import sales, timeseries
from bizlens.session import pin

ORG = "organization_id"


def _fact(t: Tables) -> DataFrame:
    return sales.sales_fact(t.sales_orders, t.sales_order_items, t.products, t.customers)


def _daily(t: Tables) -> DataFrame:
    return sales.daily_revenue(_fact(t))


# --- sales fact -----------------------------------------------------------------

FACT_SQL = """
SELECT i.organization_id, i.id AS item_id, o.id AS order_id, o.order_date, o.customer_id,
       c.region AS customer_region, i.product_id, p.name AS product_name, i.quantity,
       CAST(i.quantity * i.unit_price - i.discount_amount AS DECIMAL(28,2)) AS line_revenue,
       CAST(i.quantity * (i.unit_price - p.unit_cost) - i.discount_amount AS DECIMAL(28,2)) AS line_profit
FROM sales_order_items i
JOIN sales_orders o ON o.organization_id = i.organization_id AND o.id = i.sales_order_id
JOIN products p ON p.organization_id = i.organization_id AND p.id = i.product_id
JOIN customers c ON c.organization_id = i.organization_id AND c.id = o.customer_id
WHERE o.status <> 'cancelled'
"""

SALES_FACT_SQL = FACT_SQL


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Recognized order lines with exact line revenue and profit."""
    return _fact(Tables(spark, folder))


# --- KPIs -------------------------------------------------------------------------

DAILY_REVENUE_SQL = f"""
SELECT organization_id, order_date, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue
FROM ({FACT_SQL}) f GROUP BY organization_id, order_date
"""


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per tenant and order date, no gap filling."""
    return _daily(Tables(spark, folder))


MONTHLY_REVENUE_SQL = f"""
SELECT organization_id, date_trunc('month', order_date)::DATE AS month,
       strftime(date_trunc('month', order_date), '%Y-%m') AS label,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue
FROM ({FACT_SQL}) f GROUP BY 1, 2, 3
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per tenant and calendar month."""
    return sales.monthly_revenue(_fact(Tables(spark, folder)))


def _growth_sql(label: str, previous: str) -> str:
    return f"""
WITH d AS ({DAILY_REVENUE_SQL}),
per AS (SELECT organization_id, {label} AS period, sum(revenue) AS revenue FROM d GROUP BY 1, 2),
cur AS (SELECT organization_id, max(period) AS current_period, count(*) AS n FROM per GROUP BY 1),
g AS (
  SELECT c.organization_id, c.current_period,
         CASE WHEN c.n = 1 THEN NULL ELSE {previous.format(p='c.current_period')} END AS previous_period,
         CAST(pc.revenue AS DECIMAL(28,2)) AS current_revenue,
         CAST(CASE WHEN c.n = 1 THEN 0 ELSE coalesce(pp.revenue, 0) END AS DECIMAL(28,2)) AS previous_revenue
  FROM cur c
  JOIN per pc ON pc.organization_id = c.organization_id AND pc.period = c.current_period
  LEFT JOIN per pp ON pp.organization_id = c.organization_id AND pp.period = {previous.format(p='c.current_period')})
SELECT organization_id, current_period, previous_period, current_revenue, previous_revenue,
       CASE WHEN previous_period IS NULL THEN NULL ELSE
       {sql_ratio('current_revenue - previous_revenue', 'previous_revenue', num_scale=2, den_scale=2, factor=100, precision=12)}
       END AS growth_pct
FROM g
"""


MONTH_OVER_MONTH_GROWTH_SQL = _growth_sql("last_day(order_date)", "last_day({p} - INTERVAL 1 MONTH)")
WEEK_OVER_WEEK_GROWTH_SQL = _growth_sql(
    "CAST(order_date + (6 - (isodow(order_date) - 1)) * INTERVAL 1 DAY AS DATE)", "CAST({p} - INTERVAL 7 DAY AS DATE)"
)


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Latest month's revenue against the calendar month before it."""
    return timeseries.period_growth(_daily(Tables(spark, folder)), "month")


def week_over_week_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Latest Monday-to-Sunday week's revenue against the week before it."""
    return timeseries.period_growth(_daily(Tables(spark, folder)), "week")


KPI_OVERVIEW_SQL = f"""
WITH f AS ({FACT_SQL}),
t AS (SELECT DISTINCT organization_id FROM sales_orders),
a AS (SELECT organization_id, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(line_profit) AS DECIMAL(28,2)) AS profit,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM f GROUP BY 1),
k AS (SELECT t.organization_id, coalesce(a.revenue, 0)::DECIMAL(28,2) AS revenue,
             coalesce(a.profit, 0)::DECIMAL(28,2) AS profit,
             coalesce(a.orders, 0)::BIGINT AS orders, coalesce(a.customers, 0)::BIGINT AS customers
      FROM t LEFT JOIN a USING (organization_id)),
m AS ({MONTH_OVER_MONTH_GROWTH_SQL}),
w AS ({WEEK_OVER_WEEK_GROWTH_SQL})
SELECT k.organization_id, k.revenue, k.profit, k.orders, k.customers,
       {sql_ratio('k.profit', 'k.revenue', num_scale=2, den_scale=2, factor=100, precision=10, when_zero='0')} AS margin_pct,
       {sql_ratio('k.revenue', 'k.orders', when_zero='0')} AS aov,
       m.growth_pct AS month_growth_pct, w.growth_pct AS week_growth_pct
FROM k LEFT JOIN m USING (organization_id) LEFT JOIN w USING (organization_id)
"""


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs per tenant with month and week growth."""
    t = Tables(spark, folder)
    fact = _fact(t)
    # The daily series (one row per tenant and day) feeds both growth figures; pinning it
    # keeps the sales join from running once per figure.
    daily = pin(sales.daily_revenue(fact))
    k = sales.kpi_totals(fact, t.sales_orders.select(ORG))
    m = timeseries.period_growth(daily, "month").select(ORG, F.col("growth_pct").alias("month_growth_pct"))
    w = timeseries.period_growth(daily, "week").select(ORG, F.col("growth_pct").alias("week_growth_pct"))
    return k.join(m, ORG, "left").join(w, ORG, "left").select(
        ORG, "revenue", "profit", "orders", "customers", "margin_pct", "aov", "month_growth_pct", "week_growth_pct"
    )


PRODUCT_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT organization_id, product_id, any_value(product_name) AS product_name, sum(quantity)::BIGINT AS units,
         count(DISTINCT order_id) AS orders, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(line_profit) AS DECIMAL(28,2)) AS profit
  FROM ({FACT_SQL}) f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY revenue DESC, product_id) AS rank FROM g)
SELECT organization_id, rank::INT AS rank, product_id, product_name, units, orders, revenue, profit,
       {sql_ratio('profit', 'revenue', num_scale=2, den_scale=2, factor=100, precision=10, when_zero='0')} AS margin_pct
FROM r WHERE rank <= 10
"""


def product_performance(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Top products per tenant by revenue."""
    return sales.product_performance(_fact(Tables(spark, folder)), limit)


REGIONAL_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT organization_id, customer_region AS region, count(DISTINCT customer_id) AS customers,
         count(DISTINCT order_id) AS orders, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(line_profit) AS DECIMAL(28,2)) AS profit
  FROM ({FACT_SQL}) f GROUP BY 1, 2),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY organization_id) AS total,
             row_number() OVER (PARTITION BY organization_id ORDER BY revenue DESC, region) AS rank FROM g)
SELECT organization_id, region, rank::INT AS rank, customers, orders, revenue, profit,
       {sql_ratio('revenue', 'orders', when_zero='0')} AS aov,
       {sql_ratio('revenue', 'total', num_scale=2, den_scale=2, factor=100, precision=10, when_zero='0')} AS revenue_share_pct
FROM t
"""


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and customer region: customers, orders, revenue, profit, share."""
    return sales.regional_performance(_fact(Tables(spark, folder)))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH g AS (
  SELECT organization_id, customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
         count(DISTINCT order_id) AS orders, CAST(sum(line_revenue) AS DECIMAL(28,2)) AS lifetime_value
  FROM ({FACT_SQL}) f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY lifetime_value DESC, customer_id) AS rank FROM g)
SELECT r.organization_id, rank::INT AS rank, customer_id, c.company_name, c.region, first_order, last_order, orders,
       lifetime_value, {sql_ratio('lifetime_value', 'orders', when_zero='0')} AS aov
FROM r JOIN customers c ON c.organization_id = r.organization_id AND c.id = r.customer_id
WHERE rank <= 25
"""


def customer_lifetime_value(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """Top customers per tenant by lifetime revenue."""
    t = Tables(spark, folder)
    return sales.customer_lifetime_value(_fact(t), t.customers, limit)


def revenue_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Straight-line projection of daily revenue over day positions."""
    return timeseries.revenue_forecast(_daily(Tables(spark, folder)), horizon)


REVENUE_FORECAST_SQL = f"""
WITH d AS ({DAILY_REVENUE_SQL}),
p AS (SELECT organization_id, order_date, CAST(revenue AS DOUBLE) AS y,
             (row_number() OVER (PARTITION BY organization_id ORDER BY order_date) - 1)::DOUBLE AS x FROM d),
f AS (SELECT organization_id, count(*) AS n, max(order_date) AS last_date,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM p GROUP BY 1 HAVING count(*) >= 2),
h AS (SELECT f.*, s.h FROM f, range(1, 31) s(h))
SELECT organization_id, h::INT AS h, CAST(last_date + h * INTERVAL 1 DAY AS DATE) AS forecast_date,
       round_even(greatest(0.0, intercept + slope * (n - 1 + h)), 2) AS value
FROM h
"""


REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT organization_id, order_date, CAST(revenue AS DOUBLE) AS y FROM ({DAILY_REVENUE_SQL}) x),
s AS (SELECT organization_id, avg(y) AS mean, stddev_pop(y) AS sd, count(*) AS n FROM d GROUP BY 1)
SELECT d.organization_id, order_date, round_even(y, 2) AS revenue, round_even((y - mean) / sd, 3) AS z_score,
       CASE WHEN y > mean THEN 'high' ELSE 'low' END AS direction
FROM d JOIN s USING (organization_id)
WHERE n > 1 AND sd > 0 AND abs((y - mean) / sd) >= 2.5
"""


def revenue_anomalies(spark: SparkSession, folder: str, threshold: float = 2.5) -> DataFrame:
    """Days whose revenue z-score reaches the threshold."""
    return timeseries.revenue_anomalies(_daily(Tables(spark, folder)), threshold)


# --- dashboard tiles and operational counts ---------------------------------------

DASHBOARD_KPIS_SQL = f"""
WITH t AS (SELECT organization_id FROM sales_orders UNION SELECT organization_id FROM sales_order_items
           UNION SELECT organization_id FROM products UNION SELECT organization_id FROM customers
           UNION SELECT organization_id FROM finance_transactions UNION SELECT organization_id FROM support_tickets
           UNION SELECT organization_id FROM employees),
s AS (SELECT organization_id, sum(line_revenue) AS revenue, sum(line_profit) AS profit FROM ({FACT_SQL}) f GROUP BY 1),
c AS (SELECT organization_id, sum(CASE WHEN transaction_type = 'debit' THEN -amount ELSE amount END) AS cash
      FROM finance_transactions GROUP BY 1),
k AS (SELECT organization_id, count(*) FILTER (WHERE status IN ('open', 'pending')) AS n FROM support_tickets GROUP BY 1),
e AS (SELECT organization_id, count(*) FILTER (WHERE employment_status = 'active') AS n FROM employees GROUP BY 1)
SELECT t.organization_id, coalesce(s.revenue, 0)::DECIMAL(28,2) AS revenue, coalesce(s.profit, 0)::DECIMAL(28,2) AS profit,
       coalesce(c.cash, 0)::DECIMAL(28,2) AS cash_balance, coalesce(k.n, 0)::BIGINT AS open_tickets,
       coalesce(e.n, 0)::BIGINT AS active_employees
FROM t LEFT JOIN s USING (organization_id) LEFT JOIN c USING (organization_id)
LEFT JOIN k USING (organization_id) LEFT JOIN e USING (organization_id)
"""


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tiles per tenant: revenue, profit, cash, open tickets, active staff."""
    t = Tables(spark, folder)
    tenants = ops.tenant_list(
        t.sales_orders, t.sales_order_items, t.products, t.customers, t.finance_transactions, t.support_tickets, t.employees
    )
    return ops.dashboard_kpis(_fact(t), t.finance_transactions, t.support_tickets, t.employees, tenants)


SOURCE_COUNTS_SQL = """
WITH c AS (
  SELECT organization_id, 'sales' AS source, count(*) AS n FROM sales_orders GROUP BY 1
  UNION ALL SELECT organization_id, 'finance', count(*) FROM finance_transactions GROUP BY 1
  UNION ALL SELECT organization_id, 'inventory', count(*) FROM inventory_stock GROUP BY 1
  UNION ALL SELECT organization_id, 'support', count(*) FROM support_tickets GROUP BY 1
  UNION ALL SELECT organization_id, 'employees', count(*) FROM employees GROUP BY 1
  UNION ALL SELECT organization_id, 'customers', count(*) FROM customers GROUP BY 1),
t AS (SELECT DISTINCT organization_id FROM c),
s AS (SELECT * FROM (VALUES ('sales'), ('finance'), ('inventory'), ('support'), ('employees'), ('customers')) v(source))
SELECT t.organization_id, s.source, coalesce(c.n, 0)::BIGINT AS row_count
FROM t, s LEFT JOIN c ON c.organization_id = t.organization_id AND c.source = s.source
"""


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each tenant's six operational sources."""
    t = Tables(spark, folder)
    return ops.source_counts(
        t.sales_orders, t.finance_transactions, t.inventory_stock, t.support_tickets, t.employees, t.customers
    )


ACCOUNT_BALANCES_SQL = """
SELECT t.organization_id, a.account_type,
       CAST(sum(CASE WHEN t.transaction_type = 'debit' THEN -t.amount ELSE t.amount END) AS DECIMAL(28,2)) AS balance
FROM finance_transactions t JOIN finance_accounts a ON a.organization_id = t.organization_id AND a.id = t.account_id
GROUP BY 1, 2
"""


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Signed transaction sum per tenant and account type."""
    t = Tables(spark, folder)
    return ops.account_balances(t.finance_transactions, t.finance_accounts)


WAREHOUSE_AVAILABILITY_SQL = """
SELECT s.organization_id, s.warehouse_id, sum(s.quantity_on_hand - s.quantity_reserved)::BIGINT AS available
FROM inventory_stock s
WHERE EXISTS (SELECT 1 FROM products p WHERE p.organization_id = s.organization_id AND p.id = s.product_id)
GROUP BY 1, 2
"""


def warehouse_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Available units per tenant and warehouse."""
    t = Tables(spark, folder)
    return ops.warehouse_availability(t.inventory_stock, t.products)


TICKETS_BY_STATUS_SQL = "SELECT organization_id, status, count(*) AS tickets FROM support_tickets GROUP BY 1, 2"
HEADCOUNT_BY_DEPARTMENT_SQL = "SELECT organization_id, department_id, count(*) AS headcount FROM employees GROUP BY 1, 2"
CUSTOMERS_BY_REGION_SQL = "SELECT organization_id, region, count(*) AS customers FROM customers GROUP BY 1, 2"


def tickets_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket count per tenant and status."""
    return ops.count_by(Tables(spark, folder).support_tickets, "status", "status", "tickets")


def headcount_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Employees of every status per tenant and department."""
    return ops.count_by(Tables(spark, folder).employees, "department_id", "department_id", "headcount")


def customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count per tenant and stored region."""
    return ops.count_by(Tables(spark, folder).customers, "region", "region", "customers")


# --- listings ----------------------------------------------------------------------

SALES_LISTING_SQL = """
WITH r AS (SELECT organization_id, sales_order_id, sum(quantity * unit_price - discount_amount) AS revenue
           FROM sales_order_items GROUP BY 1, 2)
SELECT o.organization_id,
       row_number() OVER (PARTITION BY o.organization_id ORDER BY o.order_date DESC, o.id) AS position,
       o.id AS order_id, o.order_number, o.order_date, o.status, c.company_name AS customer_name,
       CAST(r.revenue AS DECIMAL(28,2)) AS revenue
FROM sales_orders o
JOIN r ON r.organization_id = o.organization_id AND r.sales_order_id = o.id
JOIN customers c ON c.organization_id = o.organization_id AND c.id = o.customer_id
"""


def sales_listing(spark: SparkSession, folder: str, status: str | None = None, search: str | None = None) -> DataFrame:
    """Every order with items, newest first, with customer name and revenue."""
    t = Tables(spark, folder)
    return ops.sales_listing(t.sales_orders, t.sales_order_items, t.customers, status, search)


FINANCE_LISTING_SQL = """
SELECT t.organization_id,
       row_number() OVER (PARTITION BY t.organization_id ORDER BY t.transaction_date DESC, t.id) AS position,
       t.id AS transaction_id, t.transaction_date, t.transaction_type, t.amount,
       a.account_code, a.name AS account_name, a.account_type
FROM finance_transactions t JOIN finance_accounts a ON a.organization_id = t.organization_id AND a.id = t.account_id
"""


def finance_listing(spark: SparkSession, folder: str, transaction_type=None, account_type=None) -> DataFrame:
    """Transactions with their account, newest first."""
    t = Tables(spark, folder)
    return ops.finance_listing(t.finance_transactions, t.finance_accounts, transaction_type, account_type)


INVENTORY_LISTING_SQL = """
SELECT s.organization_id,
       row_number() OVER (PARTITION BY s.organization_id ORDER BY s.quantity_on_hand - s.quantity_reserved, s.id) AS position,
       s.id AS stock_id, s.warehouse_id, s.product_id, p.name AS product_name, p.sku, s.quantity_on_hand,
       s.quantity_reserved, (s.quantity_on_hand - s.quantity_reserved)::INT AS available, p.reorder_level
FROM inventory_stock s JOIN products p ON p.organization_id = s.organization_id AND p.id = s.product_id
"""


def inventory_listing(spark: SparkSession, folder: str, warehouse_id=None, low_stock=None) -> DataFrame:
    """Stock rows with available units, scarcest first."""
    t = Tables(spark, folder)
    return ops.inventory_listing(t.inventory_stock, t.products, warehouse_id, low_stock)


SUPPORT_LISTING_SQL = """
SELECT t.organization_id,
       row_number() OVER (PARTITION BY t.organization_id ORDER BY t.opened_at DESC, t.id) AS position,
       t.id AS ticket_id, t.ticket_number, t.subject, t.priority, t.status, t.opened_at, t.resolved_at,
       c.company_name AS customer_name
FROM support_tickets t JOIN customers c ON c.organization_id = t.organization_id AND c.id = t.customer_id
"""


def support_listing(spark: SparkSession, folder: str, status=None, priority=None) -> DataFrame:
    """Tickets with customer name, newest first."""
    t = Tables(spark, folder)
    return ops.support_listing(t.support_tickets, t.customers, status, priority)


EMPLOYEE_LISTING_SQL = """
SELECT organization_id,
       row_number() OVER (PARTITION BY organization_id ORDER BY employee_number, id) AS position,
       id AS employee_id, employee_number, first_name, last_name, department_id, job_title, hire_date, salary,
       employment_status
FROM employees
"""


def employee_listing(spark: SparkSession, folder: str, department_id=None, employment_status=None) -> DataFrame:
    """Employees by employee number."""
    return ops.employee_listing(Tables(spark, folder).employees, department_id, employment_status)


CUSTOMER_LISTING_SQL = """
SELECT organization_id,
       row_number() OVER (PARTITION BY organization_id ORDER BY company_name, id) AS position,
       id AS customer_id, customer_number, company_name, industry, region, status, created_at
FROM customers
"""


def customer_listing(spark: SparkSession, folder: str, region=None, status=None, search=None) -> DataFrame:
    """Customers by company name."""
    return ops.customer_listing(Tables(spark, folder).customers, region, status, search)
