"""Operational listings and counts over the business tables.

Listings number every row of a tenant (`position`) in the listing's default order,
ties broken by the row id; numbering is range-partitioned (see
:mod:`bizlens.operators.positions`), so one large tenant does not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.numeric import money
from bizlens.operators.positions import number_rows

ORG = "organization_id"


def name_search(column: Column, term: str) -> Column:
    """Case-insensitive containment of the trimmed `term`, where % and _ stay wildcards."""
    t = term.strip()
    return column.ilike(f"%{t}%")


def sales_rows(orders: DataFrame, items: DataFrame, customers: DataFrame, status: str | None = None, search: str | None = None) -> DataFrame:
    """Orders of every status that have items and a customer, with summed item revenue."""
    o = orders
    if status is not None:
        o = o.where(F.col("status") == status)
    c = customers.select(ORG, F.col("id").alias("customer_id"), F.col("company_name").alias("customer_name"))
    if search:
        c = c.where(name_search(F.col("customer_name"), search))
    # Items are reduced to one row per order before the join, map-side first.
    rev = items.groupBy(ORG, F.col("sales_order_id").alias("order_id")).agg(
        money(F.sum(F.col("quantity") * F.col("unit_price") - F.col("discount_amount"))).alias("revenue")
    )
    return (
        o.select(ORG, F.col("id").alias("order_id"), "order_number", "order_date", "status", "customer_id")
        .join(rev, [ORG, "order_id"])
        .join(c, [ORG, "customer_id"])
        .select(ORG, "order_id", "order_number", "order_date", "status", "customer_name", "revenue")
    )


def sales_listing(orders, items, customers, status=None, search=None) -> DataFrame:
    rows = sales_rows(orders, items, customers, status, search)
    return number_rows(rows, [ORG], [F.col("order_date").desc(), F.col("order_id").asc()]).select(
        ORG, "position", "order_id", "order_number", "order_date", "status", "customer_name", "revenue"
    )


def finance_rows(transactions: DataFrame, accounts: DataFrame, transaction_type=None, account_type=None) -> DataFrame:
    t = transactions
    if transaction_type is not None:
        t = t.where(F.col("transaction_type") == transaction_type)
    a = accounts.select(
        ORG, F.col("id").alias("account_id"), "account_code", F.col("name").alias("account_name"), "account_type"
    )
    if account_type is not None:
        a = a.where(F.col("account_type") == account_type)
    return t.select(
        ORG, F.col("id").alias("transaction_id"), "account_id", "transaction_date", "transaction_type", "amount"
    ).join(a, [ORG, "account_id"])


def finance_listing(transactions: DataFrame, accounts: DataFrame, transaction_type=None, account_type=None) -> DataFrame:
    rows = finance_rows(transactions, accounts, transaction_type, account_type)
    return number_rows(rows, [ORG], [F.col("transaction_date").desc(), F.col("transaction_id").asc()]).select(
        ORG,
        "position",
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "account_code",
        "account_name",
        "account_type",
    )


def inventory_rows(stock: DataFrame, products: DataFrame, warehouse_id=None, low_stock: bool | None = None) -> DataFrame:
    s = stock
    if warehouse_id is not None:
        s = s.where(F.col("warehouse_id") == warehouse_id)
    p = products.select(ORG, F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku", "reorder_level")
    rows = s.select(
        ORG, F.col("id").alias("stock_id"), "warehouse_id", "product_id", "quantity_on_hand", "quantity_reserved"
    ).join(p, [ORG, "product_id"])
    if low_stock is not None:
        low = F.col("quantity_on_hand") <= F.col("reorder_level")
        rows = rows.where(low if low_stock else ~low)
    return rows.withColumn("available", (F.col("quantity_on_hand") - F.col("quantity_reserved")).cast("int"))


def inventory_listing(stock: DataFrame, products: DataFrame, warehouse_id=None, low_stock: bool | None = None) -> DataFrame:
    rows = inventory_rows(stock, products, warehouse_id, low_stock)
    return number_rows(rows, [ORG], [F.col("available").asc(), F.col("stock_id").asc()]).select(
        ORG,
        "position",
        "stock_id",
        "warehouse_id",
        "product_id",
        "product_name",
        "sku",
        "quantity_on_hand",
        "quantity_reserved",
        "available",
        "reorder_level",
    )


def support_rows(tickets: DataFrame, customers: DataFrame, status=None, priority=None) -> DataFrame:
    t = tickets
    if status is not None:
        t = t.where(F.col("status") == status)
    if priority is not None:
        t = t.where(F.col("priority") == priority)
    c = customers.select(ORG, F.col("id").alias("customer_id"), F.col("company_name").alias("customer_name"))
    return t.select(
        ORG,
        F.col("id").alias("ticket_id"),
        "ticket_number",
        "customer_id",
        "subject",
        "priority",
        "status",
        "opened_at",
        "resolved_at",
    ).join(c, [ORG, "customer_id"])


def support_listing(tickets: DataFrame, customers: DataFrame, status=None, priority=None) -> DataFrame:
    rows = support_rows(tickets, customers, status, priority)
    return number_rows(rows, [ORG], [F.col("opened_at").desc(), F.col("ticket_id").asc()]).select(
        ORG,
        "position",
        "ticket_id",
        "ticket_number",
        "subject",
        "priority",
        "status",
        "opened_at",
        "resolved_at",
        "customer_name",
    )


def employee_rows(employees: DataFrame, department_id=None, employment_status=None) -> DataFrame:
    e = employees
    if department_id is not None:
        e = e.where(F.col("department_id") == department_id)
    if employment_status is not None:
        e = e.where(F.col("employment_status") == employment_status)
    return e.select(
        ORG,
        F.col("id").alias("employee_id"),
        "employee_number",
        "first_name",
        "last_name",
        "department_id",
        "job_title",
        "hire_date",
        "salary",
        "employment_status",
    )


def employee_listing(employees: DataFrame, department_id=None, employment_status=None) -> DataFrame:
    rows = employee_rows(employees, department_id, employment_status)
    return number_rows(rows, [ORG], [F.col("employee_number").asc(), F.col("employee_id").asc()]).select(
        ORG, "position", *[c for c in rows.columns if c != ORG]
    )


def customer_rows(customers: DataFrame, region=None, status=None, search=None) -> DataFrame:
    c = customers
    if region is not None:
        c = c.where(F.col("region") == region)
    if status is not None:
        c = c.where(F.col("status") == status)
    if search:
        c = c.where(name_search(F.col("company_name"), search))
    return c.select(
        ORG,
        F.col("id").alias("customer_id"),
        "customer_number",
        "company_name",
        "industry",
        "region",
        "status",
        "created_at",
    )


def customer_listing(customers: DataFrame, region=None, status=None, search=None) -> DataFrame:
    rows = customer_rows(customers, region, status, search)
    return number_rows(rows, [ORG], [F.col("company_name").asc(), F.col("customer_id").asc()]).select(
        ORG, "position", *[c for c in rows.columns if c != ORG]
    )


def account_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed sum per tenant and account type: debits negative, any other type positive."""
    a = accounts.select(ORG, F.col("id").alias("account_id"), "account_type")
    signed = F.when(F.col("transaction_type") == "debit", -F.col("amount")).otherwise(F.col("amount"))
    return (
        transactions.select(ORG, "account_id", signed.alias("signed"))
        .join(a, [ORG, "account_id"])
        .groupBy(ORG, "account_type")
        .agg(money(F.sum("signed")).alias("balance"))
    )


def warehouse_availability(stock: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select(ORG, F.col("id").alias("product_id"))
    return (
        stock.join(p, [ORG, "product_id"], "left_semi")
        .groupBy(ORG, "warehouse_id")
        .agg(F.sum(F.col("quantity_on_hand").cast("bigint") - F.col("quantity_reserved")).cast("bigint").alias("available"))
    )


def count_by(df: DataFrame, column: str, alias: str, out: str) -> DataFrame:
    return df.groupBy(ORG, column).agg(F.count(F.lit(1)).alias(out)).withColumnRenamed(column, alias)


def tenant_list(*tables: DataFrame) -> DataFrame:
    """Distinct tenants appearing in any of `tables`."""
    out = None
    for t in tables:
        ids = t.select(ORG)
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def dashboard_kpis(fact, transactions, tickets, employees, tenants: DataFrame) -> DataFrame:
    """All-time revenue and profit, signed cash balance, open tickets and active staff."""
    sales = fact.groupBy(ORG).agg(
        money(F.sum("line_revenue")).alias("revenue"), money(F.sum("line_profit")).alias("profit")
    )
    cash = transactions.groupBy(ORG).agg(
        money(F.sum(F.when(F.col("transaction_type") == "debit", -F.col("amount")).otherwise(F.col("amount")))).alias(
            "cash_balance"
        )
    )
    open_t = tickets.groupBy(ORG).agg(F.count_if(F.col("status").isin("open", "pending")).alias("open_tickets"))
    staff = employees.groupBy(ORG).agg(F.count_if(F.col("employment_status") == "active").alias("active_employees"))
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        tenants.join(sales, ORG, "left")
        .join(cash, ORG, "left")
        .join(open_t, ORG, "left")
        .join(staff, ORG, "left")
        .select(
            ORG,
            F.coalesce("revenue", zero).alias("revenue"),
            F.coalesce("profit", zero).alias("profit"),
            F.coalesce("cash_balance", zero).alias("cash_balance"),
            F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
            F.coalesce("active_employees", F.lit(0)).cast("bigint").alias("active_employees"),
        )
    )


SOURCES = ("sales", "finance", "inventory", "support", "employees", "customers")


def source_counts(orders, transactions, stock, tickets, employees, customers) -> DataFrame:
    """Row counts per tenant of the six operational sources, 0 where absent."""
    tables = dict(zip(SOURCES, (orders, transactions, stock, tickets, employees, customers)))
    counted = None
    for name, t in tables.items():
        c = t.groupBy(ORG).agg(F.count(F.lit(1)).alias("row_count")).withColumn("source", F.lit(name))
        counted = c if counted is None else counted.unionByName(c)
    tenants = counted.select(ORG).distinct()
    grid = tenants.select(ORG, F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"))
    return grid.join(counted, [ORG, "source"], "left").select(
        ORG, "source", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
