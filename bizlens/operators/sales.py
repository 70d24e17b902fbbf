"""Model-path sales analytics: the sales fact and the KPIs and rankings over it.

Every operator answers for all tenants at once; totals, ratios and rankings are
per `organization_id`. Money is exact decimal; ratios are rounded half-even with
:mod:`bizlens.functions.numeric`, and a zero denominator gives 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import money, ratio
from bizlens.operators.positions import top_k

ORG = "organization_id"


def in_period(rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows whose `order_date` lies within inclusive optional dates."""
    if start is not None and end is not None and start > end:
        raise ValueError("start date is after end date")
    if start is not None:
        rows = rows.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("order_date") <= F.lit(end))
    return rows


def recognized_orders(orders: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Orders whose status is not exactly 'cancelled', within inclusive optional dates."""
    return in_period(orders.where(F.col("status") != "cancelled"), start, end)


def line_measures(quantity="quantity", unit_price="unit_price", unit_cost="unit_cost", discount="discount_amount"):
    """(line_revenue, line_profit) as exact decimals: price from the item, cost from the product."""
    q, p, c, d = F.col(quantity), F.col(unit_price), F.col(unit_cost), F.col(discount)
    return money(q * p - d), money(q * (p - c) - d)


def sales_fact(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """One row per item of a recognized order whose order, product and customer exist
    in the same tenant, with line revenue and profit.

    Orders meet their customers first, so that items (the largest table) are shuffled only
    for orders and products. Join algorithms are left to AQE, which broadcasts a side only
    when its measured size is under the broadcast threshold and splits skewed keys
    such as a customer with most of a tenant's orders.
    """
    o = recognized_orders(orders, start, end).select(
        ORG, F.col("id").alias("order_id"), "order_date", "customer_id"
    )
    i = items.select(
        ORG,
        F.col("id").alias("item_id"),
        F.col("sales_order_id").alias("order_id"),
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
    )
    p = products.select(ORG, F.col("id").alias("product_id"), F.col("name").alias("product_name"), "unit_cost")
    c = customers.select(ORG, F.col("id").alias("customer_id"), F.col("region").alias("customer_region"))
    revenue, profit = line_measures()
    return (
        i.join(o.join(c, [ORG, "customer_id"]), [ORG, "order_id"])
        .join(p, [ORG, "product_id"])
        .select(
            ORG,
            "item_id",
            "order_id",
            "order_date",
            "customer_id",
            "customer_region",
            "product_id",
            "product_name",
            "quantity",
            revenue.alias("line_revenue"),
            profit.alias("line_profit"),
        )
    )


def _totals(fact: DataFrame, by: list[str]) -> DataFrame:
    return fact.groupBy(*by).agg(
        money(F.sum("line_revenue")).alias("revenue"),
        money(F.sum("line_profit")).alias("profit"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )


def kpi_totals(fact: DataFrame, tenants: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and customers, margin and order value per tenant.

    `tenants` lists the tenants to report; those without fact rows get zeros.
    """
    t = _totals(fact, [ORG])
    zero_money = F.lit(0).cast("decimal(28,2)")
    out = tenants.select(ORG).distinct().join(t, ORG, "left").select(
        ORG,
        F.coalesce("revenue", zero_money).alias("revenue"),
        F.coalesce("profit", zero_money).alias("profit"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
    )
    return out.select(
        "*",
        ratio(F.col("profit"), F.col("revenue"), num_scale=2, den_scale=2, factor=100, precision=10, when_zero=F.lit(0)).alias(
            "margin_pct"
        ),
        ratio(F.col("revenue"), F.col("orders"), num_scale=2, den_scale=0, when_zero=F.lit(0)).alias("aov"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per tenant and order date; days without sales have no row."""
    return fact.groupBy(ORG, "order_date").agg(money(F.sum("line_revenue")).alias("revenue"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per tenant and calendar month, labelled yyyy-MM."""
    return (
        fact.groupBy(ORG, F.trunc("order_date", "month").alias("month"))
        .agg(money(F.sum("line_revenue")).alias("revenue"))
        .select(ORG, "month", F.date_format("month", "yyyy-MM").alias("label"), "revenue")
    )


def product_performance(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Top `limit` products per tenant by revenue (ties by id), grouped by product id."""
    g = fact.groupBy(ORG, "product_id").agg(
        F.first("product_name").alias("product_name"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        money(F.sum("line_revenue")).alias("revenue"),
        money(F.sum("line_profit")).alias("profit"),
    )
    ranked = top_k(g, [ORG], [F.col("revenue").desc(), F.col("product_id").asc()], limit)
    return ranked.select(
        ORG,
        "rank",
        "product_id",
        "product_name",
        "units",
        "orders",
        "revenue",
        "profit",
        ratio(F.col("profit"), F.col("revenue"), num_scale=2, den_scale=2, factor=100, precision=10, when_zero=F.lit(0)).alias(
            "margin_pct"
        ),
    )


def regional_performance(fact: DataFrame) -> DataFrame:
    """Per tenant and customer region as stored: customers, orders, revenue, profit,
    order value and share of the tenant's revenue; ranked by revenue."""
    g = _totals(fact, [ORG, "customer_region"]).withColumnRenamed("customer_region", "region")
    tenant = Window.partitionBy(ORG)
    rank = Window.partitionBy(ORG).orderBy(F.col("revenue").desc(), F.col("region").asc())
    return g.select(
        ORG,
        "region",
        F.row_number().over(rank).cast("int").alias("rank"),
        "customers",
        "orders",
        "revenue",
        "profit",
        ratio(F.col("revenue"), F.col("orders"), when_zero=F.lit(0)).alias("aov"),
        ratio(
            F.col("revenue"),
            money(F.sum("revenue").over(tenant), 38, 2),
            num_scale=2,
            den_scale=2,
            factor=100,
            precision=10,
            when_zero=F.lit(0),
        ).alias("revenue_share_pct"),
    )


def customer_lifetime_value(fact: DataFrame, customers: DataFrame, limit: int = 25) -> DataFrame:
    """Top `limit` customers per tenant by lifetime revenue over all history."""
    g = fact.groupBy(ORG, "customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.countDistinct("order_id").alias("orders"),
        money(F.sum("line_revenue")).alias("lifetime_value"),
    )
    ranked = top_k(g, [ORG], [F.col("lifetime_value").desc(), F.col("customer_id").asc()], limit)
    c = customers.select(ORG, F.col("id").alias("customer_id"), "company_name", "region")
    return ranked.join(c, [ORG, "customer_id"]).select(
        ORG,
        "rank",
        "customer_id",
        "company_name",
        "region",
        "first_order",
        "last_order",
        "orders",
        "lifetime_value",
        ratio(F.col("lifetime_value"), F.col("orders"), when_zero=F.lit(0)).alias("aov"),
    )
