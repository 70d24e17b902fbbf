"""Figures to act on: who buys again, what sells together, what to reorder, and which orders the ledger lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import money, ratio
from bizlens.session import store

ORG = "organization_id"


def customer_retention(fact: DataFrame) -> DataFrame:
    """For customers grouped by the month of their first order: how many buy, and for how much, in every later month.

    Months run to the tenant's latest with sales, and those in which nobody of a group bought are listed too.
    """
    month = F.trunc("order_date", "month").alias("month")
    bought = fact.groupBy(ORG, "customer_id", month).agg(F.sum("line_revenue").alias("revenue"))
    # A customer has one row for each month at most, so this window stays small.
    first = F.min("month").over(Window.partitionBy(ORG, "customer_id"))
    active = bought.withColumn("cohort", first).groupBy(ORG, "cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")
    )
    last = F.max("month").over(Window.partitionBy(ORG))
    sizes = active.withColumn("last", last).where(F.col("cohort") == F.col("month")).select(ORG, "cohort", F.col("active").alias("customers"), "last")
    months = sizes.select(ORG, "cohort", "customers", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month"))
    zero = F.lit(0).cast("bigint")
    return months.join(active, [ORG, "cohort", "month"], "left").select(
        ORG, "cohort", "month", "customers", F.coalesce("active", zero).alias("active"),
        money(F.coalesce("revenue", F.lit(0).cast("decimal(28,2)"))).alias("revenue"),
        ratio(F.coalesce("active", zero), F.col("customers"), num_scale=0, factor=100, precision=10).alias("retained_pct"),
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with `lift`: how much more often than by chance."""
    baskets = fact.select(ORG, "order_id", "product_id").distinct()
    single = baskets.groupBy(ORG, "product_id").agg(F.count(F.lit(1)).alias("n"))
    totals = fact.groupBy(ORG).agg(F.count_distinct("order_id").alias("all_baskets"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, [ORG, "order_id"]).where("product_a < product_b").groupBy(ORG, "product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in "ab":
        pairs = pairs.join(single.select(ORG, F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), [ORG, f"product_{side}"])
    real = lambda name: F.col(name).cast("double")
    lift = real("baskets") * real("all_baskets") / (real("baskets_a") * real("baskets_b"))
    return pairs.join(totals, ORG).select(ORG, "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def stock_replenishment(products: DataFrame, stock: DataFrame, fact: DataFrame, lookback: int = 90, cover: int = 30) -> DataFrame:
    """How long each product's stock lasts at the pace of the last `lookback` days, and what to buy.

    `order_units` leaves the product at its reorder level after `cover` more days; inactive products need none.
    """
    if lookback < 1 or cover < 0:
        raise ValueError("lookback must be at least 1 day and cover not negative")
    daily = store(fact.groupBy(ORG, "product_id", "order_date").agg(F.sum("quantity").alias("quantity")), "daily-units")
    last = daily.groupBy(ORG).agg(F.max("order_date").alias("last"))
    recent = daily.join(last, ORG).where(F.date_diff("last", "order_date") < lookback)
    sold = recent.groupBy(ORG, "product_id").agg(F.sum("quantity").alias("sold"))
    units = stock.groupBy(ORG, "product_id").agg(F.sum(F.col("quantity_on_hand") - F.col("quantity_reserved")).alias("available"))
    rows = products.select(ORG, F.col("id").alias("product_id"), F.col("name").alias("product_name"), "reorder_level", "is_active")
    rows = rows.join(units, [ORG, "product_id"], "left").join(sold, [ORG, "product_id"], "left").na.fill(0, ["available", "sold"])
    # Whole numbers throughout: `needed / lookback` is rounded up by adding what it lacks to the next multiple.
    return rows.withColumn("needed", F.col("sold") * cover).select(
        ORG, "product_id", "product_name", "available", "sold",
        F.when(F.col("sold") > 0, F.expr(f"greatest(available, 0) * {lookback} div sold")).alias("days_left"),
        F.when(F.col("is_active"), F.expr(f"greatest((needed + pmod(-needed, {lookback})) div {lookback} + reorder_level - available, 0)"))
        .otherwise(0).cast("bigint").alias("order_units"),
    )


def revenue_reconciliation(orders: DataFrame, items: DataFrame, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every order's revenue against its postings on revenue accounts; orders that only the ledger knows are listed too."""
    revenue = accounts.where("account_type = 'revenue'").select(ORG, F.col("id").alias("account_id")).distinct()
    signed = F.when(F.col("transaction_type") == "debit", -F.col("amount")).otherwise(F.col("amount"))
    posted = (
        transactions.where("sales_order_id is not null").join(revenue, [ORG, "account_id"], "left_semi")
        .groupBy(ORG, F.col("sales_order_id").alias("order_id"), F.col("currency").alias("posted_in"))
        .agg(F.sum(signed).alias("amount"), F.count(F.lit(1)).alias("n"))
    )
    known = orders.select(ORG, F.col("id").alias("order_id"), "currency", "status")
    foreign = F.col("currency") != F.col("posted_in")
    booked = known.join(posted, [ORG, "order_id"], "full").groupBy(ORG, "order_id", "currency", "status").agg(
        F.sum(F.when(foreign, 0).otherwise(F.col("amount"))).alias("booked"),
        F.sum("n").alias("postings"),
        F.sum(F.when(foreign, F.col("n"))).alias("other_currency"),
    )
    due = items.groupBy(ORG, F.col("sales_order_id").alias("order_id")).agg(
        F.sum(F.col("quantity") * F.col("unit_price") - F.col("discount_amount")).alias("due")
    )
    amount = lambda c: money(F.coalesce(c, F.lit(0)))
    checked = booked.join(due, [ORG, "order_id"], "left").select(
        ORG, "order_id", "status", amount(F.when(F.col("status") != "cancelled", F.col("due"))).alias("expected"), amount(F.col("booked")).alias("booked"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"), F.coalesce("other_currency", F.lit(0)).cast("bigint").alias("other_currency"),
    )
    result = (
        F.when(F.col("status").isNull(), "unknown_order").when(F.col("other_currency") > 0, "currency").when(F.col("booked") == F.col("expected"), "matched")
        .when(F.col("postings") == 0, "missing").when(F.col("booked") < F.col("expected"), "short").otherwise("over")
    )
    return checked.withColumn("result", result).drop("status")
