"""Customer records that are the same company in different spellings, brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.numeric import money
from bizlens.functions.text import collapse_ws, nfkc

ORG = "organization_id"


def surviving_customers(customers: DataFrame) -> DataFrame:
    """A row for every customer: organization_id, customer_id, surviving_id.

    Records of a tenant merge if their names are equal but for case, width and spacing; the one created
    first survives, ties by id. Blank names never merge.
    """
    spelled = collapse_ws(F.lower(nfkc("company_name")))
    named = customers.select(ORG, F.col("id").alias("customer_id"), "created_at", F.when(spelled == "", None).otherwise(spelled).alias("name"))
    first = named.where("name is not null").groupBy(ORG, "name").agg(F.min(F.struct("created_at", "customer_id"))["customer_id"].alias("first"))
    found = named.join(first, [ORG, "name"], "left")
    return found.select(ORG, "customer_id", F.coalesce("first", "customer_id").alias("surviving_id"))


def point_to_survivors(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """`rows` with `customer_id` set to the surviving record; unknown customers stay as they are."""
    joined = rows.join(survivors, [ORG, "customer_id"], "left")
    return joined.withColumn("customer_id", F.coalesce("surviving_id", "customer_id")).select(*rows.columns)


def merged_customers(customers: DataFrame, survivors: DataFrame, orders: DataFrame, tickets: DataFrame, fact: DataFrame) -> DataFrame:
    """One row for each surviving customer with the members, orders, tickets and revenue of all its records.

    `orders`, `tickets` and `fact` may name any member. They are added up for each record before they
    meet the survivors.
    """
    members = survivors.groupBy(ORG, "surviving_id").agg(F.count("*").alias("members"))
    kept = customers.select(ORG, F.col("id").alias("surviving_id"), "company_name").join(members, [ORG, "surviving_id"])
    for name, rows, total in (("orders", orders, F.count("*")), ("tickets", tickets, F.count("*")), ("revenue", fact, F.sum("line_revenue"))):
        per_record = rows.groupBy(ORG, "customer_id").agg(total.alias(name)).join(survivors, [ORG, "customer_id"])
        kept = kept.join(per_record.groupBy(ORG, "surviving_id").agg(F.sum(name).alias(name)), [ORG, "surviving_id"], "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return kept.select(
        ORG, F.col("surviving_id").alias("customer_id"), "company_name", "members", count("orders"), count("tickets"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )
