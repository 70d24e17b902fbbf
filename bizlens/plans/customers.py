"""Jobs that bring customer records together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.catalog import Tables
from bizlens.operators import merge, sales
from bizlens.session import new_folder, pin
from bizlens.sources import export


def customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Companies stored once, with the orders, tickets and revenue of all spellings.

    The map from every customer to its survivor, and orders and tickets that name survivors only,
    are written beside the result, to a new folder each run.
    """
    t = Tables(spark, folder)
    survivors = pin(merge.surviving_customers(t.customers))
    fact = sales.sales_fact(t.sales_orders, t.sales_order_items, t.products, t.customers)
    moved = {name: merge.point_to_survivors(getattr(t, name), survivors) for name in ("sales_orders", "support_tickets")}
    export.write_tables({"customer_map": survivors, **moved}, new_folder(spark, "merged-customers"))
    return merge.merged_customers(t.customers, survivors, t.sales_orders, t.support_tickets, fact)
