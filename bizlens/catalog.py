"""Table access: every table is one Parquet dataset named after it inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUSINESS_TABLES = (
    "customers",
    "products",
    "sales_orders",
    "sales_order_items",
    "finance_accounts",
    "finance_transactions",
    "inventory_stock",
    "employees",
    "support_tickets",
)
LOG_TABLES = ("dataset_imports", "sales_uploads", "chat_messages")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; filters and projections reach the scan.

    Business dates are UTC dates, so the session is set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, folder).customers`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
