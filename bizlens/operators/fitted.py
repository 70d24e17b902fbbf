"""Preparation of sales lines for learning: values are fitted once, kept, and applied to any lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import blank_to_null, parse_integer, parse_number, strip_ws
from bizlens.operators.clean import clean_name, statistics, type_texts, value_counts

ORG = "organization_id"
NEEDED = ("sale_date", "revenue", "orders", "cancelled", "product", "customer")
STEPS = ("validate", "drop duplicates", "clean texts", "type values", "drop incomplete lines", "fill region", "fill rating", "validate again", "scale revenue")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Flat sales lines with clean names and typed values; what is empty or can't be read is null."""
    named = lines.select(
        ORG, "import_id", "line_no", F.col("Date").alias("sale_date"), F.col("Revenue").alias("revenue"),
        parse_integer(strip_ws("Orders")).alias("orders"), parse_integer(strip_ws("Cancelled")).alias("cancelled"),
        *[blank_to_null(clean_name(x)).alias(x.lower()) for x in ("Region", "Product", "Customer")],
        parse_number(strip_ws("Rating")).alias("rating"),
    )
    return type_texts(named, dates=["sale_date"], money=["revenue"])


def complete_lines(cleaned: DataFrame) -> DataFrame:
    """Lines that have a date, all measures, a product and a customer."""
    return cleaned.dropna(subset=list(NEEDED))


@dataclass(frozen=True)
class FittedValues:
    """What each tenant's gaps are filled with and its revenue is scaled by: one row for each tenant."""

    values: DataFrame

    @classmethod
    def fit(cls, complete: DataFrame) -> FittedValues:
        """The most frequent region (first in code-point order on ties), median rating and revenue range."""
        region = value_counts(complete, "region").groupBy(ORG).agg(F.min_by("_v", F.struct(-F.col("_c"), "_v")).alias("region_fill"))
        rating = statistics(complete, "rating").select(ORG, F.col("median").alias("rating_fill"))
        spread = complete.groupBy(ORG).agg(F.min("revenue").alias("revenue_min"), F.max("revenue").alias("revenue_max"))
        return cls(spread.join(region, ORG, "left").join(rating, ORG, "left"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedValues:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.values.write.mode("errorifexists").parquet(path)

    def fill(self, complete: DataFrame) -> DataFrame:
        """Lines with missing regions and ratings filled; lines of unknown tenants keep their gaps."""
        joined = complete.join(self.values.select(ORG, "region_fill", "rating_fill"), ORG, "left")
        filled = {name: F.coalesce(name, f"{name}_fill") for name in ("region", "rating")}
        return joined.withColumns(filled).select(*complete.columns)

    def scale(self, lines: DataFrame) -> DataFrame:
        """Lines with `revenue_scaled`: 0 to 1 over the fitted range, 0 if that is a single value."""
        joined = lines.join(self.values.select(ORG, "revenue_min", "revenue_max"), ORG, "left")
        width = F.col("revenue_max") - F.col("revenue_min")
        share = (F.col("revenue") - F.col("revenue_min")).cast("double") / width.cast("double")
        return joined.withColumn("revenue_scaled", F.when(width == 0, 0.0).when(width > 0, share)).select(*lines.columns, "revenue_scaled")
