"""Profiling of flat sales data: column kinds, missing cells and duplicate rows.

Columns are unpivoted to (tenant, column, value) and reduced to one row per
distinct value before any test runs, so the regular expressions run once per
distinct value and no tenant's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import ISO_DATE, PLAIN_DECIMAL, strip_ws
from bizlens.operators.flat import DATA_COLUMNS, OPTIONAL, ORG, REQUIRED


def tenant_columns(live: DataFrame) -> DataFrame:
    """Per tenant: whether the optional columns hold any value, and the data-column count."""
    flags = [F.max(F.col(c).isNotNull().cast("int")).alias(f"has_{c}") for c in OPTIONAL]
    g = live.groupBy(ORG).agg(F.count(F.lit(1)).alias("rows"), *flags)
    return g.withColumn("columns", (F.lit(len(REQUIRED)) + sum(F.col(f"has_{c}") for c in OPTIONAL)).cast("int"))


def duplicate_rows(live: DataFrame) -> DataFrame:
    """Rows beyond the first among rows equal in every data column, per tenant."""
    groups = live.groupBy(ORG, *DATA_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(ORG).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicates"))


def _is_missing(c):
    return c.isNull() | (c == "")


def profile_columns(live: DataFrame) -> DataFrame:
    """One row per tenant and data column: kind, missing cells, distinct values."""
    shape = tenant_columns(live)
    long = live.select(ORG, *DATA_COLUMNS).unpivot([ORG], list(DATA_COLUMNS), "column_name", "value")
    values = long.groupBy(ORG, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    present = ~_is_missing(v)
    trimmed = strip_ws(v)
    numeric = trimmed.rlike(PLAIN_DECIMAL)
    is_date = v.rlike(ISO_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    per = values.groupBy(ORG, "column_name").agg(
        F.sum(F.when(~present, F.col("n")).otherwise(0)).cast("bigint").alias("missing"),
        F.count_if(present).cast("bigint").alias("distinct_values"),
        F.coalesce(F.bool_and(F.when(present, numeric)), F.lit(False)).alias("_all_numeric"),
        F.coalesce(F.bool_and(F.when(present, is_date)), F.lit(False)).alias("_all_dates"),
    )
    per = per.join(shape, ORG)
    keep = F.col("column_name").isin(*REQUIRED)
    for c in OPTIONAL:
        keep = keep | ((F.col("column_name") == c) & (F.col(f"has_{c}") == 1))
    cap = F.greatest(F.lit(20), F.floor(F.col("rows") / 20))
    some = F.col("distinct_values") > 0
    kind = (
        F.when(some & F.col("_all_numeric"), "numeric")
        .when(some & F.col("_all_dates"), "date")
        .when(F.col("distinct_values") <= cap, "categorical")
        .otherwise("text")
    )
    return per.where(keep).select(ORG, "column_name", kind.alias("kind"), "missing", "distinct_values", "rows", "columns")


def profile_dataset(live: DataFrame) -> DataFrame:
    """Column profile with the tenant's row, column and duplicate counts on each row."""
    cols = profile_columns(live)
    return cols.join(duplicate_rows(live), ORG).select(
        ORG, "column_name", "kind", "missing", "distinct_values", "rows", "columns", "duplicates"
    )


def quality_counts(live: DataFrame) -> DataFrame:
    """Per tenant: rows, data columns, missing cells over those columns, duplicate rows."""
    cols = profile_columns(live).groupBy(ORG).agg(
        F.sum("missing").cast("bigint").alias("missing"), F.first("rows").alias("rows"), F.first("columns").alias("columns")
    )
    return cols.join(duplicate_rows(live), ORG)
