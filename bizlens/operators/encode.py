"""Scaling and encoding of columns, per tenant unless stated otherwise.

Statistics are per-tenant aggregates joined back to the rows, never windows over
a whole tenant's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORG = "organization_id"


def scale_min_max(df: DataFrame, column: str, out: str = "scaled", by=(ORG,)) -> DataFrame:
    """(x - min) / (max - min); a zero span gives 0.0 on every row."""
    by = list(by)
    x = F.col(column).cast("double")
    s = df.groupBy(*by).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    return df.join(s, by, "left").withColumn(
        out, F.when(span == 0, F.lit(0.0)).otherwise((x - F.col("_lo")) / span)
    ).drop("_lo", "_hi")


def scale_z_score(df: DataFrame, column: str, out: str = "standardized", by=(ORG,)) -> DataFrame:
    """(x - mean) / population deviation; a zero deviation gives 0.0 on every row."""
    by = list(by)
    x = F.col(column).cast("double")
    s = df.groupBy(*by).agg(F.avg(x).alias("_m"), F.stddev_pop(x).alias("_sd"))
    return df.join(s, by, "left").withColumn(
        out, F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise((x - F.col("_m")) / F.col("_sd"))
    ).drop("_m", "_sd")


def encode_label(df: DataFrame, column: str, out: str, by=(ORG,)) -> DataFrame:
    """Zero-based codes of the distinct non-null values in code-point order; null stays null."""
    by = list(by)
    vocab = df.where(F.col(column).isNotNull()).select(*by, column).distinct()
    w = Window.partitionBy(*by).orderBy(column)
    codes = vocab.withColumn(out, (F.row_number().over(w) - 1).cast("bigint"))
    return df.join(codes, [*by, column], "left")


def encode_one_hot(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with a 0/1 `column_value` flag per distinct value of the whole input.

    The vocabulary decides the schema, so it is read to the driver.
    """
    values = [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect()]
    flags = [F.coalesce((F.col(column) == v).cast("tinyint"), F.lit(0).cast("tinyint")).alias(f"{column}_{v}") for v in sorted(values)]
    return df.select(*[c for c in df.columns if c != column], *flags)
