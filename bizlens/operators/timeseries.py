"""Growth, forecast and anomalies over per-tenant daily revenue.

All windows here run over daily aggregates (at most one row per tenant and day),
never over raw rows, so a large tenant costs one small partition per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import money, ratio

ORG = "organization_id"


def month_end(d: Column) -> Column:
    return F.last_day(d)


def week_end(d: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of `d` (a Sunday maps to itself)."""
    return F.date_add(d, 6 - F.weekday(d))


def _previous_month_end(p: Column) -> Column:
    return F.last_day(F.add_months(p, -1))


def _previous_week_end(p: Column) -> Column:
    return F.date_sub(p, 7)


def period_growth(daily: DataFrame, period: str) -> DataFrame:
    """Latest period with sales against the calendar period before it.

    `period` is 'month' or 'week'. A previous period without sales counts as 0,
    which makes growth null; with one period only, previous_period is null.
    """
    label = month_end if period == "month" else week_end
    before = _previous_month_end if period == "month" else _previous_week_end
    per = daily.groupBy(ORG, label(F.col("order_date")).alias("period")).agg(
        money(F.sum("revenue")).alias("revenue")
    )
    # Two rows per tenant at most survive: the latest period and the one before it.
    w = Window.partitionBy(ORG).orderBy(F.col("period").desc())
    last2 = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    g = last2.groupBy(ORG).agg(
        F.max("period").alias("current_period"),
        F.min("period").alias("_first"),
        F.max_by("revenue", "period").alias("current_revenue"),
        F.min_by("revenue", "period").alias("_first_revenue"),
        F.count(F.lit(1)).alias("_n"),
    )
    prev_label = before(F.col("current_period"))
    has_prev = (F.col("_n") == 2) & (F.col("_first") == prev_label)
    previous_revenue = F.when(has_prev, F.col("_first_revenue")).otherwise(F.lit(0).cast("decimal(28,2)"))
    return g.select(
        ORG,
        "current_period",
        F.when(F.col("_n") == 1, F.lit(None).cast("date")).otherwise(prev_label).alias("previous_period"),
        money("current_revenue").alias("current_revenue"),
        money(previous_revenue).alias("previous_revenue"),
    ).withColumn(
        "growth_pct",
        F.when(
            F.col("previous_period").isNotNull(),
            ratio(
                F.col("current_revenue") - F.col("previous_revenue"),
                F.col("previous_revenue"),
                num_scale=2,
                den_scale=2,
                factor=100,
                precision=12,
            ),
        ).cast("decimal(12,2)"),
    )


def revenue_forecast(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Least-squares line through (position, revenue) of each tenant's sales days,
    projected `horizon` days past the last one and floored at 0."""
    if not 1 <= horizon <= 365:
        raise ValueError("horizon must be between 1 and 365")
    w = Window.partitionBy(ORG).orderBy("order_date")
    pts = daily.select(ORG, "order_date", F.col("revenue").cast("double").alias("y"), (F.row_number().over(w) - 1).cast("double").alias("x"))
    fit = pts.groupBy(ORG).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("order_date").alias("last_date"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    ).where(F.col("n") >= 2)
    # x = 0..n-1 exactly, so the centred sums are closed-form and well conditioned.
    n = F.col("n").cast("double")
    sxx_c = n * (n * n - 1) / 12.0
    sxy_c = F.col("sxy") - F.col("mx") * F.col("sy")
    slope = F.when(sxx_c > 0, sxy_c / sxx_c).otherwise(0.0)
    fit = fit.select(ORG, "n", "last_date", slope.alias("slope"), "mx", "my")
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    value = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("h")))
    return steps.select(
        ORG,
        F.col("h").cast("int").alias("h"),
        F.date_add("last_date", F.col("h")).alias("forecast_date"),
        F.bround(value, 2).alias("value"),
    )


def revenue_anomalies(daily: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Days whose revenue z-score against the tenant's whole series reaches `threshold`."""
    if not 1.5 <= threshold <= 5:
        raise ValueError("threshold must be between 1.5 and 5")
    y = F.col("revenue").cast("double")
    stats = daily.groupBy(ORG).agg(F.avg(y).alias("mean"), F.stddev_pop(y).alias("sd"), F.count(F.lit(1)).alias("n"))
    z = (F.col("y") - F.col("mean")) / F.col("sd")
    return (
        daily.select(ORG, "order_date", y.alias("y"))
        .join(stats.where((F.col("n") > 1) & (F.col("sd") > 0)), ORG)
        .where(F.abs(z) >= threshold)
        .select(
            ORG,
            "order_date",
            F.bround(F.col("y"), 2).alias("revenue"),
            F.bround(z, 3).alias("z_score"),
            F.when(F.col("y") > F.col("mean"), "high").otherwise("low").alias("direction"),
        )
    )
