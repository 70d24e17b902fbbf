"""The flat sales path: uploaded files as landed, typed leniently, summarized.

Which files are live follows the import log: completed imports in creation order,
from the latest `initial` or `replace` onward. Upload lines arrive possibly twice;
`(import_id, line_no)` identifies a line and copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import ratio
from bizlens.functions.text import blank_to_null, parse_decimal, parse_integer, parse_iso_date, parse_number, strip_currency, strip_ws
from bizlens.operators.positions import number_rows

ORG = "organization_id"
REQUIRED = ("Date", "Revenue", "Orders", "Cancelled", "Region", "Product", "Customer")
OPTIONAL = ("Rating", "Feedback")
DATA_COLUMNS = REQUIRED + OPTIONAL


def active_imports(imports: DataFrame) -> DataFrame:
    """Completed imports from each tenant's latest initial or replace onward, numbered `seq`.

    The import log has one row per file, so the per-tenant window here runs over
    files, not over upload lines.
    """
    done = imports.where(F.col("status") == "completed").select(
        ORG, F.col("id").alias("import_id"), "original_name", "mode", "created_at"
    )
    order = Window.partitionBy(ORG).orderBy("created_at", "import_id")
    tenant = Window.partitionBy(ORG)
    n = F.row_number().over(order)
    ranked = done.withColumn("_n", n)
    reset = F.max(F.when(F.col("mode").isin("initial", "replace"), F.col("_n"))).over(tenant)
    ranked = ranked.withColumn("_start", F.coalesce(reset, F.lit(1)))
    return ranked.where(F.col("_n") >= F.col("_start")).select(
        ORG,
        "import_id",
        "original_name",
        (F.col("_n") - F.col("_start") + 1).cast("int").alias("seq"),
        "created_at",
    )


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per (import_id, line_no): repeated deliveries of a line are exact copies.

    Copies are rare, so lines are shuffled as they are. Dropping copies before that too would sort whole
    input splits in memory.
    """
    return uploads.repartition("import_id", "line_no").dropDuplicates(["import_id", "line_no"])


def live_flat_rows(uploads: DataFrame, imports: DataFrame) -> DataFrame:
    """Lines of each tenant's live files, stacked, with the file's `seq`."""
    live = active_imports(imports).select(ORG, "import_id", "seq")
    # Filter to live files before de-duplicating, so the shuffle carries only live lines.
    lines = uploads.join(live, [ORG, "import_id"])
    return distinct_lines(lines).select(ORG, "import_id", "seq", "line_no", *DATA_COLUMNS)


def type_flat_rows(live: DataFrame) -> DataFrame:
    """Lenient typing of flat lines; bad or empty values become null."""
    return live.select(
        ORG,
        "import_id",
        "seq",
        "line_no",
        parse_iso_date(strip_ws("Date")).alias("sale_date"),
        parse_decimal(strip_currency("Revenue")).alias("revenue"),
        parse_integer(strip_ws("Orders")).alias("orders"),
        parse_integer(strip_ws("Cancelled")).alias("cancelled"),
        blank_to_null("Region").alias("region"),
        blank_to_null("Product").alias("product"),
        blank_to_null("Customer").alias("customer"),
        parse_number(strip_ws("Rating")).alias("rating"),
    )


def valid_flat_rows(live: DataFrame) -> DataFrame:
    """Typed lines holding all three measures; a null date is kept."""
    typed = type_flat_rows(live)
    return typed.where(F.col("revenue").isNotNull() & F.col("orders").isNotNull() & F.col("cancelled").isNotNull())


def daily_flat_revenue(valid: DataFrame) -> DataFrame:
    """Revenue per tenant and dated day of the valid lines."""
    return valid.where(F.col("sale_date").isNotNull()).groupBy(ORG, "sale_date").agg(F.sum("revenue").alias("revenue"))


def revenue_trend(valid: DataFrame) -> DataFrame:
    """Last reporting day's revenue against the first day's, per tenant with two or more days."""
    daily = daily_flat_revenue(valid)
    g = daily.groupBy(ORG).agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.min_by("revenue", "sale_date").alias("_first"),
        F.max_by("revenue", "sale_date").alias("_last"),
    ).where(F.col("_days") >= 2)
    diff = F.col("_last") - F.col("_first")
    return g.select(
        ORG,
        "first_date",
        "last_date",
        F.bround("_first", 2).cast("decimal(38,2)").alias("first_revenue"),
        F.bround("_last", 2).cast("decimal(38,2)").alias("last_revenue"),
        F.bround(diff, 2).cast("decimal(38,2)").alias("difference"),
        ratio(diff, F.col("_first"), num_scale=6, den_scale=6, factor=100, precision=38).cast("double").alias("change_pct"),
        F.when(diff >= 0, "increased").otherwise("decreased").alias("direction"),
    )


RANKED_DIMENSIONS = (("region", "revenue"), ("product", "revenue"), ("product", "orders"), ("customer", "revenue"))


def dimension_totals(valid: DataFrame) -> DataFrame:
    """Per tenant, dimension, metric and group (null is a group): the metric's total."""
    parts = []
    for dim, metric in RANKED_DIMENSIONS:
        parts.append(
            valid.groupBy(ORG, F.col(dim).alias("group_value"))
            .agg(F.sum(F.col(metric).cast("decimal(38,6)")).cast("decimal(38,6)").alias("total"))
            .select(ORG, F.lit(dim).alias("dimension"), F.lit(metric).alias("metric"), "group_value", "total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_rankings(valid: DataFrame) -> DataFrame:
    """Every group ranked best-first and worst-first; ties by group text, null last."""
    totals = dimension_totals(valid)
    keys = [ORG, "dimension", "metric"]
    best = number_rows(totals, keys, [F.col("total").desc(), F.col("group_value").asc_nulls_last()], "best_rank")
    both = number_rows(best, keys, [F.col("total").asc(), F.col("group_value").asc_nulls_last()], "worst_rank")
    return both.select(
        ORG,
        "dimension",
        "metric",
        "group_value",
        "total",
        F.col("best_rank").cast("int"),
        F.col("worst_rank").cast("int"),
    )


def top_group(valid: DataFrame, column: str, measure: str = "revenue") -> DataFrame:
    """The non-null group of `column` with the largest `measure` sum per tenant (ties by text)."""
    g = valid.where(F.col(column).isNotNull()).groupBy(ORG, column).agg(F.sum(measure).alias("_t"))
    return g.groupBy(ORG).agg(F.min_by(column, F.struct(-F.col("_t"), F.col(column))).alias(f"top_{column}"))
