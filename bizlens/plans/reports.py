"""Report bundles and published outputs: executive report, dashboard, dataset
intelligence, dashboard CSV, prepared-row export, and tenant extracts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.functions.numeric import money
from bizlens.operators import flat, operations, profile, risk, sales, sentiment, timeseries
from bizlens.plans import quality
from bizlens.session import new_folder, pin, store
from bizlens.sources import export, extract

ORG = "organization_id"
RULE_COLUMNS = quality.RULE_COLUMNS


def _fact(t: Tables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return store(sales.sales_fact(t.sales_orders, t.sales_order_items, t.products, t.customers, start, end), "sales-fact")


def executive_report(spark: SparkSession, folder: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per tenant report tables stacked by section: overview, top 10 products and
    customers, regions, the leading product and region, and four recommended actions.

    `start` and `end` bound the order dates, both included."""
    t = Tables(spark, folder)
    fact = _fact(t, start, end)
    daily = sales.daily_revenue(fact)
    k = sales.kpi_totals(fact, t.sales_orders.select(ORG))
    growth = timeseries.period_growth(daily, "month").select(ORG, F.col("growth_pct").alias("_g"))
    products = sales.product_performance(fact, 10)
    customers = sales.customer_lifetime_value(fact, t.customers, 10)
    regions = sales.regional_performance(fact)
    cols = ["section", "rank", "name", "revenue", "profit", "orders", "percent", "text"]
    none = F.lit(None)
    overview = k.select(
        ORG, F.lit("overview").alias("section"), F.lit(0).alias("rank"), none.cast("string").alias("name"), "revenue", "profit",
        "orders", F.col("margin_pct").cast("decimal(12,2)").alias("percent"), F.format_string("average order value %s", F.col("aov").cast("string")).alias("text"),
    )
    prod = products.select(
        ORG, F.lit("product").alias("section"), "rank", F.col("product_name").alias("name"), "revenue", "profit", "orders",
        F.col("margin_pct").cast("decimal(12,2)").alias("percent"), none.cast("string").alias("text"),
    )
    cust = customers.select(
        ORG, F.lit("customer").alias("section"), "rank", F.col("company_name").alias("name"), F.col("lifetime_value").alias("revenue"),
        none.cast("decimal(28,2)").alias("profit"), "orders", none.cast("decimal(12,2)").alias("percent"), F.col("region").alias("text"),
    )
    reg = regions.select(
        ORG, F.lit("region").alias("section"), "rank", F.col("region").alias("name"), "revenue", "profit", "orders",
        F.col("revenue_share_pct").cast("decimal(12,2)").alias("percent"), none.cast("string").alias("text"),
    )
    lead_p = products.where(F.col("rank") == 1).select(ORG, F.col("product_name").alias("_p"), F.col("revenue").alias("_pr"))
    lead_r = regions.where(F.col("rank") == 1).select(ORG, F.col("region").alias("_r"), F.col("revenue_share_pct").alias("_rs"))
    facts = k.join(growth, ORG, "left").join(lead_p, ORG, "left").join(lead_r, ORG, "left")
    leaders = facts.select(
        ORG, F.lit("leader").alias("section"), F.explode(F.array(
            F.struct(F.lit(1).alias("rank"), F.col("_p").alias("name"), F.lit("leading product").alias("text")),
            F.struct(F.lit(2).alias("rank"), F.col("_r").alias("name"), F.lit("leading region").alias("text")),
        )).alias("_l")
    ).select(ORG, "section", "_l.rank", "_l.name", none.cast("decimal(28,2)").alias("revenue"), none.cast("decimal(28,2)").alias("profit"),
             none.cast("bigint").alias("orders"), none.cast("decimal(12,2)").alias("percent"), "_l.text")
    margin_text = F.when(F.col("margin_pct") < 20, F.format_string("Margin is %s%%: review pricing, costs and discounts.", F.col("margin_pct").cast("string"))).otherwise(
        F.format_string("Margin is %s%%: protect pricing on the leading lines.", F.col("margin_pct").cast("string")))
    product_text = F.when(F.col("_p").isNotNull(), F.format_string("Keep %s available; it leads revenue with %s.", F.col("_p"), F.col("_pr").cast("string"))).otherwise(
        F.lit("No product sales yet: load order lines to rank products."))
    region_text = F.when(F.col("_r").isNotNull(), F.format_string("Grow beyond %s, which brings %s%% of revenue.", F.col("_r"), F.col("_rs").cast("string"))).otherwise(
        F.lit("No regional sales yet."))
    growth_text = F.when(F.col("_g").isNull(), F.lit("Not enough monthly history to judge growth.")).when(
        F.col("_g") < 0, F.format_string("Revenue fell %s%% against the month before; review the pipeline.", (-F.col("_g")).cast("string"))).otherwise(
        F.format_string("Revenue grew %s%% against the month before; keep the momentum.", F.col("_g").cast("string")))
    actions = facts.select(ORG, F.lit("action").alias("section"), F.explode(F.array(
        *[F.struct(F.lit(i + 1).alias("rank"), F.lit(n).alias("name"), txt.alias("text")) for i, (n, txt) in enumerate(
            (("margin", margin_text), ("product", product_text), ("region", region_text), ("growth", growth_text)))]
    )).alias("_a")).select(ORG, "section", "_a.rank", "_a.name", none.cast("decimal(28,2)").alias("revenue"), none.cast("decimal(28,2)").alias("profit"),
                           none.cast("bigint").alias("orders"), none.cast("decimal(12,2)").alias("percent"), "_a.text")
    out = overview
    for part in (prod, cust, reg, leaders, actions):
        out = out.unionByName(part.select(ORG, *cols))
    return out.withColumn("rank", F.col("rank").cast("int"))


def dashboard_rows(t: Tables) -> DataFrame:
    """The dashboard CSV rows: overview, top 50 products, regions, top 50 customers."""
    fact = _fact(t)
    k = sales.kpi_totals(fact, fact.select(ORG).distinct())
    products = sales.product_performance(fact, 50)
    regions = sales.regional_performance(fact)
    customers = sales.customer_lifetime_value(fact, t.customers, 50)
    none = F.lit(None)

    def shape(df, section, rank, name, region, count, revenue, profit, percent):
        return df.select(
            ORG, F.lit(section).alias("section"), rank.cast("int").alias("rank"), export.guard_formula(name).alias("name"),
            export.guard_formula(region).alias("region"), count.cast("bigint").alias("count"), revenue.cast("decimal(16,2)").alias("revenue"),
            profit.cast("decimal(16,2)").alias("profit"), percent.cast("decimal(10,2)").alias("percent"),
        )

    parts = [
        shape(k, "overview", F.lit(0), none.cast("string"), none.cast("string"), F.col("orders"), F.col("revenue"), F.col("profit"), F.col("margin_pct")),
        shape(products, "product", F.col("rank"), F.col("product_name"), none.cast("string"), F.col("orders"), F.col("revenue"), F.col("profit"), F.col("margin_pct")),
        shape(regions, "region", F.col("rank"), F.col("region"), none.cast("string"), F.col("orders"), F.col("revenue"), F.col("profit"), F.col("revenue_share_pct")),
        shape(customers, "customer", F.col("rank"), F.col("company_name"), F.col("region"), F.col("orders"), F.col("lifetime_value"), none, none),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_export_csv(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write each tenant's dashboard CSV (quoted fields) and return the rows written."""
    rows = dashboard_rows(Tables(spark, folder))
    rows = pin(rows)
    shown = rows.repartition(ORG).sortWithinPartitions(ORG, "section", "rank").drop("rank")
    export.write_tenant_csv(shown, out_path or new_folder(spark, "dashboard-csv"))
    return rows


def searched_dashboard(t: Tables, start: dt.date, end: dt.date, search: str) -> DataFrame:
    """Dashboard rows of a period, those of customers over all history, that hold a search term.

    Ranks are those before the search. Products are searched by name and SKU, customers by name and
    region, regions by name, all without regard to case; the overview always stays.
    """
    everything, none = _fact(t), F.lit(None).cast("string")
    fact = sales.in_period(everything, start, end)
    skus = t.products.select(ORG, F.col("id").alias("product_id"), "sku")
    products = sales.product_performance(fact, 50).join(skus, [ORG, "product_id"])

    def shape(df, section, rank, name, region, count, revenue, profit, percent, searched):
        found = F.contains(F.lower(searched), F.lower(F.lit(search.strip())))
        return df.where(found).select(
            ORG, F.lit(section).alias("section"), rank.cast("int").alias("rank"), export.guard_formula(name).alias("name"),
            export.guard_formula(region).alias("region"), F.col(count).cast("bigint").alias("count"), money(revenue).alias("revenue"),
            money(profit).alias("profit"), percent.cast("decimal(10,2)").alias("percent"),
        )

    always, rank = F.lit(search), F.col("rank")
    parts = [
        shape(sales.kpi_totals(fact, t.sales_orders.select(ORG)), "Overview", F.lit(0), F.lit("Revenue"), none, "orders", "revenue", "profit", F.col("margin_pct"), always),
        shape(products, "Product", rank, F.col("product_name"), none, "units", "revenue", "profit", F.col("margin_pct"), F.concat_ws(" ", "product_name", "sku")),
        shape(sales.regional_performance(fact), "Region", rank, F.col("region"), F.col("region"), "orders", "revenue", "profit", F.col("revenue_share_pct"), F.col("region")),
        shape(sales.customer_lifetime_value(everything, t.customers, 50), "Customer", rank, F.col("company_name"), F.col("region"), "orders", "lifetime_value", none, none, F.concat_ws(" ", "company_name", "region")),
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_search_export(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2026, 1, 1), end: dt.date = dt.date(2026, 12, 31), search: str = "or"
) -> DataFrame:
    """Write each tenant's dashboard CSV for a period and a search term, and return the rows written."""
    rows = pin(searched_dashboard(Tables(spark, folder), start, end, search))
    shown = rows.repartition(ORG).sortWithinPartitions(ORG, "section", "rank").drop("rank")
    export.write_tenant_csv(shown, new_folder(spark, "dashboard-search-csv"))
    return rows


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant dashboard bundle stacked by section: tiles, monthly chart, top 5
    products, regions, sentiment, the first four risk alerts and source counts."""
    t = Tables(spark, folder)
    fact = _fact(t)
    tenants = operations.tenant_list(t.sales_orders, t.sales_order_items, t.products, t.customers, t.finance_transactions,
                                     t.support_tickets, t.employees)
    tiles = operations.dashboard_kpis(fact, t.finance_transactions, t.support_tickets, t.employees, tenants)
    live = flat.live_flat_rows(t.sales_uploads, t.dataset_imports)
    valid = flat.valid_flat_rows(live)
    none_s = F.lit(None).cast("string")

    def shape(df, section, rank, label, amount, text):
        return df.select(ORG, F.lit(section).alias("section"), rank.cast("int").alias("rank"), label.alias("label"),
                         amount.cast("decimal(28,2)").alias("amount"), text.alias("text"))

    tile_rows = tiles.select(ORG, F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("r"), F.lit(c).alias("l"), F.col(c).cast("decimal(28,2)").alias("a"))
        for i, c in enumerate(("revenue", "profit", "cash_balance", "open_tickets", "active_employees"))
    ])).alias("_t"))
    monthly = sales.monthly_revenue(fact).withColumn("_r", F.row_number().over(Window.partitionBy(ORG).orderBy("month")))
    parts = [
        shape(tile_rows, "tiles", F.col("_t.r"), F.col("_t.l"), F.col("_t.a"), none_s),
        shape(monthly, "monthly", F.col("_r"), F.col("label"), F.col("revenue"), none_s),
        shape(sales.product_performance(fact, 5), "top_products", F.col("rank"), F.col("product_name"), F.col("revenue"), F.col("margin_pct").cast("string")),
        shape(sales.regional_performance(fact), "regions", F.col("rank"), F.col("region"), F.col("revenue"), F.col("revenue_share_pct").cast("string")),
        shape(sentiment.sentiment_summary(live), "sentiment", F.lit(1), F.coalesce(F.col("label"), F.lit("Unavailable")), F.col("score"), F.col("method")),
        shape(risk.risk_register(valid, live).where(F.col("position") <= 4), "alerts", F.col("position"), F.col("category"), F.col("value"),
              F.concat_ws(": ", F.col("severity"), F.col("recommendation"))),
        shape(operations.source_counts(t.sales_orders, t.finance_transactions, t.inventory_stock, t.support_tickets, t.employees, t.customers)
              .withColumn("_r", F.array_position(F.array(*[F.lit(s) for s in operations.SOURCES]), F.col("source"))),
              "sources", F.col("_r"), F.col("source"), F.col("row_count"), none_s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_intelligence(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: live file names, profile counts, sentiment verdict and risk register."""
    t = Tables(spark, folder)
    live = flat.live_flat_rows(t.sales_uploads, t.dataset_imports)
    valid = flat.valid_flat_rows(live)
    # One entry per live file and at most eight risks: both arrays are small by construction.
    files = flat.active_imports(t.dataset_imports).groupBy(ORG).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "original_name"))), lambda s: s["original_name"]).alias("datasets")
    )
    q = profile.quality_counts(live)
    verdict = sentiment.sentiment_summary(live).select(
        ORG, F.col("available").alias("sentiment_available"), F.col("method").alias("sentiment_method"),
        F.col("score").alias("sentiment_score"), F.col("label").alias("sentiment_label"),
    )
    risks = risk.risk_register(valid, live).groupBy(ORG).agg(
        F.array_sort(F.collect_list(F.struct("position", "category", "severity", "metric", "value"))).alias("risks")
    )
    return (
        q.join(files, ORG, "left").join(verdict, ORG, "left").join(risks, ORG, "left")
        .select(ORG, "datasets", "rows", "columns", "missing", "duplicates", "sentiment_available", "sentiment_method",
                "sentiment_score", "sentiment_label", F.coalesce("risks", F.array()).alias("risks"))
    )


def cleaned_rows_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Publish the prepared customer rows as Parquet and JSON records; return them read back from JSON."""
    rows = quality.customer_data_preparation(spark, folder)
    base = out_path or new_folder(spark, "prepared-customers")
    export.write_records(rows, f"{base}/parquet", f"{base}/json")
    return export.read_records(spark, f"{base}/json", rows)


def _busiest_tenant(t: Tables) -> str:
    row = t.customers.groupBy(ORG).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(ORG)).first()
    return row[ORG]


def incremental_extract(spark: SparkSession, folder: str, tenant: str | None = None, cursor=None) -> DataFrame:
    """Customer rows of one tenant newer than a cursor, with the next cursor.

    Without a tenant, the tenant with the most customers is extracted.
    """
    t = Tables(spark, folder)
    tenant = tenant or _busiest_tenant(t)
    rows = extract.read_source(spark, tenant, table=t.customers, columns=[ORG, *RULE_COLUMNS])
    return extract.read_incremental(rows, "created_at", cursor).select(*RULE_COLUMNS, "next_cursor")


def source_read(spark: SparkSession, folder: str, tenant: str | None = None, max_rows: int | None = None) -> DataFrame:
    """One tenant's customer rows with the configured columns (tenant filter before projection)."""
    t = Tables(spark, folder)
    tenant = tenant or _busiest_tenant(t)
    return extract.read_source(spark, tenant, table=t.customers, columns=RULE_COLUMNS, max_rows=max_rows)
