"""Jobs over the assistant's message log: intents, file resolution and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.operators import flat, questions, risk, sales, sentiment
from bizlens.plans.flat import ACTIVE_IMPORTS_SQL

ORG = "organization_id"


def _words(vocab: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{w}'" for w in vocab) + "]"


_W = "regexp_extract_all(lower(content), '[a-z0-9'']+')"
_C = "trim(regexp_replace(lower(content), '\\s+', ' ', 'g'))"

MESSAGE_INTENTS_SQL = f"""
SELECT organization_id, id AS message_id,
  CASE WHEN regexp_matches({_C}, '{questions.GREETING}') THEN 'greeting'
       WHEN contains({_C}, 'how are you') OR contains({_C}, 'how''s it going') THEN 'wellbeing'
       WHEN list_has_any({_W}, {_words(questions.THANKS_WORDS)}) THEN 'thanks'
       WHEN contains({_C}, 'what can you do') OR contains({_C}, 'help me') OR contains({_C}, 'your capabilities') THEN 'capabilities'
       WHEN list_has_any({_W}, {_words(questions.SENTIMENT_WORDS)}) THEN 'sentiment'
       WHEN list_has_any({_W}, {_words(questions.RISK_WORDS)}) THEN 'risk'
       WHEN list_has_any({_W}, {_words(questions.DATA_WORDS)}) THEN 'data'
       WHEN list_has_any({_W}, {_words(questions.WEBSITE_WORDS)}) THEN 'website'
       WHEN list_has_any({_W}, {_words(questions.REPORT_WORDS)}) THEN 'report'
       ELSE 'unknown' END AS intent
FROM chat_messages
"""


def message_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Every message tagged with the assistant's intent."""
    return questions.message_intents(Tables(spark, folder).chat_messages)


MESSAGE_DATASET_RESOLUTION_SQL = f"""
WITH u AS (SELECT * FROM chat_messages WHERE role = 'user'),
c AS (SELECT organization_id, id AS message_id,
             lower(array_to_string(list(content) OVER (PARTITION BY conversation_id ORDER BY created_at, id
                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), ' ')) AS context FROM u),
a AS ({ACTIVE_IMPORTS_SQL}),
f AS (SELECT organization_id, import_id, seq, lower(original_name) AS name,
             regexp_replace(lower(original_name), '\\.[^.]*$', '') AS stem FROM a),
n AS (SELECT organization_id, count(*) AS n, any_value(import_id) AS only FROM f GROUP BY 1),
named AS (SELECT c.message_id, arg_max(f.import_id, f.seq) AS import_id FROM c JOIN f USING (organization_id)
          WHERE contains(c.context, f.name) OR contains(c.context, f.stem) GROUP BY 1)
SELECT c.organization_id, c.message_id,
       CASE WHEN named.import_id IS NOT NULL THEN 'named' WHEN n.n = 1 THEN 'only' WHEN n.n > 1 THEN 'ambiguous' ELSE 'none' END AS resolution,
       CASE WHEN named.import_id IS NOT NULL THEN named.import_id WHEN n.n = 1 THEN n.only END AS import_id
FROM c LEFT JOIN named USING (message_id) LEFT JOIN n USING (organization_id)
"""


def message_dataset_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Which live sales file each user question refers to."""
    t = Tables(spark, folder)
    res = questions.resolve_dataset(t.chat_messages, flat.active_imports(t.dataset_imports))
    return res.select(ORG, "message_id", "resolution", "import_id")


def _fmt(c) -> F.Column:
    return F.format_number(c.cast("double"), 2)


def message_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The figure each data, risk or sentiment question asks for.

    Answers come from the resolved live file, sentiment and risks too; with no live file they
    fall back to the tenant's business model (top product, top region or total revenue).
    """
    t = Tables(spark, folder)
    live = flat.live_flat_rows(t.sales_uploads, t.dataset_imports)
    valid = flat.valid_flat_rows(live)
    res = questions.resolve_dataset(t.chat_messages, flat.active_imports(t.dataset_imports))
    res = res.withColumn("intent", questions.intent(F.col("content"))).where(F.col("intent").isin(*questions.DATASET_INTENTS))
    res = res.withColumn("metric", questions.answer_metric(F.col("content"), F.col("intent")))

    keys = [ORG, "import_id"]
    per_file = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("cancelled").alias("cancelled"),
        F.avg("orders").alias("mean_orders"),
    )

    def extreme(column: str) -> DataFrame:
        g = valid.groupBy(*keys, column).agg(F.sum("revenue").alias("_r"))
        return g.groupBy(*keys).agg(
            F.max_by(column, F.struct("_r", F.col(column))).alias(f"top_{column}"),
            F.min_by(column, F.struct("_r", F.col(column))).alias(f"worst_{column}"),
        )

    daily = valid.where(F.col("sale_date").isNotNull()).groupBy(*keys, "sale_date").agg(F.sum("revenue").alias("_d"))
    trend = daily.groupBy(*keys).agg(
        (F.max_by("_d", "sale_date") - F.min_by("_d", "sale_date")).alias("trend_change"), F.count(F.lit(1)).alias("_days")
    )
    files = per_file.join(extreme("region"), keys, "left").join(extreme("product"), keys, "left").join(
        extreme("customer"), keys, "left"
    ).join(trend, keys, "left")

    # Both reports are made per organization; here every file stands for one of its own.
    alone = live.withColumn(ORG, F.col("import_id"))
    of_file = F.col(ORG).alias("import_id")
    verdict = sentiment.sentiment_summary(alone).select(of_file, F.col("score").alias("_sent"), F.col("label").alias("_sent_label"))
    risks = risk.risk_register(flat.valid_flat_rows(alone), alone).groupBy(of_file).agg(F.count(F.lit(1)).alias("_risks"))
    fact = sales.sales_fact(t.sales_orders, t.sales_order_items, t.products, t.customers)
    model_product = sales.product_performance(fact, 1).select(ORG, F.col("product_name").alias("_m_product"))
    model_region = sales.regional_performance(fact).where(F.col("rank") == 1).select(ORG, F.col("region").alias("_m_region"))
    model_total = fact.groupBy(ORG).agg(F.sum("line_revenue").alias("_m_revenue"))

    j = (
        res.join(files, keys, "left")
        .join(verdict, "import_id", "left")
        .join(risks, "import_id", "left")
        .join(model_product, ORG, "left")
        .join(model_region, ORG, "left")
        .join(model_total, ORG, "left")
    )
    m = F.col("metric")
    q = F.lower("content")
    from_file = (
        F.when(m == "sentiment", F.concat_ws(" ", F.col("_sent").cast("string"), F.col("_sent_label")))
        .when(m == "risk", F.coalesce(F.col("_risks"), F.lit(0)).cast("string"))
        .when(m == "cancellations", F.col("cancelled").cast("string"))
        .when(m == "mean_orders", _fmt(F.col("mean_orders")))
        .when(m == "top_region", F.col("top_region"))
        .when(m == "worst_region", F.col("worst_region"))
        .when(m == "top_product", F.col("top_product"))
        .when(m == "worst_product", F.col("worst_product"))
        .when(m == "top_customers", F.col("top_customer"))
        .when(m == "trend", F.when(F.col("_days") >= 2, _fmt(F.col("trend_change"))))
        .when(m == "summary", F.col("records").cast("string"))
        .when(m == "total_revenue", _fmt(F.col("revenue")))
        .when(m == "record_count", F.col("records").cast("string"))
    )
    fallback_metric = F.when(q.contains("product"), "top_product").when(q.contains("region"), "top_region").otherwise("total_revenue")
    fallback_value = (
        F.when(q.contains("product"), F.col("_m_product")).when(q.contains("region"), F.col("_m_region")).otherwise(_fmt(F.col("_m_revenue")))
    )
    use_model = F.col("resolution") == "none"
    return j.select(
        ORG,
        "message_id",
        "intent",
        "resolution",
        "import_id",
        F.when(use_model, F.concat(F.lit("model:"), fallback_metric)).when(F.col("import_id").isNull(), F.lit("ask_which_file")).otherwise(m).alias("metric"),
        F.when(use_model, fallback_value).when(F.col("import_id").isNotNull(), from_file).alias("value"),
    )
