"""Jobs over uploaded sales files as landed: live files, typing, profile, risks, sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.functions.numeric import sql_ratio
from bizlens.functions.text import FINITE_NUMBER, ISO_DATE, PLAIN_DECIMAL, PLAIN_INTEGER, WS
from bizlens.operators import feedback, flat, profile, risk, sentiment

ORG = "organization_id"


def _live(t: Tables) -> DataFrame:
    return flat.live_flat_rows(t.sales_uploads, t.dataset_imports)


def _valid(t: Tables) -> DataFrame:
    return flat.valid_flat_rows(_live(t))


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


ACTIVE_IMPORTS_SQL = """
WITH d AS (
  SELECT organization_id, id AS import_id, original_name, mode, created_at,
         row_number() OVER (PARTITION BY organization_id ORDER BY created_at, id) AS n
  FROM dataset_imports WHERE status = 'completed'),
s AS (SELECT *, coalesce(max(CASE WHEN mode IN ('initial', 'replace') THEN n END)
                         OVER (PARTITION BY organization_id), 1) AS start FROM d)
SELECT organization_id, import_id, original_name, (n - start + 1)::INT AS seq, created_at FROM s WHERE n >= start
"""


def active_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Imports whose files are live for each tenant's flat data."""
    return flat.active_imports(Tables(spark, folder).dataset_imports)


LIVE_FLAT_ROWS_SQL = f"""
WITH a AS ({ACTIVE_IMPORTS_SQL}),
u AS (SELECT DISTINCT ON (import_id, line_no) * FROM sales_uploads)
SELECT u.organization_id, u.import_id, a.seq, u.line_no, u.Date, u.Revenue, u.Orders, u.Cancelled, u.Region,
       u.Product, u.Customer, u.Rating, u.Feedback
FROM u JOIN a ON a.organization_id = u.organization_id AND a.import_id = u.import_id
"""


def live_flat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the live files of each tenant, one per (import_id, line_no)."""
    return _live(Tables(spark, folder))


VALID_ROWS_SQL = f"""
WITH l AS ({LIVE_FLAT_ROWS_SQL}),
p AS (
  SELECT organization_id, import_id, seq, line_no,
         {_strip('Date')} AS d, {_strip("translate(Revenue, ',$₹', '')")} AS r,
         {_strip('Orders')} AS o, {_strip('Cancelled')} AS c, {_strip('Rating')} AS g,
         Region, Product, Customer FROM l),
t AS (
  SELECT organization_id, import_id, seq, line_no,
         CASE WHEN regexp_matches(d, '{ISO_DATE}') THEN TRY_CAST(d AS DATE) END AS sale_date,
         CASE WHEN regexp_matches(r, '{PLAIN_DECIMAL}') THEN TRY_CAST(r AS DECIMAL(38,6)) END AS revenue,
         CASE WHEN regexp_matches(o, '{PLAIN_INTEGER}') THEN TRY_CAST(o AS BIGINT) END AS orders,
         CASE WHEN regexp_matches(c, '{PLAIN_INTEGER}') THEN TRY_CAST(c AS BIGINT) END AS cancelled,
         nullif(Region, '') AS region, nullif(Product, '') AS product, nullif(Customer, '') AS customer,
         CASE WHEN regexp_matches(g, '{FINITE_NUMBER}') THEN TRY_CAST(g AS DOUBLE) END AS rating
  FROM p)
SELECT * FROM t WHERE revenue IS NOT NULL AND orders IS NOT NULL AND cancelled IS NOT NULL
"""


VALID_FLAT_ROWS_SQL = f"""
SELECT organization_id, import_id, line_no, sale_date, revenue, orders, cancelled, region, product, customer, rating
FROM ({VALID_ROWS_SQL}) v
"""


def valid_flat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Live lines typed leniently, keeping those with revenue, orders and cancellations."""
    return _valid(Tables(spark, folder)).drop("seq")


_COLS = ("Date", "Revenue", "Orders", "Cancelled", "Region", "Product", "Customer", "Rating", "Feedback")
_UNPIVOT = " UNION ALL ".join(f"SELECT organization_id, '{c}' AS column_name, {c} AS value FROM l" for c in _COLS)

DATASET_PROFILE_SQL = f"""
WITH l AS ({LIVE_FLAT_ROWS_SQL}),
t AS (SELECT organization_id, count(*) AS rows, max((Rating IS NOT NULL)::INT) AS hr,
             max((Feedback IS NOT NULL)::INT) AS hf FROM l GROUP BY 1),
u AS ({_UNPIVOT}),
c AS (
  SELECT organization_id, column_name,
         count(*) FILTER (WHERE value IS NULL OR value = '') AS missing,
         count(DISTINCT value) FILTER (WHERE value <> '') AS distinct_values,
         coalesce(bool_and(regexp_matches({_strip('value')}, '{PLAIN_DECIMAL}')) FILTER (WHERE value <> ''), false) AS all_num,
         coalesce(bool_and(regexp_matches(value, '{ISO_DATE}') AND TRY_CAST(value AS DATE) IS NOT NULL)
                  FILTER (WHERE value <> ''), false) AS all_date
  FROM u GROUP BY 1, 2),
g AS (SELECT organization_id, count(*) AS n FROM l GROUP BY organization_id, {', '.join(_COLS)}),
dup AS (SELECT organization_id, sum(n - 1)::BIGINT AS duplicates FROM g GROUP BY 1)
SELECT c.organization_id, c.column_name,
       CASE WHEN distinct_values > 0 AND all_num THEN 'numeric'
            WHEN distinct_values > 0 AND all_date THEN 'date'
            WHEN distinct_values <= greatest(20, t.rows // 20) THEN 'categorical' ELSE 'text' END AS kind,
       missing, distinct_values, t.rows, (7 + hr + hf)::INT AS columns, dup.duplicates
FROM c JOIN t USING (organization_id) JOIN dup USING (organization_id)
WHERE column_name NOT IN ('Rating', 'Feedback') OR (column_name = 'Rating' AND hr = 1)
   OR (column_name = 'Feedback' AND hf = 1)
"""


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and data column: kind, missing cells, distinct values, rows, duplicates."""
    return profile.profile_dataset(_live(Tables(spark, folder)))


RISK_DATA_QUALITY_SQL = f"""
WITH p AS ({DATASET_PROFILE_SQL}),
q AS (SELECT organization_id, any_value(rows) AS rows, sum(missing)::BIGINT AS missing,
             any_value(duplicates) AS duplicates FROM p GROUP BY 1)
SELECT organization_id, rows, missing, duplicates, (missing + duplicates)::BIGINT AS value,
       CASE WHEN (missing + duplicates) * 10 >= rows THEN 'high' WHEN missing + duplicates > 0 THEN 'medium' END AS severity
FROM q
"""


def risk_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells plus duplicate rows over each tenant's live rows, graded."""
    return risk.data_quality(_live(Tables(spark, folder)))


DATASET_SUMMARY_SQL = f"""
WITH v AS ({VALID_FLAT_ROWS_SQL}),
a AS (SELECT organization_id, count(*) AS records, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue,
             sum(orders)::BIGINT AS orders, sum(cancelled)::BIGINT AS cancelled,
             avg(orders)::DOUBLE AS mean_orders, avg(revenue)::DOUBLE AS mean_revenue FROM v GROUP BY 1),
r AS (SELECT organization_id, arg_min(region, (-s, region)) AS top_region FROM
        (SELECT organization_id, region, sum(revenue) AS s FROM v WHERE region IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
p AS (SELECT organization_id, arg_min(product, (-s, product)) AS top_product FROM
        (SELECT organization_id, product, sum(revenue) AS s FROM v WHERE product IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
q AS (SELECT organization_id, any_value(columns) AS columns, sum(missing)::BIGINT AS missing,
             any_value(duplicates) AS duplicates FROM ({DATASET_PROFILE_SQL}) x GROUP BY 1)
SELECT a.*, r.top_region, p.top_product, q.columns, q.missing, q.duplicates
FROM a LEFT JOIN r USING (organization_id) LEFT JOIN p USING (organization_id) LEFT JOIN q USING (organization_id)
"""


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of each tenant's live flat data."""
    t = Tables(spark, folder)
    live = _live(t)
    v = flat.valid_flat_rows(live)
    a = v.groupBy(ORG).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.avg("orders").cast("double").alias("mean_orders"),
        F.avg("revenue").cast("double").alias("mean_revenue"),
    )
    q = profile.quality_counts(live).select(ORG, "columns", "missing", "duplicates")
    return (
        a.join(flat.top_group(v, "region"), ORG, "left")
        .join(flat.top_group(v, "product"), ORG, "left")
        .join(q, ORG, "left")
        .select(ORG, "records", "revenue", "orders", "cancelled", "mean_orders", "mean_revenue", "top_region",
                "top_product", "columns", "missing", "duplicates")
    )


DIMENSION_RANKINGS_SQL = f"""
WITH v AS ({VALID_FLAT_ROWS_SQL}),
t AS (
  SELECT organization_id, 'region' AS dimension, 'revenue' AS metric, region AS group_value, sum(revenue) AS total FROM v GROUP BY 1, 4
  UNION ALL SELECT organization_id, 'product', 'revenue', product, sum(revenue) FROM v GROUP BY 1, 4
  UNION ALL SELECT organization_id, 'product', 'orders', product, CAST(sum(orders) AS DECIMAL(38,6)) FROM v GROUP BY 1, 4
  UNION ALL SELECT organization_id, 'customer', 'revenue', customer, sum(revenue) FROM v GROUP BY 1, 4)
SELECT organization_id, dimension, metric, group_value, CAST(total AS DECIMAL(38,6)) AS total,
       row_number() OVER (PARTITION BY organization_id, dimension, metric ORDER BY total DESC, group_value ASC NULLS LAST)::INT AS best_rank,
       row_number() OVER (PARTITION BY organization_id, dimension, metric ORDER BY total ASC, group_value ASC NULLS LAST)::INT AS worst_rank
FROM t
"""


def dimension_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Regions, products and customers ranked best and worst by revenue or orders."""
    return flat.dimension_rankings(_valid(Tables(spark, folder)))


_DAILY = f"SELECT organization_id, sale_date, sum(revenue) AS revenue FROM ({VALID_FLAT_ROWS_SQL}) v WHERE sale_date IS NOT NULL GROUP BY 1, 2"

REVENUE_TREND_SQL = f"""
WITH d AS ({_DAILY}),
g AS (SELECT organization_id, count(*) AS n, min(sale_date) AS first_date, max(sale_date) AS last_date,
             arg_min(revenue, sale_date) AS f, arg_max(revenue, sale_date) AS l FROM d GROUP BY 1)
SELECT organization_id, first_date, last_date, round_even(f, 2)::DECIMAL(38,2) AS first_revenue,
       round_even(l, 2)::DECIMAL(38,2) AS last_revenue, round_even(l - f, 2)::DECIMAL(38,2) AS difference,
       CAST({sql_ratio('l - f', 'f', num_scale=6, den_scale=6, factor=100, precision=38)} AS DOUBLE) AS change_pct,
       CASE WHEN l - f >= 0 THEN 'increased' ELSE 'decreased' END AS direction
FROM g WHERE n >= 2
"""


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Last reporting day's flat revenue against the first day's."""
    return flat.revenue_trend(_valid(Tables(spark, folder)))


RISK_REVENUE_DECLINE_SQL = f"""
WITH d AS ({_DAILY}),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY sale_date DESC) AS k,
             count(*) OVER (PARTITION BY organization_id) AS n FROM d),
g AS (SELECT organization_id, any_value(n) AS n, greatest(1, any_value(n) // 2) AS cd,
             sum(revenue) FILTER (WHERE k <= greatest(1, n // 2)) AS cur,
             sum(revenue) FILTER (WHERE k > greatest(1, n // 2)) AS prev FROM r GROUP BY 1)
SELECT organization_id, (n - cd)::INT AS previous_days, cd::INT AS current_days, prev::DOUBLE AS previous_revenue,
       cur::DOUBLE AS current_revenue,
       CAST({sql_ratio('cur - prev', 'prev', num_scale=6, den_scale=6, factor=100, precision=38)} AS DOUBLE) AS value,
       CASE WHEN (cur - prev) * 100 <= prev * -20 THEN 'high' WHEN (cur - prev) * 100 <= prev * -10 THEN 'medium' END AS severity
FROM g WHERE n >= 2 AND prev > 0
"""


def risk_revenue_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Latest half of reporting days against the earlier days, graded."""
    return risk.revenue_decline(_valid(Tables(spark, folder)))


_STATS = f"""SELECT organization_id, count(*) AS days, avg(revenue::DOUBLE) AS mean, stddev_pop(revenue::DOUBLE) AS sd,
             arg_min(sale_date, (revenue, sale_date)) AS low_date, min(revenue) AS low FROM ({_DAILY}) d GROUP BY 1"""

RISK_VOLATILITY_SQL = f"""
SELECT organization_id, days::INT AS days, round_even(sd / mean * 100, 2) AS value,
       CASE WHEN sd / mean * 100 >= 50 THEN 'medium' END AS severity
FROM ({_STATS}) s WHERE days >= 2 AND mean > 0
"""

RISK_LOW_DAY_SQL = f"""
SELECT organization_id, low_date, low::DOUBLE AS revenue, round_even((low::DOUBLE - mean) / sd, 2) AS value,
       CASE WHEN (low::DOUBLE - mean) / sd <= -2 THEN 'high' END AS severity
FROM ({_STATS}) s WHERE days >= 3 AND sd > 0
"""


def risk_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of variation of daily flat revenue, graded."""
    return risk.volatility(_valid(Tables(spark, folder)))


def risk_low_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's lowest revenue day and its z-score, graded."""
    return risk.low_day(_valid(Tables(spark, folder)))


RISK_CONCENTRATION_SQL = f"""
WITH v AS ({VALID_FLAT_ROWS_SQL}),
tot AS (SELECT organization_id, sum(revenue) AS total FROM v GROUP BY 1 HAVING sum(revenue) > 0),
g AS (SELECT organization_id, 'customer' AS dimension, customer AS grp, sum(revenue) AS rev FROM v GROUP BY 1, 3
      UNION ALL SELECT organization_id, 'product', product, sum(revenue) FROM v GROUP BY 1, 3
      UNION ALL SELECT organization_id, 'region', region, sum(revenue) FROM v GROUP BY 1, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id, dimension ORDER BY rev DESC, grp ASC NULLS LAST) AS k FROM g)
SELECT r.organization_id, dimension, grp AS top_group, rev::DOUBLE AS top_revenue,
       CAST({sql_ratio('rev', 'total', num_scale=6, den_scale=6, factor=100, precision=38)} AS DOUBLE) AS value,
       CASE WHEN rev * 100 >= total * 50 THEN 'high' WHEN rev * 100 >= total * 35 THEN 'medium' END AS severity
FROM r JOIN tot USING (organization_id) WHERE k = 1
"""


def risk_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share of the top customer, product and region, graded."""
    return risk.concentration(_valid(Tables(spark, folder)))


RISK_CANCELLATIONS_SQL = f"""
WITH g AS (SELECT organization_id, sum(orders)::BIGINT AS orders, sum(cancelled)::BIGINT AS cancelled
           FROM ({VALID_FLAT_ROWS_SQL}) v GROUP BY 1)
SELECT organization_id, orders, cancelled,
       CAST({sql_ratio('cancelled', 'orders', num_scale=0, den_scale=0, factor=100, precision=38)} AS DOUBLE) AS value,
       CASE WHEN cancelled * 100 >= orders * 10 THEN 'high' WHEN cancelled * 100 >= orders * 5 THEN 'medium' END AS severity
FROM g WHERE orders > 0
"""


def risk_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate of each tenant's flat sales, graded."""
    return risk.cancellations(_valid(Tables(spark, folder)))


def risk_register(spark: SparkSession, folder: str) -> DataFrame:
    """Risks that fired for each tenant, high first, then in rule order."""
    live = _live(Tables(spark, folder))
    return risk.risk_register(flat.valid_flat_rows(live), live)


def risk_alerts(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The first `n` risks of each tenant's register."""
    return risk_register(spark, folder).where(F.col("position") <= n)


RATING_SENTIMENT_SQL = f"""
WITH l AS ({LIVE_FLAT_ROWS_SQL}),
r AS (SELECT organization_id, TRY_CAST({_strip('Rating')} AS DOUBLE) AS r FROM l
      WHERE regexp_matches({_strip('Rating')}, '{FINITE_NUMBER}')),
s AS (SELECT organization_id, count(*) AS n, min(r) AS lo, max(r) AS hi, avg(r) AS mean,
             quantile_cont(r, 0.67) AS q67, quantile_cont(r, 0.33) AS q33 FROM r GROUP BY 1),
k AS (SELECT *, CASE WHEN lo >= 1 AND hi <= 5 THEN 5 WHEN lo >= 0 AND hi <= 10 THEN 10 WHEN hi > lo THEN 0 END AS scale FROM s),
c AS (SELECT k.organization_id,
             count(*) FILTER (WHERE pos AND NOT neg) AS positive, count(*) FILTER (WHERE neg AND NOT pos) AS negative
      FROM (SELECT r.organization_id,
                   CASE scale WHEN 5 THEN r >= 4 WHEN 10 THEN r >= 7 ELSE r >= q67 END AS pos,
                   CASE scale WHEN 5 THEN r <= 2 WHEN 10 THEN r <= 4 ELSE r <= q33 END AS neg
            FROM r JOIN k USING (organization_id)) x JOIN k USING (organization_id) GROUP BY 1),
f AS (SELECT k.*, c.positive, c.negative,
             round_even(greatest(0.0, least(100.0, CASE scale WHEN 5 THEN (mean - 1) / 4 * 100 WHEN 10 THEN mean * 10
                   ELSE (mean - lo) / (hi - lo) * 100 END)), 1) AS score FROM k JOIN c USING (organization_id))
SELECT organization_id, scale IS NOT NULL AS available,
       CASE WHEN scale IS NOT NULL THEN score END AS score,
       CASE WHEN scale IS NULL THEN NULL WHEN score >= 67 THEN 'Positive' WHEN score >= 40 THEN 'Neutral' ELSE 'Negative' END AS label,
       CASE WHEN scale IS NOT NULL THEN positive END::BIGINT AS positive,
       CASE WHEN scale IS NOT NULL THEN n - positive - negative END::BIGINT AS neutral,
       CASE WHEN scale IS NOT NULL THEN negative END::BIGINT AS negative,
       CASE WHEN scale IS NOT NULL THEN n END::BIGINT AS sample_count
FROM f
"""


def rating_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment from numeric ratings with a scale chosen from the observed range."""
    return sentiment.rating_sentiment(_live(Tables(spark, folder)))


def text_sentiment(spark: SparkSession, folder: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Lexicon sentiment of free-text feedback, rolled up per tenant; `lexicon` replaces the built-in word values."""
    return sentiment.text_sentiment(_live(Tables(spark, folder)), lexicon=lexicon)


FEEDBACK_DRIVERS_SQL = f"""
WITH l AS ({LIVE_FLAT_ROWS_SQL}),
r AS (SELECT organization_id, import_id, Feedback, TRY_CAST({_strip('Rating')} AS DOUBLE) AS r FROM l
      WHERE regexp_matches({_strip('Rating')}, '{FINITE_NUMBER}')),
s AS (SELECT import_id, min(r) AS lo, max(r) AS hi FROM r GROUP BY 1),
w AS (SELECT organization_id, regexp_extract_all(lower(Feedback), '[\\p{{L}}\\p{{M}}\\p{{Nd}}'']+') AS words,
             CASE WHEN lo >= 1 AND hi <= 5 THEN (r - 1) / 4 * 100 WHEN lo >= 0 AND hi <= 10 THEN r * 10
                  WHEN hi > lo THEN (r - lo) / (hi - lo) * 100 END AS score
      FROM r JOIN s USING (import_id)),
u AS (SELECT * FROM w WHERE score IS NOT NULL AND len(words) > 0),
t AS (SELECT organization_id, avg(score) AS tenant_score FROM u GROUP BY 1),
p AS (SELECT organization_id, score,
             unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] for i in range(1, len(words))])) AS phrase FROM u)
SELECT organization_id, phrase, count(*) AS lines, avg(score) AS mean_score, any_value(tenant_score) AS tenant_score
FROM p JOIN t USING (organization_id) GROUP BY 1, 2
"""


def feedback_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Words and phrases of rated feedback with the mean score of the lines that hold them."""
    return feedback.feedback_drivers(_live(Tables(spark, folder)))


def sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One sentiment verdict per tenant: ratings, else feedback text, else unavailable."""
    return sentiment.sentiment_summary(_live(Tables(spark, folder)))
