"""Data-quality jobs: validation, cleaning, fills, scaling and encoding, and the
customer preparation run with its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import Tables, read_table
from bizlens.functions.text import WS
from bizlens.operators import clean, encode, fitted, flat, prepare, validate
from bizlens.operators.validate import ColumnRule, ForeignKey, Rules
from bizlens.plans.flat import LIVE_FLAT_ROWS_SQL, VALID_FLAT_ROWS_SQL, VALID_ROWS_SQL
from bizlens.session import new_folder, pin
from bizlens.sources import export

ORG = "organization_id"
RULE_COLUMNS = list(validate.CUSTOMER_RULES.columns)


def _customers(t: Tables) -> DataFrame:
    return t.customers.select(ORG, *RULE_COLUMNS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _prepared(spark: SparkSession, folder: str) -> prepare.Prepared:
    return prepare.prepare_dataset(_customers(Tables(spark, folder)))


def customer_data_preparation(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each tenant's customers validated, de-duplicated, cleaned, filled and encoded.

    Writes `prepared_customers`, `issues`, `remaining_issues` and, last, `preparation_report`
    below `target`, by default a new folder beside the checkpoints. Returns the prepared rows.
    """
    run = _prepared(spark, folder)
    target = target or new_folder(spark, "prepared-customers")
    export.write_tables({"prepared_customers": run.data, "issues": run.issues, "remaining_issues": run.remaining}, target)
    export.write_tables({"preparation_report": run.report}, target)
    return read_table(spark, target, "prepared_customers")


def data_preparation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant run report of the customer preparation, with the quality score."""
    return _prepared(spark, folder).report.select(
        ORG, "rows_read", "duplicates", "rows_out", "invalid_cells", "missing_cells", "quality_score",
        "remaining_errors", "success",
    )


_EMAIL_BAD = f"NOT regexp_full_match(email, '{validate.EMAIL_PATTERN}')"

VALIDATION_ISSUES_SQL = f"""
WITH c AS (SELECT * FROM customers),
fmt AS (SELECT organization_id, 'invalid_format' AS code, 'email' AS column_name, count(*) AS affected_rows,
               list_slice(list(email ORDER BY email), 1, 5) AS samples
        FROM c WHERE email IS NOT NULL AND {_EMAIL_BAD} GROUP BY 1),
nul AS (SELECT organization_id, 'null_not_allowed' AS code, col AS column_name, n AS affected_rows, []::VARCHAR[] AS samples FROM (
        SELECT organization_id, col, n FROM (
          SELECT organization_id,
                 count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE customer_number IS NULL) AS customer_number,
                 count(*) FILTER (WHERE company_name IS NULL) AS company_name, count(*) FILTER (WHERE email IS NULL) AS email,
                 count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE status IS NULL) AS status,
                 count(*) FILTER (WHERE created_at IS NULL) AS created_at FROM c GROUP BY 1)
        UNPIVOT (n FOR col IN (id, customer_number, company_name, email, region, status, created_at))) WHERE n > 0),
pk AS (SELECT organization_id, 'invalid_primary_key' AS code, 'id' AS column_name, sum(n) AS affected_rows, []::VARCHAR[] AS samples
       FROM (SELECT organization_id, id, count(*) AS n FROM c GROUP BY 1, 2) WHERE id IS NULL OR n > 1 GROUP BY 1)
SELECT organization_id, code, column_name, 'error' AS severity, affected_rows::BIGINT AS affected_rows, samples FROM fmt
UNION ALL SELECT organization_id, code, column_name, 'error', affected_rows::BIGINT, samples FROM nul
UNION ALL SELECT organization_id, code, column_name, 'error', affected_rows::BIGINT, samples FROM pk
"""


def validation_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues the example customer rules raise per tenant, with counts and samples."""
    return validate.validation_issues(_customers(Tables(spark, folder)), validate.CUSTOMER_RULES)


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant validity verdict for the customer rules."""
    df = _customers(Tables(spark, folder))
    return validate.validation_summary(df, validate.CUSTOMER_RULES)


FINANCE_RANGE_RULES = Rules(columns={"amount": ColumnRule("currency", minimum=0)}, allow_unexpected=True, table="finance_transactions")

RANGE_ISSUES_SQL = """
SELECT organization_id, 'finance_transactions' AS table_name, 'amount' AS column_name, 'out_of_range' AS code,
       'error' AS severity, count(*)::BIGINT AS affected_rows,
       list_slice(list(amount::VARCHAR ORDER BY amount::VARCHAR), 1, 5) AS samples
FROM finance_transactions WHERE amount < 0 GROUP BY 1
"""


def range_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside inclusive bounds: finance transaction amounts below 0."""
    t = Tables(spark, folder)
    issues = validate.validation_issues(t.finance_transactions.select(ORG, "amount"), FINANCE_RANGE_RULES)
    return issues.where(F.col("code") == "out_of_range").select(
        ORG, F.lit("finance_transactions").alias("table_name"), "column_name", "code", "severity", "affected_rows", "samples"
    )


FOREIGN_KEY_CHECKS = (
    ("sales_orders", "customer_id", "customers", "id"),
    ("sales_order_items", "sales_order_id", "sales_orders", "id"),
    ("sales_order_items", "product_id", "products", "id"),
    ("support_tickets", "customer_id", "customers", "id"),
    ("finance_transactions", "account_id", "finance_accounts", "id"),
)

FOREIGN_KEY_ISSUES_SQL = " UNION ALL ".join(
    f"""SELECT c.organization_id, '{child}' AS table_name, '{col}' AS column_name, 'invalid_foreign_key' AS code,
       count(*)::BIGINT AS affected_rows, list_slice(list(c.{col} ORDER BY c.{col}), 1, 5) AS samples
FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM {parent} p WHERE p.organization_id = c.organization_id AND p.{pcol} = c.{col}) GROUP BY 1"""
    for child, col, parent, pcol in FOREIGN_KEY_CHECKS
)


def foreign_key_issues(spark: SparkSession, folder: str) -> DataFrame:
    """References pointing to no parent row in the same tenant, per check."""
    t = Tables(spark, folder)
    out = None
    for child, col, parent, pcol in FOREIGN_KEY_CHECKS:
        fk = ForeignKey(col, getattr(t, parent), pcol, parent)
        part = validate.foreign_key_issues(getattr(t, child), fk, table=child).select(
            ORG, "table_name", "column_name", "code", "affected_rows", "samples"
        )
        out = part if out is None else out.unionByName(part)
    return out


PRIMARY_KEY_COLUMNS = ("id", "customer_number", "company_name")

PRIMARY_KEY_ISSUES_SQL = " UNION ALL ".join(
    f"""SELECT organization_id, 'customers' AS table_name, '{c}' AS column_name, 'invalid_primary_key' AS code,
       sum(n)::BIGINT AS affected_rows
FROM (SELECT organization_id, {c} AS v, count(*) AS n FROM customers GROUP BY 1, 2) WHERE v IS NULL OR n > 1 GROUP BY 1"""
    for c in PRIMARY_KEY_COLUMNS
)


def primary_key_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of customers checked one by one for nulls and repeats."""
    return validate.primary_key_issues(Tables(spark, folder).customers, list(PRIMARY_KEY_COLUMNS), table="customers").select(
        ORG, "table_name", "column_name", "code", "affected_rows"
    )


CONTACT_CLEANING_SQL = f"""
SELECT organization_id, id, lower({_strip('email')}) AS email,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace(phone, '[^0-9]', '', 'g')
            WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 11 AND 15 THEN '+' || regexp_replace(phone, '[^0-9]', '', 'g')
       END AS phone
FROM customers
"""


def contact_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Customer emails and phones in canonical form."""
    c = Tables(spark, folder).customers.select(ORG, "id", "email", "phone")
    return clean.clean_contacts(c)


LABEL_ENCODING_SQL = """
WITH v AS (SELECT DISTINCT organization_id, region FROM customers WHERE region IS NOT NULL),
k AS (SELECT *, (row_number() OVER (PARTITION BY organization_id ORDER BY region) - 1)::BIGINT AS region_code FROM v)
SELECT c.organization_id, c.id, c.region, k.region_code FROM customers c LEFT JOIN k USING (organization_id, region)
"""


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Customer regions as zero-based codes in sorted order, per tenant."""
    c = Tables(spark, folder).customers.select(ORG, "id", "region")
    return encode.encode_label(c, "region", "region_code").select(ORG, "id", "region", "region_code")


MIN_MAX_SCALING_SQL = """
WITH s AS (SELECT organization_id, min(unit_price)::DOUBLE AS lo, max(unit_price)::DOUBLE AS hi FROM products GROUP BY 1)
SELECT p.organization_id, p.id, p.unit_price,
       CASE WHEN hi = lo THEN 0.0 ELSE (p.unit_price::DOUBLE - lo) / (hi - lo) END AS scaled
FROM products p JOIN s USING (organization_id)
"""

Z_SCORE_SCALING_SQL = """
WITH s AS (SELECT organization_id, avg(unit_price::DOUBLE) AS m, stddev_pop(unit_price::DOUBLE) AS sd FROM products GROUP BY 1)
SELECT p.organization_id, p.id, p.unit_price,
       CASE WHEN sd = 0 THEN 0.0 ELSE (p.unit_price::DOUBLE - m) / sd END AS standardized
FROM products p JOIN s USING (organization_id)
"""


def min_max_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Product list prices scaled to 0-1 per tenant."""
    p = Tables(spark, folder).products.select(ORG, "id", "unit_price")
    return encode.scale_min_max(p, "unit_price")


def z_score_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Product list prices standardized per tenant."""
    p = Tables(spark, folder).products.select(ORG, "id", "unit_price")
    return encode.scale_z_score(p, "unit_price")


ONE_HOT_ENCODING_SQL = """
SELECT organization_id, id,
       coalesce((priority = 'critical')::TINYINT, 0) AS priority_critical, coalesce((priority = 'high')::TINYINT, 0) AS priority_high,
       coalesce((priority = 'low')::TINYINT, 0) AS priority_low, coalesce((priority = 'medium')::TINYINT, 0) AS priority_medium
FROM support_tickets
"""


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket priority replaced by one 0/1 flag column per value."""
    t = Tables(spark, folder).support_tickets.select(ORG, "id", "priority")
    return encode.encode_one_hot(t, "priority")


def custom_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing customer phones filled by a handler named in the rules.

    The rule names the `from_column` handler with the customer number, so each
    missing phone points at the record to follow up; `filled` marks those rows.
    """
    c = Tables(spark, folder).customers.select(ORG, "id", "customer_number", "phone")
    out = clean.fill_custom(c.withColumn("filled", F.col("phone").isNull()), "phone", "from_column", "customer_number")
    return out.select(ORG, "id", "phone", "filled")


# --- cleaning over the flat sales rows ---------------------------------------------

def _live(t: Tables) -> DataFrame:
    return flat.live_flat_rows(t.sales_uploads, t.dataset_imports)


def duplicate_row_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Live flat rows without whole-row duplicates (first by file order and line kept)."""
    live = _live(Tables(spark, folder))
    out = clean.drop_duplicate_rows(live, flat.DATA_COLUMNS, ["seq", "line_no"], ["import_id", "line_no"])
    return out.select(ORG, "import_id", "line_no", *flat.DATA_COLUMNS, "removed")


def text_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Customer, product and region names trimmed, NFKC-normalized and title-cased."""
    live = _live(Tables(spark, folder))
    return live.select(
        "import_id",
        "line_no",
        clean.clean_name("Customer").alias("customer"),
        clean.clean_name("Product").alias("product"),
        clean.clean_name("Region").alias("region"),
    )


def date_money_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and amounts of the live sales lines as typed values, null where unreadable."""
    lines = _live(Tables(spark, folder)).select(
        ORG, "import_id", "line_no", F.col("Date").alias("sale_date"), F.col("Revenue").alias("revenue")
    )
    return clean.type_texts(lines, dates=["sale_date"], money=["revenue"])


# Sales lines as they arrive, and once they are cleaned.
RAW_LINE_RULES = Rules(columns={
    "Date": ColumnRule("date", True, False), "Revenue": ColumnRule("currency", True, False), "Orders": ColumnRule("integer", True, False, minimum=0),
    "Cancelled": ColumnRule("integer", True, False, minimum=0), "Region": ColumnRule("string", True), "Product": ColumnRule("string", True, False),
    "Customer": ColumnRule("string", True, False), "Rating": ColumnRule("float"),
}, table="sales_uploads")
CLEAN_LINE_RULES = Rules(columns={
    "sale_date": ColumnRule("date", True, False), "revenue": ColumnRule("currency", True, False), "orders": ColumnRule("integer", True, False, minimum=0),
    "cancelled": ColumnRule("integer", True, False, minimum=0), "region": ColumnRule("string", True), "product": ColumnRule("string", True, False),
    "customer": ColumnRule("string", True, False), "rating": ColumnRule("float"),
}, table="prepared_lines")


def prepare_sales_lines(live: DataFrame, target: str) -> DataFrame:
    """Prepare live flat lines for analysis and learning, and write all that comes of it below `target`.

    Whole-row duplicates go, texts and values are cleaned, incomplete lines go, gaps in region and
    rating are filled, and revenue is scaled. Tables: `prepared_lines`, `fitted_values` (apply them to
    new lines with `FittedValues`), `issues` before cleaning, `remaining_issues`, and last
    `preparation_report`, one row for each tenant. Returns the prepared lines.
    """
    spark, live = live.sparkSession, pin(live)
    unique = clean.drop_duplicate_rows(live, flat.DATA_COLUMNS, ["seq", "line_no"], ["import_id", "line_no"])
    complete = pin(fitted.complete_lines(fitted.clean_lines(unique)))
    fitted.FittedValues.fit(complete).save(f"{target}/fitted_values.parquet")
    values = fitted.FittedValues.load(spark, f"{target}/fitted_values.parquet")
    filled = pin(values.fill(complete))
    tables = {
        "prepared_lines": values.scale(filled),
        "issues": validate.validation_issues(live.select(ORG, *RAW_LINE_RULES.columns), RAW_LINE_RULES),
        "remaining_issues": validate.validation_issues(filled.select(ORG, *CLEAN_LINE_RULES.columns), CLEAN_LINE_RULES),
    }
    export.write_tables(tables, target)
    back = lambda name: read_table(spark, target, name)
    invalid = lambda name, total: back(name).groupBy(ORG).agg(F.sum("affected_rows").alias(total))
    read = live.groupBy(ORG).agg(F.count("*").alias("rows_read"))
    kept = filled.groupBy(ORG).agg(F.count("*").alias("rows_out"), F.count_if(F.col("region").isNull() | F.col("rating").isNull()).alias("missing"))
    report = read.join(unique.groupBy(ORG).agg(F.max("removed").alias("duplicates")), ORG).join(kept, ORG, "left")
    report = report.join(invalid("issues", "invalid"), ORG, "left").join(invalid("remaining_issues", "remaining"), ORG, "left").na.fill(0)
    score = prepare.quality_score(F.col("missing"), F.col("invalid"), F.col("duplicates"), F.col("rows_read") * len(RAW_LINE_RULES.columns))
    report = report.select(
        ORG, "rows_read", "duplicates", (F.col("rows_read") - F.col("duplicates") - F.col("rows_out")).alias("rows_dropped"), "rows_out",
        "invalid", "remaining", score.alias("quality_score"), F.array(*map(F.lit, fitted.STEPS)).alias("steps"),
    )
    # The report comes last: rows with a report are complete.
    export.write_tables({"preparation_report": report}, target)
    return back("prepared_lines")


def sales_data_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's live sales lines, cleaned, completed and scaled."""
    return prepare_sales_lines(_live(Tables(spark, folder)), new_folder(spark, "prepared-lines"))


def missing_row_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flat rows with a customer; `dropped` counts each tenant's removed rows."""
    v = flat.valid_flat_rows(_live(Tables(spark, folder)))
    return clean.drop_missing_rows(v, "customer").select(ORG, "import_id", "line_no", "customer", "revenue", "dropped")


def missing_column_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Which of region, product, customer and rating survive a drop-if-any-null rule."""
    v = flat.valid_flat_rows(_live(Tables(spark, folder)))
    return clean.null_counts(v, ["region", "product", "customer", "rating"])


def statistic_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ratings filled with the tenant's mean, median and mode."""
    v = flat.valid_flat_rows(_live(Tables(spark, folder)))
    stats = clean.statistics(v, "rating")
    r = F.col("rating")
    return v.join(stats, ORG).select(
        ORG, "import_id", "line_no", "rating",
        F.coalesce(r, F.col("mean")).alias("by_mean"),
        F.coalesce(r, F.col("median")).alias("by_median"),
        F.coalesce(r, F.col("mode")).alias("by_mode"),
    )


def directional_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Region carried forward and backward over gaps in file and line order."""
    v = flat.valid_flat_rows(_live(Tables(spark, folder)))
    return clean.directional_fill(v, "region", ["seq", "line_no"]).select(ORG, "import_id", "line_no", "region", "forward", "backward")


# Reference SQL for the flat-row cleaning jobs, over the same live and valid rows.

_DATA = "Date, Revenue, Orders, Cancelled, Region, Product, Customer, Rating, Feedback"

DUPLICATE_ROW_REMOVAL_SQL = f"""
WITH l AS ({LIVE_FLAT_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id, {_DATA} ORDER BY seq, line_no) AS k FROM l),
d AS (SELECT organization_id, count(*) FILTER (WHERE k > 1)::BIGINT AS removed FROM r GROUP BY 1)
SELECT organization_id, import_id, line_no, {_DATA}, removed FROM r JOIN d USING (organization_id) WHERE k = 1
"""

DATE_MONEY_CLEANING_SQL = f"""
WITH l AS ({LIVE_FLAT_ROWS_SQL}),
t AS (SELECT *, {_strip('Date')} AS day, regexp_replace(Revenue, '[^0-9.-]', '', 'g') AS amount FROM l)
SELECT organization_id, import_id, line_no,
       CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(day AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(amount, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN try_cast(amount AS DECIMAL(38, 6)) END AS revenue
FROM t
"""

MISSING_ROW_DROP_SQL = f"""
WITH v AS ({VALID_FLAT_ROWS_SQL}),
d AS (SELECT organization_id, count(*) FILTER (WHERE customer IS NULL)::BIGINT AS dropped FROM v GROUP BY 1)
SELECT organization_id, import_id, line_no, customer, revenue, dropped FROM v JOIN d USING (organization_id)
WHERE customer IS NOT NULL
"""

MISSING_COLUMN_DROP_SQL = f"""
WITH v AS ({VALID_FLAT_ROWS_SQL}),
n AS (SELECT count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE product IS NULL) AS product,
             count(*) FILTER (WHERE customer IS NULL) AS customer, count(*) FILTER (WHERE rating IS NULL) AS rating FROM v)
SELECT column_name, nulls = 0 AS kept, nulls::BIGINT AS nulls
FROM n UNPIVOT (nulls FOR column_name IN (region, product, customer, rating))
"""

STATISTIC_FILL_SQL = f"""
WITH v AS ({VALID_FLAT_ROWS_SQL}),
c AS (SELECT organization_id, rating, count(*) AS n FROM v WHERE rating IS NOT NULL GROUP BY 1, 2),
s AS (SELECT organization_id, sum(rating * n) / sum(n) AS m,
             arg_min(rating, (-n, rating)) AS mode FROM c GROUP BY 1),
md AS (SELECT organization_id, quantile_cont(rating, 0.5) AS med FROM v WHERE rating IS NOT NULL GROUP BY 1)
SELECT v.organization_id, import_id, line_no, rating, coalesce(rating, m) AS by_mean, coalesce(rating, med) AS by_median,
       coalesce(rating, mode) AS by_mode
FROM v JOIN s USING (organization_id) JOIN md USING (organization_id)
"""

DIRECTIONAL_FILL_SQL = f"""
WITH v AS ({VALID_ROWS_SQL})
SELECT organization_id, import_id, line_no, region,
       last_value(region IGNORE NULLS) OVER (PARTITION BY organization_id ORDER BY seq, line_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS forward,
       first_value(region IGNORE NULLS) OVER (PARTITION BY organization_id ORDER BY seq, line_no
                                              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS backward
FROM v
"""
