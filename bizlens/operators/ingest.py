"""Importing uploaded sales files into the business model.

A file is screened (name, type, size, first bytes), its lines parsed and checked,
and it is applied all or nothing: one bad line rejects the file. Files apply per
tenant in creation order; `replace` empties the tenant first and `initial` is
refused once the tenant holds data. The replay below decides all of this with
windows over the import log (one row per file) and joins, so the upload lines
themselves are never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import ratio
from bizlens.functions.text import parse_decimal, parse_integer, parse_iso_date, strip_currency, strip_ws
from bizlens.operators.flat import REQUIRED, distinct_lines
from bizlens.operators.positions import top_k
from bizlens.session import pin, store

ORG = "organization_id"
CSV_TYPE = "text/csv"
XLSX_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
PDF_TYPE = "application/pdf"
MAX_BYTES = 10 * 1024 * 1024
MAX_ROWS = 100_000
ERRORS = ("invalid", "out_of_range", "missing_name")
CUSTOMER_NAME_MAX = 200
PRODUCT_NAME_MAX = 180
REGION_MAX = 80


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def row_verdicts(uploads: DataFrame) -> DataFrame:
    """Parse and check each distinct line as the import does; first failing check wins.

    Columns of `uploads` whose names start with an underscore are passed on.
    """
    further = [name for name in uploads.columns if name.startswith("_")]
    number = lambda name, stripped: F.when(_empty(F.col(name)), "0").otherwise(stripped(name)).alias(name.lower())
    # Trimmed in a step of its own, as each text is looked at several times below.
    texts = distinct_lines(uploads).select(
        ORG,
        "import_id",
        "line_no",
        strip_ws("Date").alias("date"),
        number("Revenue", strip_currency),
        number("Orders", strip_ws),
        number("Cancelled", strip_ws),
        *[strip_ws(name).alias(name.lower()) for name in ("Customer", "Product", "Region")],
        *further,
    )
    typed = texts.select(
        ORG,
        "import_id",
        "line_no",
        parse_iso_date(F.col("date")).alias("order_date"),
        parse_decimal(F.col("revenue")).alias("revenue"),
        parse_integer(F.col("orders")).alias("orders"),
        parse_integer(F.col("cancelled")).alias("cancelled"),
        "customer",
        "product",
        F.when(_empty(F.col("region")), "Unknown").otherwise(F.col("region")).alias("region"),
        *further,
    )
    r, o, c = F.col("revenue"), F.col("orders"), F.col("cancelled")
    verdict = (
        F.when(F.col("order_date").isNull() | r.isNull() | o.isNull() | c.isNull(), "invalid")
        .when((r < 0) | (o < 0) | (c < 0) | (c > o), "out_of_range")
        .when(o == c, "skipped")
        .when(_empty(F.col("customer")) | _empty(F.col("product")), "missing_name")
        .otherwise("accepted")
    )
    return typed.select(
        ORG, "import_id", "line_no", verdict.alias("verdict"), "order_date", "revenue", "orders", "cancelled",
        "customer", "product", "region", *further,
    )


def line_counts(verdicts: DataFrame) -> DataFrame:
    """Per file with any lines: how many there are by verdict, and the first bad one."""
    is_err = F.col("verdict").isin(*ERRORS)
    return verdicts.groupBy(ORG, "import_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("verdict") == "accepted").alias("accepted_lines"),
        F.count_if(F.col("verdict") == "skipped").alias("skipped_lines"),
        F.count_if(is_err).alias("error_lines"),
        F.min(F.when(is_err, F.struct(F.col("line_no").alias("line"), F.col("verdict").alias("verdict")))).alias("_first"),
    )


def file_verdicts(uploads: DataFrame, imports: DataFrame) -> DataFrame:
    """Per import: line counts by verdict, the first bad line, and whether the file is acceptable."""
    return judge_files(line_counts(row_verdicts(uploads)), imports)


def judge_files(per: DataFrame, imports: DataFrame) -> DataFrame:
    """Whether each import is acceptable by the line counts of its file; one without lines isn't."""
    zero = F.lit(0).cast("bigint")
    out = imports.select(ORG, F.col("id").alias("import_id")).join(per, [ORG, "import_id"], "left")
    return out.select(
        ORG,
        "import_id",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("accepted_lines", zero).alias("accepted_lines"),
        F.coalesce("skipped_lines", zero).alias("skipped_lines"),
        F.coalesce("error_lines", zero).alias("error_lines"),
        F.col("_first.line").cast("int").alias("first_error_line"),
        F.col("_first.verdict").alias("first_error"),
        ((F.coalesce("rows", zero) > 0) & (F.coalesce("error_lines", zero) == 0)).alias("file_ok"),
    )


# Byte patterns (hex) of a UTF-8 sequence cut off after 1, 2 or 3 of its bytes.
_CUT_1 = r"^(C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4])$"
_CUT_2 = r"^(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F])$"
_CUT_3 = r"^(F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F])[89AB][0-9A-F]$"


def _utf8_head_ok(head: Column) -> Column:
    """Valid UTF-8, allowing one multi-byte sequence cut off at the very end."""
    n = F.length(head)
    whole = F.is_valid_utf8(head.cast("string"))
    ok = whole
    for k, pattern in ((1, _CUT_1), (2, _CUT_2), (3, _CUT_3)):
        body = F.substring(head, 1, n - k)
        tail = F.hex(F.substring(head, n - k + 1, k))
        ok = ok | ((n > k) & F.is_valid_utf8(body.cast("string")) & tail.rlike(pattern))
    return ok


def screen_files(imports: DataFrame, max_bytes: int = MAX_BYTES, *further: str) -> DataFrame:
    """Accept or reject every landed file; the first failing check gives the reason.

    The columns named in `further` are passed on.
    """
    ext = F.lower(F.regexp_extract(F.col("original_name"), r"\.([^.]*)$", 1))
    ctype = F.col("content_type")
    type_ok = ((ext == "csv") & (ctype == CSV_TYPE)) | ((ext == "xlsx") & (ctype == XLSX_TYPE)) | ((ext == "pdf") & (ctype == PDF_TYPE))
    head = F.col("head_bytes")

    def starts(sig: str) -> Column:
        return F.substring(head, 1, len(sig)) == F.lit(sig.encode("ascii"))

    reason = (
        F.when(~F.coalesce(type_ok, F.lit(False)), "type")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("size_bytes") > max_bytes, "too_large")
        .when(((ext == "xlsx") & ~F.coalesce(starts("PK"), F.lit(False))) | ((ext == "pdf") & ~F.coalesce(starts("%PDF-"), F.lit(False))), "signature")
        .when((ext == "csv") & F.hex(head).rlike("^(..)*?00"), "binary")
        .when((ext == "csv") & ~F.coalesce(_utf8_head_ok(head), F.lit(False)), "encoding")
    )
    return imports.select(ORG, F.col("id").alias("import_id"), ext.alias("extension"), reason.isNull().alias("accepted"), reason.alias("reason"), *further)


def preview_files(uploads: DataFrame, imports: DataFrame, n: int = 5, max_rows: int = MAX_ROWS) -> DataFrame:
    """Line count and first `n` lines of each file; files without lines get one empty row."""
    lines = distinct_lines(uploads)
    counts = lines.groupBy("import_id").agg(F.count(F.lit(1)).alias("rows"))
    first = top_k(lines.select("import_id", "line_no", *REQUIRED), ["import_id"], [F.col("line_no").asc()], n, "_k").drop("_k")
    files = imports.select(F.col("id").alias("import_id")).join(counts, "import_id", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("bigint")
    )
    out = files.join(first, "import_id", "left")
    return out.select(
        "import_id",
        "rows",
        (F.col("rows") == 0).alias("empty"),
        (F.col("rows") > max_rows).alias("oversized"),
        "line_no",
        *[F.when(F.col("line_no").isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in REQUIRED],
    )


def screened_verdicts(uploads: DataFrame, imports: DataFrame) -> DataFrame:
    """Line verdicts of the files that pass the screening; the lines of others are never parsed."""
    passed = screen_files(imports).where("accepted").select("import_id")
    return row_verdicts(uploads.join(passed, "import_id", "left_semi"))


def import_outcomes(counts: DataFrame, imports: DataFrame, orders: DataFrame) -> DataFrame:
    """What becomes of each file when every tenant's imports run in order, given the line counts of each.

    One row per import: its line counts and first bad line, the screening `reason`,
    `_applied`, `_live` (not emptied by a later replace) and `_base_survives`.
    """
    fv = judge_files(counts, imports).drop(ORG)
    screen = screen_files(imports).select("import_id", "accepted", "reason")
    files = imports.select(ORG, F.col("id").alias("import_id"), "mode", "created_at").join(fv, "import_id").join(screen, "import_id")
    ok = F.col("file_ok") & F.col("accepted")
    files = files.withColumn("_ok", ok).withColumn("_adds", F.col("accepted_lines") > 0)
    order = Window.partitionBy(ORG).orderBy("created_at", "import_id")
    files = files.withColumn("_pos", F.row_number().over(order)).withColumn(
        "_seg", F.sum(F.when(F.col("_ok") & (F.col("mode") == "replace"), 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    has_orders = orders.groupBy(ORG).agg(F.lit(True).alias("_base"))
    files = files.join(has_orders, ORG, "left")
    segment = Window.partitionBy(ORG, "_seg")
    # Data exists from the segment's start only before any replace, when the tenant already has orders.
    start_full = (F.col("_seg") == 0) & F.coalesce(F.col("_base"), F.lit(False))
    files = files.withColumn("_start_full", start_full)
    first_data = F.min(F.when(F.col("_ok") & F.col("_adds") & (~F.col("_start_full") | (F.col("mode") != "initial")), F.col("_pos"))).over(segment)
    files = files.withColumn("_first_data", first_data)
    initial_ok = (F.col("mode") == "initial") & ~F.col("_start_full") & (F.col("_first_data").isNull() | (F.col("_pos") <= F.col("_first_data")))
    applied = F.col("_ok") & (F.col("mode").isin("append", "replace") | initial_ok)
    files = files.withColumn("_applied", applied).withColumn("_last_seg", F.max("_seg").over(Window.partitionBy(ORG)))
    return files.withColumn("_live", F.col("_applied") & (F.col("_seg") == F.col("_last_seg"))).withColumn(
        "_base_survives", F.col("_last_seg") == 0
    )


def order_lines(
    verdicts: DataFrame, outcomes: DataFrame, customers: DataFrame, products: DataFrame, keep_live: bool = False
) -> DataFrame:
    """Order lines of the live files.

    Holds the public columns plus `_created_at`, the import's creation time, and
    `_base_survives`, for callers that need import order or the earlier records.

    First regions, first prices and the result all start from the lines of live files. With `keep_live`
    these are picked from the verdicts once and written for all three; that pays where all columns are used.
    """
    live = outcomes.where("_live").select(ORG, "import_id", "_pos", F.col("created_at").alias("_created_at"), "_base_survives")
    # Written first so that Spark knows its size: while it is small, lines find their file without being shuffled.
    live = store(live, "live-files")
    lines = verdicts.where(F.col("verdict") == "accepted").join(live, [ORG, "import_id"])
    quantity = (F.col("orders") - F.col("cancelled")).cast("bigint")
    lines = lines.withColumn("quantity", quantity).withColumn(
        "unit_price", ratio(F.col("revenue"), F.col("quantity"), num_scale=6, den_scale=0, out_scale=2, precision=14)
    )
    if keep_live:
        lines = store(lines.drop("verdict", "revenue", "orders", "cancelled"), "live-lines")
    # The place of a line in its tenant's imports as one number, which Spark can aggregate without sorting the lines.
    place = F.col("_pos").cast("bigint") * (1 << 32) + F.coalesce("line_no", F.lit(-(1 << 31)))
    regions = lines.groupBy(ORG, "customer", "region").agg(F.min(place).alias("_place"))
    first_customer = regions.groupBy(ORG, "customer").agg(F.min_by("region", "_place").alias("_first_region"))
    first_product = lines.groupBy(ORG, "product").agg(F.min_by("unit_price", place).alias("_first_price"))
    known_customer = customers.groupBy(ORG, F.col("company_name").alias("customer")).agg(F.min_by("region", "id").alias("_known_region"))
    known_product = products.groupBy(ORG, F.col("name").alias("product")).agg(F.min_by("unit_cost", "id").alias("_known_cost"))
    j = (
        lines.join(first_customer.join(known_customer, [ORG, "customer"], "left"), [ORG, "customer"], "left")
        .join(first_product.join(known_product, [ORG, "product"], "left"), [ORG, "product"], "left")
    )
    survives = F.col("_base_survives")
    region = F.when(survives & F.col("_known_region").isNotNull(), F.col("_known_region")).otherwise(F.col("_first_region"))
    new_cost = ratio(F.col("_first_price") * 60, F.lit(100), num_scale=2, den_scale=0, out_scale=2, precision=14)
    cost = F.when(survives & F.col("_known_cost").isNotNull(), F.col("_known_cost")).otherwise(new_cost)
    return j.select(
        ORG,
        "import_id",
        "line_no",
        "order_date",
        F.substring("customer", 1, CUSTOMER_NAME_MAX).alias("customer_name"),
        region.alias("customer_region"),
        F.substring("product", 1, PRODUCT_NAME_MAX).alias("product_name"),
        "quantity",
        F.col("unit_price").cast("decimal(14,2)").alias("unit_price"),
        cost.cast("decimal(14,2)").alias("unit_cost"),
        (F.col("quantity") * F.col("unit_price")).cast("decimal(16,2)").alias("line_revenue"),
        "_created_at",
        survives.alias("_base_survives"),
    )


def replay(uploads: DataFrame, imports: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines that running every tenant's imports in order leaves in the business model.

    Uploads are parsed once; the counts of each file and the steps after them read what that gave.
    """
    verdicts = store(screened_verdicts(uploads, imports), "verdicts")
    outcomes = pin(import_outcomes(line_counts(verdicts), imports, orders))
    return order_lines(verdicts, outcomes, customers, products)


def quarantined_lines(verdicts: DataFrame) -> DataFrame:
    """Bad lines with their file, line number and error."""
    return verdicts.where(F.col("verdict").isin(*ERRORS)).select(ORG, "import_id", "line_no", F.col("verdict").alias("error"))


def import_log(outcomes: DataFrame) -> DataFrame:
    """One row per import: completed or failed, its row counts, and why it failed."""
    error = F.when(~F.col("accepted"), F.concat(F.lit("file: "), "reason"))
    error = error.when(F.col("rows") == 0, "no lines").when(F.col("error_lines") > 0, F.concat(F.lit("line "), "first_error_line", F.lit(": "), "first_error"))
    return outcomes.select(
        ORG,
        "import_id",
        "mode",
        F.when(F.col("_applied"), "completed").otherwise("failed").alias("status"),
        F.col("rows").alias("total_rows"),
        F.when(F.col("_applied"), F.col("accepted_lines")).otherwise(0).alias("imported_rows"),
        "skipped_lines",
        "error_lines",
        F.when(~F.col("_applied"), F.coalesce(error, F.lit("tenant already has data"))).alias("error"),
    )


def _record_id(kind: str, *keys: str) -> Column:
    """The same record gets the same id whenever an import runs again."""
    digest = F.md5(F.to_json(F.array(F.lit(kind), *[F.col(k).cast("string") for k in keys])).cast("binary"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def business_records(lines: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Customers, products, orders and order items that `lines` add: one order per line.

    Orders refer to a stored customer or product of the same name where it survives.
    """
    stored_customers = customers.groupBy(ORG, F.col("company_name").alias("customer_name")).agg(F.min("id").alias("_customer"))
    stored_products = products.groupBy(ORG, F.col("name").alias("product_name")).agg(F.min("id").alias("_product"))
    sold = lines.join(stored_customers, [ORG, "customer_name"], "left").join(stored_products, [ORG, "product_name"], "left")
    kept = lambda stored: F.when(F.col("_base_survives"), F.col(stored))
    order_id = _record_id("order", "import_id", "line_no")
    return {
        "customers": imported_customers(lines, customers).withColumn("id", _record_id("customer", ORG, "company_name")),
        "products": imported_products(lines, products).withColumn("id", _record_id("product", ORG, "name")),
        "sales_orders": sold.select(
            order_id.alias("id"), ORG, "import_id", "line_no", "order_date",
            F.coalesce(kept("_customer"), _record_id("customer", ORG, "customer_name")).alias("customer_id"),
            F.lit("completed").alias("status"), F.lit("USD").alias("currency"),
        ),
        "sales_order_items": sold.select(
            _record_id("item", "import_id", "line_no").alias("id"), ORG, "import_id", order_id.alias("sales_order_id"),
            F.coalesce(kept("_product"), _record_id("product", ORG, "product_name")).alias("product_id"),
            "quantity", "unit_price", F.lit(0).cast("decimal(14,2)").alias("discount_amount"),
        ),
    }


def with_order_ids(lines: DataFrame) -> DataFrame:
    """Order lines with the id of the order that each became."""
    return lines.select(*PUBLIC_LINE_COLUMNS, _record_id("order", "import_id", "line_no").alias("order_id"))


def complete_records(records: dict[str, DataFrame], at: Column) -> dict[str, DataFrame]:
    """New business records with every column that the stored tables fill, created `at` that time.

    Orders and products refer to a placeholder sales rep, department and category, one for each tenant;
    the sales reps are returned as `employees`.
    """
    number = lambda prefix: F.concat(F.lit(prefix), F.upper(F.right(F.col("id"), F.lit(12))))
    stamps = {"created_at": at, "updated_at": at}
    email = F.concat(F.col("id"), F.lit("@unknown.invalid"))
    rep = {
        "id": _record_id("sales_rep", ORG), "employee_number": F.lit("UPLOADS"), "department_id": _record_id("department", ORG),
        "manager_id": F.lit(None).cast("string"), "first_name": F.lit("Upload"), "last_name": F.lit("Desk"), "job_title": F.lit("Sales Representative"),
        "hire_date": at.cast("date"), "salary": F.lit(0).cast("decimal(14,2)"), "employment_status": F.lit("active"),
    }
    drop = ("import_id", "line_no", "first_import_id", "first_line_no")
    full = {
        "customers": records["customers"].withColumns({"customer_number": number("IMP-C-"), "email": email, "phone": F.lit(None).cast("string"), **stamps}),
        "products": records["products"].withColumns(
            {"sku": number("IMP-P-"), "category_id": _record_id("category", ORG), "description": F.lit(None).cast("string"), **stamps}
        ),
        "sales_orders": records["sales_orders"].withColumns({"order_number": number("IMP-O-"), "sales_rep_id": rep["id"], **stamps}),
        "sales_order_items": records["sales_order_items"],
        "employees": records["sales_orders"].select(ORG).distinct().withColumns(rep).withColumns({"email": email, **stamps}),
    }
    return {name: df.drop(*drop) for name, df in full.items()}


PUBLIC_LINE_COLUMNS = (
    ORG, "import_id", "line_no", "order_date", "customer_name", "customer_region", "product_name", "quantity",
    "unit_price", "unit_cost", "line_revenue",
)


def imported_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers the import adds: one per tenant and cut name not already stored."""
    first_key = F.struct(F.col("_created_at"), F.col("import_id"), F.col("line_no"))
    # One row for each name in a file first: that needs no sorting of all lines.
    named = lines.groupBy(ORG, F.col("customer_name").alias("company_name"), "customer_region", "import_id", "_created_at", "_base_survives")
    g = named.agg(F.min("line_no").alias("line_no")).groupBy(ORG, "company_name").agg(
        F.min_by(F.struct("customer_region", "import_id", "line_no"), first_key).alias("_f"),
        F.first("_base_survives").alias("_survives"),
    )
    known = customers.select(ORG, "company_name").distinct().withColumn("_known", F.lit(True))
    g = g.join(known, [ORG, "company_name"], "left").where(~(F.col("_survives") & F.col("_known").isNotNull()))
    return g.select(
        ORG, "company_name", F.substring("_f.customer_region", 1, REGION_MAX).alias("region"),
        F.col("_f.import_id").alias("first_import_id"), F.col("_f.line_no").alias("first_line_no"),
        F.lit("Imported").alias("industry"), F.lit("Unknown").alias("country"), F.lit("active").alias("status"),
    )


def imported_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products the import adds, priced by the first accepted line naming each."""
    first_key = F.struct(F.col("_created_at"), F.col("import_id"), F.col("line_no"))
    named = lines.groupBy(ORG, F.col("product_name").alias("name"), "import_id", "_created_at", "_base_survives")
    firsts = named.agg(F.min_by("unit_price", "line_no").alias("unit_price"), F.min("line_no").alias("line_no"))
    g = firsts.groupBy(ORG, "name").agg(
        F.min_by("unit_price", first_key).alias("unit_price"), F.first("_base_survives").alias("_survives")
    )
    known = products.select(ORG, "name").distinct().withColumn("_known", F.lit(True))
    g = g.join(known, [ORG, "name"], "left").where(~(F.col("_survives") & F.col("_known").isNotNull()))
    return g.select(
        ORG, "name", F.col("unit_price").cast("decimal(14,2)"),
        ratio(F.col("unit_price") * 60, F.lit(100), num_scale=2, den_scale=0, out_scale=2, precision=14).alias("unit_cost"),
        F.lit(10).alias("reorder_level"), F.lit(True).alias("is_active"),
    )


def default_dimensions(imports: DataFrame) -> DataFrame:
    """The placeholder category, department and sales rep of each importing tenant."""
    prefix = F.substring(F.regexp_replace(F.col(ORG), "-", ""), 1, 10)
    tenants = imports.select(ORG).distinct()
    kinds = F.array(
        F.struct(F.lit("category").alias("kind"), F.concat(F.lit("Uploaded goods "), prefix).alias("name")),
        F.struct(F.lit("department").alias("kind"), F.concat(F.lit("UPLOADS-"), prefix).alias("name")),
        F.struct(F.lit("sales_rep").alias("kind"), F.concat(F.lit("Upload desk "), prefix).alias("name")),
    )
    return tenants.select(ORG, F.explode(kinds).alias("_d")).select(ORG, "_d.kind", "_d.name")


def import_status(imports: DataFrame, orders: DataFrame, n: int = 25) -> DataFrame:
    """Each tenant's newest imports with progress, the active one, and the order count."""
    running = imports.where(F.col("status").isin("queued", "processing"))
    active = running.groupBy(ORG).agg(F.max_by("id", F.struct("created_at", "id")).alias("_active"))
    counts = orders.groupBy(ORG).agg(F.count(F.lit(1)).alias("order_count"))
    top = top_k(imports, [ORG], [F.col("created_at").desc(), F.col("id").desc()], n, "position")
    pct = F.least(F.lit(99), F.floor(F.col("processed_rows") * 100 / F.col("total_rows"))).cast("int")
    progress = F.when(F.col("status") == "completed", 100).when(F.col("total_rows") > 0, pct).otherwise(0).cast("int")
    j = top.join(active, ORG, "left").join(counts, ORG, "left")
    oc = F.coalesce("order_count", F.lit(0)).cast("bigint")
    return j.select(
        ORG, F.col("id").alias("import_id"), "position", "mode", "status", progress.alias("progress"),
        F.coalesce(F.col("id") == F.col("_active"), F.lit(False)).alias("is_active"), oc.alias("order_count"), (oc > 0).alias("has_data"),
    )


def purge_tenants(tables: dict[str, DataFrame], tenants: DataFrame) -> dict[str, DataFrame]:
    """Every table without the rows of `tenants` (a one-column DataFrame of ids)."""
    ids = tenants.select(ORG).distinct()
    return {name: df.join(ids, ORG, "left_anti").select(*df.columns) for name, df in tables.items()}


def check_tenant_ids(ids: list[str]) -> list[str]:
    if not ids or any(not (i or "").strip() for i in ids):
        raise ValueError("tenant ids must be non-empty")
    return ids
