"""The preparation run: validate, de-duplicate, clean, fill, re-validate, encode.

`prepare_dataset` returns the prepared rows, the issues of the first validation,
the issues left after cleaning (checked before encoding, so encoding a required
column cannot fail the run) and a per-tenant report with the quality score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.numeric import ratio
from bizlens.operators.clean import clean_contacts, clean_text, drop_duplicate_rows, fill_constant
from bizlens.operators.encode import encode_label
from bizlens.operators.validate import CUSTOMER_RULES, Rules, coerced_frame, validation_issues
from bizlens.session import pin

ORG = "organization_id"

# The example run: text rules per column, contact rules, fills and encodings.
CUSTOMER_TEXT_RULES = {
    "company_name": {"trim": True, "normalize_unicode": True, "titlecase": True},
    "email": {"trim": True, "lowercase": True},
    "phone": {"trim": True},
    "region": {"trim": True, "titlecase": True},
}
CUSTOMER_FILLS = {"phone": "unknown"}
CUSTOMER_LABELS = ("status",)


@dataclass
class Prepared:
    data: DataFrame
    issues: DataFrame
    remaining: DataFrame
    report: DataFrame


def quality_score(missing: F.Column, invalid: F.Column, duplicates: F.Column, cells: F.Column) -> F.Column:
    """max(0, 100 - 100 * (missing + invalid + duplicates) / max(1, cells)), half-even to 2 places."""
    bad = (missing + invalid + duplicates).cast("decimal(38,0)")
    share = ratio(bad, F.greatest(cells, F.lit(1)), num_scale=0, den_scale=0, factor=100, out_scale=2, precision=38)
    return F.greatest(F.lit(0), F.lit(100) - share).cast("decimal(5,2)")


def prepare_dataset(
    df: DataFrame,
    rules: Rules = CUSTOMER_RULES,
    text_rules: dict = CUSTOMER_TEXT_RULES,
    fills: dict = CUSTOMER_FILLS,
    labels: tuple[str, ...] = CUSTOMER_LABELS,
    contacts: tuple[str | None, str | None] = ("email", "phone"),
) -> Prepared:
    """Run all steps over `df`; the report names those taken, in order."""
    by = list(rules.by)
    columns = [c for c in rules.columns if c in df.columns]
    steps = ["validate", "drop duplicates", "type values"]
    steps += [f"clean {c}" for c in columns if c in text_rules or c in contacts]
    steps += [f"fill {c}" for c in fills if c in columns] + ["validate again"] + [f"encode {c}" for c in labels if c in columns]
    source = pin(df.select(*by, *columns))
    issues = validation_issues(source, rules)
    deduped = drop_duplicate_rows(source, columns, columns, columns, by)
    duplicates = deduped.select(*by, "removed").distinct()
    cleaned = clean_text(coerced_frame(deduped, rules), {k: v for k, v in text_rules.items() if k in columns})
    cleaned = clean_contacts(cleaned, *[c if c in columns else None for c in contacts])
    for column, value in fills.items():
        if column in columns:
            cleaned = fill_constant(cleaned, column, value)
    cleaned = pin(cleaned)
    remaining = validation_issues(cleaned, rules)
    data = cleaned
    for column in labels:
        if column in columns:
            data = encode_label(data.withColumnRenamed(column, "_raw"), "_raw", column, by).drop("_raw")
    data = data.select(*by, *columns)

    read = source.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_read"))
    out = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows_out"),
        sum(F.count_if(F.col(c).isNull()) for c in columns).alias("missing_cells"),
    )
    invalid = issues.where(~F.col("code").isin("missing_column", "unexpected_columns")).groupBy(*by).agg(
        F.sum("affected_rows").alias("invalid_cells")
    )
    left = remaining.groupBy(*by).agg(F.count(F.lit(1)).alias("remaining_errors"))
    zero = F.lit(0).cast("bigint")
    report = (
        read.join(duplicates, by, "left")
        .join(out, by, "left")
        .join(invalid, by, "left")
        .join(left, by, "left")
        .select(
            *by,
            F.col("rows_read").cast("bigint"),
            F.coalesce("removed", zero).alias("duplicates"),
            F.coalesce("rows_out", zero).cast("bigint").alias("rows_out"),
            F.coalesce("invalid_cells", zero).cast("bigint").alias("invalid_cells"),
            F.coalesce("missing_cells", zero).cast("bigint").alias("missing_cells"),
            F.coalesce("remaining_errors", zero).cast("bigint").alias("remaining_errors"),
        )
    )
    report = report.select(
        "*",
        quality_score(
            F.col("missing_cells"), F.col("invalid_cells"), F.col("duplicates"), F.col("rows_out") * len(columns)
        ).alias("quality_score"),
        (F.col("remaining_errors") == 0).alias("success"),
        F.array(*map(F.lit, steps)).alias("steps"),
    )
    return Prepared(data, issues, remaining, report)
