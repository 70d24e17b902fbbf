"""Cleaning and missing-value handling: de-duplication, text, contacts, fills.

Row order, where it matters (first of a duplicate group, forward and backward
fills), comes from explicit order columns, never from the physical order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.text import (
    canonical_email, canonical_phone, nfkc, parse_iso_date, parse_money, parse_utc_time, strip_ws, title_case,
)

ORG = "organization_id"


def drop_duplicate_rows(df: DataFrame, data_columns: Sequence[str], order: Sequence[str], key: Sequence[str], by=(ORG,)) -> DataFrame:
    """Keep the first row (by `order`, then `key`) of each group equal in `data_columns`; add `removed`.

    One aggregation does it: each group keeps the smallest (order, key, rest of the
    row) struct, which `min` combines map-side, so a group holding a third of the
    data costs no single task and no join back is needed.
    """
    by = list(by)
    rest = [c for c in df.columns if c not in by and c not in data_columns]
    # Columns equal within a group need no ranking; the rest are ordered order, key, others.
    ranked = list(dict.fromkeys(c for c in [*order, *key, *rest] if c not in by and c not in data_columns))
    fields = [F.col(c).alias(f"_f{i}") for i, c in enumerate(ranked)]
    first_row = F.min(F.struct(*fields)) if fields else F.lit(None)
    first = df.groupBy(*by, *data_columns).agg(first_row.alias("_first"), F.count(F.lit(1)).alias("_n"))
    kept = first.select(*by, *data_columns, *[F.col(f"_first._f{i}").alias(c) for i, c in enumerate(ranked)], "_n")
    removed = kept.groupBy(*by).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("removed"))
    return kept.drop("_n").join(removed, by).select(*df.columns, "removed")


def clean_name(c: Column | str, normalize: bool = True, title: bool = True) -> Column:
    """Trim Unicode white space, NFKC-normalize, then title-case; null stays null."""
    out = strip_ws(c)
    if normalize:
        out = strip_ws(nfkc(out))
    if title:
        out = title_case(out)
    return out


def clean_text(df: DataFrame, columns: dict[str, dict]) -> DataFrame:
    """Apply text rules per column: trim, normalize, remove a pattern, then one case rule."""
    out = df
    for name, rule in columns.items():
        c = F.col(name)
        if rule.get("trim", True):
            c = strip_ws(c)
        if rule.get("normalize_unicode", False):
            c = nfkc(c)
        if rule.get("remove_pattern"):
            c = F.regexp_replace(c, rule["remove_pattern"], "")
        if rule.get("lowercase"):
            c = F.lower(c)
        elif rule.get("uppercase"):
            c = F.upper(c)
        elif rule.get("titlecase"):
            c = title_case(c)
        out = out.withColumn(name, c)
    return out


def clean_contacts(df: DataFrame, email: str | None = "email", phone: str | None = "phone") -> DataFrame:
    """Email trimmed and lower-cased; phone to +1 and ten digits or + and 11-15 digits, else null."""
    out = df
    if email:
        out = out.withColumn(email, canonical_email(email))
    if phone:
        out = out.withColumn(phone, canonical_phone(phone))
    return out


def drop_missing_rows(df: DataFrame, column: str, by=(ORG,)) -> DataFrame:
    """Rows with a null `column` removed; `dropped` is each tenant's removed count."""
    by = list(by)
    dropped = df.groupBy(*by).agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("dropped"))
    return df.where(F.col(column).isNotNull()).join(dropped, by)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its null count over the whole input, and whether it stays."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in columns])).alias("_c")
    )
    return stacked.select("_c.column_name", (F.col("_c.nulls") == 0).alias("kept"), "_c.nulls")


def drop_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop each of `columns` that holds any null. The decision is one small aggregate."""
    counts = {r["column_name"]: r["nulls"] for r in null_counts(df, columns).collect()}
    return df.drop(*[c for c, n in counts.items() if n > 0])


def fill_constant(df: DataFrame, column: str, value: Any) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def type_texts(df: DataFrame, dates: Sequence[str] = (), times: Sequence[str] = (), money: Sequence[str] = ()) -> DataFrame:
    """Replace date, date-time and money texts by typed values; what can't be read becomes null."""
    typed = {c: parse_iso_date(strip_ws(c)) for c in dates}
    typed |= {c: parse_utc_time(strip_ws(c)) for c in times}
    typed |= {c: parse_money(F.col(c)) for c in money}
    return df.withColumns(typed)


def value_counts(df: DataFrame, column: str, by=(ORG,)) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def statistics(df: DataFrame, column: str, by=(ORG,)) -> DataFrame:
    """Mean, interpolated median and mode (smallest on ties) of non-null values.

    Computed from per-value counts, so memory follows distinct values, not rows.
    """
    vc = value_counts(df, column, by)
    return vc.groupBy(*by).agg(
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.percentile(F.col("_v"), 0.5, F.col("_c")).alias("median"),
        F.min_by("_v", F.struct(-F.col("_c"), F.col("_v"))).alias("mode"),
    )


def fill_statistic(df: DataFrame, column: str, stat: str, by=(ORG,)) -> DataFrame:
    """Fill nulls with the group's mean, median or mode; an all-null group keeps nulls."""
    by = list(by)
    s = statistics(df, column, by).select(*by, F.col(stat).alias("_fill"))
    return df.join(s, by, "left").withColumn(column, F.coalesce(F.col(column), F.col("_fill"))).drop("_fill")


CHUNK_ROWS = 4096


def directional_fill(df: DataFrame, column: str, order: Sequence[str], by=(ORG,)) -> DataFrame:
    """Add `forward` (last earlier non-null) and `backward` (next later non-null) of `column`.

    Rows are cut into chunks of contiguous order positions; each chunk fills
    inside itself with a small window, and only one summary row per chunk (its
    first and last non-null value) travels across the tenant to carry values over
    chunk borders. `order` is (major, minor) where the minor key is a line number.
    """
    by = list(by)
    major, minor = order
    chunk = F.floor(F.col(minor) / CHUNK_ROWS).alias("_chunk")
    d = df.withColumn("_chunk", chunk)
    cw = [*by, major, "_chunk"]
    inside = Window.partitionBy(*cw).orderBy(minor)
    d = d.withColumn("_fwd", F.last(column, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    # A running `last` in descending order takes linear time; a frame that ends at the last row is evaluated anew for each row.
    upward = Window.partitionBy(*cw).orderBy(F.col(minor).desc())
    d = d.withColumn("_bwd", F.last(column, ignorenulls=True).over(upward.rowsBetween(Window.unboundedPreceding, 0)))
    summary = d.groupBy(*cw).agg(
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col(minor))).alias("_last"),
        F.min_by(column, F.when(F.col(column).isNotNull(), F.col(minor))).alias("_first"),
    )
    across = Window.partitionBy(*by).orderBy(major, "_chunk")
    back = Window.partitionBy(*by).orderBy(F.col(major).desc(), F.col("_chunk").desc())
    summary = summary.select(
        *cw,
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_fwd"),
        F.last("_first", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_bwd"),
    )
    out = d.join(summary, cw)
    return out.withColumn("forward", F.coalesce(F.col("_fwd"), F.col("_carry_fwd"))).withColumn(
        "backward", F.coalesce(F.col("_bwd"), F.col("_carry_bwd"))
    ).drop("_chunk", "_fwd", "_bwd", "_carry_fwd", "_carry_bwd")


# Missing-value handlers users can name in their rules: (column, value) -> column.
HANDLERS: dict[str, Callable[[Column, Any], Column]] = {}


def register_handler(name: str, fn: Callable[[Column, Any], Column]) -> None:
    HANDLERS[name] = fn


def fill_custom(df: DataFrame, column: str, handler: str, value: Any = None) -> DataFrame:
    """Fill nulls of `column` with the registered handler's column; unknown names are errors."""
    if handler not in HANDLERS:
        raise KeyError(f"no missing-value handler named {handler!r}")
    return df.withColumn(column, F.coalesce(F.col(column), HANDLERS[handler](F.col(column), value)))


register_handler("constant", lambda c, v: F.lit(v))
register_handler("from_column", lambda c, v: F.col(v))
