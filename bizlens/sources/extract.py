"""Reading one tenant's rows of a table or query, whole or from a cursor on."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORG = "organization_id"


def read_source(
    spark: SparkSession,
    tenant: str,
    table: DataFrame | None = None,
    query: str | None = None,
    params: dict[str, Any] | None = None,
    run_params: dict[str, Any] | None = None,
    columns: list[str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """One tenant's rows of exactly one of a table or a parameterized SQL query.

    Run-time parameters override configured ones. The tenant filter applies
    before the projection, so the tenant column need not be selected; with
    `max_rows`, any that many rows are returned.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of a table or a query")
    if not (tenant or "").strip():
        raise ValueError("tenant id must be non-empty")
    if table is not None:
        df = table
    else:
        args = {**(params or {}), **(run_params or {})}
        df = spark.sql(query, args=args)
    df = df.where(F.col(ORG) == tenant)
    if columns:
        df = df.select(*columns)
    if max_rows is not None:
        df = df.limit(max_rows)
    return df


def read_incremental(df: DataFrame, column: str, after: dt.datetime | None) -> DataFrame:
    """Rows with `column` strictly after the cursor (all rows without one), and on each
    row `next_cursor`: the largest value returned, or the old cursor when none is."""
    rows = df if after is None else df.where(F.col(column) > F.lit(after))
    # The next cursor is one value: the caller keeps it for the following run.
    top = rows.agg(F.max(column)).first()[0]
    cursor = top if top is not None else after
    return rows.withColumn("next_cursor", F.lit(cursor).cast("timestamp"))
