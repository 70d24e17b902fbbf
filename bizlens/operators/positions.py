"""Row numbering and top-k within groups, safe for one very large group.

`row_number()` over `Window.partitionBy(tenant)` sorts a whole tenant in one task;
with one tenant holding a tenth of all rows that task becomes the job. Full
numbering here range-partitions on (group, order) instead, so a large group spans
many tasks, then adds to every row the number of rows of its group in earlier
partitions (a table of at most partitions + groups rows). Top-k uses the window
form, which Spark plans as a per-partition limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import pin


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = 1, 2, ... within each `by` group in `order`.

    `order` must be a total order within a group (end it with a unique key), so
    the numbering is deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in by] + _cols(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Partition ids and sequence numbers are fixed once written; both uses below
    # read the same rows.
    tagged = pin(tagged)
    blocks = tagged.groupBy("_part", *by).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    out = tagged.join(blocks.select("_part", *by, "_first", "_offset"), ["_part", *by])
    return out.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_seq", "_first", "_offset"
    )


def numbered_between(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    first: int,
    last: int,
    name: str = "position",
    total: str = "total",
) -> DataFrame:
    """Rows `first` to `last` of each group in `order`, with their number and the group's row count.

    Rows are spread over ranges of (group, order) without sorting them. The counts of the
    ranges tell which of them hold the wanted rows, and only those are sorted, so a page deep
    inside a very large group costs one range, not the group. `order` must be a total order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in by] + _cols(order)
    # Range limits are drawn anew on every run, so both uses below must read the same ranges.
    ranged = pin(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()))
    ranges = ranged.groupBy("_range", *by).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*by)
    ranges = ranges.withColumn("_end", F.sum("_rows").over(group.orderBy("_range"))).withColumn(total, F.sum("_rows").over(group))
    wanted = ranges.where((F.col("_end") >= first) & (F.col("_end") - F.col("_rows") < last))
    near = ranged.join(wanted.withColumn("_before", F.col("_end") - F.col("_rows")).drop("_rows", "_end"), ["_range", *by])
    position = F.row_number().over(group.orderBy(*_cols(order))) + F.min("_before").over(group)
    return near.withColumn(name, position.cast("bigint")).where(F.col(name).between(first, last)).drop("_range", "_before")


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first `k` rows of each group in `order`, numbered 1..k in `name`."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
