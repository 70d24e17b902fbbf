"""Compare all members of a bucket in blocks, and gather the links found."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.session import pin

FOUND = "id long, root long, links long"


def meetings(members: DataFrame, bucket: str, block_rows: int = 256, task_rows: int = 8000) -> DataFrame:
    """Repeat `members` (with `id`) so that any two of a bucket meet in one small group.

    A bucket is cut into blocks of about `block_rows`; each pair of blocks is a group, named
    by column `group`. `side` tells the two blocks apart and is 0 throughout for a block that
    meets itself. Groups are packed into tasks of similar size by column `task`.
    """
    sizes = members.groupBy(bucket).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows)
    met = members.join(sizes.hint("rebalance"), bucket).withColumn("own", F.pmod(F.xxhash64("id"), blocks))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("count")
    met = met.withColumn("group", F.xxhash64(bucket, F.least("own", "other"), F.greatest("own", "other")))
    met = met.withColumn("side", F.signum(F.col("own") - F.col("other")).cast("int")).drop("own", "other")
    tasks = max(1, sizes.agg(F.sum(F.col("count") * blocks)).first()[0] or 0) // task_rows + 1
    return met.withColumn("task", F.pmod("group", F.lit(tasks)))


def link_rows(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """A row for each linked member: the smallest member it is tied to here, and its links."""
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
    linked = links > 0
    columns = [ids[linked], root[linked], links[linked].astype(np.int64)]
    return pa.table([pa.array(x, pa.int64()) for x in columns], names=["id", "root", "links"])


def gather_links(found: DataFrame, members: DataFrame) -> DataFrame:
    """For `members` (id, copies) the component and number of other rows linked directly."""
    found = pin(found)
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = members.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
    return joined.select(
        "id",
        F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
