"""Shuffle documents uniformly into shards whose row counts are fixed beforehand."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.session import pin

ROWS_PER_BLOCK = 200_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good items a draw without replacement holds, by inversion around the mode.

    Works for any population size; the probabilities are summed over twelve standard
    deviations on both sides, beyond which they vanish in double precision.
    """
    low, high, total = max(0, drawn - bad), min(good, drawn), good + bad
    if low == high:
        return low
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    deviation = math.sqrt(drawn * (good / total) * (bad / total) * max(total - drawn, 1) / max(total - 1, 1))
    reach = 20 + int(12 * deviation)
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    share = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(share, rng.random() * share[-1], side="right").clip(0, len(k) - 1)])


def draw_counts(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for size in blocks:
        row, left, others = [], size, sum(room)
        for shard in range(shards):
            others -= room[shard]
            count = draw_hypergeometric(rng, room[shard], others, left)
            row.append(count)
            left -= count
        room = [have - used for have, used in zip(room, row)]
        matrix.append(row)
    return matrix


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Give every row a shard and a gapless slot within it; each placement is equally likely.

    Rows fall into blocks by a hash of their id. The counts that each block sends to each
    shard are drawn from the multivariate hypergeometric law, which fixes the shard sizes
    exactly. Rows are put in random order within their block, dealt out by these counts,
    and put in random order again within the shard. Orders come from hashes, so a task
    that runs again gives the same rows the same places.

    `size` is the UTF-8 length plus 8 (a null text has length 0), `text_crc32` the CRC of
    the UTF-8 text (0 for null). Repeated rows get slots of their own; a null id is an id.
    Only the row count of each block is gathered, one number per `rows_per_block` rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = pin(rows)
    block_count = max(8, -(-rows.count() // rows_per_block))
    order = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), "doc_id", "text_crc32", "size")
    rows = rows.withColumn("block", F.pmod(order("block"), F.lit(block_count)))
    sizes = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
    counts = draw_counts([sizes.get(b, 0) for b in range(block_count)], shards, seed)
    ends = [{"block": b, "ends": np.cumsum(row).tolist()} for b, row in enumerate(counts)]
    bounds = docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<block: bigint, ends: array<bigint>>>"))
    )
    in_block = Window.partitionBy("block").orderBy(order("deal"), "doc_id")
    dealt = (
        rows.withColumn("place", F.row_number().over(in_block))
        .join(F.broadcast(bounds), "block")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
    )
    # A shard is ordered in pieces: by the leading part of the random order, then within it.
    pieces = max(1, -(-sum(sizes.values()) // (shards * rows_per_block)))
    dealt = pin(
        dealt.select("doc_id", "size", "text_crc32", "shard", order("slot").alias("rank"))
        .withColumn("piece", F.pmod(F.shiftright("rank", 20), F.lit(pieces)))
    )
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    in_piece = Window.partitionBy("shard", "piece").orderBy("rank", "doc_id")
    return (
        dealt.withColumn("row", F.row_number().over(in_piece))
        .join(F.broadcast(offsets), ["shard", "piece"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            "shard",
            (F.col("offset") + F.col("row") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 training shards of equal row counts."""
    return assign_shards(read_table(spark, folder, "documents"))
