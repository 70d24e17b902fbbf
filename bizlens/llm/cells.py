"""Hash cells: a filter of bounded size that prunes rows before a shuffle.

A key is hashed to a numbered cell. The interesting cells are stored as the bits of
64-bit words, a million words at most, so they can always be broadcast. A full
filter lets more rows through and never drops one that belongs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1 << 26


def cell_count(keys: int, cells_per_key: int = 16) -> int:
    """A power of two with about `cells_per_key` cells for each key, within the bound."""
    return min(1 << max(keys * cells_per_key, 64).bit_length(), MAX_CELLS)


def bit_words(cells: DataFrame) -> DataFrame:
    """The numbers in column `cell` as set bits: `word_no`, `word`."""
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    return cells.groupBy(F.shiftright("cell", 6).alias("word_no")).agg(F.bit_or(bit).alias("word"))


def with_membership(rows: DataFrame, words: DataFrame, cell: str, flag: str) -> DataFrame:
    """Add the boolean `flag`: whether the number in column `cell` is among the set bits."""
    joined = rows.join(F.broadcast(words), F.shiftright(cell, 6) == F.col("word_no"), "left")
    is_set = F.expr(f"shiftright(word, cast({cell} & 63 as int)) & 1") == 1
    return joined.withColumn(flag, F.coalesce(is_set, F.lit(False))).drop("word_no", "word")
