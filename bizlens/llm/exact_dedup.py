"""Find documents with identical texts, moving only those that may have a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.cells import bit_words, cell_count, with_membership
from bizlens.session import pin

SALTS = 64


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    The first pass counts hash cells, two per text, and keeps the cells hit more than
    once as a Bloom filter of bounded size. The second pass looks every text up: only
    rows with both cells in the filter are grouped by SHA-256, the rest pass through.

    A null text counts as empty. The largest id of a group stays; rows that repeat an
    id share its verdict. Null ids are never chosen unless the group has no other, and
    then every row of it stays. Other columns of the input are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = pin(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("text_sha256"),
        )
    )
    last_cell = cell_count(rows.count()) - 1
    key = F.xxhash64("text_sha256")
    rows = rows.withColumns(
        {"cell_a": key.bitwiseAND(last_cell), "cell_b": F.shiftrightunsigned(key, 32).bitwiseAND(last_cell)}
    )
    hits = rows.select(F.explode(F.array("cell_a", "cell_b")).alias("cell")).groupBy("cell").count()
    repeated = bit_words(hits.where("count > 1"))
    looked_up = with_membership(with_membership(rows, repeated, "cell_a", "in_a"), repeated, "cell_b", "in_b")
    maybe = looked_up.where("in_a and in_b").select(
        "doc_id", "text_sha256", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    )
    alone = looked_up.where("not (in_a and in_b)").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    # A group may hold a third of all rows: it is summed and joined in up to SALTS parts.
    parts = maybe.groupBy("text_sha256", "salt").agg(F.max("doc_id").alias("top"), F.count("*").alias("rows"))
    group = Window.partitionBy("text_sha256")
    groups = parts.select(
        "text_sha256", "salt", F.max("top").over(group).alias("keep_id"), F.sum("rows").over(group).alias("group_size")
    )
    grouped = maybe.join(groups, ["text_sha256", "salt"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays and the size of its group."""
    return mark_copies(read_table(spark, folder, "documents"))
