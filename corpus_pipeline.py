"""Prepare the documents of a folder for training, stage by stage.

Each stage takes the rows that the one before it kept, as written to Parquet. Columns other than
doc_id, text, lang and source pass through all stages but the last. An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm import bpe, language, line_dedup, mixing, shingle_join
from bizlens.session import use_checkpoint_dir

# A guess with this score or more replaces the given language.
CLEAR_SCORE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; set it where the guess is clear or none is given.

    Null texts and texts without a letter go. With nothing labelled to learn from, all do.
    """
    model = language.learn(docs.where(~language.held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = language.with_language(docs, model).where("guess.lang_pred <> 'und' and not guess.ambiguous")
    lang = F.when(F.col("guess.score") >= CLEAR_SCORE, F.col("guess.lang_pred")).otherwise(F.coalesce("row.lang", "guess.lang_pred"))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, and documents of which nothing is left; set `n_chars` where there is one."""
    row = F.col("row")
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("row.text").cast(docs.schema["n_chars"].dataType))
    return line_dedup.drop_repeated_lines(docs).where("n_lines > n_removed").select(row.alias("row")).select("row.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id.

    Of rows that repeat an id and its text, or a text without an id, one stays.
    """
    again = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again"))
    same = docs["doc_id"].eqNullSafe(F.col("again"))
    rows = docs.join(again, same, "left_anti").union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return rows.join(shingle_join.join_similar(docs).where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their shares; rows without an id stay."""
    return docs.join(mixing.sample_to_targets(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode them again for inspection."""
    return bpe.encode_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("language", known_language),
    ("line dedup", new_lines),
    ("n-gram join", one_of_each_class),
    ("mixing", target_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    target = f"{use_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
