"""Sample documents so that sources, languages and topics reach their target shares of words."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.session import pin

MARGINS = ("source", "lang", "topic")


def word_count(text: Column) -> Column:
    """Words of a text by its blanks; 1 for a null or empty text, so that it can be drawn."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(" "))), F.lit(0)) + 1


def topic(text: Column) -> Column:
    """A coarse topic from what a text holds: contact details, licences, or prose by its length."""
    kind = F.when(F.contains(text, F.lit("@")), "contacts").when(F.contains(text, F.lit("icense")), "licences")
    return kind.when(F.length(text) > 5000, "long prose").when(F.length(text) > 1000, "prose").otherwise("short prose")


def rake(
    cells: DataFrame,
    targets: Mapping[str, Mapping[str, float]],
    temperature: float,
    kept_share: float,
    tolerance: float = 0.002,
    most_steps: int = 25,
) -> DataFrame:
    """Fit a `weight` of words to each cell (source, lang, topic, words) by proportional steps.

    Each step scales the weights to the targets of one margin after another. A weight never
    exceeds the words that the cell has. Stops when all margins are within `tolerance`, or
    after `most_steps` where the targets can't be met. `cells` has one row for each
    combination that occurs, not for each document.
    """
    total = cells.agg(F.sum("words")).first()[0] or 0
    for name in MARGINS:
        shares = cells.groupBy(name).agg((F.sum("words") / F.lit(max(total, 1))).alias("share"))
        wanted = F.pow("share", F.lit(temperature))
        if targets.get(name):
            listed = F.create_map(*[F.lit(x) for pair in targets[name].items() for x in pair])
            wanted = F.coalesce(F.try_element_at(listed, F.col(name)), wanted)
        shares = pin(shares.select(F.col(name).alias("value"), wanted.alias("wanted")))
        scale = kept_share * total / (shares.agg(F.sum("wanted")).first()[0] or 1)
        goal = shares.select("value", (F.col("wanted") * scale).alias(f"{name}_goal"))
        cells = cells.join(goal, F.col(name).eqNullSafe(F.col("value"))).drop("value")
    cells = pin(cells.withColumn("weight", F.col("words") * F.lit(kept_share)))
    for _ in range(most_steps):
        off = F.lit(0.0)
        for name in MARGINS:
            cells = cells.withColumn("step", F.col(f"{name}_goal") / F.sum("weight").over(Window.partitionBy(name)))
            cells = cells.withColumn(f"{name}_off", F.abs(F.col("step") - 1))
            cells = cells.withColumn("weight", F.least(F.col("weight") * F.col("step"), F.col("words")))
            off = F.greatest(off, f"{name}_off")
        cells = pin(cells.withColumn("off", off))
        if (cells.agg(F.max("off")).first()[0] or 0) < tolerance:
            break
    return cells.select(*MARGINS, "words", "weight")


def sample_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    temperature: float = 0.7,
    kept_share: float = 0.7,
    seed: int = 1,
) -> DataFrame:
    """The chance of every row of `docs` (doc_id, text, source, lang) to stay, and the draw.

    `targets` gives relative weights for values of source, lang or topic. Others weigh their
    present share of words to the power `temperature`, which lifts the rare and damps the
    frequent. About `kept_share` of all words stay. The draw is a hash of the id, so it
    repeats exactly; rows that repeat an id share it. A null source or language is a value
    of its own.

    Returns doc_id, source, lang, topic, words, probability, kept.
    """
    rows = docs.select(
        "doc_id", "source", "lang", topic(F.col("text")).alias("topic"), word_count(F.col("text")).alias("words")
    )
    rows = pin(rows)
    cells = pin(rows.groupBy(*MARGINS).agg(F.sum("words").alias("words")))
    fitted = rake(cells, targets or {}, temperature, kept_share).select(
        F.struct(*[F.coalesce(F.col(x), F.lit("\0")).alias(x) for x in MARGINS]).alias("cell"),
        (F.col("weight") / F.col("words")).alias("probability"),
    )
    cell = F.struct(*[F.coalesce(F.col(x), F.lit("\0")).alias(x) for x in MARGINS])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return (
        rows.withColumn("cell", cell)
        .join(fitted.hint("rebalance"), "cell")
        .select("doc_id", *MARGINS, "words", "probability", (draw < F.col("probability")).alias("kept"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance to enter the training mix and whether it was drawn."""
    return sample_to_targets(read_table(spark, folder, "documents"))
