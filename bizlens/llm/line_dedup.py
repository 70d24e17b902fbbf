"""Remove lines that repeat an earlier line exactly or but for one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.cells import bit_words, cell_count, with_membership
from bizlens.session import pin

MIN_WORDS = 8


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def word_count(line: Column) -> Column:
    """Words of a line, as set apart by single spaces."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one word replaced, added or left out."""
    pairs = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.coalesce(F.array_position(pairs, F.lit(False)), F.lit(0)).cast("int")
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
    skip_a, skip_b = (F.size(a) >= F.size(b)).cast("int"), (F.size(b) >= F.size(a)).cast("int")
    return (first == 0) | (rest(a, first + skip_a) == rest(b, first + skip_b))


def half_keys(line: Column, words: Column) -> Column:
    """Hashes of the first and the last half of a line of `words` words.

    Lines one edit apart have the half without the edit in common. An odd number of words
    is halved both ways. Halves are cut from the line as a string, which takes less time
    than lists of words.
    """
    half = F.shiftright(words, 1)
    lengths = (half, F.when(words % 2 == 1, half + 1))
    part = lambda length: F.xxhash64(F.signum(length), F.call_function("substring_index", line, F.lit(" "), length))
    return F.array_compact(F.array(*[F.when(n.isNotNull(), part(side * n)) for n in lengths for side in (1, -1)]))


def neighbourhood(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood: a row for each line and word, keyed by the line without it.

    `swap_key` combines the other words with their places and the place left out, so equal
    keys mean one word replaced. `drop_key` combines the neighbouring words after the
    deletion; it equals the `whole_key` of a line that lacks just this word.
    """
    xor = lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))
    word = lambda i: F.when(i >= 0, F.get("words", i))
    link = lambda i, j: F.xxhash64(word(i), word(j))
    places = F.sequence(F.lit(0), F.size("words") - 1)
    without = F.transform(
        places,
        lambda i: F.struct(
            i.alias("place"),
            F.xxhash64(word(i), i).alias("own"),
            link(i - 1, i).bitwiseXOR(link(i, i + 1)).bitwiseXOR(link(i - 1, i + 1)).alias("change"),
        ),
    )
    sums = lines.select(
        "at",
        F.size("words").alias("length"),
        xor(F.transform("words", lambda w, i: F.xxhash64(w, i))).alias("all"),
        xor(F.transform(F.sequence(F.lit(0), F.size("words")), lambda i: link(i - 1, i))).alias("whole_key"),
        without.alias("without"),
    )
    return sums.select("at", "length", "all", "whole_key", F.inline("without")).select(
        "at",
        "length",
        "place",
        "whole_key",
        F.xxhash64(F.col("all").bitwiseXOR(F.col("own")), "place", "length").alias("swap_key"),
        F.col("whole_key").bitwiseXOR(F.col("change")).alias("drop_key"),
    )


def near_repeats(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Places `at` of the lines of `min_words` words or more that have an earlier line one word edit away.

    `lines` holds distinct lines as (at, words); the earlier line may be a word shorter. Equal variants are joined to the earliest
    line of their key, and each such pair is verified on the words themselves.
    """
    around = pin(neighbourhood(lines))
    replaced = around.where(F.col("length") >= min_words)
    earliest = replaced.groupBy("swap_key").agg(F.min("at").alias("earlier"), F.count("*").alias("n")).where("n > 1")
    swapped = replaced.join(earliest.hint("rebalance"), "swap_key").where("earlier < at")
    whole = around.where("place = 0").select(F.col("at").alias("other"), F.col("whole_key").alias("drop_key"), (F.col("length") + 1).alias("length"))
    dropped = around.join(whole, ["drop_key", "length"])
    pairs = swapped.select("at", "earlier").union(
        dropped.select(F.greatest("at", "other").alias("at"), F.least("at", "other").alias("earlier"))
    )
    sides = pairs.distinct().join(lines, "at").join(
        lines.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words")), "earlier"
    )
    long_enough = F.size("words") >= min_words
    return sides.where(long_enough & within_one_edit(F.col("words"), F.col("earlier_words"))).select("at").distinct()


def kept_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The numbers of the lines that stay, by document: doc_id, kept_lines (ascending, from 0).

    Of equal lines the first by (doc_id, line number) stays. A line of `min_words` words or
    more also goes if an earlier one is a single word edit away. Blank lines are not listed.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(~is_blank(F.col("line")))
    # The earlier line may lack one word of a line that is just long enough.
    halves = F.when(F.col("words") >= min_words - 1, half_keys(F.col("line"), F.col("words")))
    seen = lines.withColumn("words", word_count(F.col("line"))).select(
        "doc_id", "line_no", F.unhex(F.md5("line")).alias("line_key"), halves.alias("halves")
    )
    first = pin(
        seen.groupBy("line_key")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.any_value("halves").alias("halves"))
        .select("at", "halves")
    )
    # Only lines that share a half with another line can have a partner.
    half = first.select("at", F.explode("halves").alias("half"))
    shared = half.groupBy("half").count().where("count > 1").select("half")
    paired = pin(half.join(shared.hint("rebalance"), "half", "left_semi").select("at").distinct())
    last_cell = cell_count(paired.count()) - 1
    cell = lambda at: F.xxhash64(at).bitwiseAND(last_cell)
    placed = lines.select(F.struct("doc_id", "line_no").alias("at"), "line").withColumn("cell", cell(F.col("at")))
    likely = with_membership(placed, bit_words(paired.select(cell(F.col("at")).alias("cell"))), "cell", "likely")
    texts = likely.where("likely").dropDuplicates(["at"]).join(paired, "at", "left_semi")
    near = near_repeats(pin(texts.select("at", F.split("line", " ").alias("words"))), min_words)
    return (
        first.join(near, "at", "left_anti")
        .groupBy("at.doc_id")
        .agg(F.sort_array(F.collect_set("at.line_no")).alias("kept_lines"))
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of `docs`, their texts without repeated lines, and two counts.

    Returns `row` (the columns of `docs`, with the new text), n_lines and n_removed, the
    counts of lines that are not blank. Blank lines stay while any other line of the text
    does. Null texts stay null. Rows without an id are left as they are; rows that repeat an
    id keep the same line numbers.
    """
    kept = kept_lines(docs, min_words).select(F.col("doc_id").alias("kept_id"), "kept_lines")
    rows = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id") == F.col("kept_id"), "left")
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = F.filter(numbers, lambda i: is_blank(F.get("lines", i)))
    staying = F.filter("kept_lines", lambda i: i < F.size("lines"))
    text = F.array_join(F.transform(F.array_sort(F.concat(staying, blank)), lambda i: F.get("lines", i)), "\n")
    filled = F.coalesce(F.size("lines") - F.size(blank), F.lit(0))
    rows = rows.select("row", "kept_id", text.alias("new_text"), filled.alias("n_lines"), F.size(staying).alias("n_kept"))
    new_text = F.when(F.col("row.text").isNull() | F.col("row.doc_id").isNull(), F.col("row.text")).otherwise(
        F.coalesce("new_text", F.lit(""))
    )
    removed = F.when(F.col("row.doc_id").isNull(), 0).otherwise(F.col("n_lines") - F.when(F.col("kept_id").isNull(), 0).otherwise(F.col("n_kept")))
    return rows.select(F.col("row").withField("text", new_text).alias("row"), "n_lines", removed.alias("n_removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines it had and lost."""
    found = drop_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "row.text", "n_lines", "n_removed")
