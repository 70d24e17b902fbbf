"""Customer sentiment from ratings or free-text feedback, rolled up per tenant.

Ratings pick their scale from the observed range. Text is scored with a word lexicon
and a few rules (negation, intensifiers, contrast after "but", exclamation): words are
exploded with the three words before them, joined to the lexicon and summed per text.
Each different text is scored once, then averaged per tenant by how often it occurs.
The lexicon is a table: the general one below, or one learned from rated feedback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import parse_number, strip_ws
from bizlens.operators.flat import ORG

# Word valences on a -4 (very negative) to +4 (very positive) scale. The scale, many valences and the
# rule constants below are those of VADER (Hutto and Gilbert, 2014; MIT License).
LEXICON = {
    "good": 1.9, "great": 3.1, "excellent": 3.2, "amazing": 2.8, "awesome": 3.1, "fantastic": 2.6,
    "wonderful": 2.7, "perfect": 2.7, "perfectly": 2.7, "happy": 2.7, "glad": 2.0, "pleased": 1.9,
    "satisfied": 1.8, "love": 3.2, "loved": 2.9, "like": 1.5, "liked": 1.8, "nice": 1.8, "best": 3.2,
    "better": 1.9, "fast": 1.2, "quick": 1.2, "quickly": 1.0, "helpful": 1.8, "friendly": 2.2,
    "recommend": 1.5, "reliable": 1.9, "value": 1.0, "quality": 0.8, "easy": 1.9, "smooth": 1.3,
    "works": 0.6, "fine": 0.8, "ok": 0.9, "okay": 0.9, "thanks": 1.9, "thank": 1.5, "impressed": 2.1,
    "superb": 2.9, "fresh": 1.3, "clean": 1.7, "polite": 1.7, "efficient": 1.8, "fair": 1.3,
    "cheap": 0.6, "affordable": 1.2, "beautiful": 2.9, "comfortable": 1.9, "delighted": 2.9,
    "bad": -2.5, "poor": -2.1, "terrible": -2.9, "awful": -2.9, "horrible": -2.8, "worst": -3.1,
    "worse": -2.1, "slow": -1.2, "late": -1.0, "delayed": -1.2, "broken": -2.0, "damaged": -1.8,
    "wrong": -2.1, "missing": -1.2, "lost": -1.3, "expensive": -0.9, "overpriced": -1.8,
    "disappointed": -2.3, "disappointing": -2.2, "unhappy": -1.8, "angry": -2.3, "rude": -2.0,
    "hate": -2.7, "hated": -3.2, "useless": -1.8, "faulty": -1.8, "defective": -1.9, "problem": -1.7,
    "problems": -1.7, "issue": -1.0, "issues": -1.0, "complaint": -1.5, "refund": -0.5, "cancel": -0.7,
    "cancelled": -0.8, "never": -0.8, "fail": -2.0, "failed": -2.3, "failure": -2.3, "dirty": -1.9,
    "unreliable": -1.9, "confusing": -1.3, "difficult": -1.5, "annoying": -1.8, "frustrating": -2.2,
    "scam": -2.6, "junk": -1.9, "cheaply": -1.1, "waste": -1.8, "sad": -2.1, "sorry": -0.3,
}

# Words that flip the valence of the next three words.
NEGATORS = ("not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere", "cannot",
            "isn't", "wasn't", "aren't", "weren't", "don't", "doesn't", "didn't", "won't", "wouldn't",
            "can't", "couldn't", "shouldn't", "hasn't", "haven't", "hadn't", "without")

# Intensifiers that raise or lower the strength of the word after them.
BOOSTERS_UP = ("very", "really", "extremely", "so", "super", "highly", "totally", "absolutely",
               "incredibly", "especially", "truly", "completely", "most", "too")
BOOSTERS_DOWN = ("slightly", "somewhat", "barely", "hardly", "kind", "sort", "little", "marginally")

BOOST = 0.293
NEGATION_FACTOR = -0.74
EXCLAMATION = 0.292
NORMALIZER = 15.0

_WORD = r"[\p{L}\p{M}\p{Nd}]+(?:'[\p{L}\p{M}\p{Nd}]+)*"


def general_lexicon(spark: SparkSession) -> DataFrame:
    """The built-in English word values as a table (word, base)."""
    return spark.createDataFrame(list(LEXICON.items()), "word string, base double")


def text_scores(texts: DataFrame, keys: list[str], column: str = "t", lexicon: DataFrame | None = None) -> DataFrame:
    """Compound score in [-1, 1] per text: summed word valences, normalized s / sqrt(s^2 + 15).

    `lexicon` holds (word, base); a word may be a pair of words with a space between, whose
    value then stands for its second word as it is. Each word travels with the three words
    before it, so negators and intensifiers are read without a window.
    """
    # The built-in table has a fixed size; Spark decides about any other.
    lexicon = F.broadcast(general_lexicon(texts.sparkSession)) if lexicon is None else lexicon
    t = F.col(column)
    words = F.regexp_extract_all(F.lower(t), F.lit(_WORD), 0)
    n = F.size(words)
    none = F.lit(None).cast("string")

    def shifted(k: int) -> Column:
        return F.slice(F.concat(F.array(*[none] * k), words), 1, n)

    prepared = texts.select(
        *keys,
        F.array_position(words, "but").alias("_but"),
        (F.sqrt(F.length(t) - F.length(F.replace(t, F.lit("!")))) * EXCLAMATION).alias("_marks"),
        F.arrays_zip(words.alias("w"), shifted(1).alias("p1"), shifted(2).alias("p2"), shifted(3).alias("p3")).alias("_z"),
    )
    tokens = prepared.select(*keys, "_but", F.posexplode("_z").alias("_pos", "_tok")).select(
        *keys, "_but", (F.col("_pos") + 1).alias("_i"), F.col("_tok.w").alias("word"),
        F.col("_tok.p1").alias("p1"), F.col("_tok.p2").alias("p2"), F.col("_tok.p3").alias("p3"),
    )
    pairs = lexicon.where(F.col("word").contains(" ")).select(F.col("word").alias("_pair"), F.col("base").alias("_pair_base"))
    hits = (
        tokens.join(lexicon, "word", "left")
        .join(pairs, F.concat_ws(" ", "p1", "word") == F.col("_pair"), "left")
        .where("base is not null or _pair_base is not null")
    )
    boost = F.lit(0.0)
    for c, decay in (("p1", 1.0), ("p2", 0.95), ("p3", 0.9)):
        w = F.col(c)
        boost = boost + F.when(w.isin(*BOOSTERS_UP), BOOST * decay).when(w.isin(*BOOSTERS_DOWN), -BOOST * decay).otherwise(0.0)
    base = F.col("base")
    v = F.when(base > 0, base + boost).when(base < 0, base - boost).otherwise(0.0)
    negated = F.coalesce(F.col("p1").isin(*NEGATORS) | F.col("p2").isin(*NEGATORS) | F.col("p3").isin(*NEGATORS), F.lit(False))
    v = F.when(negated, v * NEGATION_FACTOR).otherwise(v)
    v = F.coalesce("_pair_base", v)
    but = F.col("_but")
    v = F.when((but > 0) & (F.col("_i") < but), v * 0.5).when((but > 0) & (F.col("_i") > but), v * 1.5).otherwise(v)
    sums = hits.groupBy(*keys).agg(F.sum(v).alias("_s"))
    out = prepared.select(*keys, "_marks").join(sums, keys, "left")
    total = F.coalesce(F.col("_s"), F.lit(0.0))
    total = F.when(total > 0, total + F.col("_marks")).when(total < 0, total - F.col("_marks")).otherwise(total)
    score = total / F.sqrt(total * total + NORMALIZER)
    return out.select(*keys, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score)).alias("compound"))


def label_for(score: Column) -> Column:
    return F.when(score >= 67, "Positive").when(score >= 40, "Neutral").otherwise("Negative")


def finish_score(raw: Column) -> Column:
    """Clamp to 0-100 and round to one place."""
    return F.bround(F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw)), 1)


def rating_sentiment(live: DataFrame, column: str = "Rating") -> DataFrame:
    """Sentiment from numeric ratings; the scale comes from the observed range.

    Within 1-5: score (mean-1)/4*100, positive from 4, negative up to 2. Within
    0-10: mean*10, from 7, up to 4. Otherwise min-max scaled with cuts at the 0.67
    and 0.33 quantiles; a rating meeting both cuts is neutral. A constant rating
    outside both scales is unavailable.
    """
    r = parse_number(strip_ws(column))
    counts = live.select(ORG, r.alias("r")).where(F.col("r").isNotNull()).groupBy(ORG, "r").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.groupBy(ORG).agg(
        F.sum("c").alias("n"),
        F.min("r").alias("lo"),
        F.max("r").alias("hi"),
        (F.sum(F.col("r") * F.col("c")) / F.sum("c")).alias("mean"),
        F.percentile(F.col("r"), 0.67, F.col("c")).alias("q67"),
        F.percentile(F.col("r"), 0.33, F.col("c")).alias("q33"),
    )
    five = (F.col("lo") >= 1) & (F.col("hi") <= 5)
    ten = (F.col("lo") >= 0) & (F.col("hi") <= 10)
    spread = F.col("hi") > F.col("lo")
    stats = stats.withColumn("scale", F.when(five, 5).when(ten, 10).when(spread, 0))
    j = counts.join(stats.select(ORG, "scale", "q67", "q33"), ORG)
    pos_cut = F.when(F.col("scale") == 5, F.col("r") >= 4).when(F.col("scale") == 10, F.col("r") >= 7).otherwise(F.col("r") >= F.col("q67"))
    neg_cut = F.when(F.col("scale") == 5, F.col("r") <= 2).when(F.col("scale") == 10, F.col("r") <= 4).otherwise(F.col("r") <= F.col("q33"))
    both = pos_cut & neg_cut
    tallies = j.groupBy(ORG).agg(
        F.sum(F.when(pos_cut & ~both, F.col("c")).otherwise(0)).cast("bigint").alias("positive"),
        F.sum(F.when(neg_cut & ~both, F.col("c")).otherwise(0)).cast("bigint").alias("negative"),
    )
    out = stats.join(tallies, ORG)
    raw = (
        F.when(F.col("scale") == 5, (F.col("mean") - 1) / 4 * 100)
        .when(F.col("scale") == 10, F.col("mean") * 10)
        .otherwise((F.col("mean") - F.col("lo")) / (F.col("hi") - F.col("lo")) * 100)
    )
    available = F.col("scale").isNotNull()
    score = finish_score(raw)
    return out.select(
        ORG,
        available.alias("available"),
        F.when(available, score).alias("score"),
        F.when(available, label_for(score)).alias("label"),
        F.when(available, F.col("positive")).alias("positive"),
        F.when(available, F.col("n") - F.col("positive") - F.col("negative")).cast("bigint").alias("neutral"),
        F.when(available, F.col("negative")).alias("negative"),
        F.when(available, F.col("n")).cast("bigint").alias("sample_count"),
    )


def text_sentiment(live: DataFrame, column: str = "Feedback", lexicon: DataFrame | None = None) -> DataFrame:
    """Lexicon sentiment of non-blank feedback cells, averaged per tenant."""
    texts = live.select(ORG, F.col(column).alias("t")).where(F.col("t").isNotNull() & (strip_ws("t") != ""))
    keys = [ORG, "t", "n"]
    scored = text_scores(texts.groupBy(ORG, "t").agg(F.count(F.lit(1)).alias("n")), keys, lexicon=lexicon)
    n, compound = F.col("n"), F.col("compound")
    g = scored.groupBy(ORG).agg(
        F.sum("n").alias("sample_count"),
        (F.sum(compound * n) / F.sum("n")).alias("mean_compound"),
        F.sum(F.when(compound >= 0.05, n).otherwise(0)).alias("positive"),
        F.sum(F.when(compound <= -0.05, n).otherwise(0)).alias("negative"),
    )
    score = finish_score((F.col("mean_compound") + 1) / 2 * 100)
    return g.select(
        ORG,
        F.lit(True).alias("available"),
        score.alias("score"),
        label_for(score).alias("label"),
        F.col("positive").cast("bigint"),
        (F.col("sample_count") - F.col("positive") - F.col("negative")).cast("bigint").alias("neutral"),
        F.col("negative").cast("bigint"),
        F.col("sample_count").cast("bigint"),
        F.round("mean_compound", 4).alias("mean_compound"),
    )


def sentiment_summary(live: DataFrame) -> DataFrame:
    """One verdict per tenant: ratings if any is numeric, else feedback text, else unavailable."""
    tenants = live.select(ORG).distinct()
    rating = rating_sentiment(live).select(
        ORG, F.col("available").alias("r_av"), F.col("score").alias("r_score"), F.col("label").alias("r_label"),
        F.col("sample_count").alias("r_n"), F.lit(True).alias("r_has"),
    )
    text = text_sentiment(live).select(
        ORG, F.col("score").alias("t_score"), F.col("label").alias("t_label"), F.col("sample_count").alias("t_n"),
        F.lit(True).alias("t_has"),
    )
    j = tenants.join(rating, ORG, "left").join(text, ORG, "left")
    has_r = F.col("r_has").isNotNull()
    has_t = F.col("t_has").isNotNull()
    return j.select(
        ORG,
        F.when(has_r, F.col("r_av")).when(has_t, F.lit(True)).otherwise(F.lit(False)).alias("available"),
        F.when(has_r, "rating").when(has_t, "text").alias("method"),
        F.when(has_r, "Rating").when(has_t, "Feedback").alias("source_column"),
        F.when(has_r, F.col("r_score")).when(has_t, F.col("t_score")).alias("score"),
        F.when(has_r, F.col("r_label")).when(has_t, F.col("t_label")).alias("label"),
        F.when(has_r, F.col("r_n")).when(has_t, F.col("t_n")).otherwise(F.lit(0)).cast("bigint").alias("sample_count"),
    )
