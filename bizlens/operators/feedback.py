"""What customers' own words are worth: phrases of rated feedback, and a lexicon learned from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import parse_number, strip_ws
from bizlens.operators.flat import ORG
from bizlens.session import pin

# Letters of any script with their marks, digits and apostrophes.
WORD = r"[\p{L}\p{M}\p{Nd}']+"


def phrases(text: Column) -> Column:
    """The different words of a text and its pairs of neighbouring words, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.filter(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    return F.array_distinct(F.concat(words, pairs))


def rated_feedback(live: DataFrame) -> DataFrame:
    """Lines with a numeric rating and words: organization_id, import_id, line_no, score, phrases.

    Ratings become scores from 0 to 100 by the scale of their own file: 1 to 5, 0 to 10, or
    else its smallest to its largest rating. Files with one constant rating off both scales
    are left out.
    """
    rated = live.select(ORG, "import_id", "line_no", parse_number(strip_ws("Rating")).alias("rating"), "Feedback").where("rating is not null")
    # Read twice: for the scales, which count lines without feedback too, and for the words.
    rated = pin(rated)
    scales = rated.groupBy("import_id").agg(F.min("rating").alias("low"), F.max("rating").alias("high"))
    r, low, high = F.col("rating"), F.col("low"), F.col("high")
    score = (
        F.when((low >= 1) & (high <= 5), (r - 1) / 4 * 100)
        .when((low >= 0) & (high <= 10), r * 10)
        .when(high > low, (r - low) / (high - low) * 100)
    )
    found = rated.where(F.col("Feedback").isNotNull()).join(scales, "import_id")
    found = found.select(ORG, "import_id", "line_no", score.alias("score"), phrases(F.col("Feedback")).alias("phrases"))
    return found.where(F.col("score").isNotNull() & (F.size("phrases") > 0))


def feedback_drivers(live: DataFrame) -> DataFrame:
    """Mean score of the lines that hold each phrase, beside the mean of all the tenant's lines."""
    lines = rated_feedback(live)
    tenants = lines.groupBy(ORG).agg(F.avg("score").alias("tenant_score"))
    found = lines.select(ORG, "score", F.explode("phrases").alias("phrase")).groupBy(ORG, "phrase")
    return (
        found.agg(F.count(F.lit(1)).alias("lines"), F.avg("score").alias("mean_score"))
        .join(tenants, ORG)
        .select(ORG, "phrase", "lines", "mean_score", "tenant_score")
    )


def learn_lexicon(rated: DataFrame, min_lines: int = 20, certainty: float = 3.0) -> DataFrame:
    """Word values from rated feedback as a table (word, base), for `sentiment.text_sentiment`.

    `rated` is the result of `rated_feedback`. A word or pair of words enters if at least
    `min_lines` lines hold it and their mean score is `certainty` standard errors or more
    away from the mean of all lines. Its value is that distance, scaled to -4 to 4.
    """
    overall = rated.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    found = rated.select("score", F.explode("phrases").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("own"))
    apart = F.col("own") - F.col("mean")
    telling = (F.col("n") >= min_lines) & (F.abs(apart) * F.sqrt("n") >= certainty * F.col("spread")) & (apart != 0)
    # `overall` is a single row.
    return found.crossJoin(F.broadcast(overall)).where(telling).select("word", (apart / 25).alias("base"))
