"""Sentiment of feedback texts: the rules, phrases of rated lines, and a lexicon learned from them.

All feedback texts and ratings here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bizlens.operators import feedback, sentiment

LINES = "organization_id string, import_id string, line_no int, Rating string, Feedback string"


def score(spark, text):
    texts = spark.createDataFrame([(text,)], "t string")
    return sentiment.text_scores(texts, ["t"]).first().compound


def test_rules_by_hand(spark):
    normal = lambda s: s / (s * s + 15) ** 0.5
    assert score(spark, "good") == pytest.approx(normal(1.9))
    assert score(spark, "very good") == pytest.approx(normal(1.9 + 0.293))
    assert score(spark, "not good") == pytest.approx(normal(1.9 * -0.74))
    assert score(spark, "Good!") == pytest.approx(normal(1.9 + 0.292))
    assert score(spark, "good but slow") == pytest.approx(normal(1.9 * 0.5 - 1.2 * 1.5))
    assert score(spark, "as described") == 0


def test_repeated_texts_count_each_time(spark):
    live = spark.createDataFrame([("t", "f", i, None, x) for i, x in enumerate(["good", "good", "good", "bad", " ", None, "parcel"])], LINES)
    found = sentiment.text_sentiment(live).first()
    assert (found.sample_count, found.positive, found.neutral, found.negative) == (5, 3, 1, 1)
    assert found.mean_compound == pytest.approx((3 * score(spark, "good") + score(spark, "bad")) / 5, abs=1e-4)


def test_phrases_and_scores_by_file(spark):
    rows = [
        ("t", "five", 1, "5", "Great, GREAT fit"), ("t", "five", 2, "1", "don't fit"), ("t", "five", 3, "n/a", "fit"), ("t", "five", 4, "3", "!!"),
        ("t", "ten", 1, "10", "fit"), ("t", "ten", 2, "0", None), ("t", "wide", 1, "20", "Çok iyi"), ("t", "wide", 2, "70", None), ("t", "flat", 1, "99", "fit"),
    ]
    found = {r.phrase: (r.lines, r.mean_score, r.tenant_score) for r in feedback.feedback_drivers(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {
        "great": (1, 100, 50), "great great": (1, 100, 50), "great fit": (1, 100, 50), "fit": (3, pytest.approx(200 / 3), 50),
        "don't": (1, 0, 50), "don't fit": (1, 0, 50), "çok": (1, 0, 50), "iyi": (1, 0, 50), "çok iyi": (1, 0, 50),
    }


def test_learned_values_agree_with_held_out_ratings(spark, scratch_dir):
    """Words of a language that the built-in values don't know; `hic iyi` turns a good word round."""
    rng = random.Random(3)
    good, bad, plain = ["iyi", "harika", "hizli"], ["kotu", "bozuk", "hic iyi"], ["paket", "geldi", "siparis", "bugun"]
    rows = []
    for i in range(3000):
        liked = rng.random() < 0.5
        words = rng.sample(plain, 2) + [rng.choice(good if liked else bad)]
        rating = rng.choice([4, 5] if liked else [1, 2]) if rng.random() < 0.95 else rng.randint(1, 5)
        rows.append(("t", "f", i, str(rating), " ".join(words)))
    lines = spark.createDataFrame(rows, LINES)
    lexicon = feedback.learn_lexicon(feedback.rated_feedback(lines.where("line_no < 2000")))
    lexicon.write.parquet(scratch_dir + "/lexicon")
    kept = spark.read.parquet(scratch_dir + "/lexicon")
    values = {r.word: r.base for r in kept.collect()}
    assert values["harika"] > 0 > values["hic iyi"]
    # Half of all lines with this word praise, half complain: only its pairs tell.
    assert "iyi" not in values and "paket" not in values
    held_out = lines.where("line_no >= 2000 and Rating <> 3").select("line_no", "Rating", F.col("Feedback").alias("t"))
    scored = sentiment.text_scores(held_out, ["line_no", "Rating"], lexicon=kept)
    agree = scored.agg(F.avg(((F.col("compound") > 0) == (F.col("Rating") > 3)).cast("int"))).first()[0]
    assert agree > 0.9


def test_no_rated_feedback_gives_an_empty_lexicon(spark):
    none = feedback.rated_feedback(spark.createDataFrame([], LINES))
    assert feedback.learn_lexicon(none).count() == 0
