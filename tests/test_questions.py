"""Questions of the chat log: what they ask for, and answers from the file they refer to."""

from __future__ import annotations

from pyspark.sql import functions as F

from bizlens.catalog import Tables
from bizlens.operators import flat, sentiment
from bizlens.plans import assistant


def test_sentiment_of_the_file_in_question(spark, sf001):
    t = Tables(spark, sf001)
    found = assistant.message_answers(spark, sf001).where("metric = 'sentiment' and import_id is not null").collect()
    assert found
    one = found[0]
    lines = flat.live_flat_rows(t.sales_uploads, t.dataset_imports).where(F.col("import_id") == one.import_id)
    verdict = sentiment.sentiment_summary(lines).first()
    assert one.value == " ".join(str(x) for x in (verdict.score, verdict.label) if x is not None)
