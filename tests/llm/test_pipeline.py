"""All stages of the corpus pipeline in a row, over a small folder with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_over_odd_rows(spark, scratch_dir):
    # Sentences made up for this test, in two languages.
    rng = random.Random(6)
    words = {"en": "the and of with water house small green under river".split(), "de": "der und nicht über Wasser Haus klein grün unter Fluss".split()}
    text = lambda lang: " ".join(f"{rng.choice(words[lang])}{rng.choice(['', 's', 'e'])}" for _ in range(60))
    rows = [(i, text(lang), lang, f"site{i % 3}", i) for i in range(120) for lang in ("en" if i % 2 else "de",)]
    copy = rows[0][1]
    rows += [(200, copy, "de", "site1", 1), (None, text("en"), "en", None, None), (1, rows[1][1], "en", "site1", 1), (201, None, "en", "a", 0), (202, "12 !", "en", "a", 0)]
    shape = "doc_id long, text string, lang string, source string, kept int"
    docs = spark.createDataFrame(rows, shape)
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), shape)
        seen.append([r.doc_id for r in docs.collect()])
        assert docs.columns == ["doc_id", "text", "lang", "source", "kept"]
    assert len(seen[0]) == 123 and 201 not in seen[0] and 202 not in seen[0]
    assert 200 not in seen[2] and seen[2].count(1) == 1 and None in seen[2] and len(seen[2]) == 121
    assert None in seen[3]


def test_empty_table(spark, scratch_dir):
    shape = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], shape).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
