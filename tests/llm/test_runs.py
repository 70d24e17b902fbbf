"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bizlens.llm import runs


def every_run(words, least, repeats):
    found, taken = [], set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, repeats * period):
                    if not any(period % p == 0 and s <= start and i <= e for s, e, p in taken):
                        found.append((start, i - start, period))
                        taken.add((start, i, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_texts():
    # Word salad made up for this test, with stretches that repeat.
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\tb\n" * 40, "a b c " * 30, "x " * 30 + "y " * 30]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
            words += (unit * 30)[: rng.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least, repeats", [(24, 3), (10, 2), (9, 4)])
def test_runs_equal_a_search_of_every_period(spark, least, repeats):
    texts = some_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {r.doc_id: r for r in runs.repeating_runs(table, least, repeats).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        wanted = every_run(words, least, repeats)
        assert [tuple(r) for r in found[i].runs] == wanted
        gone = {k for start, length, period in wanted for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_summary(spark):
    rows = [(1, "a b " * 20 + "c " * 24), (2, "a b c"), (None, "a b c " * 8), (1, None)]
    found = runs.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found if r.n_runs)
    assert got == [(0, 1, 0, 24, 3, 8000), (1, 2, 40, 24, 1, 24000)] and len(found) == 4
    assert runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text(spark):
    # One made-up text of about 9 MB whose second half repeats a thousand words.
    text = " ".join(f"w{i}" for i in range(600_000)) + " " + " ".join(f"v{i}" for i in range(1000))
    text += (" " + " ".join(f"v{i}" for i in range(1000))) * 599
    found = runs.repeating_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(600_000, 600_000, 1000)] and len(found.collapsed.split()) == 601_000
