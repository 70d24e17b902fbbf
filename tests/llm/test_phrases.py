"""The positional index against a plain scan of the same words."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from bizlens.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, window):
    """Words hit and items found for each document, by comparing every stretch."""
    found = {}
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, wanted in items:
            wanted = words_of(wanted)
            size = min(window, len(wanted))
            stretches = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else ()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i : i + size]) in stretches:
                    hit.update(range(i, i + size))
                    ids.add(item_id)
        found[doc_id] = (len(words), len(hit), sorted(ids))
    return found


@pytest.fixture(scope="module")
def rows():
    # Random words made up for this test; some documents quote an item, in part or whole.
    rng = random.Random(7)
    text = lambda n, kinds: " ".join(f"W{rng.randrange(kinds)}" for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 25]), 40)) for i in range(30)] + [(50, None), (51, " - "), (52, "Été  straße"), (53, "w1 w1 w1 w1")]
    docs = [(i, text(rng.randrange(60), 40)) for i in range(60)]
    docs += [(100 + i, f"{text(20, 9)}, {items[i][1]}!\n{text(20, 9)}") for i in range(30)]
    docs += [(200, None), (201, ""), (202, "x été STRASSE été  straße"), (203, "w1 " * 9), (204, items[0][1])]
    return docs, items


def test_matches_equal_a_scan(spark, rows):
    docs, items = rows
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash"))
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for window in (10, 4):
        found = phrases.find_contamination(table, wanted, window).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == scan(docs, items, window)
    assert phrases.find_contamination(table.limit(0), wanted).count() == 0
    assert all(r.n_hit == 0 for r in phrases.find_contamination(table, wanted.limit(0)).collect())


def test_words_put_in_between(spark):
    quoted = "one two three four five six seven eight nine ten"
    docs = [(1, quoted), (2, quoted.replace("five", "five or so")), (3, quoted.replace("five", "five a b c d")), (4, quoted.replace("two three", "three two")),
            (None, quoted), (1, quoted)]
    found = phrases.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, quoted)], "item_id long, text string"))
    got = sorted((r.doc_id or 0, r.n_hit, r["items"], r.near_items) for r in found.collect())
    assert got == [(0, 10, [7], []), (1, 10, [7], []), (1, 10, [7], []), (2, 0, [], [7]), (3, 0, [], []), (4, 0, [], [])]


def test_long_text_is_read_in_pieces(spark):
    # About 12 MB of one made-up text, with an item across the places where it may be cut.
    item = " ".join(f"rare{i}" for i in range(12))
    filler = "some filler words " * 1000
    text = "".join(f"{filler}{item} " if i % 50 == 0 else filler for i in range(650))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = phrases.find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert found.n_words == len(text.split()) and found.n_hit == 13 * 12
    assert [s.start for s in found.spans][:2] == [3000, 3000 * 51 + 12]
