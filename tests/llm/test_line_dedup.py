"""Line dedup against comparing every line with every earlier one."""

from __future__ import annotations

import random

from bizlens.llm import line_dedup


def one_edit(a, b):
    """Whether two word lists are equal but for one word replaced, added or left out."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_kept(docs, min_words):
    """Kept line numbers by document, by comparing all pairs of lines."""
    lines = [(i, n, line) for i, text in sorted(docs.items()) for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
    kept = {}
    for place, (i, n, line) in enumerate(lines):
        words = line.split(" ")
        earlier = [x for _, _, x in lines[:place]]
        near = len(words) >= min_words and any(one_edit(words, x.split(" ")) for x in earlier)
        if line not in earlier and not near:
            kept.setdefault(i, []).append(n)
    return kept


def test_equals_comparing_all_lines(spark):
    """Lines of few different words, made up so that many are an edit or two apart."""
    rng = random.Random(5)
    base = [[rng.choice("abc") * rng.randint(1, 2) for _ in range(n)] for n in (5, 6, 7, 8, 9, 12)]
    docs = {1: None, 2: "", 3: " \n\n  "}
    for i in range(4, 60):
        text = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                place = rng.randrange(len(words))
                words[place : place + rng.randint(0, 1)] = rng.choice([[], ["new"], ["a", "b"], ["c"]])
            text.append(" ".join(words))
        docs[i] = "\n".join(text)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: r.kept_lines for r in line_dedup.kept_lines(rows).collect()}
    assert found == plain_kept(docs, line_dedup.MIN_WORDS)


def test_earlier_line_lacks_a_word(spark):
    seven = "one two three four five six seven"
    docs = {1: seven, 2: seven + " eight", 3: "one two three four five six other"}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.kept_lines(rows).collect()} == {1, 3}
