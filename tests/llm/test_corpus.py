"""The corpus operators on small rows, odd ones included, against brute force or exact libraries."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import time

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from plans import fixed_plans
from bizlens.llm import (
    bpe, components, exact_dedup, language, licenses, line_dedup, mixing, repeats, sharding, shingle_join, vectors,
)

# Texts made up for these tests.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("word30", "other")), (4, None), (5, ""), (6, "   "), (7, "single"),
    (8, "one\ntwo\n\none"), (9, "Released under the MIT License.\n" + BASE), (10, "x" * 30_000), (11, "été \U0001f600 <|endoftext|>"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else "fr", None if i == 3 else "a", "clash") for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_exact_copies(docs):
    found = by_id(exact_dedup.mark_copies(docs))
    assert len(found) == len(TEXTS)
    assert found[1].keep_id == found[2].keep_id == 2 and not found[1].kept and found[2].kept
    assert found[4].keep_id == 5 and found[4].group_size == 2
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(docs):
    found = sharding.assign_shards(docs.union(docs), shards=4).collect()
    sizes = [sorted(r.slot for r in found if r.shard == shard) for shard in range(4)]
    assert sorted(map(len, sizes)) == [5, 5, 6, 6] and all(x == list(range(len(x))) for x in sizes)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_hypergeometric_mean():
    rng = np.random.default_rng(1)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 50) for _ in range(3000)]
    assert abs(np.mean(draws) - 15) < 0.2 and abs(np.var(draws) - 5.3) < 0.6


def test_encoding_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    found = by_id(bpe.encode_documents(docs, path))
    for i, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"en": ["the", "and", "of", "with"], "de": ["der", "und", "über", "nicht"]}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=30)), lang) for i in range(80) for lang in [rng.choice(["en", "de"])]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(100, None, None), (101, "123 !", "en")], known.schema)
    model = language.learn(known.where("doc_id < 60").union(odd))
    found = {r.doc_id: r.lang_pred for r in language.with_language(known.union(odd), model).select("row.doc_id", "guess.*").collect()}
    assert all(found[i] == lang for i, _, lang in rows if i >= 60) and found[100] == found[101] == "und"
    assert language.learn(known.limit(0)) is None


def test_language_decides_what_is_kept(spark, monkeypatch):
    rows = [(1, "a", "en", "de", 0.99, False), (2, "b", "en", "de", 0.7, False), (3, "c", None, "de", 0.7, False),
            (4, "d", "en", "en", 0.55, True), (5, None, "en", "und", 0.0, True)]
    shape = "doc_id long, text string, lang string, lang_pred string, score double, ambiguous boolean"
    guessed = lambda docs, model: docs.select(F.struct("doc_id", "text", "lang").alias("row"), F.struct("lang_pred", "score", "ambiguous").alias("guess"))
    monkeypatch.setattr(language, "learn", lambda labelled: None)
    monkeypatch.setattr(language, "with_language", guessed)
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, shape), "")
    assert {r.doc_id: r.lang for r in found.collect()} == {1: "de", 2: "en", 3: "de"}


def test_repeated_lines(docs):
    found = {r.row.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[1].row.text == BASE and found[2].row.text == "" and found[3].row.text == ""
    assert found[4].row.text is None and found[8].row.text == "one\ntwo\n" and found[8].n_removed == 1
    assert found[9].row.text == "Released under the MIT License." and found[9].row.kept == "clash"


def test_licences(docs):
    found = licenses.find_licenses(docs).collect()
    assert [(r.doc_id, r.line_no, r.license, r.dice) for r in found] == [(9, 0, "MIT", 1.0)]


def test_licences_over_several_lines(spark):
    # Notices as works carry them, set between lines made up for this test.
    mit, gpl = (dict(licenses.FULL_TEXTS)[name] for name in ("MIT", "GPL-3.0"))
    header = textwrap.fill(licenses.GNU_HEADER.format("General Public License", 2), 70, initial_indent="# ", subsequent_indent="# ")
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    inside = f"{BASE}. Released under the MIT License. {BASE}."
    rows = [(1, f"{BASE}\nCopyright 2020 Somebody\n\n{mit}\n{BASE}"), (2, f"{header}\n{BASE}"), (3, f"{BASE}\n{bsd}\n{BASE}"),
            (4, inside), (5, f"{inside}\n{inside}"), (6, gpl), (None, "Licensed under CC BY 4.0."), (7, bsd[:60])]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.line_no, r.license) for r in found) == [
        (0, 0, "CC-BY-4.0"), (1, 3, "MIT"), (2, 0, "GPL-2.0"), (3, 1, "BSD-3-Clause"), (4, 0, "MIT"), (5, 0, "MIT"), (5, 1, "MIT"),
        (6, 0, "GPL-3.0"),
    ]


def test_similar_documents(docs):
    found = by_id(shingle_join.join_similar(docs))
    assert {i for i, r in found.items() if r.class_id == 1} == {1, 2, 3, 9} and found[1].n_links == 3
    assert found[4].class_id == 4 and found[4].n_links == 0 and len(found) == len(TEXTS)


def test_linked_vectors(spark):
    near, nan, inf = [1.0, 0.1, 0.0], float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (3, near, 1), (4, near, 2), (5, None, 1), (6, [0.0] * 3, 1),
            (7, [1.0, None, 0.0], 1), (8, [nan, 1.0, 0.0], 1), (9, [inf, 0.0, 0.0], 1), (10, near, None), (11, near, 1)]
    found = by_id(vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")))
    assert [found[i].n_links for i in range(1, 12)] == [3, 3, 3, 0, 0, 0, 0, 0, 0, 0, 3]
    assert {i for i in found if found[i].component_id == 1} == {1, 2, 3, 11}


def test_links_between_vectors_equal_a_comparison_of_all(spark):
    # Random vectors, with planted pairs just above and below the limit.
    rng = np.random.default_rng(8)
    base, noise = rng.normal(size=(2, 1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise -= (noise * base).sum(1, keepdims=True) * base
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = np.where(np.arange(500) % 5 == 0, 0.925, rng.uniform(0.931, 0.95, 500))[:, None]
    near = cosine * base[:500] + np.sqrt(1 - cosine**2) * noise[:500]
    rows = np.vstack([base, near]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    wanted = (unit @ unit.T >= vectors.SIMILARITY).sum(1) - 1
    table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    found = by_id(vectors.link_vectors(table))
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= wanted).all() and links.sum() >= 0.95 * wanted.sum() and wanted.sum() == 800
    for size in (10**4, 10**6, 10**9):
        assert vectors.choose_hashes(size, 64, 0.93, 0.99)[1] == {10**4: 2, 10**6: 3, 10**9: 5}[size]


def test_components_of_a_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 100")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert all(found[i] == (1 if i <= 100 else 101) for i in range(1, 201))


def test_mixing(docs):
    found = mixing.sample_to_targets(docs).collect()
    assert len(found) == len(TEXTS) and all(0 <= r.probability <= 1 for r in found)
    assert mixing.sample_to_targets(docs.limit(0)).count() == 0


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randint(0, 2) for _ in range(rng.randint(0, 20))]
        assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_of_a_long_text_is_fast():
    # Made-up text: a common passage between random letters, as passages around an anchor have.
    rng = random.Random(5)
    text = b"".join(bytes(rng.choices(b"abcdefgh ", k=60)) + b"A passage that all of these texts hold. " for _ in range(3000))
    began = time.process_time()
    order = repeats.suffix_array(np.frombuffer(text, np.uint8))
    assert time.process_time() - began < 2.5e-6 * len(text)
    assert all(text[a : a + 200] <= text[b : b + 200] for a, b in zip(order, order[1:])) and len(set(order)) == len(text)


def test_removed_passages(docs):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in TEXTS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(c for c, out in zip(data, gone) if not out)
        assert (found[i].n_removed, found[i].kept_sha256) == (sum(gone), hashlib.sha256(kept).hexdigest())


def test_passages_around_a_common_line(spark, monkeypatch):
    # Made-up texts: two common lines, one shorter and one longer than a passage, with other text around them.
    rng = random.Random(4)
    noise = lambda: "".join(rng.choices("abcdefghij ", k=90))
    short, long = "The same short line stands in every one of these texts.", "A longer line that every third text holds. " * 3
    texts = [(i, noise() + (long if i % 3 == 0 else short) + noise()) for i in range(150)]
    whole = repeats.suffix_array

    def bounded(text):
        assert len(text) < 8000, "one task compares too many passages"
        return whole(text)

    cloudpickle.register_pickle_by_value(repeats)
    try:
        monkeypatch.setattr(repeats, "suffix_array", bounded)
        found = by_id(repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), task_passages=10))
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)
    seen = set()
    for i, text in texts:
        gone = bytearray(len(text))
        for start in range(len(text) - 99):
            window = text[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        assert found[i].kept == bytes(x for x, out in zip(text.encode(), gone) if not out)
    assert sum(r.n_removed > 0 for r in found.values()) >= 49


def test_texts_are_shuffled_once_to_remove_passages(docs):
    with fixed_plans(docs.sparkSession) as plan:
        shown = plan(repeats.remove_repeats(docs.repartition(3)))
    assert "ReusedExchange [doc_id" in shown
