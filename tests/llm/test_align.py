"""Token alignment against a plain comparison of byte ranges, with the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bizlens.llm import align, bpe


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (align.BYTE_FILE, align.PIECE_FILE)]


def texts():
    # Texts made up for this test; some can't be spelt by both vocabularies.
    rng = random.Random(3)
    words = ["the", "Überraschung", "straße", "naïve", "token", "1234567", "\n", "  ", "don't", "日本", "\U0001f600", "<|endoftext|>", "<s>", "aaaaaaaaaaa", "-----"]
    return [None, "", " ", "a", "has ▁ mark", "x" * 5000, "nul \0 byte", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60))]


def spans(tokens):
    ends = np.cumsum([len(x) for x in tokens]).tolist()
    return list(zip([0, *ends], ends))


def compare(rows, files):
    """Tokens, groups and links of each text by comparing all byte ranges."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = {x: i for i, x in enumerate(bpe.byte_letters())}
    found = []
    for text in rows:
        text = text or ""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a = [bytes(letters[x] for x in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((0, 0, [], ""))
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(x, y) for x, (i, j) in zip(a, spans_a) for y, (k, l) in zip(b, spans_b) if i < l and k < j]
        cuts = sorted({j for _, j in spans_a} & {j for _, j in spans_b})
        part = lambda ids, held, low, high: ",".join(str(x) for x, (i, j) in zip(ids, held) if low <= i and j <= high)
        groups = ";".join(f"{part(a, spans_a, i, j)}|{part(b, spans_b, i, j)}" for i, j in zip([0, *cuts], cuts))
        found.append((len(a), len(b), links, groups))
    return found


def test_alignment_equals_a_comparison_of_all_ranges(spark, files):
    rows = texts()
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("groups", F.lit("clash")).repartition(5)
    wanted = compare(rows, files)
    counts = Counter(pair for _, _, links, _ in wanted for pair in set(links))
    highest = {}
    for (a, _), count in counts.items():
        highest[a] = max(highest.get(a, 0), count)
    found = {r.doc_id: r for r in align.align_documents(table, *files).collect()}
    assert len(found) == len(rows) and sum(bool(x[0]) for x in wanted) > 50
    for i, (n_a, n_b, links, groups) in enumerate(wanted):
        row = found[i]
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, groups.count("|")), rows[i]
        assert (row.n_links, row.n_best) == (len(links), sum(counts[x] == highest[x[0]] for x in links))
        assert row.count_sum == sum(counts[x] for x in links)


def test_odd_rows(spark, files):
    rows = [(None, "some text"), (1, "some text"), (1, "some text"), (2, None)]
    found = align.align_documents(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    assert sorted((r.doc_id or 0, r.count_sum // max(r.n_links, 1)) for r in found) == [(0, 3), (1, 3), (1, 3), (2, 0)]
    assert align.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_fragments_of_long_texts(files, monkeypatch):
    encoders = align.ByteTokens(open(files[0], encoding="utf-8").read()), align.PieceTokens(open(files[1], "rb").read())
    for text in filter(None, texts()):
        whole = align.encode_both(text, *encoders)
        with monkeypatch.context() as patch:
            patch.setattr(align, "FRAGMENT", 5)
            cut = align.encode_both(text, *encoders)
        assert all((x == y).all() and len(x) == len(y) for x, y in zip(whole, cut))


def test_cuts_of_any_ends():
    rng = np.random.default_rng(2)
    for _ in range(300):
        last = rng.integers(1, 60)
        a, b = (np.unique(np.append(rng.integers(1, last + 1, rng.integers(0, 30)), last)) for _ in range(2))
        cuts = align.shared_cuts(a, b)
        assert (a[cuts[0]] == np.intersect1d(a, b)).all() and (b[cuts[1]] == np.intersect1d(a, b)).all()
