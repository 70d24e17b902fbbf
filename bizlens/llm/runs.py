"""Find stretches of a text that repeat the same words over and over, and collapse them."""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.batches import Numbers, bound_batches, pieces

LEAST_WORDS = 24
REPEATS = 3
BATCH_WORDS = 1 << 20
SPACE = re.compile(rb"[\t-\r ]")
MIX = np.uint64(0x9E3779B97F4A7C15)

RUN = "struct<start: long, length: long, period: long>"
FOUND = f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"


def shared_floor(least_words: int, repeats: int) -> int:
    """The fewest words that the first two periods of a run have in common with what follows."""
    return -(-least_words * (repeats - 1) // repeats)


def repeated_texts(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the texts in which some `width` words in a row have the hash of others."""
    hashes, size = (words.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while size < width:
        step = min(size, width - size)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * MIX + hashes[step:]
        size += step
    inside = owner[: len(hashes)] == owner[width - 1 :][: len(hashes)]
    hashes = (hashes + owner[: len(hashes)].astype(np.uint64)) * MIX
    ordered = np.sort(hashes[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.unique(owner[: len(hashes)][inside & np.isin(hashes, twice)]) if len(twice) else owner[:0]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by doubling the compared length.

    A rank is the place where a class of equal beginnings starts; only classes that still
    have several members are sorted again.
    """
    n, size = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    fresh = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.repeat(fresh, np.diff(fresh, append=n))
    rank[n] = -1
    open_at = np.arange(n)
    while True:
        held = rank[order[open_at]]
        several = (held == np.append(held[1:], -1)) | (held == np.append(-1, held[:-1]))
        open_at, held = open_at[several], held[several]
        if not len(open_at):
            return order
        keys = (held << 32) + rank[np.minimum(order[open_at] + size, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        order[open_at], keys = order[open_at][by_key], keys[by_key]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        rank[order[open_at]] = np.repeat(open_at[starts], np.diff(starts, append=len(keys)))
        size *= 2


def shared_lengths(symbols: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, how many symbols it begins with in common with the one before."""
    n, common = len(symbols), 0
    before, shared = [-1] * n, [0] * n
    for i in range(1, n):
        before[order[i]] = order[i - 1]
    for i, j in enumerate(before):
        if j < 0:
            common = 0
            continue
        most = n - max(i, j)
        while common < most and symbols[i + common] == symbols[j + common]:
            common += 1
        shared[i] = common
        common -= common > 0
    return [shared[i] for i in order]


def find_runs(symbols: np.ndarray, least_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """All runs as start, length and smallest period, in no order.

    Suffixes that begin alike are united from the longest common beginning down. Each class
    keeps its places in order. Where a union makes two places neighbours that are no further
    apart than what they have in common, they lie in a run with that distance as its smallest
    period; the pair that can't be moved left is the run's first.
    """
    order = suffix_order(symbols)
    text, places = symbols.tolist(), order.tolist()
    shared = np.array(shared_lengths(text, places))
    ties = np.flatnonzero(shared >= shared_floor(least_words, repeats))
    parent, members, found = {}, {}, []

    def root(place: int) -> int:
        while (above := parent.get(place, place)) != place:
            parent[place] = place = parent.get(above, above)
        return place

    def meet(first: int, second: int, common: int) -> None:
        period = second - first
        if period <= common and common + period >= max(least_words, repeats * period):
            if first == 0 or text[first - 1] != text[second - 1]:
                found.append((first, common + period, period))

    for tie, common in zip(*(x[np.argsort(-shared[ties], kind="stable")].tolist() for x in (ties, shared[ties]))):
        a, b = root(places[tie - 1]), root(places[tie])
        few, many = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(few) > len(many):
            few, many, a, b = many, few, b, a
        for i, place in enumerate(few):
            at = bisect(many, place)
            if at and (i == 0 or few[i - 1] < many[at - 1]):
                meet(many[at - 1], place, common)
            if at < len(many) and (i + 1 == len(few) or few[i + 1] > many[at]):
                meet(place, many[at], common)
        for place in few:
            insort(many, place)
        parent[a], members[b] = b, many
    return found


def without_repeats(text: bytes, n_words: int, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, less what follows the first period of each run."""
    kept, parts, place = np.ones(n_words, bool), [], 0
    for start, length, period in runs:
        kept[start + period : start + length] = False
    for piece in pieces(text, SPACE):
        words = piece.split()
        parts += compress(words, kept[place : place + len(words)].tolist())
        place += len(words)
    return b" ".join(parts)


def runs_of_texts(texts: list[bytes], words: list[np.ndarray], least_words: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period. Only texts that repeat themselves are looked into."""
    joined, sizes = np.concatenate(words), [len(x) for x in words]
    width, runs = shared_floor(least_words, repeats), [[] for _ in texts]
    if len(joined) < width:
        return runs
    some = repeated_texts(joined, np.repeat(np.arange(len(texts)), sizes), width).tolist()
    if some:
        # The same word gets another number in each text, so that nothing in common crosses texts.
        symbols = np.concatenate([words[i] + (i << 32) for i in some])
        starts = np.cumsum([0, *(sizes[i] for i in some)])
        for start, length, period in find_runs(np.unique(symbols, return_inverse=True)[1], least_words, repeats):
            at = int(np.searchsorted(starts, start, "right")) - 1
            runs[some[at]].append((start - int(starts[at]), length, period))
    return [sorted(x, key=lambda run: (run[0], run[2])) for x in runs]


def repeating_runs(docs: DataFrame, least_words: int = LEAST_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Runs of each document of `docs` (doc_id, text), and its text with each run cut to one period.

    A run is a stretch of words in which words `period` apart are the same, with the smallest
    such period, that can't be extended on either side. It has `least_words` words or more and
    holds its period at least `repeats` times (2 or more). Words are what white space of ASCII
    parts; a null text has none. Every row gives one row, whatever its id.

    Returns doc_id, n_words, runs (start, length, period; in words), collapsed (the words left,
    joined by one space). A text is held whole by the task that reads it, with some 100 bytes for each
    word if it repeats itself.
    """
    if repeats < 2:
        raise ValueError("a run must hold its period at least twice")
    bound_batches(docs.sparkSession)

    def found(ids: list, texts: list[bytes], words: list[np.ndarray]) -> pa.RecordBatch:
        runs = runs_of_texts(texts, words, least_words, repeats)
        left = [without_repeats(text, len(x), own) if own else text for text, x, own in zip(texts, words, runs)]
        named = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        columns = [pa.array(ids, pa.int64()), pa.array(list(map(len, words)), pa.int64()), pa.array(named, kind), pa.array(left, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, words, numbers, size = [], [], [], Numbers(), 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts, own = [], [np.empty(0, np.int64)]
                for piece in pieces((text.as_py() or "").encode(), SPACE):
                    if split := piece.split():
                        parts.append(b" ".join(split))
                        own.append(np.fromiter(map(numbers.__getitem__, split), np.int64, len(split)))
                ids.append(doc_id)
                texts.append(b" ".join(parts))
                words.append(np.concatenate(own))
                size += len(words[-1])
                if size >= BATCH_WORDS:
                    yield found(ids, texts, words)
                    ids, texts, words, numbers, size = [], [], [], Numbers(), 0
            if ids:
                yield found(ids, texts, words)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, FOUND)


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the one that repeats most, and digests of all runs and of what is left.

    The run that repeats most is the first of those with the greatest length over period.
    """
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    top = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))
    found = repeating_runs(docs).withColumn("top", top)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
