"""Find passages of a benchmark in training documents with a positional inverted index.

The index is kept in shards of about a million words. A shard holds, for each of its
words, the ascending places where it stands. A phrase is looked up from its rarest word:
the places of that word, less its offset in the phrase, are intersected with those of the
next rarest word, and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.batches import Numbers, bound_batches, pieces
from bizlens.session import pin

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
WINDOW = 10
SLACK = 3
SHARD_WORDS = 1 << 20
# Parts of one long text repeat this many words, so that phrases up to that length lie within one part.
REACH = 64
CANDIDATES = 1 << 20

PART = "struct<row_no: long, doc_id: long, place: long, start: int, words: int, fresh: int>"
INDEX = f"parts array<{PART}>, terms binary, counts binary, places binary"
MATCH = "row_no long, doc_id long, item_id long, start long, stop long, exact boolean"


class Shard:
    """Words of some documents on their way into the index."""

    def __init__(self) -> None:
        self.numbers, self.words, self.parts, self.size = Numbers(), [], [], 0

    def add(self, row_no: int, doc_id: int | None, place: int, words: list[bytes], fresh: int) -> None:
        self.parts.append((row_no, doc_id, place, self.size, len(words), fresh))
        self.words.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def batch(self) -> pa.RecordBatch:
        keys = (np.concatenate(self.words) << 32) | np.arange(self.size)
        keys.sort()
        counts = np.bincount(keys >> 32, minlength=len(self.numbers)).astype(np.int32)
        names = ["row_no", "doc_id", "place", "start", "words", "fresh"]
        kinds = [pa.int64()] * 3 + [pa.int32()] * 3
        parts = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*self.parts), kinds)], names)
        row = [pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts)]
        row += [pa.array([x], pa.binary()) for x in (b" ".join(self.numbers), counts.tobytes(), keys.astype(np.int32).tobytes())]
        return pa.RecordBatch.from_arrays(row, ["parts", "terms", "counts", "places"])


def list_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = Shard()
    for batch in batches:
        for row_no, doc_id, text in zip(*(batch[x] for x in ("row_no", "doc_id", "text"))):
            place, before = 0, []
            for piece in pieces((text.as_py() or "").encode(), GAP):
                words = WORD.findall(piece.lower())
                shard.add(row_no.as_py(), doc_id.as_py(), place - len(before), before + words, len(words))
                place, before = place + len(words), (before + words)[1 - REACH :]
                if shard.size >= SHARD_WORDS:
                    yield shard.batch()
                    shard = Shard()
    if shard.parts:
        yield shard.batch()


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of `docs` (doc_id, text), a row for each shard.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A to Z count as
    a to z. A null text has no words. Every row is indexed by itself, rows without an id or with
    a repeated one too. Texts of any length are read piece by piece. The index can be written
    and searched again.
    """
    bound_batches(docs.sparkSession)
    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(list_postings, INDEX)


def phrase_windows(items: list[dict], length: int) -> dict[tuple[bytes, ...], set[int]]:
    """Each stretch of `length` words of the items, and who has it; a shorter item is one stretch."""
    found: dict[tuple[bytes, ...], set[int]] = {}
    for item in items:
        words = WORD.findall((item["text"] or "").encode().lower())
        for i in range(max(len(words) - length, 0) + 1 if words else 0):
            found.setdefault(tuple(words[i : i + length]), set()).add(item["item_id"])
    return found


def occurrences(terms: np.ndarray, counts: np.ndarray, keys: np.ndarray, slack: int) -> Iterator[np.ndarray]:
    """Where the phrases in the rows of `terms` occur: phrase, first and last place.

    `keys` are the postings in order, each a word number and a place in one integer. Words of
    a phrase stand in order, with up to `slack` others among them; of the occurrences around
    one place of the rarest word the tightest is given.
    """
    ends = np.cumsum(counts)
    order = np.argsort(counts[terms], 1, kind="stable")
    length, rarest = terms.shape[1], np.take_along_axis(terms, order[:, :1], 1)[:, 0]
    total = np.cumsum(counts[rarest])
    for block in np.split(np.arange(len(terms)), np.flatnonzero(np.diff(total // CANDIDATES)) + 1):
        each = counts[rarest[block]]
        phrase = np.repeat(block, each)
        nth = np.arange(len(phrase)) - np.repeat(np.cumsum(each) - each, each)
        place = keys[(ends - counts)[rarest[phrase]] + nth] & 0xFFFFFFFF
        anchor = order[phrase, 0]
        for rank in range(1, length):
            offset = order[phrase, rank]
            shift = offset - anchor
            lowest = np.maximum(place + shift - np.where(shift < 0, slack, 0), 0)
            word = terms[phrase, offset] << 32
            at = np.searchsorted(keys, word | lowest)
            near = keys[np.minimum(at, len(keys) - 1)] - word - lowest
            fits = (near >= 0) & (near <= slack) & (at < len(keys))
            phrase, place, anchor = phrase[fits], place[fits], anchor[fits]
        first, last = place.copy(), place.copy()
        for step in range(1, length if slack else 0):
            for edge, offset in ((last, anchor + step), (first, anchor - step)):
                inside = np.flatnonzero((offset >= 0) & (offset < length) & (edge >= 0))
                word = terms[phrase[inside], offset[inside]] << 32
                if edge is last:
                    at = np.searchsorted(keys, word | edge[inside], "right")
                else:
                    at = np.searchsorted(keys, word | edge[inside]) - 1
                there = keys[np.clip(at, 0, len(keys) - 1)]
                ok = (at >= 0) & (at < len(keys)) & (there >> 32 == word >> 32)
                edge[inside] = np.where(ok, there & 0xFFFFFFFF, -1)
        if not slack:
            first, last = place - anchor, place - anchor + length - 1
        fits = (first >= 0) & (last >= 0) & (last - first < length + slack)
        yield np.stack([phrase, first, last])[:, fits]


def search_shard(row: dict, items: list[dict], window: int, slack: int) -> Iterator[tuple]:
    """Matches of the items in one shard, neighbouring ones of the same kind joined."""
    numbers = {word: i for i, word in enumerate(row["terms"].split(b" "))}
    counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
    keys = np.repeat(np.arange(len(counts)) << 32, counts) | np.frombuffer(row["places"], np.int32)
    starts = np.array([part["start"] for part in row["parts"]])
    known: dict[int, tuple[list, list]] = {}
    for words, owners in phrase_windows(items, window).items():
        if all(word in numbers for word in words):
            terms, who = known.setdefault(len(words), ([], []))
            terms.append([numbers[word] for word in words])
            who.append(owners)
    spans: dict[tuple, list[list[int]]] = {}
    for length, (terms, who) in known.items():
        for found in occurrences(np.array(terms), counts, keys, slack):
            part = np.searchsorted(starts, found[1], "right") - 1
            inside = part == np.searchsorted(starts, found[2], "right") - 1
            rows = np.vstack([part, found])[:, inside]
            for at, phrase, first, last in rows[:, np.lexsort((rows[2], rows[0]))].T.tolist():
                for item in who[phrase]:
                    held = spans.setdefault((at, item, last - first < length), [[first, first]])
                    if first <= held[-1][1]:
                        held[-1][1] = max(held[-1][1], last + 1)
                    else:
                        held.append([first, last + 1])
    for (at, item, exact), held in spans.items():
        part = row["parts"][at]
        shift = part["place"] - part["start"]
        for first, stop in held:
            yield part["row_no"], part["doc_id"], item, first + shift, stop + shift, exact


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Matches of `items` (item_id, text) in the documents of an index, as runs of words.

    An item matches where `window` of its words in a row occur; an item with fewer words must
    occur whole. `exact` matches are such stretches word for word. The others hold the same words in
    the same order with up to `slack` more among them. Items are compared in blocks, each with
    every shard. Items without an id or without words match nothing.

    Returns row_no, doc_id, item_id, start and stop (word numbers), exact. A run may be given
    twice or in overlapping parts.
    """
    if window + slack > REACH:
        raise ValueError(f"window and slack must not exceed {REACH} words together")
    bound_batches(index.sparkSession)
    wanted = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(size // (4 << 20) + 1))
    blocks = wanted.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item_id", "text")).alias("items")).drop("block")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 5 + [pa.bool_()]
        names = ["row_no", "doc_id", "item_id", "start", "stop", "exact"]
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                found = list(search_shard(row, row["items"], window, slack))
                columns = zip(*found) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

    return index.crossJoin(blocks).mapInArrow(find, MATCH)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """How much of each document of `docs` stands in an item of `items`.

    Returns doc_id, n_words, n_hit (words inside an exact match), spans (the exact matches as
    start and stop), items (the ids of their items) and near_items (ids of items that match
    only with words put in between). Every row of `docs` gives one row. See `build_index` and
    `search` for nulls, repeated ids and long texts.
    """
    index = pin(build_index(docs))
    totals = index.select(F.inline("parts")).groupBy("row_no").agg(F.first("doc_id").alias("doc_id"), F.sum("fresh").alias("n_words"))
    exact = lambda value, wanted: F.array_sort(F.collect_set(F.when(F.col("exact") == wanted, value)))
    matches = search(index, items, window, slack).groupBy("row_no").agg(
        exact(F.struct("start", "stop"), True).alias("spans"),
        exact(F.col("item_id"), True).alias("items"),
        exact(F.col("item_id"), False).alias("near"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("seen")),
        lambda done, x: F.struct(
            (done["hit"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], done["seen"]))).alias("hit"),
            F.greatest(done["seen"], x["stop"]).alias("seen"),
        ),
        lambda done: done["hit"],
    )
    none = F.array().cast("array<long>")
    return totals.join(matches, "row_no", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start: long, stop: long>>")).alias("spans"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
