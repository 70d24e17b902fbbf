"""Remove passages that also occur earlier in the corpus, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.cells import bit_words, cell_count, with_membership
from bizlens.session import pin, store

LENGTH = 100
SEED = 32
STEP = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order, by prefix doubling.

    Suffixes are sorted by their first few symbols. Those that still tie are sorted again by the
    ranks of what follows, which doubles the symbols compared each time.
    """
    n = len(text)
    symbols = np.asarray(text)
    rank = np.searchsorted(np.unique(symbols), symbols) + 1
    base, width = int(rank.max(initial=0)) + 1, 1
    # As many symbols as fit into one number are compared at once; 0 stands beyond the end.
    while width < n and base**2 < 1 << 63:
        rank = rank * base + np.append(rank[width:], np.zeros(width, np.int64))
        base, width = base**2, 2 * width
    order, slots, starts, key = np.arange(n), np.arange(n), np.arange(n), rank
    rank = np.zeros(n + 1, np.int64)
    while len(slots):
        ascending = np.argsort(key)
        starts, key = starts[ascending], key[ascending]
        order[slots] = starts
        first = np.append(True, key[1:] != key[:-1])
        rank[starts] = slots[np.flatnonzero(first)[np.cumsum(first) - 1]] + 1
        tied = ~(first & np.append(first[1:], True))
        slots, starts = slots[tied], starts[tied]
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + width, n)]
        width *= 2
    return order.tolist()


def stretches(text: bytes) -> np.ndarray:
    """Cut the windows of LENGTH bytes of a text into stretches around common anchors.

    A window's anchor is its SEED-byte string with the smallest hash, the leftmost on a tie,
    so equal windows have equal anchors at equal places. A row for each stretch of windows
    with one anchor: first start, number of windows, anchor hash, hash of the whole stretch.
    """
    count = len(text) - LENGTH + 1
    if count <= 0:
        return np.empty((4, 0), np.int64)
    letters = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.full(len(letters) + 1, STEP))
    inverse = np.multiply.accumulate(np.full(len(letters) + 1, np.uint64(pow(int(STEP), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers[:-1] * letters, dtype=np.uint64)])
    seeds = (sums[SEED:] - sums[:-SEED]) * inverse[: len(letters) - SEED + 1]
    seeds = (seeds ^ (seeds >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    seeds ^= seeds >> np.uint64(29)
    # The upper half of the hash decides, and on a tie the place, held in the lower half.
    places = np.arange(len(seeds), dtype=np.uint64)
    lowest, width, wanted = (seeds & np.uint64(0xFFFFFFFF00000000)) | places, 1, LENGTH - SEED + 1
    while width < wanted:
        shift = min(width, wanted - width)
        lowest = np.minimum(lowest[shift:], lowest[:-shift])
        width += shift
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    windows = np.diff(np.append(starts, count))
    whole = (sums[starts + windows + LENGTH - 1] - sums[starts]) * inverse[starts]
    whole = (whole + (at[starts] - starts).astype(np.uint64)) * STEP + windows.astype(np.uint64)
    return np.stack([starts, windows, seeds[at[starts]].view(np.int64), whole.view(np.int64)])


def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "windows", "anchor", "content"]
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            found = [stretches((text.as_py() or "").encode()) for text in part["text"]]
            ids = np.repeat(part["doc_id"].to_numpy(), [x.shape[1] for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, *np.hstack(found))], names)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each text that has any."""
    names = ["doc_id", "start", "windows", "anchor", "passage"]
    for batch in batches:
        for row in batch.filter(batch["parts"].is_valid()).to_pylist():
            text = row["text"].encode()
            parts = [(row["doc_id"], *x.values(), text[x["start"] : x["start"] + x["windows"] + LENGTH - 1]) for x in row["parts"]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts)], names)


def later_windows(table: pa.Table) -> pa.Table:
    """Windows of the passages that an earlier passage holds too, found as suffix neighbours."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids, starts, windows = (table[name].to_numpy() for name in ("doc_id", "start", "windows"))
    text = b"".join(table["passage"].to_pylist())
    sizes = windows + LENGTH - 1
    owner = np.repeat(np.arange(len(ids)), sizes)
    offset = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[owner]
    order = np.array(suffix_array(np.frombuffer(text, np.uint8)), np.int64)
    order = order[offset[order] < windows[owner[order]]]
    whole = np.ndarray(len(text) - LENGTH + 1, f"V{LENGTH}", text, strides=(1,))
    fresh = np.append(True, whole[order[1:]] != whole[order[:-1]])
    # Passages are joined in the order of their places, so the first of equal windows is the earliest.
    first = np.minimum.reduceat(order, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    doc_id, start = ids[owner], starts[owner] + offset
    later = np.sort(order[(doc_id[order] != doc_id[first]) | (start[order] != start[first])])
    # Windows that follow one another in a passage make one row.
    heads = np.flatnonzero(np.append(True, (np.diff(later) != 1) | (np.diff(owner[later]) != 0))[: len(later)])
    counts = np.diff(np.append(heads, len(later)))
    return pa.table([doc_id[later[heads]], start[later[heads]], counts], ["doc_id", "start", "windows"])


def later_equal_windows(passages: DataFrame) -> DataFrame:
    """Windows of the passages that an earlier passage holds too, found as equal rows.

    Unlike a suffix array, this needs no task that sees all passages around an anchor. Windows
    are equal if two 64-bit hashes are.
    """
    window = F.substring("passage", F.col("at") + 1, F.lit(LENGTH))
    listed = passages.select("doc_id", "start", "passage", F.explode(F.expr("sequence(0, int(windows) - 1)")).alias("at")).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), F.xxhash64(window).alias("hash"), F.xxhash64(F.lit(1), window).alias("other")
    )
    place = F.struct("doc_id", "start")
    firsts = listed.groupBy("hash", "other").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = listed.join(firsts.hint("rebalance"), ["hash", "other"]).where(place != F.col("first"))
    return later.select("doc_id", "start", F.lit(1).cast("long").alias("windows"))


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated windows cover."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = (row["text"] or "").encode()
            edge = np.zeros(len(text) + 1, np.int64)
            for span in row["spans"] or ():
                edge[span["start"]] += 1
                edge[span["start"] + span["windows"] + LENGTH - 1] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((row["doc_id"], len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)


def remove_repeats(docs: DataFrame, task_passages: int = 2000) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means a smaller doc_id, or the same document and a smaller start. Matches never
    cross documents. Only stretches whose anchor occurs again are kept for comparison; a filter
    of bounded size spares most others the shuffle. Equal content is settled by hashes. Where stretches
    share an anchor but not all their content, the first of each content is cut out of its
    text, and a suffix array over the passages of a few anchors finds the equal windows. An
    anchor with more than `task_passages` contents would outgrow a task; its windows are
    compared one by one.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the remaining bytes). A
    null text counts as empty, and a row without an id is left whole. Ids should be unique:
    rows that repeat an id lose the same places.
    """
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null and text is not null")
    listed = known.mapInArrow(list_stretches, "doc_id long, start long, windows long, anchor long, content long")
    repeated = pin(listed.groupBy("anchor").count().where("count > 1").select("anchor"))
    last_cell = cell_count(repeated.count()) - 1
    cell = F.col("anchor").bitwiseAND(last_cell)
    likely = with_membership(listed.withColumn("cell", cell), bit_words(repeated.select(cell.alias("cell"))), "cell", "likely")
    shared = store(likely.where("likely").drop("cell", "likely").join(repeated.hint("rebalance"), "anchor"), "stretches")
    place = F.struct("doc_id", "start")
    firsts = shared.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.any_value("windows").alias("windows"), F.count("*").alias("times")
    )
    contents = shared.select("anchor", "content").distinct().groupBy("anchor").agg(F.count("*").alias("contents"))
    firsts = store(firsts.join(contents.hint("rebalance"), "anchor"), "contents")
    again = shared.join(firsts.where("times > 1").select("anchor", "content", "first").hint("rebalance"), ["anchor", "content"])
    again = again.where(place != F.col("first")).select("doc_id", "start", "windows")
    crowded = F.col("contents") > task_passages

    def passages(chosen: Column) -> DataFrame:
        parts = firsts.where(chosen).select("first.doc_id", F.struct("first.start", "windows", "anchor").alias("part"))
        parts = parts.groupBy("doc_id").agg(F.collect_list("part").alias("parts"))
        # All joins take the same rows of `texts`, so that Spark shuffles the texts once for all of them.
        needed = F.when(F.col("parts").isNotNull(), F.col("text")).alias("text")
        found = texts.join(parts, "doc_id", "left").select("doc_id", needed, "parts")
        return found.mapInArrow(cut_out, "doc_id long, start long, windows long, anchor long, passage binary")

    mixed = firsts.where("contents > 1").agg(F.count_if(~crowded).alias("few"), F.count_if(crowded).alias("many")).first()
    tasks = mixed["few"] // task_passages + 1
    later = passages((F.col("contents") > 1) & ~crowded).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task")).applyInArrow(
        later_windows, "doc_id long, start long, windows long"
    )
    spans = again.union(later)
    if mixed["many"]:
        spans = spans.union(later_equal_windows(passages((F.col("contents") > 1) & crowded)))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        remove_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how much of it repeats earlier text, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
