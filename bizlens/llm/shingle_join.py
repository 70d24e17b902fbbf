"""Join documents whose sets of word n-grams are alike, by MinHash bands and exact checks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.cells import bit_words, cell_count, with_membership
from bizlens.llm.components import connected_components
from bizlens.llm.links import FOUND, gather_links, link_rows, meetings
from bizlens.session import pin

WORDS = 5
SIMILARITY = 0.8
# A pair at similarity 0.8 shares a band with probability 1 - (1 - 0.8^6)^20 = 0.998.
BANDS, ROWS = 20, 6
PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str, size: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words; a shorter text is one run."""
    letters = np.frombuffer(f" {text} ".encode(), np.uint8)
    inside = letters > 32
    starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's hash is a polynomial of its letters, taken from sums over the whole text.
    powers = np.multiply.accumulate(np.full(len(letters), PRIME))
    inverse = np.multiply.accumulate(np.full(len(letters), np.uint64(pow(int(PRIME), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * letters, dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * inverse[starts])
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * PRIME + words[i : i + len(runs)]
    return np.unique(mix(runs))


def bands(grams: np.ndarray) -> np.ndarray:
    """One key for each band of the set's MinHash signature."""
    rng = np.random.default_rng(3)
    factors = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 1024):
        products = factors[:, None] * grams[None, start : start + 1024]
        lowest = np.minimum(lowest, products.min(1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in lowest.reshape(BANDS, ROWS).T:
        keys = mix(keys * PRIME + row)
    return keys.view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, keys = [], []
        for text in batch["text"]:
            grams = shingles(text.as_py() or "")
            sets.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
            keys.append(bands(grams) if len(grams) else None)
        columns = [batch["doc_id"], pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "bands"])


def alike_in_group(sets: list[np.ndarray], side: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one group whose sets reach the Jaccard similarity, counted exactly."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses[gram] > 1
    owner, column = owner[several], (np.cumsum(uses > 1) - 1)[gram[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int((uses > 1).sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    sizes = np.array([len(x) for x in sets])
    close = np.triu(common >= similarity * (sizes[:, None] + sizes - common) - 1e-9, 1)
    a, b = np.nonzero(close)
    meet = (side[a] == 0) | (side[a] != side[b])
    return a[meet], b[meet]


def join_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class and number of links of every row of `docs` (doc_id, text).

    Two documents link if their sets of lower-case five-word runs have a Jaccard similarity
    of `similarity` or more. Equal sets are one member. Members that share a band are
    gathered into candidate groups, and within a group every pair is checked on the full
    sets, in blocks. Classes are the connected components of the links.

    Returns doc_id, class_id (the smallest doc_id of the class), n_links (other documents
    linked directly). Null texts and texts without words link with nothing; rows that repeat
    an id count as documents of their own; rows without an id are left out of all links.
    """
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    signed = pin(texts.mapInArrow(signatures, "doc_id long, set_key binary, bands array<long>"))
    sets = signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
    sets = pin(sets.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")))
    banded = sets.select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(heads.hint("rebalance"), "band").select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = pin(connected_components(near.distinct()).join(sets.select("id", "copies"), F.col("node") == F.col("id")))
    last_cell = cell_count(groups.count()) - 1
    cell = lambda name: F.xxhash64(name).bitwiseAND(last_cell)
    likely = with_membership(texts.withColumn("cell", cell("doc_id")), bit_words(groups.select(cell("id").alias("cell"))), "cell", "likely")
    likely = likely.where("likely").select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        ids, copies, group, side = (table[x].to_numpy() for x in ("id", "copies", "group", "side"))
        edges = np.flatnonzero(np.diff(group)) + 1
        found = [np.empty((2, 0), np.int64)]
        for start, stop in zip([0, *edges], [*edges, len(ids)]):
            grams = [shingles(x.as_py() or "") for x in table["text"][start:stop]]
            found.append(np.stack(alike_in_group(grams, side[start:stop], similarity)) + start)
        return link_rows(ids, copies, *np.hstack(found))

    met = meetings(groups.select("id", "copies", "component").join(likely, "id"), "component", task_rows=1000)
    found = met.groupBy("task").applyInArrow(compare, FOUND)
    linked = gather_links(found, sets.select("id", "copies"))
    by_set = sets.select("set_key", "id").join(linked, "id").select("set_key", "component", "n_links")
    return signed.join(by_set.hint("rebalance"), "set_key", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return join_similar(read_table(spark, folder, "documents"))
