"""Link embeddings that point in almost the same direction, within each label."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.links import FOUND, gather_links, link_rows, meetings
from bizlens.session import pin

SIMILARITY = 0.93
RECALL = 0.99


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    width = 1
    while width < x.shape[1]:
        halves = x.reshape(len(x), -1, 2, width)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(len(x), -1)
        width *= 2
    return x


def nearest_axes(vectors: np.ndarray, hashes: int, seed: int = 11) -> np.ndarray:
    """For each row and hash the two axes, with their signs, that are nearest after three random rotations."""
    rng = np.random.default_rng(seed)
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    nearest = np.empty((len(vectors), hashes, 2), np.int64)
    for number in range(hashes):
        turned = padded
        for _ in range(3):
            turned = hadamard(turned * rng.choice([-1.0, 1.0], width)) / np.sqrt(width)
        two = np.argpartition(-np.abs(turned), 1, 1)[:, :2]
        height = np.take_along_axis(turned, two, 1)
        first = np.argsort(-np.abs(height), 1)
        nearest[:, number] = np.take_along_axis(2 * two + (height < 0), first, 1)
    return nearest


def cross_polytope_keys(vectors: np.ndarray, tables: int, joined: int) -> np.ndarray:
    """`joined` + 1 bucket numbers for each row and table.

    A table joins several hashes. The first bucket takes the nearest axis of each, and each of
    the others the second nearest axis of one hash.
    """
    nearest = nearest_axes(vectors, tables * joined).reshape(len(vectors), tables, joined, 2)
    keys = []
    for second in range(-1, joined):
        key = np.broadcast_to(np.arange(tables), nearest.shape[:2])
        for place in range(joined):
            key = key * 2 * (vectors.shape[1] + 1) * 2 + nearest[:, :, place, int(place == second)]
        keys.append(key)
    return np.hstack(keys)


def choose_hashes(rows: int, length: int, similarity: float, recall: float) -> tuple[int, int]:
    """Number of tables, and of hashes joined in each, for so many vectors.

    Enough hashes are joined that unlike vectors seldom share a bucket, however many there are. How
    often vectors at the wanted similarity share one of their buckets is measured on random pairs,
    and tables are added until the recall is met.
    """
    joined = max(2, math.ceil(math.log(max(rows, 2)) / math.log(2 * max(length, 2))))
    rng = np.random.default_rng(3)
    one, other = rng.normal(size=(2, 2000, max(length, 2)))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other *= math.sqrt(max(1 - similarity**2, 0)) / np.linalg.norm(other, axis=1, keepdims=True)
    keys = [cross_polytope_keys(x, 4, joined).reshape(2000, joined + 1, 4) for x in (one, similarity * one + other)]
    met = (keys[0][:, :, None] == keys[1][:, None]).any((1, 2)).mean()
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - min(max(met, 1e-3), 0.999)))), joined


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Direct links and connected component of every row of `vectors` (vec_id, embedding, label).

    Two vectors link if their labels and lengths are equal and their cosine, in double
    precision, is `similarity` or more. A vector that is null, empty, zero or holds a null or
    non-finite number, and one without a label, links with nothing. Equal vectors are hashed
    once. Vectors that share a bucket in any table are compared; a pair counts in the
    smallest bucket they share only. Of the pairs at just that similarity a share of `recall` is found,
    and of closer ones more.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable), kept. Other
    columns are ignored.
    """
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    rows = vectors.select("vec_id", "embedding", "label").withColumn(
        "usable", F.coalesce(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    )
    same = ["label", "embedding"]
    distinct = rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = pin(distinct)
    known = distinct.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("length")).first()
    tables, joined = choose_hashes(known["rows"], known["length"] or 2, similarity, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["embedding"].offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = part["embedding"].flatten().to_numpy().reshape(-1, length)
                keys = cross_polytope_keys(values.astype(np.float64), tables, joined)
                ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                arrays = [part[name] for name in part.schema.names] + [pa.ListArray.from_arrays(ends, keys.ravel())]
                yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names, "keys"])

    keyed = distinct.select("id", "copies", "label", "embedding").mapInArrow(
        hashed, "id long, copies long, label int, embedding array<float>, keys array<long>"
    )
    own = F.transform("keys", lambda key: F.xxhash64("label", F.size("embedding"), key))
    keyed = pin(keyed.select("id", "copies", "embedding", F.array_distinct(own).alias("keys")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        ids, copies, group, side, bucket = (table[x].to_numpy() for x in ("id", "copies", "group", "side", "bucket"))
        vectors, keys = table["embedding"].to_pylist(), table["keys"].to_pylist()
        width, most = max(map(len, vectors)), max(map(len, keys))
        unit = np.array([v + [0.0] * (width - len(v)) for v in vectors], np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        keys = np.array([k + k[:1] * (most - len(k)) for k in keys], np.int64)
        found, a, step = [], np.arange(len(ids)), 0
        while len(a):
            step += 1
            a = a[a + step < len(ids)]
            a = a[group[a] == group[a + step]]
            b = a + step
            meet = ((side[a] == 0) | (side[a] != side[b])) & (ids[a] != ids[b])
            x, y = a[meet], b[meet]
            close = np.einsum("ij,ij->i", unit[x], unit[y]) >= similarity
            x, y = x[close], y[close]
            shared = (keys[x][:, :, None] == keys[y][:, None, :]).any(2)
            first = np.where(shared, keys[x], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
            found.append(np.stack([x, y])[:, first == bucket[x]])
        pairs = np.hstack([*found, np.empty((2, 0), np.int64)]).astype(np.int64)
        return link_rows(ids, copies, *pairs)

    # Buckets are matched by id alone; vectors join those that meet another.
    met = meetings(keyed.select("id", F.explode("keys").alias("bucket")), "bucket").join(keyed, "id")
    found = met.groupBy("task").applyInArrow(compare, FOUND)
    linked = gather_links(found, distinct.select("id", "copies"))
    by_vector = distinct.join(linked, "id").select(*same, "component", "n_links")
    done = rows.where("usable").join(by_vector, same).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return done.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
