"""Align the tokens that two tokenizers make of the same texts.

Where a token of each ends at the same byte, both can be cut. The groups of tokens between
neighbouring cuts say which tokens of one stand for which of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bizlens.catalog import read_table
from bizlens.llm.batches import bound_batches
from bizlens.llm.bpe import byte_letters
from bizlens.session import pin

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level vocabularies of this family part a text before merging.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_BYTES = 2 << 20
FRAGMENT = 1 << 18
BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")

CHUNK = "chunk long, doc_ids array<long>, sizes array<long>, places binary, steps binary, pairs array<long>, docs array<long>"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class ByteTokens:
    """Encoder for a byte-level BPE file whose ids are in the order of its merges."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        special = {token["content"] for token in spec["added_tokens"]}
        letter = {x: i for i, x in enumerate(byte_letters())}
        ranks = {bytes(map(letter.get, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(" " + text).astype(np.int64)


class PieceTokens:
    """Encoder for a piece model that puts a space before the text and has a token for each byte."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        self.tokens = [self.bytes_of(i) for i in range(self.model.get_piece_size())]

    def bytes_of(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def fragments(text: str) -> list[str]:
    """Cut a long text at single spaces between words, which no token of either kind spans."""
    cuts, start = [], 0
    while found := BETWEEN_WORDS.search(text, start + FRAGMENT):
        cuts.append((start, found.start()))
        start = found.end()
    return [text[i:j] for i, j in [*cuts, (start, len(text))]]


def encode_both(text: str, first: ByteTokens, second: PieceTokens) -> tuple[np.ndarray, np.ndarray]:
    """Ids by both tokenizers; none if the tokens don't spell a space and the text."""
    none = np.empty(0, np.int64)
    if not text:
        return none, none
    parts = fragments(text)
    ids = second.encode(text) if len(parts) == 1 else [i for part in parts for i in second.encode(part)]
    # The byte-level vocabulary holds every byte, so it spells any text.
    if b"".join(map(second.tokens.__getitem__, ids)) != (" " + text).encode():
        return none, none
    return np.concatenate([first.encode(part) for part in parts]), np.array(ids, np.int64)


def nearest_common(a: np.ndarray, b: np.ndarray, at: np.ndarray, bounds: list[np.ndarray], forward: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each interval the first end that `a` and `b` share from end `at` of `a` on, or -1.

    Each side in turn leaps to the other's end by bisection until both stand at the same byte.
    """
    step = (lambda ends, to: np.searchsorted(ends, to)) if forward else (lambda ends, to: np.searchsorted(ends, to, "right") - 1)
    low_a, high_a, low_b, high_b = bounds
    found_a, found_b = np.full(len(at), -1), np.full(len(at), -1)
    left = np.arange(len(at))
    while len(left):
        inside = (at >= low_a[left]) & (at < high_a[left])
        left, at = left[inside], at[inside]
        other = step(b, a[at])
        inside = (other >= low_b[left]) & (other < high_b[left])
        left, at, other = left[inside], at[inside], other[inside]
        same = a[at] == b[other]
        found_a[left[same]], found_b[left[same]] = at[same], other[same]
        left, at = left[~same], step(a, b[other[~same]])
    return found_a, found_b


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ends of `a` and which of `b` are shared. Both ascend to the same last end.

    An interval is cut at the common end nearest to its middle, and both halves go on by
    themselves; an interval without one is a group. All intervals of a size are cut together.
    """
    cuts = np.zeros(len(a), bool), np.zeros(len(b), bool)
    if not len(a):
        return cuts
    cuts[0][-1] = cuts[1][-1] = True
    bounds = [np.array([x]) for x in (0, len(a) - 1, 0, len(b) - 1)]
    while len(bounds[0]):
        low_a, high_a, low_b, high_b = bounds
        several = (low_a < high_a) & (low_b < high_b)
        bounds = [x[several] for x in bounds]
        middle = (bounds[0] + bounds[1]) // 2
        at_a, at_b = nearest_common(a, b, middle, bounds, True)
        missed = np.flatnonzero(at_a < 0)
        at_a[missed], at_b[missed] = nearest_common(a, b, middle[missed] - 1, [x[missed] for x in bounds], False)
        found = at_a >= 0
        at_a, at_b = at_a[found], at_b[found]
        cuts[0][at_a] = cuts[1][at_b] = True
        low_a, high_a, low_b, high_b = (x[found] for x in bounds)
        halves = (low_a, at_a + 1), (at_a, high_a), (low_b, at_b + 1), (at_b, high_b)
        bounds = [np.stack(x, 1).ravel() for x in halves]
    return cuts


def token_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, in order: token numbers on both sides, and a step.

    The step tells what the pair begins: 1 for a token of `a`, 2 for one of `b`, 7 for a group.
    """
    cuts_a, cuts_b = shared_cuts(ends_a, ends_b)
    last_a, last_b = np.flatnonzero(cuts_a), np.flatnonzero(cuts_b)
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    low, high = np.repeat(last_b - size_b + 1, size_a), np.repeat(last_b, size_a)
    # With one token on a side, all of a group meet; otherwise bytes decide.
    mixed = np.flatnonzero(np.repeat((size_a > 1) & (size_b > 1), size_a))
    begins = np.where(mixed > 0, ends_a[mixed - 1], 0)
    low[mixed], high[mixed] = np.searchsorted(ends_b, begins, "right"), np.searchsorted(ends_b, ends_a[mixed])
    each = high - low + 1
    first = np.cumsum(each) - each
    link_a = np.repeat(np.arange(len(ends_a)), each)
    link_b = np.arange(len(link_a)) - np.repeat(first - low, each)
    steps = (np.diff(link_a, prepend=-1) > 0) + 2 * (np.diff(link_b, prepend=-1) > 0)
    steps[first[last_a - size_a + 1]] = 7
    return link_a, link_b, steps.astype(np.uint8)


def group_texts(a: np.ndarray, b: np.ndarray, steps: np.ndarray, sizes: np.ndarray, names: list[str]) -> list[str]:
    """The groups of each text, such as `12,7|90;4|4,5`, from the ids of its links; `sizes` counts the links."""
    group = np.cumsum(steps > 3) - 1
    begin_a, begin_b = (np.flatnonzero(steps & side) for side in (1, 2))
    last_a, last_b = (np.diff(group[x], append=-1) != 0 for x in (begin_a, begin_b))
    size_a, size_b = (np.bincount(group[x]) for x in (begin_a, begin_b))
    coded = np.empty(len(begin_a) + len(begin_b), np.int64)
    coded[np.arange(len(begin_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = 3 * a[begin_a] + last_a
    coded[np.arange(len(begin_b)) + np.repeat(np.cumsum(size_a), size_b)] = 3 * b[begin_b] + 2 * last_b
    tokens = np.append(0, np.cumsum((steps & 1) + (steps >> 1 & 1), dtype=np.int64))
    ends = tokens[np.append(0, np.cumsum(sizes))].tolist()
    return ["".join(map(names.__getitem__, coded[i:j].tolist()))[:-1] for i, j in pairwise(ends)]


def pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def unpack(packed: pa.Scalar, kind: type, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_py(), size * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens that a byte-level BPE file and a piece model make of each text of `docs`.

    Both encode the text with a space before it, and strings of special tokens as plain text. A
    text that is null or empty, or that the tokens don't spell exactly, has no tokens. Tokens
    that share bytes are linked. A link counts for as many documents of the corpus as hold a
    link between the same two ids. Every row gives one row and counts as a document, whatever
    its id. A text is held whole by the task that reads it.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links with the highest count
    among all links of their first id), count_sum (the counts of all links), and groups, such
    as `12,7|90;4|4,5`.
    """
    bound_batches(docs.sparkSession)
    with open(byte_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = ByteTokens(definition), PieceTokens(model)
        lengths = [np.array([len(x) for x in each.tokens]) for each in tokenizers]

        def linked(chunk: int, ids: list, both: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*both))
            link_a, link_b, steps = token_links(*(np.cumsum(length[x]) for length, x in zip(lengths, (a, b))))
            owner = np.repeat(np.arange(len(ids)), [len(x) for x, _ in both])[link_a]
            pairs, places = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
            # Common pairs get small numbers, which take less room.
            order = np.argsort(-np.bincount(places, minlength=len(pairs)), kind="stable")
            pairs, places = pairs[order], np.argsort(order)[places]
            held = np.unique(owner * len(pairs) + places) % max(len(pairs), 1)
            lists = ids, np.bincount(owner, minlength=len(ids)), pairs, np.bincount(held, minlength=len(pairs))
            ids, sizes, pairs, docs = (pa.array([x], pa.list_(pa.int64())) for x in lists)
            packed = [pa.array([pack(x)]) for x in (places.astype(np.uint32).view(np.uint16).reshape(-1, 2).T, steps)]
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk]), ids, sizes, *packed, pairs, docs], ["chunk", "doc_ids", "sizes", "places", "steps", "pairs", "docs"]
            )

        for batch in batches:
            ids, both, size, chunk = [], [], 0, None
            for row_no, doc_id, text in zip(*(batch[x] for x in ("row_no", "doc_id", "text"))):
                chunk = row_no.as_py() if chunk is None else chunk
                text = text.as_py() or ""
                ids.append(doc_id.as_py())
                both.append(encode_both(text, *tokenizers))
                size += len(text)
                if size >= BATCH_BYTES:
                    yield linked(chunk, ids, both)
                    ids, both, size, chunk = [], [], 0, None
            if ids:
                yield linked(chunk, ids, both)

    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("long"), "text")
    chunks = pin(numbered.mapInArrow(encode, CHUNK))
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "held")).select("chunk", "place", "held.*")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("count"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_first))
    known = held.join(counts, F.col("pairs") == F.col("pair")).groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known")
    )
    known = known.select("chunk", F.col("known.count").alias("counts"), F.col("known.best").alias("best"))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f"{i}{mark}" for i in range(1 << 16) for mark in ",|;"]
        for batch in batches:
            for i in range(len(batch)):
                ids, sizes, pairs, counts, best = (batch[x][i].values for x in ("doc_ids", "sizes", "pairs", "counts", "best"))
                sizes, pairs, counts, best = (x.to_numpy(zero_copy_only=False) for x in (sizes, pairs, counts, best))
                halves = unpack(batch["places"][i], np.uint16, 2 * sizes.sum()).reshape(2, -1).astype(np.int64)
                places, steps = halves[0] | halves[1] << 16, unpack(batch["steps"][i], np.uint8, sizes.sum())
                owner = np.repeat(np.arange(len(sizes)), sizes)
                total = lambda value: np.bincount(owner, value, len(sizes)).astype(np.int64)
                links = pairs[places]
                groups = group_texts(links >> 32, links & 0xFFFFFFFF, steps, sizes, names)
                sums = [total(x) for x in (steps & 1, steps >> 1 & 1, steps > 3)]
                columns = [ids, *sums, sizes, total(best[places]), total(counts[places]), groups]
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in columns],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
                )

    filled = [F.coalesce(x, F.array().cast(f"array<{kind}>")).alias(x) for x, kind in (("counts", "long"), ("best", "boolean"))]
    links = chunks.drop("docs").join(known, "chunk", "left")
    return links.select("doc_ids", "sizes", "places", "steps", "pairs", *filled).mapInArrow(summarize, ALIGNED)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE))
    found = align_documents(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select(*[x for x in found.columns if x != "groups"], digest.alias("groups_sha256"))
