"""Byte-pair encoding and decoding of document texts with a given vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from bizlens.catalog import read_table
from bizlens.llm.batches import bound_batches, spans_of_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 300_000
BEYOND_LATIN = regex.compile(r"[^\x00-\u024f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def vocabulary(definition: str) -> dict[int, str]:
    """The text of each token id, special tokens included."""
    spec = json.loads(definition)
    return {i: token for token, i in spec["model"]["vocab"].items()} | {token["id"]: token["content"] for token in spec["added_tokens"]}


class WordBpe(dict):
    """Encoder for a word-level BPE file with an end-of-word mark; maps a word to its ids.

    Ids are held as the bytes of 32-bit numbers, which join fast and take little memory.

    Two bytes that are neighbours in no vocabulary entry can never be merged. Words are
    cut between such bytes, each fragment is merged by itself, and the ids are joined.
    Words seen before are looked up.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        vocab, merges, end = model["vocab"], [tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"]
        self.inner = BPE(vocab, merges)
        self.last = BPE(vocab, merges, end_of_word_suffix=end)
        self.letters = byte_letters()
        bodies = (token.removesuffix(end) for token in vocab)
        self.neighbours = {body[i : i + 2] for body in bodies for i in range(len(body) - 1)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.normalizer = Tokenizer.from_str(definition).normalizer

    def __missing__(self, word: str) -> bytes:
        text = "".join([self.letters[b] for b in word.encode()])
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.neighbours]
        ids = []
        for start, stop in zip([0, *cuts], [*cuts, len(text)]):
            merger = self.last if stop == len(text) else self.inner
            ids += [token.id for token in merger.tokenize(text[start:stop])]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed = np.array(ids, np.int32).tobytes()
        return packed

    def normalize(self, text: str) -> str:
        """Composed lower-case text; Python's own functions agree with the file's on Latin letters."""
        if text.isascii():
            return text.lower()
        return self.normalizer.normalize_str(text) if BEYOND_LATIN.search(text) else normalize("NFC", text).lower()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of special tokens become their ids."""
        ids: list[bytes] = []
        for part in self.special_pattern.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                ids.extend(map(self.__getitem__, self.words.findall(self.normalize(part))))
        return np.frombuffer(b"".join(ids), np.int32)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids and decoded text of every row: doc_id, n_tokens, ids, decoded.

    Rows keep their ids, nulls and repeats included; a null text counts as empty. Other columns
    are ignored. Decoded tokens are set apart by one space. Texts are encoded and decoded in one
    pass and in small batches; a text and its ids are held whole.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The encoder lives as long as the task, and its known words with it.
        bpe, tokens = WordBpe(definition), vocabulary(definition)
        for batch in batches:
            for start, stop in spans_of_bytes(batch["text"]):
                part = batch.slice(start, stop - start)
                found = [bpe.encode(text.as_py() or "") for text in part["text"]]
                sizes = np.array([len(ids) for ids in found])
                ends = np.cumsum(np.append(0, sizes), dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(found))
                decoded = pa.array([" ".join(map(tokens.__getitem__, x.tolist())) for x in found], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), ids, decoded], ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(code, "doc_id long, n_tokens long, ids array<int>, decoded string")


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
