"""Tell the language of documents with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table
from bizlens.llm.batches import bound_batches

FEATURES = 1 << 12
SAMPLE_DOCUMENTS = 3000
MARGIN = 0.2


def text_features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams and single bytes; length 1."""
    letters = np.frombuffer(b"  " + text.lower() + b" ", np.uint8).astype(np.uint32)
    trigrams = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)
    counts = np.bincount(trigrams >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / len(trigrams)).astype(np.float32)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language; of many random codes the best separated one."""
    bits = max(7, 4 * max(languages, 2).bit_length())
    rng = np.random.default_rng(seed)
    best, widest = None, -1
    for _ in range(200):
        code = np.where(rng.random((languages, bits)) < 0.5, -1, 1)
        agreement = code @ code.T - 2 * bits * np.eye(languages, dtype=int)
        distance = (bits - agreement.max()) // 2 if languages > 1 else bits
        if distance > widest:
            best, widest = code, distance
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, one linear classifier for each bit, and bit weights."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest codeword by weighted logistic loss, its probability, and its lead on the next."""
        votes = np.hstack([features, np.ones((len(features), 1), np.float32)]) @ self.weights
        losses = np.logaddexp(0, -votes[:, None, :] * self.code[None]) @ self.trust
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        shares = odds / odds.sum(1, keepdims=True)
        ranked = np.sort(shares, 1)
        lead = ranked[:, -1] - ranked[:, -2] if len(self.languages) > 1 else ranked[:, -1]
        return shares.argmax(1), ranked[:, -1], lead


def fit(features: np.ndarray, languages: list[str], steps: int = 300) -> LanguageModel:
    """Fit a logistic classifier for each code bit; bits that err on the sample weigh less."""
    names = sorted(set(languages))
    code = codewords(len(names))
    wanted = code[[names.index(x) for x in languages]].astype(np.float32)
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    each = np.bincount([names.index(x) for x in languages])[[names.index(x) for x in languages]]
    balance = (len(languages) / len(names) / each)[:, None].astype(np.float32)
    weights = np.zeros((x.shape[1], code.shape[1]), np.float32)
    momentum = np.zeros_like(weights)
    for _ in range(steps):
        slope = -wanted / (1 + np.exp(np.clip(wanted * (x @ weights), -30, 30)))
        momentum = 0.9 * momentum - 4.0 * (x.T @ (balance * slope) / len(x) + 1e-5 * weights)
        weights += momentum
    right = (np.sign(x @ weights) == wanted).mean(0)
    return LanguageModel(names, code, weights, np.clip(right - 0.5, 0.01, None) * 2)


def learn(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fit on about `sample_documents` rows of (doc_id, text, lang), as many for each language.

    Rows are chosen by a hash of their id. Null languages and texts without letters are left
    out. Returns None when nothing is labelled.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    quota = sample_documents / len(counts)
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, quota / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < rates[F.col("lang")]).where(has_letter(F.col("text"))).select("lang", "text")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(x.as_py().encode()).tobytes() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(found, pa.binary())], ["lang", "features"])

    rows = sample.mapInArrow(featurize, "lang string, features binary").collect()
    if not rows:
        return None
    return fit(np.vstack([np.frombuffer(r["features"], np.float32) for r in rows]), [r["lang"] for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Each row of `docs` as `row`, with a `guess` of language, score and ambiguity.

    Only the text is looked at, all of it. A null text, one without a letter, and every
    text when there is no model get `und` and score 0. The guess has lang_pred, score and
    ambiguous. All columns of `docs` stay in `row`, whatever their names.
    """
    bound_batches(docs.sparkSession)
    kind = "struct<lang_pred: string, score: double, ambiguous: boolean>"

    @F.arrow_udf(kind)
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores, doubts = [], [], []
            for start in range(0, len(texts), 512):
                part = texts[start : start + 512]
                places, share, lead = model.decode(np.vstack([text_features((x.as_py() or "").encode()) for x in part]))
                names += [model.languages[i] for i in places]
                scores += share.tolist()
                doubts += (lead < MARGIN).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())],
                ["lang_pred", "score", "ambiguous"],
            )

    # Declared so, the guess is made once however often its fields are used.
    guess = guess.asNondeterministic()
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    guessed = F.when(F.col("lettered"), guess("row.text")).otherwise(unknown) if model else unknown
    lettered = docs.select(F.struct("*").alias("row"), has_letter(F.col("text")).alias("lettered"))
    return lettered.select("row", guessed.alias("guess"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the fit, by the CRC of its id; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = with_language(docs.select("doc_id", "text"), model).select("row.doc_id", "guess.*")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
