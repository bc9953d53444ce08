"""Language of a text from string kernels, learned with Nyström landmarks and kernel ridge regression.

The kernel of two texts is the share of letter n-grams (one to four letters,
words padded by spaces) that occur in both; how often they occur does not
matter. Landmark texts of every language span the space the model works in.
One ridge regression per language tells it from the others. Tasks score many
texts at once: a matrix of n-gram presences times the landmarks gives all
kernels, and those times the weights give the scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import map_text, read_table

LONGEST = 4
GRAM_BITS = 14  # n-grams are told apart by this many bits of their hash
UNKNOWN = "und"

_BATCH = 128
_PIECE = 1 << 18  # characters looked at together
_MIX = np.uint32(2654435761)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_columns(text: bytes | None) -> list[np.ndarray]:
    """Hashed letter n-grams of a whole text, in runs; none if it has no letter."""
    out = []
    whole = (text or b"").decode("utf-8", "replace")
    for at in range(0, len(whole), _PIECE):
        piece = whole[max(0, at - LONGEST) : at + _PIECE].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "replace"), np.uint32)
        is_letter = _letters()[codes]
        if not is_letter.any():
            continue
        codes = np.where(is_letter, codes, np.uint32(32))[is_letter | np.append(True, is_letter[:-1])]  # one space between words
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, min(LONGEST, len(codes)) + 1):
            grams = (grams[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * _MIX
            grams ^= grams >> np.uint32(15)
            out.append(grams >> np.uint32(32 - GRAM_BITS))
    return out


def presences(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: 1 for every n-gram that occurs in it."""
    rows = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
    for row, text in zip(rows, texts):
        for columns in gram_columns(text):
            row[columns] = 1
    return rows


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _kernels(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of every text with every landmark: shared n-grams over the geometric mean of both numbers."""
    return rows @ landmarks.T / _lengths(rows) / _lengths(landmarks).T


@dataclass
class KernelClassifier:
    languages: list[str]
    landmarks: np.ndarray  #: presence bits of the landmark texts
    weights: np.ndarray  #: landmark x language

    def scores(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for texts without a letter."""
        found, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return found, sure
        landmarks = _unpacked(self.landmarks)
        for at in range(0, len(texts), _BATCH):
            rows = presences(texts[at : at + _BATCH])
            each = _kernels(rows, landmarks) @ self.weights
            best = each.argmax(axis=1)
            for i in np.flatnonzero(rows.any(axis=1)):
                found[at + i] = self.languages[best[i]]
                sure[at + i] = np.clip((each[i, best[i]] + 1) / 2, 0, 1)
        return found, sure


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def train(examples: list[tuple[bytes, str]], landmarks: int, ridge: float = 1e-3) -> KernelClassifier:
    """Fit to (packed presence bits, language) pairs; the first texts of each language in turn are the landmarks."""
    languages = sorted({lang for _, lang in examples})
    if not languages:
        return KernelClassifier([], np.zeros((0, (1 << GRAM_BITS) // 8), np.uint8), np.zeros((0, 0), np.float32))
    bits = np.stack([np.frombuffer(b, np.uint8) for b, _ in examples])
    owner = np.array([languages.index(lang) for _, lang in examples])
    turn = np.zeros(len(owner), int)
    for k in range(len(languages)):
        turn[owner == k] = np.arange((owner == k).sum())
    chosen = bits[np.lexsort((owner, turn))[:landmarks]]
    marks = _unpacked(chosen)
    values, vectors = np.linalg.eigh(_kernels(marks, marks).astype(np.float64))
    solid = values > 1e-6 * values.max()
    to_features = vectors[:, solid] / np.sqrt(values[solid])
    features = np.concatenate([_kernels(_unpacked(bits[i : i + 512]), marks) for i in range(0, len(bits), 512)]) @ to_features
    targets = np.where(owner[:, None] == np.arange(len(languages)), 1.0, -1.0)
    share = 1 / (len(languages) * np.bincount(owner)[owner])  # every language weighs the same
    gram = features.T @ (features * share[:, None]) + ridge * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(gram, features.T @ (targets * share[:, None]))
    return KernelClassifier(languages, chosen, weights.astype(np.float32))


def fit(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = 400, landmarks: int = 256) -> KernelClassifier:
    """Train on documents with a language for which ``usable`` holds.

    About ``per_language`` whole texts of each language, chosen by a hash of
    their key, are turned into n-gram bits (2 kB each) by the tasks and
    brought to the driver; this bounds the training set at any scale.
    """
    labelled = docs.where(usable & F.col(lang).isNotNull())
    counts = labelled.groupBy(lang).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per language
    if not counts:
        return train([], landmarks)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[lang], min(1.0, per_language / r.n))])
    draw = F.pmod(F.xxhash64(docs[key].cast("string")), F.lit(1 << 30)) / (1 << 30)
    picked = labelled.where(draw < share[F.col(lang)]).select(docs[key].cast("string").alias("id"), docs[lang].alias("lang"), docs[text].alias("text"))

    def pack():
        def run(texts: pa.Array) -> list:
            rows = (np.packbits(presences([t]).astype(bool), axis=1)[0] for t in texts.to_pylist())
            return [[row.tobytes() if row.any() else None for row in rows]]

        return run

    rows = map_text(picked, "text", ["id", "lang"], "bits binary", pack).where("bits IS NOT NULL").collect()
    return train([(bytes(r.bits), r.lang) for r in sorted(rows, key=lambda r: (r.id, r.lang, r.bits))], landmarks)


def identify(docs: DataFrame, model: KernelClassifier, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A NULL text or one without a letter is ``und`` with score 0, and so is
    every text if the model has seen no language.
    """
    return map_text(docs, text, keep, "lang_pred string, score double", lambda: lambda texts: list(model.scores(texts.to_pylist())))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.select("doc_id", "text", "lang"), ~held_out)
    return identify(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
