"""Language identification with a blended-spectrum string kernel.

Two texts are as alike as the share of byte n-grams (lengths 2 to 4) that both
contain: k(x, y) = |X and Y| / sqrt(|X| |Y|), where X and Y are the sets of
n-grams present. A Nystroem map expresses every text by its kernel values with a
few landmark texts, and one-versus-rest kernel ridge regression is fitted on that
map. Prediction is one matrix product per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.text import table

GRAM_BITS = 18
UNKNOWN = "und"


def present_grams(text: str) -> np.ndarray:
    """Sorted slots of the n-grams in the whole text, 2 to 4 bytes long, hashed to 2**18 slots."""
    b = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams, code = [], b
    for n in (2, 3, 4):
        if len(b) < n:
            break
        code = code[:-1] * np.uint32(257) + b[n - 1:]
        mixed = (code ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        grams.append(mixed >> np.uint32(32 - GRAM_BITS))
    if not grams:
        return np.empty(0, np.int64)
    seen = np.zeros(1 << GRAM_BITS, bool)
    for g in grams:
        seen[g] = True
    return np.flatnonzero(seen)


@dataclass
class LanguageModel:
    """``weights`` has a column per language and a row per n-gram slot: landmarks times coefficients."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, grams: list[np.ndarray]) -> np.ndarray:
        """One row of one-versus-rest scores per text, squeezed to shares that sum to 1."""
        out = np.tile(self.bias, (len(grams), 1))
        for row, g in zip(out, grams):
            if len(g):
                row += self.weights[g].sum(axis=0, dtype=np.float64) / np.sqrt(len(g))
        e = np.exp(8 * (out - out.max(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)


def fit_model(samples: pd.DataFrame, landmarks: int = 256, ridge: float = 0.3) -> LanguageModel:
    """Fit on rows of (lang, grams): sorted n-gram slots as int32 bytes."""
    languages = sorted(samples["lang"].unique())
    sets = [np.frombuffer(x, np.int32) for x in samples["grams"]]
    order = np.argsort(samples["lang"].to_numpy(), kind="stable")
    marks = order[np.linspace(0, len(sets) - 1, min(landmarks, len(sets))).astype(int)]

    def slots(some: np.ndarray) -> np.ndarray:
        """Normalised presence of every n-gram slot in some landmarks, one column each."""
        out = np.zeros((1 << GRAM_BITS, len(some)), np.float32)
        for column, i in enumerate(some):
            out[sets[i], column] = 1 / np.sqrt(max(1, len(sets[i])))
        return out

    # A few landmarks at a time, as a dense table of all of them would take hundreds of megabytes.
    blocks = np.array_split(marks, -(-len(marks) // 16))
    k = np.concatenate([np.array([dense[s].sum(axis=0, dtype=np.float64) / np.sqrt(max(1, len(s))) for s in sets])
                        for dense in map(slots, blocks)], axis=1)
    own = k[marks]
    y = np.array([[1.0 if lang == c else -1.0 for c in languages] for lang in samples["lang"]])
    balance = np.array([1 / (samples["lang"] == lang).sum() for lang in samples["lang"]])[:, None]
    balance /= balance.mean()
    bias = (y * balance).sum(axis=0) / balance.sum()
    # Ridge regression in the landmarks' feature space, each language with the same total weight.
    alpha = np.linalg.lstsq(k.T @ (balance * k) + ridge * own + 1e-6 * np.eye(len(own)),
                            k.T @ (balance * (y - bias)), rcond=None)[0]
    weights = sum(slots(block) @ part.astype(np.float32)
                  for block, part in zip(blocks, np.split(alpha, np.cumsum([len(x) for x in blocks])[:-1])))
    return LanguageModel(languages, weights, bias)


def train_language_model(labelled: DataFrame, per_language: int = 400, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on about ``per_language`` whole texts of each language, picked by a hash of the id.

    Only the sets of n-grams present in these texts reach the driver, at most
    2**18 slots each. Rows without text or language are ignored; None if no row
    is left.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter("text is not null and lang is not null").filter(has_letters(F.col("text")))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    picked = rows.filter(place < F.element_at(rate, F.col("lang")))

    def grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"].astype("string"), "lang": f["lang"],
                                "grams": [present_grams(t).astype(np.int32).tobytes() for t in f["text"]]})
    samples = picked.mapInPandas(grams, "doc_id string, lang string, grams binary").toPandas()
    return fit_model(samples.sort_values(["lang", "doc_id", "grams"], ignore_index=True)) if len(samples) else None


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the whole text alone.

    ``und`` with score 0 stands for a null text, one without letters, or a missing
    model. All other columns and rows stay as they are; columns already called
    ``lang_pred`` or ``score`` are replaced.
    """
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m, out = shared.value, []
        for start in range(0, len(texts), 256):
            s = m.scores([present_grams(t or "") for t in texts.iloc[start:start + 256]])
            out += [(m.languages[i], float(row[i])) for row, i in zip(s, s.argmax(axis=1))]
        return pd.DataFrame(out, columns=["lang", "score"])

    known = has_letters(F.col(text_col))
    return (docs.withColumn("_p", predict(F.col(text_col)))
            .withColumn("lang_pred", F.when(known, F.col("_p.lang")).otherwise(UNKNOWN))
            .withColumn("score", F.when(known, F.col("_p.score")).otherwise(0.0)).drop("_p"))


def fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
