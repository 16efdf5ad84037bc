"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word mixes the maximum-likelihood estimates of the bigram, the
single word and a uniform distribution. The mixture weights depend on how often the
context was seen. They are learned by expectation-maximisation on held-out counts:
each training word is held out in turn, by deleting its own occurrence from the
counts it is predicted with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.fingerprints import BASE, exact_word_hashes, mix, word_bounds
from shoplens.llm.language import fold
from shoplens.llm.packed_keys import (REQUESTS, count_keys, in_order, pack, part_bits, requests, text_blocks, unpack)
from shoplens.llm.text import stored, table

END = np.uint64(0x5851F42D4C957F2D)
BUCKETS, LEVELS = 40, 96
BLOCKS = "block long, ids binary, lengths binary, trained binary, words binary, places binary"
COUNTED = "ids binary, lengths binary, trained binary, words binary, pairs binary"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by an end mark, and the texts' numbers of tokens."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    start, end = word_bounds(data)
    starts_of_texts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    text = np.searchsorted(starts_of_texts, start, side="right") - 1
    lengths = np.bincount(text, minlength=len(texts)) + 1
    out = np.full(lengths.sum(), END, np.uint64)
    if len(start):
        out[np.arange(len(start)) + text] = exact_word_hashes(data, start, end)
    return out, lengths


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for f in frames:
            trained.extend(f["trained"])
            yield f
    trained: list[bool] = []
    for block, ids, texts in text_blocks(rows()):
        flags, trained[:len(ids)] = np.array(trained[:len(ids)], np.uint8), []
        all_tokens, lengths = tokens(texts)
        words, places = np.unique(all_tokens, return_inverse=True)
        yield pd.DataFrame([(block, pack(np.array(ids, np.int64)), pack(lengths), pack(flags), pack(words),
                             pack(places.astype(np.uint32)))],
                           columns=["block", "ids", "lengths", "trained", "words", "places"])


def _keys(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of a block (odd: words, even: bigrams), and each token's word and bigram among them."""
    words, places = unpack(row.words), unpack(row.places, np.uint32)
    before = np.concatenate(([END], words[places[:-1]]))
    odd = np.uint64(1)
    singles = mix(words) | odd
    pairs = mix(before * BASE + words[places]) & ~odd
    keys, found = np.unique(np.concatenate((singles, pairs)), return_inverse=True)
    return keys, found[:len(words)][places], found[len(words):]


def _requests(bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row in f.itertuples():
                keys, singles, pairs = _keys(row)
                weight = np.repeat(unpack(row.trained, np.uint8), unpack(row.lengths, np.int64))
                counts = np.bincount(singles, weights=weight, minlength=len(keys)) + np.bincount(pairs, weights=weight, minlength=len(keys))
                yield pd.DataFrame(requests(row.block, keys, counts, bits), columns=["block", "part", "keys", "counts"])
    return run


def _with_counts(blocks: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    row = next(blocks.itertuples())
    _, singles, pairs = _keys(row)
    totals = in_order(replies)
    return pd.DataFrame([(row.ids, row.lengths, row.trained, pack(totals[singles]), pack(totals[pairs]))],
                        columns=["ids", "lengths", "trained", "words", "pairs"])


def _counts(row, documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token: count of its word, of its bigram and of its context; and the texts' lengths."""
    lengths = unpack(row.lengths, np.int64)
    words, pairs = unpack(row.words).astype(np.float64), unpack(row.pairs).astype(np.float64)
    contexts = np.concatenate(([documents], words[:-1]))
    return words, pairs, contexts, lengths


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(contexts, 1)).astype(int) + (contexts > 0), BUCKETS - 1)


def _ratio(top: np.ndarray, bottom) -> np.ndarray:
    return np.divide(top, bottom, out=np.zeros(len(top)), where=np.asarray(bottom) > 0)


def _held_out(total: int, documents: int):
    """Count training tokens by context bucket and by both estimates with the token itself deleted."""
    level = lambda p: np.where(p > 0, np.clip(np.round(-2 * np.log2(np.maximum(p, 1e-300))), 0, LEVELS - 2) + 1, 0).astype(int)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(BUCKETS * LEVELS * LEVELS)
        for f in frames:
            for row in f.itertuples():
                words, pairs, contexts, lengths = _counts(row, documents)
                train = np.repeat(unpack(row.trained, np.uint8), lengths) == 1
                words, pairs, contexts = words[train] - 1, pairs[train] - 1, contexts[train] - 1
                cell = (_bucket(contexts) * LEVELS + level(_ratio(pairs, contexts))) * LEVELS + level(words / max(1, total - 1))
                cells += np.bincount(cell, minlength=len(cells))
        held = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": held, "tokens": cells[held]})
    return run


def learn_weights(cells: np.ndarray, counts: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (bigram, word, uniform) of every context bucket, by expectation-maximisation.

    Buckets without held-out tokens keep equal weights.
    """
    value = np.concatenate(([0.0], 2.0 ** (-np.arange(LEVELS - 1) / 2)))
    p = np.stack([value[cells // LEVELS % LEVELS], value[cells % LEVELS], np.full(len(cells), uniform)], axis=1)
    bucket = cells // LEVELS ** 2
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        joint = p * weights[bucket]
        share = joint / joint.sum(axis=1, keepdims=True) * counts[:, None]
        sums = np.stack([np.bincount(bucket, weights=share[:, i], minlength=BUCKETS) for i in range(3)], axis=1)
        seen = sums.sum(axis=1) > 0
        # A pseudo-count keeps every estimate possible.
        weights[seen] = (sums[seen] + 1e-3) / (sums[seen] + 1e-3).sum(axis=1, keepdims=True)
    return weights


def _scores(weights: np.ndarray, total: int, distinct: int, documents: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row in f.itertuples():
                words, pairs, contexts, lengths = _counts(row, documents)
                w = weights[_bucket(contexts)]
                rest = np.where(contexts > 0, 1.0, 1 / (w[:, 1] + w[:, 2]))
                p = w[:, 0] * _ratio(pairs, contexts) + rest * (w[:, 1] * words / max(1, total) + w[:, 2] / (distinct + 1))
                first = np.cumsum(lengths) - lengths
                yield pd.DataFrame({
                    "doc_id": unpack(row.ids, np.int64), "n_tokens": lengths,
                    "n_known": np.add.reduceat((words > 0).astype(np.int64), first), "train_tokens": total,
                    "base_score": np.add.reduceat(np.log10((words + 1) / (total + distinct + 1)), first),
                    "score": np.add.reduceat(np.log10(p), first)})
    return run


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts for which ``trained`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row
    per input row. Tokens are words, as runs of characters other than ASCII white
    space, and one end mark per text. ``base_score`` uses add-one word estimates.

    A null text counts as empty and has one token. Rows that repeat an id are
    scored each by its own text. If nothing is trained on, every estimate is
    uniform. An empty table gives an empty result; other columns are ignored. Ids
    are integers and not null.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                      F.coalesce(trained, F.lit(False)).alias("trained"))
    blocks = stored(own.mapInPandas(_blocks, BLOCKS), "token-blocks")
    bits = part_bits(blocks.count())
    replies = stored(count_keys(blocks.mapInPandas(_requests(bits), REQUESTS)), "token-counts")
    size = replies.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    distinct, total = size
    documents = own.filter("trained").count()
    counted = stored(blocks.groupBy("block").cogroup(replies.select("block", "part", "totals").groupBy("block"))
                     .applyInPandas(_with_counts, COUNTED), "counted-tokens")
    cells = (counted.mapInPandas(_held_out(total, documents), "cell long, tokens double")
             .groupBy("cell").agg(F.sum("tokens").alias("tokens")).orderBy("cell").toPandas())
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["tokens"].to_numpy(float), 1 / (distinct + 1))
    return counted.mapInPandas(_scores(weights, total, distinct, documents),
                               "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six of seven folds; the seventh is held out."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
