"""Find passages that repeat one after another, with internal pattern matching on words.

A run is a stretch of words that repeats with some period. Its smallest period shows
up as the distance between a block of words and its next occurrences nearby: the text
is cut into blocks of 8, 16, 32, ... words, and each block asks a wavelet tree over the
suffix array which suffixes that start with it begin in the window behind it. Within
such a window the occurrences form one arithmetic progression, so two answers and
their number give all candidate periods. Each candidate is then extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

LEAST_BLOCK = 3
RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Order statistics of any stretch of an array of numbers from 0 to ``len(values)``."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(len(values)).bit_length() - 1, -1, -1):
            high = (values >> bit) & 1 == 1
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def below(self, left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in [left, right) are smaller than ``bound``."""
        count = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[left], zeros[right]
            high = (bound >> bit) & 1 == 1
            count += np.where(high, b - a, 0)
            left, right = np.where(high, zeros[-1] + left - a, a), np.where(high, zeros[-1] + right - b, b)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones before it in [left, right)."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[left], zeros[right]
            high = k >= b - a
            k = np.where(high, k - (b - a), k)
            value |= high.astype(np.int64) << bit
            left, right = np.where(high, zeros[-1] + left - a, a), np.where(high, zeros[-1] + right - b, b)
        return value


def suffix_ranks(codes: np.ndarray, levels: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and for k up to ``levels`` each place's first slot of suffixes with equal 2**k words.

    The last code must be unique. Suffixes that agree in 2**levels words stay in no particular order.
    """
    n = len(codes)
    suffixes = np.argsort(codes, kind="stable")
    open_slots, key = np.arange(n), codes[suffixes]
    rank = np.empty(n, np.int32)
    ranks = []
    for k in range(levels + 1):
        first = np.concatenate(([True], key[1:] != key[:-1]))
        group = open_slots[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        rank[suffixes[open_slots]] = group
        ranks.append(rank.copy())
        single = first & np.concatenate((first[1:], [True]))
        open_slots = open_slots[~single]
        if k == levels or not len(open_slots):
            break
        at = suffixes[open_slots]
        key = rank[at].astype(np.int64) * n + rank[np.minimum(at + (1 << k), n - 1)]
        order = np.argsort(key, kind="stable")
        suffixes[open_slots], key = at[order], key[order]
    return suffixes, ranks + [ranks[-1]] * (levels + 1 - len(ranks))


def _extension(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from places a < b on, or with ``back`` right before them."""
    length = np.zeros(len(a), np.int64)
    todo = np.arange(len(a))
    for k in range(len(ranks) - 1, -1, -1):
        open_ = todo
        while len(open_):
            step = -(length[open_] + (1 << k)) if back else length[open_]
            x, y = a[open_] + step, b[open_] + step
            same = (x >= 0) & (ranks[k][np.maximum(x, 0)] == ranks[k][np.maximum(y, 0)])
            open_ = open_[same]
            length[open_] += 1 << k
            if k < len(ranks) - 1:
                break
    return length


def _shortest(runs: np.ndarray) -> np.ndarray:
    """The smallest period of each stretch; the others are its multiples."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]]


def find_runs(codes: np.ndarray, longest: int, least: int = 24, times: int = 3) -> np.ndarray:
    """All maximal runs as rows (start, end, smallest period), by start and period.

    A run has at least ``least`` (24 or more) words and ``times`` (3 or more) periods.
    The first and last code must be unique, and so must those between texts;
    ``longest`` is the length of the longest text.
    """
    levels = max(LEAST_BLOCK, int(max(1, longest // times)).bit_length() - 1)
    suffixes, ranks = suffix_ranks(codes, levels)
    tree = WaveletTree(suffixes)
    n, found = len(codes), []
    for k in range(LEAST_BLOCK, levels + 1):
        size = 1 << k
        left = ranks[k]
        many = np.bincount(left, minlength=n)
        blocks = np.arange(0, n, size)
        blocks = blocks[many[left[blocks]] > 1]
        for low in ((0, size) if k == LEAST_BLOCK else (size,)):
            l, r = left[blocks].astype(np.int64), left[blocks].astype(np.int64) + many[left[blocks]]
            before = tree.below(l, r, np.minimum(blocks + low + 1, n))
            count = tree.below(l, r, np.minimum(blocks + low + size + 1, n)) - before
            some = count > 0
            at, l, r, before, count = blocks[some], l[some], r[some], before[some], count[some]
            next_ = tree.smallest(l, r, before)
            step = np.where(count > 1, tree.smallest(l, r, np.minimum(before + 1, r - l - 1)) - next_, 0)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            a, period = np.repeat(at, count), np.repeat(next_ - at, count) + place * np.repeat(step, count)
            start = a - _extension(ranks, a, a + period, back=True)
            end = a + period + _extension(ranks, a, a + period, back=False)
            fits = end - start >= np.maximum(least, times * period)
            found.append(_shortest(np.stack([start, end, period], axis=1)[fits]))
    runs = _shortest(np.concatenate(found))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes], least: int, times: int) -> Iterator[tuple[list, str]]:
    """Runs and remaining words of each text of a block."""
    words = [text.split() for text in texts]
    lengths = np.array([len(w) for w in words])
    known, distinct = pd.factorize(np.array([w for ws in words for w in ws] + [b""], dtype=object)[:-1])
    edges = np.concatenate(([0], np.cumsum(lengths + 1)))
    codes = np.empty(edges[-1] + 1, np.int64)
    inside = np.ones(len(codes), bool)
    inside[edges] = False
    codes[edges] = len(distinct) + np.arange(len(edges))
    codes[inside] = known
    runs = find_runs(codes, int(lengths.max()), least, times)
    of = np.searchsorted(edges, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    for i, ws in enumerate(words):
        own = runs[bounds[i]:bounds[i + 1]]
        kept = np.ones(len(ws), bool)
        found = []
        for start, end, period in own.tolist():
            start, end = start - edges[i] - 1, end - edges[i] - 1
            kept[start + period:end] = False
            found.append({"start": int(start), "length": int(end - start), "period": period})
        yield found, b" ".join(ws if not found else [w for w, k in zip(ws, kept) if k]).decode("utf-8", "replace")


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, id_col: str = "doc_id", text_col: str = "text",
                  block_bytes: int = 1 << 21) -> DataFrame:
    """Every text's runs, and the text with one period of each left: (doc_id, runs, text).

    Words are separated by ASCII white space and compared exactly. ``runs`` lists
    (start, length, period) in words by start, then period; ``text`` joins the
    remaining words by single spaces. A null or empty text has no runs and gives
    an empty text. Each row is judged by itself, so repeated rows give equal
    results; an empty table gives an empty one, and other columns are ignored.
    """
    if least < 24 or times < 3:
        raise ValueError("runs need at least 24 words and three periods")

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = [(t or "").encode("utf-8", "replace") for t in f["text"]]
            # Texts are searched together, as many small ones cost as little as one large one.
            block = np.cumsum([len(t) + 16 for t in texts]) // block_bytes
            for part in np.split(np.arange(len(f)), np.flatnonzero(np.diff(block)) + 1):
                if len(part):
                    rows = list(_collapse([texts[i] for i in part], least, times))
                    yield pd.DataFrame({"doc_id": f["doc_id"].iloc[part], "runs": [r[0] for r in rows], "text": [r[1] for r in rows]})

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return own.mapInPandas(blocks, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, text string")
