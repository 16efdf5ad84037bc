"""Count hashed keys of a whole corpus in packed, sorted runs.

Documents are processed in blocks of a few megabytes. A block lists its distinct
keys once, sorted and cut into parts by their leading bits, so every part holds an
even share of keys however frequent one of them is. A part's rows from all blocks
are merged in one task, and each block gets the totals back in the order it asked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

REQUESTS = "block long, part int, keys binary, counts binary"
REPLIES = "block long, part int, totals binary, distinct long, total long"


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte plane by byte plane; zero planes cost nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype=np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(dtype)


def part_bits(blocks: int) -> int:
    """Leading key bits that make a part, so that a part merges the keys of about four blocks."""
    return max(3, math.ceil(math.log2(max(1, blocks) / 4)))


def deltas(keys: np.ndarray) -> np.ndarray:
    """Gaps between sorted keys; they take fewer bits than the keys."""
    return np.diff(keys, prepend=np.uint64(0))


def requests(block: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple]:
    """Rows of one block's sorted distinct keys and how often it holds each."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    bounds = np.concatenate(([0], cuts, [len(keys)]))
    return [(block, part, pack(deltas(keys[a:b])), pack(counts[a:b].astype(np.uint64)))
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]


def merge_part(f: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a part, their totals, each row's places among them and the rows' bounds."""
    lists = [np.cumsum(unpack(x), dtype=np.uint64) for x in f["keys"]]
    counts = np.concatenate([unpack(x) for x in f["counts"]])
    distinct, places = np.unique(np.concatenate(lists), return_inverse=True)
    totals = np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.uint64)
    return distinct, totals, places, np.cumsum([0] + [len(x) for x in lists])


def _totals(f: pd.DataFrame) -> pd.DataFrame:
    distinct, totals, places, bounds = merge_part(f)
    words = totals[(distinct & np.uint64(1)) == 1]
    stats = [(int((words > 0).sum()), int(words.sum()))] + [(0, 0)] * (len(f) - 1)
    return pd.DataFrame([(block, part, pack(totals[places[a:b]]), *s) for block, part, a, b, s in
                         zip(f["block"], f["part"], bounds[:-1], bounds[1:], stats)],
                        columns=["block", "part", "totals", "distinct", "total"])


def count_keys(asked: DataFrame) -> DataFrame:
    """Answer every request row with its keys' totals over all blocks.

    ``distinct`` and ``total`` summed over the result describe the odd keys.
    """
    return asked.groupBy("part").applyInPandas(_totals, REPLIES)


def in_order(replies: pd.DataFrame, column: str = "totals") -> np.ndarray:
    """A block's totals in the order of its sorted keys."""
    if not len(replies):
        return np.empty(0, np.uint64)
    return np.concatenate([unpack(x) for x in replies.sort_values("part")[column]])


def text_blocks(frames: Iterator[pd.DataFrame], size: int = 1 << 22) -> Iterator[tuple[int, list, list[bytes]]]:
    """Group rows of (doc_id, text) into blocks of about ``size`` bytes: (number, ids, texts as UTF-8)."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    ids, texts, held = [], [], 0
    for f in frames:
        for doc_id, text in zip(f["doc_id"], f["text"]):
            data = (text or "").encode("utf-8", "replace")
            ids.append(doc_id)
            texts.append(data)
            held += len(data) + 16
            if held >= size:
                yield number, ids, texts
                number, ids, texts, held = number + 1, [], [], 0
    if ids:
        yield number, ids, texts
