"""Remove long byte strings that occur more than once, with a family of suffix runs.

Suffixes are sampled where a text's own bytes are locally minimal by hash, so copies
of a passage are sampled at the same places. A run is a sorted list of fingerprints
of the sampled suffixes' heads. New batches add a run, and equal-sized runs merge, so
n batches leave about log(n) of them. Scanning a batch against the runs tells which
heads recur: long repeats are settled there, and only at their edges every position
is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.fingerprints import Prefixes
from shoplens.llm.packed_keys import (REQUESTS, deltas, count_keys, in_order, merge_part, pack, part_bits, requests,
                                      text_blocks, unpack)
from shoplens.llm.text import stored, table

GRAM = 32
BLOCKS = "block long, ids binary, lengths binary, data binary"
TEXTS = "block long, doc_id long, data binary, sure binary, open binary"
ONCE, AGAIN, FIRST = 0, 1, 2


def _sliding(values: np.ndarray, width: int, extreme) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values."""
    n = len(values)
    padded = np.concatenate((values, np.full(-n % width, values[-1], values.dtype))).reshape(-1, width)
    ahead = extreme.accumulate(padded, axis=1).ravel()
    back = extreme.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(back[:n - width + 1], ahead[width - 1:n])


def suffix_places(prefixes: Prefixes, size: int, length: int) -> np.ndarray:
    """Starts of the sampled suffixes: every hash of 32 bytes that is least among length/2 neighbours.

    Each string of ``length`` bytes holds one in its first half, fixed by its own bytes.
    """
    at = np.arange(size - GRAM + 1)
    values = prefixes.hashes(at, at + GRAM)
    width = length // 2
    least = _sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), width, np.maximum) == values)


def _runs(mask: np.ndarray) -> np.ndarray:
    """Starts and ends of the true stretches, in turn."""
    return np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))


def _mask(runs: np.ndarray, size: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, runs[::2], 1)
    np.add.at(change, runs[1::2], -1)
    return np.cumsum(change[:-1]) > 0


def _suffixes(data: np.ndarray, length: int):
    """Hash sums, stretches of windows between samples, their keys, the samples and their keys."""
    prefixes = Prefixes(data)
    places = suffix_places(prefixes, len(data), length)
    windows = len(data) - length + 1
    bounds = np.unique(np.concatenate(([0], places[places < windows], [windows])))
    odd = np.uint64(1)
    stretches = prefixes.hashes(bounds[:-1], bounds[1:] - 1 + length) | odd
    head = length - length // 2 + 1
    places = places[places + head <= len(data)]
    return prefixes, bounds, stretches, places, prefixes.hashes(places, places + head) & ~odd


def _texts(row) -> list[np.ndarray]:
    data = np.frombuffer(row.data, np.uint8)
    return np.split(data, np.cumsum(unpack(row.lengths, np.int64))[:-1])


def _pack_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, ids, texts in text_blocks(frames):
        yield pd.DataFrame([(block, pack(np.array(ids, np.int64)), pack(np.array([len(t) for t in texts], np.int64)), b"".join(texts))],
                           columns=["block", "ids", "lengths", "data"])


def _block_keys(row, length: int) -> tuple[list, np.ndarray, np.ndarray]:
    found = [_suffixes(data, length) if len(data) >= length else None for data in _texts(row)]
    keys = [x for f in found if f for x in (f[2], f[4])]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True) if keys else (np.empty(0, np.uint64), np.empty(0, int))
    return found, distinct, places


def _suffix_run(length: int, bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row in f.itertuples():
                _, keys, places = _block_keys(row, length)
                yield pd.DataFrame(requests(row.block, keys, np.bincount(places, minlength=len(keys)), bits),
                                   columns=["block", "part", "keys", "counts"])
    return run


def _merge_runs(f: pd.DataFrame) -> pd.DataFrame:
    """One run row per part: its distinct sorted keys and how often all batches hold each."""
    distinct, totals, _, _ = merge_part(f)
    return pd.DataFrame([(-1, f["part"].iloc[0], pack(deltas(distinct)), pack(totals))], columns=["block", "part", "keys", "counts"])


def _scan(batch: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """Merge-scan the blocks' keys of a part against all runs: once, again, or again and first here."""
    if not len(batch):
        return pd.DataFrame({c: [] for c in ("block", "part", "totals")})
    distinct, totals, _, _ = merge_part(runs)
    out, seen = [], np.zeros(len(distinct), bool)
    for row in batch.sort_values("block").itertuples():
        place = np.searchsorted(distinct, np.cumsum(unpack(row.keys), dtype=np.uint64))
        state = np.where(totals[place] < 2, ONCE, np.where(seen[place], AGAIN, FIRST)).astype(np.uint8)
        seen[place] = True
        out.append((row.block, row.part, pack(state)))
    return pd.DataFrame(out, columns=["block", "part", "totals"])


class SuffixRuns:
    """A logarithmic family of runs: a new run merges with existing ones of its own size."""

    def __init__(self, runs: list[tuple[int, DataFrame]] | None = None):
        self.runs = runs or []

    def add(self, keys: DataFrame) -> None:
        """Add one batch of packed key rows."""
        size = 1
        while self.runs and self.runs[-1][0] == size:
            keys = keys.unionByName(self.runs.pop()[1])
            size *= 2
        self.runs.append((size, stored(keys.groupBy("part").applyInPandas(_merge_runs, REQUESTS), f"suffix-run-{size}")))

    def scan(self, keys: DataFrame) -> DataFrame:
        """How often the runs hold each key of some blocks, in the order of their keys."""
        runs = reduce(DataFrame.unionByName, [run for _, run in self.runs])
        return keys.groupBy("part").cogroup(runs.groupBy("part")).applyInPandas(_scan, "block long, part int, totals binary")


def _settle(length: int):
    """Mark the windows that surely recur, and those that may: between them the single positions decide."""
    def run(blocks: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = next(blocks.itertuples())
        found, _, places = _block_keys(row, length)
        state = np.concatenate([unpack(x, np.uint8) for x in replies.sort_values("part")["totals"]])[places] if len(replies) else places
        # Only the first of several equal stretches inside this block speaks for the others.
        first = np.zeros(len(places), bool)
        first[np.unique(places, return_index=True)[1]] = True
        out, at = [], 0
        for doc_id, data, f in zip(unpack(row.ids, np.int64), _texts(row), found):
            sure = maybe = np.empty(0, np.int32)
            if f:
                _, bounds, stretches, heads, _ = f
                windows = len(data) - length + 1
                stretch, lead = state[at:at + len(stretches)], first[at:at + len(stretches)]
                head = state[at + len(stretches):at + len(stretches) + len(heads)]
                at += len(stretches) + len(heads)
                again = np.repeat(stretch > ONCE, np.diff(bounds))
                speaks = np.repeat((stretch == FIRST) & lead, np.diff(bounds))
                near = heads[head > ONCE]
                spans = np.stack((np.maximum(near - length // 2 + 1, 0), near + 1), axis=1).ravel()
                close = _mask(np.minimum(spans, windows), windows)
                sure, maybe = _runs(again), _runs((close & ~again) | speaks)
                if (close & ~again).sum() == 0 and not speaks.any():
                    maybe = np.empty(0, np.int32)
            out.append((row.block, doc_id, data.tobytes(), pack(sure.astype(np.int32)), pack(maybe.astype(np.int32)) if len(maybe) else None))
        return pd.DataFrame(out, columns=["block", "doc_id", "data", "sure", "open"])
    return run


def _positions(row, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Open window starts of one text and their keys."""
    data = np.frombuffer(row.data, np.uint8)
    at = np.flatnonzero(_mask(unpack(row.open, np.int32), len(data)))
    return at, Prefixes(data).hashes(at, at + length)


def _position_keys(length: int, bits: int):
    def run(f: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate([_positions(row, length)[1] for row in f.itertuples()]), return_counts=True)
        return pd.DataFrame(requests(f["block"].iloc[0], keys, counts, bits), columns=["block", "part", "keys", "counts"])
    return run


def _removed(data: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Stretches of bytes that the given window starts cover."""
    change = np.zeros(len(data) + 1, np.int32)
    change[windows] += 1
    np.subtract.at(change, windows + length, 1)
    return _runs(np.cumsum(change[:-1]) > 0)


def _result(rows) -> pd.DataFrame:
    out = []
    for doc_id, data, runs in rows:
        kept = data[~_mask(runs, len(data))]
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(runs[::2], runs[1::2])]
        out.append((doc_id, len(data), spans, kept.tobytes()))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])


RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def _finish_open(length: int):
    def run(f: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        found = [_positions(row, length) for row in f.itertuples()]
        _, places = np.unique(np.concatenate([keys for _, keys in found]), return_inverse=True)
        again = (in_order(replies) > 1)[places]
        rows, at = [], 0
        for row, (windows, keys) in zip(f.itertuples(), found):
            data = np.frombuffer(row.data, np.uint8)
            sure = np.flatnonzero(_mask(unpack(row.sure, np.int32), len(data)))
            hit = np.unique(np.concatenate((sure, windows[again[at:at + len(keys)]])))
            rows.append((row.doc_id, data, _removed(data, hit, length)))
            at += len(keys)
        return _result(rows)
    return run


def _finish_settled(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield _result((row.doc_id, data, _removed(data, np.flatnonzero(_mask(unpack(row.sure, np.int32), len(data))), length))
                          for row in f.itertuples() for data in [np.frombuffer(row.data, np.uint8)])
    return run


def drop_repeated_passages(docs: DataFrame, length: int = 400, batches: int = 4, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns (doc_id, n_bytes, spans, kept), one row per input row: the size of the
    text in UTF-8, the removed stretches as (start, end) and the remaining bytes.
    All copies of a passage go, and overlapping copies count.

    A null text counts as empty, and texts shorter than ``length`` stay whole. Rows
    that repeat an id are separate texts. An empty table gives an empty result, and
    other columns are ignored. Ids are integers and not null. ``length`` is at
    least 100.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = stored(own.mapInPandas(_pack_blocks, BLOCKS), "text-blocks")
    # A block has far fewer suffix keys than it may have open positions.
    count = blocks.count()
    bits, fine_bits = part_bits(count // 8), part_bits(count)
    keys = stored(blocks.mapInPandas(_suffix_run(length, bits), REQUESTS), "suffix-keys")
    family = SuffixRuns()
    for batch in range(batches):
        family.add(keys.filter(F.pmod("block", F.lit(batches)) == batch))
    texts = stored(blocks.groupBy("block").cogroup(family.scan(keys).groupBy("block"))
                   .applyInPandas(_settle(length), TEXTS), "settled-texts")
    unsettled = texts.filter("open is not null")
    replies = count_keys(unsettled.groupBy("block").applyInPandas(_position_keys(length, fine_bits), REQUESTS))
    finished = (unsettled.groupBy("block").cogroup(replies.select("block", "part", "totals").groupBy("block"))
                .applyInPandas(_finish_open(length), RESULT))
    return finished.unionByName(texts.filter("open is null").mapInPandas(_finish_settled(length), RESULT))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere in long passages, and a digest of the rest."""
    found = drop_repeated_passages(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
