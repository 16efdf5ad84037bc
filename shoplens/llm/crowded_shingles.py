"""Compare texts that share a shingle with very many others, block against block.

The texts of a crowded shingle are packed into blocks of similar length. A task gets two
blocks and counts the shingles that each two of their texts share with matrix
products, so no pair of texts is ever a row of a table; only links come out. Two texts
that meet under several crowded shingles are compared under one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.text import stored

BLOCK_SHINGLES = 1 << 17
SLICE = 1 << 14
BLOCK = "block long, gram long, home long, length int, components array<long>, ids array<long>, sizes array<int>, grams binary"


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    counts = np.zeros((len(a), len(b)), np.float32)

    def present(sets: list[np.ndarray], values: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(values)), np.float32)
        for row, s in zip(out, sets):
            place = np.minimum(np.searchsorted(values, s), len(values) - 1)
            row[place[values[place] == s]] = 1
        return out

    for low in range(0, len(both), SLICE):
        values = both[low:low + SLICE]
        counts += present(a, values) @ present(b, values).T
    return counts


def _pack(shingles: Callable[[str], np.ndarray]):
    def pack(f: pd.DataFrame) -> pd.DataFrame:
        grams = [shingles(t) for t in f["text"]]
        first = f.iloc[0]
        return pd.DataFrame({"block": [first["block"]], "gram": [first["gram"]], "home": [first["home"]], "length": [first["length"]],
                             "components": [f["component"].to_numpy()], "ids": [f["doc_id"].to_numpy()],
                             "sizes": [np.array([len(g) for g in grams], np.int32)], "grams": [np.concatenate(grams).tobytes()]})
    return pack


def _compare(similarity: Callable[[np.ndarray, np.ndarray, float], float], threshold: float):
    def texts(sizes: np.ndarray, grams: bytes) -> list[np.ndarray]:
        return np.split(np.frombuffer(grams, np.uint64), np.cumsum(sizes)[:-1])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            links = []
            for t in f.itertuples(index=False):
                a, b = texts(t.sizes_a, t.grams_a), texts(t.sizes_b, t.grams_b)
                shared = shared_counts(a, b)
                close = shared >= threshold * (t.sizes_a[:, None] + t.sizes_b[None, :] - shared) - 1e-3
                close &= t.components_a[:, None] != t.components_b[None, :]
                joined = set()
                for i, j in zip(*np.nonzero(close)):
                    components = frozenset((t.components_a[i], t.components_b[j]))
                    # One link joins two components; which one does not matter.
                    if components not in joined and similarity(a[i], b[j], threshold) >= threshold:
                        joined.add(components)
                        links.append((t.ids_a[i], t.ids_b[j]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def crowded_links(texts: DataFrame, members: DataFrame, shingles, similarity, threshold: float) -> DataFrame:
    """Links (a, b) that join all components with similar texts under a common crowded shingle.

    ``texts`` has (doc_id, text), ``members`` (gram, doc_id, component, size) for every
    crowded shingle of a text. Texts differ in size by less than a factor of
    1 / ``threshold`` if they are similar, so only neighbouring length classes are compared.
    """
    crowd = members.groupBy("gram").agg(F.count("*").alias("crowd"))
    # A text is at home under its most crowded shingle, where it meets all others at home there.
    homes = members.join(crowd, "gram").groupBy("doc_id").agg(F.max_by("gram", F.struct("crowd", "gram")).alias("home"))
    placed = members.join(homes, "doc_id").withColumn("length", F.floor(F.log(F.col("size")) / F.log(F.lit(1 / threshold)) + 1e-9).cast("int"))
    place = ["gram", "home", "length"]
    new_company = placed.groupBy("gram").agg(F.min("home").alias("low"), F.max("home").alias("high")).filter("low <> high or low = gram").select("gram")
    parts = placed.groupBy(*place).agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    placed = placed.join(new_company, "gram", "left_semi").join(parts, place)
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    blocks = stored(placed.withColumn("block", F.xxhash64(*place, part)).join(texts, "doc_id")
                    .select("block", *place, "component", "doc_id", "text").groupBy("block").applyInPandas(_pack(shingles), BLOCK), "crowded-blocks")
    narrow = blocks.select("block", *place)
    pairs = narrow.alias("a").join(narrow.alias("b"), F.expr(
        "a.gram = b.gram and (a.home <> b.home or a.home = a.gram) and "
        "(b.length = a.length + 1 or b.length = a.length and a.block <= b.block)")).select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"))
    side = lambda x: blocks.select(*[F.col(c).alias(f"{c}_{x}") for c in ("block", "components", "ids", "sizes", "grams")])
    tiles = stored(pairs, "crowded-tiles").join(side("a"), "block_a").join(side("b"), "block_b")
    return tiles.mapInPandas(_compare(similarity, threshold), "a long, b long")
