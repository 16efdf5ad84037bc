"""Near-duplicate documents by Order MinHash.

A text is the sequence of its five-word shingles, repeated ones numbered by
occurrence. A sketch takes the few shingles with the smallest hashes and keeps
them in text order, so equal sketches point to texts that share shingles in the
same order, as texts at a small edit distance do. Candidates are verified by
aligning their whole shingle sequences within the band that the similarity allows.

Exact copies are collapsed first. In each bucket of equal sketches every text is
compared with the bucket's leaders, not with all others, so a group of any size
costs a bounded number of comparisons per text. Texts that match no leader get
new leaders among themselves in the next round.

Buckets whose texts are then still in several groups are finished exactly. Their
texts meet again by their rarest shingles, of which any two similar texts share
one, and those of different groups are compared: one by one where few texts share a
shingle, in packed blocks where many do.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.crowded_shingles import crowded_links
from shoplens.llm.fingerprints import BASE, mix, occurrence_labelled, word_hashes
from shoplens.llm.text import broadcast_if_small, stored, table

WORDS = 5
SLOTS = 1 << 22
# Up to so many texts of a shingle are paired one by one.
CROWD = 20


def shingles(text: str, size: int = WORDS) -> np.ndarray:
    """Occurrence-labelled hashes of ``size`` consecutive words; a shorter text is one shingle."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * BASE + words[i:len(words) - size + 1 + i]
    return occurrence_labelled(mix(out))


def order_sketches(grams: np.ndarray, sketches: int, picks: int) -> list[int]:
    """Per sketch, a key of the ``picks`` shingles with the smallest hashes, in text order."""
    keys = []
    for seed in range(1, sketches + 1):
        ranks = (grams ^ np.uint64(seed * 0xD1B54A32D192ED03 & (1 << 64) - 1)) * np.uint64(0xEB44ACCAB455D165)
        ranks ^= ranks >> np.uint64(32)
        least = np.sort(np.argpartition(ranks, picks - 1)[:picks]) if len(grams) > picks else np.arange(len(grams))
        keys.append(xxhash.xxh64_intdigest(grams[least].tobytes(), seed) - (1 << 63))
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, at_least: float) -> float:
    """Shingles aligned in order over all shingles of both texts.

    Only places within the band that ``at_least`` allows can be aligned; below
    that similarity the result may be too small.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # The margin keeps a whole-numbered band from being rounded below its width.
    band = (len(a) + len(b)) * (1 - at_least) / (1 + at_least) + 1e-6
    close = np.abs(i - j) <= band
    j = j[close][np.argsort(i[close])]
    matched = len(j)
    if matched >= at_least * (len(a) + len(b) - matched) and (np.diff(j) < 0).any():
        rising: list[int] = []
        for x in j.tolist():
            k = bisect_left(rising, x)
            rising[k:k + 1] = [x]
        matched = len(rising)
    return matched / (len(a) + len(b) - matched)


def _sketch(sketches: int, picks: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for doc_id, text in zip(f["doc_id"], f["text"]):
                grams = shingles(text or "")
                rows.append((doc_id, xxhash.xxh3_128_hexdigest(grams.tobytes()) if len(grams) else None,
                             order_sketches(grams, sketches, picks) if len(grams) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "keys"])
    return run


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(SLOTS - 1)).astype(np.int64)


def _shingle_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SLOTS, np.int64)
    for f in frames:
        for text in f["text"]:
            np.add.at(counts, _slots(shingles(text)), 1)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": used, "n": counts[used]})


def rarest_shingles(grams: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles by which a text can meet similar ones, rarest first, and the reach of each.

    All texts order their shingles alike, by ``counts`` and then by value. If the
    first one that two texts share has k shingles of a text from it on, they share
    at most k. ``reach`` is the number of shingles up to which another text can then
    still have the similarity ``threshold``.
    """
    n = len(grams)
    first = np.lexsort((grams, counts[_slots(grams)]))[:int(n * (1 - threshold) + 1e-6) + 1]
    return grams[first], (n - np.arange(len(first))) * (1 + threshold) / threshold - n + 1e-6


def _meeting_points(counts: np.ndarray, threshold: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if f.empty:
                continue
            all_grams = [shingles(text) for text in f["text"]]
            grams, reach = zip(*[rarest_shingles(g, counts, threshold) for g in all_grams])
            times = [len(g) for g in grams]
            yield pd.DataFrame({"gram": np.concatenate(grams).view(np.int64), "component": np.repeat(f["component"].to_numpy(), times),
                                "doc_id": np.repeat(f["doc_id"].to_numpy(), times),
                                "size": np.repeat([len(g) for g in all_grams], times), "reach": np.concatenate(reach)})
    return run


def _similar(threshold: float):
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        known = lru_cache(64)(shingles)
        return pd.Series([aligned_similarity(known(x), known(y), threshold) >= threshold for x, y in zip(a, b)], dtype=bool)
    return similar


def near_duplicates(docs: DataFrame, threshold: float = 0.8, sketches: int = 16, picks: int = 3, rounds: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal or similar: (doc_id, class_id, kept).

    ``class_id`` is the smallest id of the group, ``kept`` marks that document. The
    result has one row per distinct id; rows that repeat an id count as one
    document and must share its text, else the texts' groups are joined. Rows with
    a null id are left out. Null and empty texts are alike to nothing. An empty
    table gives an empty result, and other columns are ignored. Ids are integers.

    Two texts of similarity 0.8 share at least one of 16 sketches of 3 shingles in
    more than 99.9 % of cases.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    sketched = stored(own.mapInPandas(_sketch(sketches, picks), "doc_id long, digest string, keys array<long>"), "sketches")
    texts = stored(sketched.filter("digest is not null").groupBy("digest")
                   .agg(F.min_by(F.struct("doc_id", "keys"), "doc_id").alias("r"))
                   .select("digest", F.col("r.doc_id").alias("text_id"), F.col("r.keys").alias("keys")), "distinct-texts")
    # A bucket is a sketch, or two consecutive sketches together for closer company.
    pairs_of_keys = F.transform("keys", lambda k, i: F.xxhash64(k, F.element_at("keys", (i + 1) % sketches + 1)))
    members = texts.select("text_id", F.explode(F.concat("keys", pairs_of_keys)).alias("key"))
    crowded = members.groupBy("key").count().filter("count > 1").select("key")
    buckets = members = stored(members.join(crowded, "key", "left_semi"), "buckets")

    links = []
    for turn in range(rounds):
        leaders = members.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"))
        led = stored(members.join(leaders, "key").filter("low < high"), "leaders")
        tried = (led.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("text_id").alias("b")),
                                              F.struct(F.col("text_id").alias("a"), F.col("high").alias("b")))).alias("p"))
                 .select("p.*").filter("a < b").distinct())
        link = stored(_verified(own, tried, threshold), "links")
        links.append(link)
        if turn + 1 == rounds:
            break
        near = link.unionByName(link.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rest = led.filter("text_id <> low and text_id <> high")
        for leader in ("low", "high"):
            rest = rest.join(near.select(F.col("a").alias(leader), F.col("b").alias("text_id")), [leader, "text_id"], "left_anti")
        members = stored(rest.select("text_id", "key"), "buckets")
        if members.isEmpty():
            break

    edges = links[0]
    for link in links[1:]:
        edges = edges.unionByName(link)
    repeated = sketched.filter("digest is not null").join(texts.select("digest", "text_id"), "digest").select("doc_id", "text_id")
    groups = connected_components(edges.unionByName(repeated.select(F.col("doc_id").alias("a"), F.col("text_id").alias("b"))))
    placed = stored(buckets.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
                    .select("key", F.col("text_id").alias("doc_id"), F.coalesce("component", "text_id").alias("component")), "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    unsettled = stored(placed.join(mixed, "key", "left_semi").select("doc_id", "component").distinct(), "unsettled")
    links_between = stored(_links_between(own, unsettled, threshold), "links")
    if not links_between.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links_between))
    found = (sketched.select("doc_id").distinct().join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("doc_id", F.coalesce("component", "doc_id").alias("class_id")))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _links_between(own: DataFrame, unsettled: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all components with similar texts.

    ``unsettled`` has the texts' (doc_id, component).
    """
    texts = own.join(broadcast_if_small(unsettled), "doc_id").dropDuplicates(["doc_id"])
    # Shingles that share a slot are counted together, which changes their order but no result.
    found = texts.mapInPandas(_shingle_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.float32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    points = stored(texts.mapInPandas(_meeting_points(counts, threshold), "gram long, component long, doc_id long, size int, reach double"),
                    "meeting-points")
    crowded = stored(points.groupBy("gram").count().filter(F.col("count") > CROWD).select("gram"), "crowded-shingles")
    few = points.join(broadcast_if_small(crowded), "gram", "left_anti")
    # One of two texts is the shorter, and only a shingle that reaches its own size can be where it meets a longer one.
    pairs = (few.filter("reach >= size").alias("s").join(few.alias("l"), F.expr(
        "s.gram = l.gram and s.component <> l.component and s.size <= l.size and l.size <= s.reach and s.size <= l.reach"))
        .select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct())
    members = points.join(broadcast_if_small(crowded), "gram", "left_semi").select("gram", "doc_id", "component", "size")
    return _verified(own, pairs, threshold).unionByName(
        crowded_links(own.dropDuplicates(["doc_id"]), members, shingles, aligned_similarity, threshold))


def _verified(own: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar."""
    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = own.join(broadcast_if_small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.filter(_similar(threshold)("text_a", "text_b")).select("a", "b")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it to keep."""
    return near_duplicates(table(spark, data_dir, "documents"))
