"""Build the trie of all conversation prefixes by peeling off last turns.

A node stands for the first turns that some conversations share. Starting from the
greatest depth, the conversations that end at a depth are merged with the nodes that
survived from below, every group becomes a node, and each node loses its last turn
and moves up. Counts, subtree sums and children are gathered on the way, so no node
is looked at twice. Few conversations are very long; the levels that only they reach
are peeled within one stage, the others by one aggregation each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType

from shoplens.llm.text import stored, word_count
from shoplens.session import job_folder

# Prefix keys from the root to the node, words of each turn, and what is known of the node's subtree.
NODE = "keys array<binary>, words array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
IDS_PER_TEXT = 1 << 16


@F.pandas_udf(ArrayType(BinaryType()))
def _prefix_keys(turns: pd.Series) -> pd.Series:
    """A 128-bit key of every prefix of a list of turn digests, the empty prefix first."""
    def keys(digests) -> list[bytes]:
        state, out = blake2b(digest_size=16), [b""]
        for digest in digests:
            state.update(digest)
            out.append(state.copy().digest())
        return out
    return turns.map(keys)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row (conv_id, keys, words) per conversation; texts are shuffled as digests only."""
    digest = F.unhex(F.md5(F.concat(F.md5(F.coalesce("role", F.lit(""))), F.coalesce("text", F.lit("")))))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), word_count(F.col("text")).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", _prefix_keys("turns.digest").alias("keys"), F.col("turns.words").alias("words"))


def _merged(entries: DataFrame) -> DataFrame:
    """One node for all entries with the same last key."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = (entries.groupBy(F.element_at("keys", -1))
             .agg(F.any_value("keys").alias("keys"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"), *sums))
    own = F.when(F.size("words") > 0, (F.col("n_convs") - 1) * F.try_element_at("words", F.lit(-1))).otherwise(0)
    return (nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).withColumn("saved_tokens", F.col("saved_tokens") + own)
            .select("keys", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))


def _moved_up(nodes: DataFrame) -> DataFrame:
    return (nodes.withColumn("keys", F.slice("keys", 1, F.size("keys") - 1)).withColumn("words", F.slice("words", 1, F.size("words") - 1))
            .withColumn("n_children", F.lit(1).cast("long")))


def _peel_below(top: int):
    """Peel from the greatest depth up to ``top``; a partition holds all conversations with the same first ``top`` turns."""
    def peel(ended: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_depth, nodes = defaultdict(list), []
        for row in (row for f in ended for row in f.itertuples(index=False)):
            by_depth[len(row.words)].append([row.keys, row.words, row.conv_id, row.n_convs, 0, 0, 0])
        survivors = []
        for depth in range(max(by_depth, default=0), top - 1, -1):
            level = {}
            for entry in by_depth[depth] + survivors:
                node = level.setdefault(entry[0][depth], entry)
                if node is not entry:
                    node[2] = min(node[2], entry[2])
                    node[3:] = [a + b for a, b in zip(node[3:], entry[3:])]
            survivors = []
            for keys, words, conv_id, n_convs, children, leaves, saved in level.values():
                leaves, saved = max(leaves, 1), saved + (n_convs - 1) * words[depth - 1]
                # Only nodes that go on to the next stage need their whole path.
                low = 0 if depth == top else depth - 1
                nodes.append((keys[low:depth + 1], words[low:depth], conv_id, n_convs, children, leaves, saved, depth))
                survivors.append([keys, words, conv_id, n_convs, 1, leaves, saved])
        yield pd.DataFrame(nodes, columns=["keys", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "depth"])
    return peel


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order.

    The ids are joined in many short texts; one task only passes a node's texts on to its digest.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = (paths.select(F.element_at("keys", -1).alias("key"), "conv_id").groupBy("key", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("place"))
             .agg(ids.alias("ids")).repartition("key").sortWithinPartitions("key", "place"))

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for f in frames:
            done = []
            for key, ids in zip(f["key"], f["ids"]):
                if key == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((last, state.hexdigest()))
                last, state = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if state:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["key", "ends_sha256"])

    return texts.select("key", "ids").mapInPandas(digests, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, few_turns: int = 10_000) -> DataFrame:
    """Every node of the trie of conversations: its members, children, leaves and repeated words.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add the conv_id
    of conversations without turns. A node is a distinct sequence of first turns, from
    the root, which all conversations share. Returns depth, conv_id (smallest member),
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (childless nodes in
    the subtree), saved_tokens (words of last turns that members beyond the first
    repeat, over the subtree) and ends_sha256 (digest of the ids that end here).

    Null roles and texts count as empty, null turns come first, and turns of one
    number stand in a fixed order. Repeated rows are turns of their own. Rows without
    conv_id are left out, other columns are ignored, and without conversations there
    are no nodes. One conversation's turn digests must fit in a task's memory.

    The deepest levels that hold at most ``few_turns`` turns, or a thousandth of all, are peeled in one stage.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    zero = F.lit(0).cast("long")
    ended = stored(paths.groupBy(F.element_at("keys", -1)).agg(
        F.any_value("keys").alias("keys"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs")).select("keys", "words", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
                                             zero.alias("saved_tokens"), F.size("words").alias("depth")).sortWithinPartitions("depth"), "conversation-ends")
    lengths = dict(ended.groupBy("depth").count().collect())
    few = max(few_turns, sum(d * n for d, n in lengths.items()) // 1000)
    top = depth = max(lengths, default=-1)
    longer = turns_below = 0
    while depth > 0 and turns_below + longer + lengths.get(depth, 0) <= few:
        longer += lengths.get(depth, 0)
        turns_below += longer
        depth -= 1

    folder = job_folder(spark, "conversation-trie")
    level = lambda name: spark.read.schema(f"{NODE}, depth int").parquet(f"{folder}/{name}")
    survivors = None
    if depth < top:
        shared = F.element_at("keys", depth + 2)
        (ended.filter(F.col("depth") > depth).repartition(shared).mapInPandas(_peel_below(depth + 1), f"{NODE}, depth int")
         .write.parquet(f"{folder}/below"))
        survivors = level("below").filter(F.col("depth") == depth + 1)
    for d in range(depth, -1, -1):
        entries = ended.filter(F.col("depth") == d)
        if survivors is not None:
            entries = entries.unionByName(_moved_up(survivors).withColumn("depth", F.lit(d)))
        _merged(entries).withColumn("depth", F.lit(d)).write.parquet(f"{folder}/level-{d}")
        survivors = level(f"level-{d}")

    nodes = level("*") if lengths else ended
    nodes = nodes.withColumn("key", F.element_at("keys", -1)).withColumn("parent_key", F.try_element_at("keys", F.lit(-2))).drop("keys", "words")
    parents = nodes.filter("n_children > 0").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_ends(paths), "key", "left").join(parents, "parent_key", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
