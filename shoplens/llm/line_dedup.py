"""Drop lines that many documents share, found with levelled sorted runs of line hashes.

A run is a table of (key, docs) sorted by key: how many documents of a batch hold
a line. Every batch adds one run at level 0. As soon as a level holds ``fanout``
runs they are merged into one run of the next level, so n batches leave about
log(n) runs to read.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from shoplens.llm.text import SPACES, ascii_lower, broadcast_if_small, stored, table


def line_keys(text: Column) -> Column:
    """Hash of each line without outer white space and case; null for a blank line.

    64-bit hashes: among 10^10 different lines about three pairs share a key.
    """
    clean = lambda line: ascii_lower(F.btrim(line, F.lit(SPACES)))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                       lambda line: F.when(clean(line) != "", F.xxhash64(clean(line))))


class LineRuns:
    """Levelled runs of line counts. ``levels`` lists each level's runs; pass it to continue a family."""

    def __init__(self, fanout: int = 4, levels: list[list[DataFrame]] | None = None):
        self.fanout = fanout
        self.levels = levels or []

    def add(self, lines: DataFrame) -> None:
        """Add one batch of (doc_id, key) rows, each pair once, and compact full levels."""
        run = lines.groupBy("key").agg(F.count("*").alias("docs"))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(stored(run.sortWithinPartitions("key"), f"line-run-{level}"))
            if len(self.levels[level]) < self.fanout:
                return
            run, self.levels[level] = self._merged(self.levels[level]), []
            level += 1

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("docs").alias("docs"))

    def held(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` documents of all batches hold."""
        return self._merged([run for level in self.levels for run in level]).filter(F.col("docs") >= min_docs).select("key")

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Rows of a new batch whose key no run holds: a merge anti-join with every run."""
        return reduce(lambda left, run: left.join(run, "key", "left_anti"),
                      [run for level in self.levels for run in level], lines)


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, drops: pd.Series) -> pd.Series:
    def keep(text, drop):
        if text is None or drop is None:
            return text
        gone = set(drop)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return pd.Series([keep(*x) for x in zip(texts, drops)], dtype=object)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, id_col: str = "doc_id",
                      text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold, ignoring case and outer white space.

    Returns (doc_id, text, n_lines, n_dropped), one row per input row; ``text`` is
    what remains. The columns named in ``carry`` come along in the struct
    ``carried``. Blank lines always stay. A null text stays null and counts as one
    line, as does an empty one. Rows that repeat an id count as one document, each
    with its own lines. An empty table gives an empty result, and other columns
    are ignored.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carried).withColumn("version", F.xxhash64("text"))
    lines = stored(own.select("doc_id", "version", F.posexplode(line_keys(F.col("text"))).alias("line", "key"))
                   .filter("key is not null")
                   .withColumn("batch", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(batches))), "line-keys")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch).select("doc_id", "key").distinct())
    shared = stored(runs.held(min_docs), "line-shared")
    drops = (lines.join(broadcast_if_small(shared), "key", "left_semi")
             .groupBy("doc_id", "version").agg(F.collect_set("line").alias("drops")))
    same = F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("l.version") == F.col("r.version"))
    joined = own.alias("l").join(drops.alias("r"), same, "left")
    return joined.select("l.doc_id", _without_lines("l.text", "r.drops").alias("text"),
                         F.size(F.split(F.coalesce("l.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("r.drops"), F.lit(0)).cast("long").alias("n_dropped"),
                         *(["l.carried"] if carry else []))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, the dropped ones and a digest of the text that stays."""
    kept = drop_shared_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
