"""Near-duplicate vectors by PCA-ordered tiled comparison.

Vectors of a group are turned to principal axes, so the leading coordinates carry
most of every product. Tiles of vectors are compared pairwise: products are summed
over the leading coordinates first, the rest is bounded by the norms of the
remaining coordinates, and rows and columns that cannot reach the threshold any
more are dropped. Exact copies are collapsed first, and a tile pair returns one row
per linked vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.text import broadcast_if_small, stored, table

STEPS = (8, 24)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _sum_products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for f in frames:
        for size, part in f.groupby("size"):
            if "vector" in part:
                u = unit(np.stack(part["vector"].to_list()))
                new = u.T @ u
            else:
                new = sum(np.frombuffer(x).reshape(size, size) for x in part["products"])
            sums[size] = sums.get(size, 0) + new
    yield pd.DataFrame([(size, x.tobytes()) for size, x in sums.items()], columns=["size", "products"])


def principal_axes(vectors: DataFrame, fan_in: int = 32) -> dict[int, np.ndarray]:
    """Orthonormal axes by falling variance for every vector length, from all rows of (size, vector)."""
    schema = "size int, products binary"
    sums = vectors.select("size", "vector").mapInPandas(_sum_products, schema)
    sums = sums.repartition(fan_in).mapInPandas(_sum_products, schema).coalesce(1).mapInPandas(_sum_products, schema)
    return {r["size"]: np.linalg.eigh(np.frombuffer(r["products"]).reshape(r["size"], -1))[1][:, ::-1] for r in sums.collect()}


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, columns, links between them) that hold every pair of unit vectors with cosine >= threshold."""
    ta, tb = a @ axes, b @ axes
    rows, cols = np.arange(len(a)), np.arange(len(b))
    partial, done = np.zeros((len(a), len(b))), 0
    for upto in (s for s in STEPS if s < a.shape[1]):
        partial += ta[rows, done:upto] @ tb[cols, done:upto].T
        done = upto
        rest = np.outer(np.linalg.norm(ta[rows, done:], axis=1), np.linalg.norm(tb[cols, done:], axis=1))
        alive = partial + rest >= threshold - 1e-9
        r, c = alive.any(axis=1), alive.any(axis=0)
        rows, cols, partial = rows[r], cols[c], partial[r][:, c]
        if not len(rows):
            break
    return rows, cols, a[rows] @ b[cols].T >= threshold


def roots(links: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column reaches over the links of one tile pair."""
    far = np.iinfo(np.int64).max
    row, col = row_ids.copy(), np.full(len(col_ids), far)
    while True:
        new_col = np.minimum(col_ids, np.where(links, row[:, None], far).min(axis=0, initial=far))
        new_row = np.minimum(row, np.where(links, new_col, far).min(axis=1, initial=far))
        if (new_col == col).all() and (new_row == row).all():
            return row, col
        row, col = new_row, new_col


def _compare(axes: dict[int, np.ndarray], threshold: float, chunk: int = 1024):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for p in f.itertuples():
                a_ids, b_ids = np.frombuffer(p.a_ids, np.int64), np.frombuffer(p.b_ids, np.int64)
                a = unit(np.frombuffer(p.a_vectors).reshape(len(a_ids), -1))
                b = unit(np.frombuffer(p.b_vectors).reshape(len(b_ids), -1))
                a_copies, b_copies = np.frombuffer(p.a_copies, np.int64), np.frombuffer(p.b_copies, np.int64)
                same = p.a_tile == p.b_tile
                for start in range(0, len(a), chunk):
                    rows, cols, links = linked(a[start:start + chunk], b, axes[a.shape[1]], threshold)
                    rows = rows + start
                    if same:
                        links &= rows[:, None] != cols
                    r, c = links.any(axis=1), links.any(axis=0)
                    rows, cols, links = rows[r], cols[c], links[r][:, c]
                    if not len(rows):
                        continue
                    row_root, col_root = roots(links, a_ids[rows], b_ids[cols])
                    yield pd.DataFrame({"text_id": a_ids[rows], "links": links @ b_copies[cols], "root": row_root})
                    yield pd.DataFrame({"text_id": b_ids[cols], "links": 0 if same else a_copies[rows] @ links, "root": col_root})
    return run


def _pack(f: pd.DataFrame) -> pd.DataFrame:
    f = f.sort_values("id")
    return pd.DataFrame([(f["tile"].iloc[0], f["group"].iloc[0], f["id"].to_numpy(np.int64).tobytes(), f["copies"].to_numpy(np.int64).tobytes(),
                          np.stack(f["vector"].to_list()).astype(np.float64).tobytes())],
                        columns=["tile", "group", "ids", "copies", "vectors"])


def link_vectors(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 2048, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Vectors of equal label with cosine >= threshold: (vec_id, n_links, component_id, kept), one row per input row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links. Vectors that are null, empty, zero or hold
    null or non-finite values, and those without a label, link with nothing, nor
    do vectors of different lengths. Ids must be distinct integers: rows that
    repeat an id count as several vectors. An empty table gives an empty result,
    and other columns are ignored.
    """
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                         F.col(label_col).cast("string").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = own.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    key = F.xxhash64("label", "vector").alias("key")
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("vector")).withColumn("group", F.concat_ws(":", "size", "label")), "distinct-vectors")
    axes = principal_axes(distinct)
    tiles = distinct.groupBy("group").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = stored(tiles, "tile-counts")
    placed = (distinct.join(broadcast_if_small(tiles), "group")
              .withColumn("tile", F.concat_ws("/", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("tiles")), "group")))
    packed = stored(placed.select("tile", "group", "id", "copies", "vector").groupBy("tile")
                    .applyInPandas(_pack, "tile string, group string, ids binary, copies binary, vectors binary"), "tiles")
    names = packed.select("tile", "group")
    pairs = (names.withColumnRenamed("tile", "a_tile").join(names.withColumnRenamed("tile", "b_tile"), "group")
             .filter("a_tile <= b_tile").drop("group"))
    side = lambda s: packed.select(*[F.col(c).alias(f"{s}_{c}") for c in ("tile", "ids", "copies", "vectors")])
    both = pairs.repartition("a_tile", "b_tile").join(side("a"), "a_tile").join(side("b"), "b_tile").repartition("a_tile", "b_tile")
    found = stored(both.mapInPandas(_compare(axes, threshold), "text_id long, links long, root long"), "vector-links")

    links = found.groupBy(F.col("text_id").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select("id", "copies", F.xxhash64("label", "vector").alias("key")).withColumnRenamed("id", "node")
               .join(links, "node", "left").join(groups, "node", "left")
               .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    linked_rows = usable.select("id", key).join(classes, "key")
    alone = own.join(usable.select("id"), "id", "left_anti").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (linked_rows.drop("key").unionByName(alone)
            .select(F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return link_vectors(table(spark, data_dir, "embeddings"))
