"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents get an expected number
of copies that reaches the target; the whole part is taken for certain, and the
fraction is the inclusion probability of one more copy. Those further copies are
drawn by Pareto order sampling: documents are ranked by the odds of a random
number divided by their inclusion odds, and the lowest ranks are taken until the
source's words are used up. The random number is a hash of the id and a seed, so
reruns draw the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplens.llm.text import broadcast_if_small, stored, table, word_count

SLICES = 1024


def fill_shares(parts: DataFrame, group: list[str], total: str, weight: str, cap: str) -> DataFrame:
    """Share ``total`` among the rows of each group by weight, no row above its cap.

    What a capped row cannot take is shared again among the others. Adds the
    column ``share``. ``parts`` has one row per source or length class.
    """
    by_need = Window.partitionBy(*group).orderBy(F.col(cap) / F.col(weight), *[c for c in parts.columns if c not in group])
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col(total) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum(weight).over(after)
    levels = parts.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col(weight) <= F.col(cap))
    # The first row that stays under its cap fixes the level for itself and all later rows.
    first = F.min(F.when(F.col("_open"), F.struct(F.col(cap) / F.col(weight), "_level"))).over(Window.partitionBy(*group))
    share = F.least(F.col(cap).cast("double"), F.coalesce(first["_level"] * F.col(weight), F.col(cap).cast("double")))
    return levels.withColumn("share", share).drop("_level", "_open")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_copies: int) -> DataFrame:
    """Target words of each source: (source, source_size) -> adds ``target``.

    Sources in code-point order, null last, take the weights in turn. One row per
    source passes through a single window task; documents never do.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    ranked = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
              .withColumn("_cap", F.col("source_size") * max_copies)
              .withColumn("_all", F.sum("source_size").over(Window.partitionBy()) * budget)
              .withColumn("_one", F.lit(1)))
    filled = fill_shares(ranked.filter("source_size > 0"), ["_one"], "_all", "_weight", "_cap")
    empty = ranked.filter("source_size = 0").withColumn("share", F.lit(0.0))
    return filled.unionByName(empty).select("source", "source_size", F.col("share").alias("target"))


def _same_source(name: str = "source") -> Column:
    return F.col(f"l.{name}").eqNullSafe(F.col(f"r.{name}"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), budget: float = 1.0, max_copies: int = 3,
                seed: int = 7) -> DataFrame:
    """Number of copies of each document that bring each source to its target words.

    Returns (doc_id, source, size, source_size, target, expected, copies), one row
    per input row. Longer documents get a mildly higher share of their source
    (weight 1 + log2 of the size class), as they hold more connected text.

    Null or empty texts have size 0 and no copies. Null sources form one source,
    the last. Rows that repeat an id are drawn alike. An empty table gives an
    empty result. Columns other than the three named ones are ignored.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    sized = stored(sized.withColumn("band", F.floor(F.log2(F.col("size") + 1)).cast("int"))
                   .withColumn("u", uniform), "mix-sizes")

    bands = stored(sized.groupBy("source", "band").agg(F.sum("size").alias("words")), "mix-bands")
    targets = stored(source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")),
                                    weights, budget, max_copies), "mix-targets")
    shares = (bands.filter("words > 0").alias("l").join(broadcast_if_small(targets).alias("r"), _same_source())
              .select("l.*", "r.source_size", "r.target")
              .withColumn("_weight", F.col("words") * (F.col("band") + 1.0))
              .withColumn("_cap", F.col("words") * max_copies))
    shares = stored(fill_shares(shares, ["source"], "target", "_weight", "_cap")
                    .select("source", "band", (F.col("share") / F.col("words")).alias("expected")), "mix-shares")

    wanted = (sized.alias("l").join(broadcast_if_small(shares).alias("r"),
                                    _same_source() & (F.col("l.band") == F.col("r.band")), "left")
              .select("l.*", F.coalesce("r.expected", F.lit(0.0)).alias("expected")))
    whole = F.floor(F.col("expected") + 1e-9)
    part = F.greatest(F.col("expected") - whole, F.lit(0.0))
    odds = (F.col("u") / (1 - F.col("u"))) / (part / (1 - part))
    ranked = stored(wanted.withColumn("whole", whole)
                    .withColumn("place", F.when((part > 1e-9) & (F.col("size") > 0), odds / (1 + odds))), "mix-ranks")
    certain = ranked.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    missing = (targets.alias("l").join(certain.alias("r"), _same_source())
               .select("l.source", "l.source_size", "l.target", (F.col("l.target") - F.col("r.certain")).alias("open")))
    cuts = stored(_cuts(ranked, missing), "mix-cuts")

    picked = (ranked.alias("l").join(broadcast_if_small(cuts).alias("r"), _same_source(), "left")
              .select("l.*", "r.source_size", "r.target", "r.cut", "r.last_id"))
    more = (F.col("place") < F.col("cut")) | F.coalesce(F.col("doc_id") == F.col("last_id"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(more, 1).otherwise(0)).otherwise(0)
    return picked.select("doc_id", "source", "size", "source_size", "target", "expected", copies.cast("int").alias("copies"))


def _cuts(ranked: DataFrame, missing: DataFrame) -> DataFrame:
    """Where each source's ranking stops: every document placed under ``cut`` is taken, and ``last_id``.

    The words are summed per slice of the ranking, then per document only inside
    the slice where the open words run out. The last place goes to the document
    not yet taken whose size is nearest to the words still missing.
    """
    slices = (ranked.filter("place is not null")
              .groupBy("source", F.floor(F.col("place") * SLICES).alias("slice")).agg(F.sum("size").alias("words")))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("upto", F.sum("words").over(upto))
    edge = (slices.alias("l").join(missing.alias("r"), _same_source()).filter("l.upto > r.open")
            .groupBy("l.source").agg(F.min_by(F.struct("l.slice", (F.col("r.open") - F.col("l.upto") + F.col("l.words")).alias("open")),
                                              "l.slice").alias("edge"))
            .select("source", "edge.slice", "edge.open"))
    edge = stored(edge, "mix-edges")
    inside = (ranked.filter("place is not null").alias("l")
              .join(broadcast_if_small(edge).alias("r"), _same_source() & (F.floor(F.col("l.place") * SLICES) == F.col("r.slice")))
              .select("l.source", "l.doc_id", "l.place", "l.size", "r.open"))
    order = Window.partitionBy("source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("upto", F.sum("size").over(order))
    over = (inside.filter("upto > open").groupBy("source")
            .agg(F.min("place").alias("cut"), F.min_by(F.col("open") - F.col("upto") + F.col("size"), F.struct("place", "doc_id")).alias("gap")))
    over = stored(over, "mix-over")
    left_over = (ranked.filter("place is not null").alias("l").join(broadcast_if_small(over).alias("r"), _same_source())
                 .filter("l.place >= r.cut"))
    last = (left_over.groupBy("l.source")
            .agg(F.min_by(F.struct("l.doc_id", "l.size", "r.gap"),
                          F.struct(F.abs(F.col("l.size") - F.col("r.gap")), "l.place", "l.doc_id")).alias("last"),
                 F.first("r.cut").alias("cut")))
    last = last.select("source", "cut", F.when(F.abs(F.col("last.size") - F.col("last.gap")) < F.col("last.gap"),
                                               F.col("last.doc_id")).alias("last_id"))
    return (missing.alias("l").join(last.alias("r"), _same_source(), "left")
            .select("l.source", "l.source_size", "l.target",
                    F.coalesce("r.cut", F.when(F.col("l.open") > 0, 2.0).otherwise(0.0)).alias("cut"), "r.last_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "source", "expected", "copies")
