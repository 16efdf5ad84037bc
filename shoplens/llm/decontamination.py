"""Find benchmark passages in documents with a positional inverted index.

The index holds one posting (term, doc_id, pos) per occurrence of a benchmark
term. For each window of consecutive benchmark words the two rarest terms are
looked up. Their positions, less the terms' offsets in the passage, give the
diagonals on which the passage could lie; only diagonals on both lists are
compared word by word with the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplens.llm.text import ascii_lower, broadcast_if_small, stored, table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def match_words(text: Column) -> Column:
    """Lower-cased words: digits, letters and all characters beyond ASCII."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def passages(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct word sequences of the items with the ids that have them."""
    return (items.select(F.col(id_col).cast("string").alias("item"), match_words(F.col(text_col)).alias("words"))
            .filter(F.size("words") > 0)
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .withColumn("passage", F.xxhash64("words")))


def positional_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings (term, doc_id, pos) of all words, or of those in ``terms``, for rows of (doc_id, text)."""
    postings = docs.select("doc_id", F.posexplode(match_words(F.col("text"))).alias("pos", "term"))
    return postings.join(broadcast_if_small(terms), "term") if terms is not None else postings


def rare_terms(found: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """The rarest and second rarest term of every window: (rank, passage, offset, term).

    Neighbouring windows mostly share them, so a passage needs few lookups.
    Windows with a word that no document holds cannot occur and are left out.
    """
    words = found.select("passage", F.size("words").alias("n"), F.posexplode("words").alias("offset", "term"))
    known = words.join(counts, "term", "left")
    first = F.sequence(F.greatest(F.col("offset") - width + 1, F.lit(0)),
                       F.least(F.col("offset"), F.greatest(F.col("n") - width, F.lit(0))))
    spread = known.select("*", F.explode(first).alias("window"))
    order = Window.partitionBy("passage", "window").orderBy("count", "offset")
    whole = F.min(F.col("count").isNotNull()).over(Window.partitionBy("passage", "window"))
    ranked = spread.withColumn("rank", F.row_number().over(order)).withColumn("whole", whole)
    picked = ranked.filter("whole and rank <= 2")
    single = picked.filter("n = 1").withColumn("rank", F.lit(2))
    return picked.unionByName(single).select("rank", "passage", "offset", "term").distinct()


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents contain ``width`` consecutive words of a benchmark item.

    Returns (doc_id, n_words, matches, near), one row per input row. ``matches``
    lists exact phrases as (start, length, items), in words; a shorter item counts
    as one phrase. With ``slack`` above 0, ``near`` lists the places of phrases whose
    words all stand within ``slack`` words of where the phrase has them, exact ones included.

    A null text has no words. Items without words match nothing; items with equal
    words are found together. Rows that repeat a document id are matched as one
    document's copies, each with its own text. Empty tables give no matches, and
    other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(passages(items, item_col, item_text_col), "benchmark-passages")
    terms = stored(found.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    index = stored(positional_index(own, terms), "benchmark-postings")
    rare = stored(rare_terms(found, index.groupBy("term").count(), width), "benchmark-rare-terms")

    def diagonals(rank: int) -> DataFrame:
        return (index.join(broadcast_if_small(rare.filter(F.col("rank") == rank)), "term")
                .select("passage", "doc_id", (F.col("pos") - F.col("offset")).alias("at")).distinct())

    both = (_places_between(diagonals(1), diagonals(2), slack) if slack
            else diagonals(1).join(diagonals(2), ["passage", "doc_id", "at"], "left_semi"))
    # A passage's words travel once per document, not with each of its places.
    together = both.groupBy("passage", "doc_id").agg(F.collect_set("at").alias("ats"))
    places = (together.join(broadcast_if_small(found), "passage")
              .groupBy("doc_id").agg(F.collect_list(F.struct("ats", "words", "items")).alias("passages"))
              .select("doc_id", F.expr("flatten(transform(passages, q -> transform(q.ats, at -> struct(at as at, q.words as words, q.items as items))))").alias("places")))

    joined = (own.alias("l").join(places.alias("r"), F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")), "left")
              .select("l.doc_id", match_words(F.col("l.text")).alias("words"), "r.places"))
    found = joined.select("doc_id", F.size("words").cast("long").alias("n_words"), _phrases(width, slack).alias("found"))
    plain = lambda places: F.transform(places, lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"), m["items"].alias("items")))
    return found.select("doc_id", "n_words", plain(F.filter("found", lambda m: m["exact"])).alias("matches"),
                        plain(F.col("found") if slack else F.filter("found", lambda m: F.lit(False))).alias("near"))


def _places_between(first: DataFrame, second: DataFrame, slack: int) -> DataFrame:
    """Places within ``slack`` words of a diagonal of either side.

    Diagonals meet by stretches of a text; those near the edge of a stretch go to its neighbour as well.
    """
    stretch = lambda at: F.floor(at / (32 * slack))
    a = first.withColumn("stretch", stretch(F.col("at")))
    b = second.select("passage", "doc_id", F.col("at").alias("other"), F.explode(F.array_distinct(F.array(
        stretch(F.col("at") - 2 * slack), stretch(F.col("at") + 2 * slack)))).alias("stretch"))
    near = a.join(b, ["passage", "doc_id", "stretch"]).filter(F.abs(F.col("at") - F.col("other")) <= 2 * slack)
    between = F.sequence(F.greatest("at", "other") - slack, F.least("at", "other") + slack)
    return near.select("passage", "doc_id", F.explode(between).alias("at"))


def _phrases(width: int, slack: int) -> Column:
    """Windows of the candidate places that lie in ``words`` within ``slack`` words, and whether they do exactly."""
    exact = "(p.at + s >= 0 and slice(row.words, greatest(p.at + s + 1, 1), least({w}, size(p.words))) = slice(p.words, s + 1, {w}))"
    there = exact if not slack else (
        "forall(sequence(s, s + least({w}, size(p.words)) - 1), o -> array_contains(slice(row.words, greatest(p.at + o + 1 - {k}, 1),"
        " greatest(least(p.at + o + 1 + {k}, 2 * {k} + 1), 0)), p.words[o]))")
    # The words enter as a lambda's argument, so they are split once per row and not once per comparison.
    return F.expr(("transform(array(struct(words, places)), row -> coalesce(flatten(transform(row.places, p -> transform("
                   "filter(sequence(0, greatest(size(p.words) - {w}, 0)), s -> " + there + "), s -> struct(greatest(p.at + s, 0) as start,"
                   " least({w}, size(p.words)) as length, p.items as items, " + (exact if slack else "true") + " as exact)))),"
                   " array()))[0]").format(w=width, k=slack))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside benchmark phrases and the items they come from.

    ``n_near`` counts the items found when words may also stand one place off, as after a swap.
    """
    found = find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), slack=1)
    hit = F.expr("size(array_distinct(flatten(transform(matches, m -> sequence(m.start, m.start + m.length - 1)))))")
    items = lambda places: F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda m: m["items"]))))
    counted = found.select("doc_id", "n_words", hit.cast("long").alias("n_hit"), items("matches").alias("items"), items("near").alias("near"))
    return counted.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))
