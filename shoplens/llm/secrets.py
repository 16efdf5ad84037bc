"""Find secrets in texts: known formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long token counts as a secret
if the random model explains it better, by the mean log-likelihood ratio of its
character pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.text import table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
LEAST_CHARACTERS = 8
FIRST, SIZE = ord("+"), ord("z") - ord("+") + 1


def spans_of(text: Column, pattern: str, kind: str, keep) -> Column:
    """Leftmost non-overlapping matches as (start, kind_order, kind, end, value), in code points.

    The pieces between the matches give their places. ``keep`` tests a match.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    order = ("assign", "access", "hex", "random").index(kind)
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,rank:int,kind:string,end:int,value:string>>) as spans)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                       pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(keep(pair["value"]), F.concat(state["spans"], F.array(one)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    spans = F.aggregate(pairs, empty, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty["spans"])


def known_secrets(text: Column) -> Column:
    """Assigned passwords and tokens, access key ids and long hexadecimal strings."""
    return F.concat(spans_of(text, ASSIGN, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
                    spans_of(text, ACCESS, "access", lambda v: F.length(v) >= 20),
                    spans_of(text, r"[0-9a-f]{24,}", "hex", lambda v: F.lit(True)))


def labelled_samples(docs: DataFrame, documents: int = 20_000) -> DataFrame:
    """Rows of (value, random) to train on, from about ``documents`` documents picked by a hash of the id.

    Ordinary identifiers are the documents' own tokens of 8 characters or more
    that are no known secret; random strings are digests of the ids, as
    hexadecimal and as base 64.
    """
    rate = min(1.0, documents / max(1, docs.count()))
    place = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    picked = docs.filter(place < rate)
    plain = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), ASSIGN, " "), "[0-9a-f]{24,}|AKIA[A-Z0-9]{16,}", " ")
    words = picked.select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("value"))
    digests = [F.sha2(F.concat_ws(":", F.lit(i), F.col("doc_id").cast("string")), 256) for i in range(8)]
    codes = picked.select(F.explode(F.array(digests[0], *[F.base64(F.unhex(d)) for d in digests])).alias("value"))
    return words.withColumn("random", F.lit(False)).unionByName(codes.withColumn("random", F.lit(True)))


def train_pair_scores(samples: DataFrame, smooth: float = 20.0) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character pair from ``+`` to ``z``.

    Pairs are counted in Spark; only the table of at most 2 x 80 x 80 counts is
    collected. Rare pairs lean on the frequency of their second character, with
    the weight of ``smooth`` observations. Without samples every ratio is 0. Null values are ignored.
    """
    chars = F.split("value", "")
    code = lambda c: F.ascii(c) - FIRST
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                        lambda i: code(F.element_at("chars", i)) * SIZE + code(F.element_at("chars", i + 1)))
    counts = (samples.filter((F.length("value") > 1) & F.col("value").rlike(r"^[+-z]+$")).withColumn("chars", chars)
              .select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect())
    seen = {kind: [0] * SIZE * SIZE for kind in (False, True)}
    for row in counts:
        seen[row["random"]][row["pair"]] += row["count"]

    def likelihood(kind: bool) -> list[float]:
        n = seen[kind]
        single = [(sum(n[b::SIZE]) + 0.5) / (sum(n) + 0.5 * SIZE) for b in range(SIZE)]
        before = [sum(n[a * SIZE:(a + 1) * SIZE]) for a in range(SIZE)]
        return [math.log((x + smooth * single[i % SIZE]) / (before[i // SIZE] + smooth)) for i, x in enumerate(n)]
    return [a - b for a, b in zip(likelihood(True), likelihood(False))]


def randomness(value: Column, scores: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs; above 0 speaks for a random string."""
    ratios = F.split(F.lit(",".join(f"{x:.5g}" for x in scores)), ",").cast("array<double>")
    code = lambda c: F.ascii(c) - FIRST
    total = F.transform(F.array(F.split(value, "")), lambda chars: F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
        lambda acc, i: acc + F.element_at(ratios, code(F.element_at(chars, i)) * SIZE + code(F.element_at(chars, i + 1)) + 1)))
    return total[0] / (F.length(value) - 1)


def find_secrets(docs: DataFrame, scores: list[float], threshold: float = 2.5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All secrets of every whole text: (doc_id, spans), spans as (start, rank, kind, end, value).

    Known formats always count; random-looking tokens of 20 characters or more
    and of at least 8 different ones are added where they touch none of these. Positions are code points, the end
    exclusive. A null or empty text has no spans. Each row is judged by itself, so
    repeated rows and ids give equal results; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    random = lambda v: (F.size(F.array_distinct(F.split(v, ""))) >= LEAST_CHARACTERS) & (randomness(v, scores) > threshold)
    known = docs.select(F.col(id_col).alias("doc_id"), known_secrets(text).alias("known"),
                        spans_of(text, TOKEN, "random", random).alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return known.select("doc_id", F.array_sort(F.concat("known", apart)).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each known format it holds, and where all secrets are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_pair_scores(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), count("random"))
