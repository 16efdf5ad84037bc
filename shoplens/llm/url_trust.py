"""Judge urls by rules and, where no rule fits, by their host's place in the link graph.

Trust starts at hosts whose pages the rules allow and flows along links
(personalised PageRank). Distrust starts at hosts whose pages they block and flows
against the links, to those who link to them. A host is blocked if its distrust
exceeds its trust by more than its ordinary rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.text import ascii_lower, broadcast_if_small, stored, table

RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule (verdict, host, path) that fits, as its text and its verdict; else nulls."""
    text = verdict = F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, rule_host + rule_path).otherwise(text)
        verdict = F.when(fits, kind).otherwise(verdict)
    return text, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight) from rows of (host, html).

    A host links to the hosts named in its pages' links, and a subdomain and its
    parent domain vouch for each other with weight 1.
    """
    links = (pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))).alias("dst"))
        .select("src", ascii_lower(F.col("dst")).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight")))
    hosts = pages.select("host").union(links.select("dst")).distinct()
    labels = F.split("host", r"\.")
    lineage = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = hosts.select(lineage.alias("up")).select(F.explode(F.arrays_zip(
        F.expr("slice(up, 1, size(up) - 1)").alias("src"), F.expr("slice(up, 2, size(up))").alias("dst"))).alias("e"))
    parents = steps.select("e.*").distinct().withColumn("weight", F.lit(1).cast("long"))
    both = parents.unionByName(parents.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return links.unionByName(both).filter("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank per kind: edges (kind, src, dst, weight), seeds (kind, host, mass) -> (kind, host, rank)."""
    out = edges.groupBy("kind", "src").agg(F.sum("weight").alias("all"))
    shares = stored(edges.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst",
                                                            (F.col("weight") / F.col("all")).alias("share")), "host-edges")
    total = seeds.groupBy("kind").agg(F.sum("mass").alias("all")).filter(F.col("all") > 0)
    seeds = stored(seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("mass") / F.col("all")).alias("rank")), "host-seeds")
    ranks = seeds
    for turn in range(1, rounds + 1):
        flow = shares.join(ranks, ["kind", "host"]).select("kind", F.col("dst").alias("host"), (F.col("share") * F.col("rank") * damping).alias("rank"))
        ranks = (flow.unionByName(seeds.withColumn("rank", F.col("rank") * (1 - damping)))
                 .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        if turn % 3 == 0 or turn == rounds:
            ranks = stored(ranks, "host-ranks")
    return ranks


def judge_urls(pages: DataFrame, rules=RULES, threshold: float = 1.0, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Verdict for every url: (page_id, host, path, rule, verdict, distrust), one row per input row.

    ``distrust`` is the host's distrust less its trust, as a multiple of its
    ordinary rank; above ``threshold`` urls without a rule are blocked. Null urls
    and urls without ``://`` have an empty host and path, no rule, and are allowed,
    as are hosts that no seed reaches. Null html has no links. Repeated rows are
    judged alike, an empty table gives an empty result, and other columns are
    ignored.
    """
    host, path = url_parts(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumn("rule", rule).withColumn("verdict", verdict)

    links = stored(host_edges(split), "host-links")
    edges = (links.withColumn("kind", F.explode(F.array(F.lit("trust"), F.lit("usual"))))
             .unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("distrust").alias("kind"))))
    seeds = (ruled.filter("host <> ''").groupBy("host")
             .agg(F.count("*").alias("usual"), F.count_if(F.col("verdict") == "allow").alias("trust"),
                  F.count_if(F.col("verdict") == "block").alias("distrust"))
             .unpivot("host", ["usual", "trust", "distrust"], "kind", "mass").filter("mass > 0"))
    ranks = propagate(edges, seeds)
    mass = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    hosts = stored(ranks.groupBy("host").agg(((mass("distrust") - mass("trust")) / mass("usual")).alias("distrust")), "host-distrust")
    return (ruled.drop("html").join(broadcast_if_small(hosts), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("distrust") > threshold, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's url again, by the rule that fits it or by its host's standing."""
    return judge_urls(table(spark, data_dir, "pages"))
