"""Near-duplicates, mixing, languages, secrets, urls and vectors, on data made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.embedding_links import link_vectors
from shoplens.llm.language import predict_language, train_language_model
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import aligned_similarity, near_duplicates, shingles
from shoplens.llm.secrets import find_secrets, labelled_samples, train_pair_scores
from shoplens.llm.url_trust import judge_urls


def test_near_duplicates(documents, words):
    base = words(300, 1).split()
    edited = lambda at: " ".join(base[:at] + ["changed"] + base[at + 1:])
    half = " ".join(base[:150]) + " " + words(150, 2)
    shuffled = " ".join(sum((base[i:i + 60] for i in range(240, -1, -60)), []))
    texts = [" ".join(base), edited(50), edited(200), " ".join(base), half, words(300, 3), None, "", "", "one two", "one two", shuffled]
    got = {r["doc_id"]: (r["class_id"], r["kept"]) for r in near_duplicates(documents(texts)).collect()}
    assert [got[i][0] for i in range(12)] == [0, 0, 0, 0, 4, 5, 6, 7, 8, 9, 9, 11]
    assert sorted(i for i in got if not got[i][1]) == [1, 2, 3, 10]
    assert near_duplicates(documents([])).count() == 0


def test_large_group_of_near_copies_is_one_class(documents, words):
    base = words(200, 5).split()
    texts = [" ".join(base[:i] + [f"w{i}"] + base[i + 1:]) for i in range(200)]
    assert {r["class_id"] for r in near_duplicates(documents(texts)).collect()} == {0}


def groups_of_all_pairs(texts):
    """The smallest index in each text's group, from comparing all pairs."""
    grams, group = [shingles(t) for t in texts], list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if group[i] != group[j] and aligned_similarity(grams[i], grams[j], 0.8) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_copies_within_a_large_family_on_one_template(documents, words):
    template, texts = words(44, 8), []
    for i in range(300):
        own = words(12, 100 + i).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:5], "changed", *own[6:]])]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(texts)).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_versions_linked_only_through_one_text_stay_together(documents, words):
    """Each family has one text that all others were edited from, and few of these are similar to each other."""
    texts = []
    for family in range(4):
        base = words(100, 500 + family).split()
        edits = np.random.default_rng(family).permutation(np.arange(5, 95, 5))
        places = [(int(a), int(b)) for a in edits[:9] for b in edits[9:]]
        versions = [" ".join(f"edit{k}" if at in pair else word for at, word in enumerate(base)) for k, pair in enumerate(places)]
        texts += versions[:40] + [" ".join(base)] + versions[40:]
    want = groups_of_all_pairs(texts)
    assert len(set(want)) == 4
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(texts)).collect()}
    assert got == dict(enumerate(want))


@pytest.mark.parametrize("length", [4, 20, 100, 400])
def test_a_fifth_of_the_shingles_added_at_either_end(words, length):
    text, more = words(length + 4, 6), words(length // 4, 7)
    for longer in (f"{more} {text}", f"{text} {more}"):
        assert aligned_similarity(shingles(text), shingles(longer), 0.8) == 0.8


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (41, 40), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(31)}, 40: 40, 41: 40, 50: 40}


def test_mix_reaches_targets(spark, words):
    rows = [(i, words(5 + i % 40, i), [None, "a", "b", "c"][min(3, i % 9)]) for i in range(900)] + [(9000, None, "a"), (9001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mix = mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and mix["copies"].max() <= 3
    mix["taken"] = mix["size"] * mix["copies"]
    sums = mix.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 5).all()
    assert sums["target"].sum() == pytest.approx(sums["size"].sum())
    assert (sums["target"] <= 3 * sums["size"] + 1e-6).all()
    again = mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(mix["doc_id"], mix["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mix_sources(docs.limit(0)).count() == 0


def test_language_held_out(spark, words):
    rows = [(i, words(20 + i % 50, i, letters), lang) for i in range(150) for letters, lang in [(("abcdefgh", "x"), ("efghijkl", "y"), ("çéüabñ", "z"))[i % 3]]]
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "12 34 !", "y"), (902, "abcabc", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 100 or doc_id >= 900"))
    got = {r["doc_id"]: r for r in predict_language(docs.withColumn("score", F.lit(-1)), model).collect()}
    held_out = [got[i]["lang_pred"] == lang for i, _, lang in rows if i >= 100]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in predict_language(docs, train_language_model(docs.limit(0))).collect()} == {"und"}


def test_secrets(documents, words):
    # All credentials here are made up for the test.
    hexes, key, noise = "0123456789abcdef" * 2, "AKIA" + "Q7" * 9, "x9Kq2LmZ8vTbR4wYp7NcHs5D"
    texts = [f'é {words(30, 1)} Password: "hunter2hunter" {hexes}', f"token=abc token = '{hexes}'", f"{key} {noise} internationalization_of_names",
             None, "", "secret=token:xyzabcd"] + [
        " ".join(map("".join, zip(*[iter(words(300, i, "aeioulnrst").split())] * 3))) for i in range(10, 40)]
    docs = documents(texts)
    scores = train_pair_scores(labelled_samples(documents(texts[6:])))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(docs, scores).collect()}
    at = texts[0].index("Password")
    assert got[0] == [("assign", at, at + 24), ("hex", len(texts[0]) - 32, len(texts[0]))]
    assert [k for k, *_ in got[1]] == ["assign", "hex"]
    assert [k for k, *_ in got[2]] == ["access", "random"] and texts[2][slice(*got[2][1][1:])] == noise
    assert not any(got[i] for i in got if i > 2)
    assert find_secrets(documents([]), scores).count() == 0


def test_url_verdicts(spark):
    link = '<a href="https://bad.org/x">'
    rows = [(1, "https://A.Example.com/en/x?q", None), (2, "https://www.example.com/en/", ""), (3, "http://x.net/es/1#f", link), (4, None, None),
            (5, "no host", link), (6, "https://friend.info/", link), (7, "https://x.com", None), (8, "https://notnet/es/", None)]
    rows += [(100 + i, "http://bad.org.net/fr/", None) for i in range(5)] + [(200, "http://ring.info/a", '<a href="http://bad.org.net/">' * 3)]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"], got[1]["verdict"]) == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert (got[2]["rule"], got[2]["verdict"], got[3]["rule"]) == ("www.example.com/en/", "allow", "net/es/")
    assert (got[4]["host"], got[4]["path"], got[4]["rule"], got[5]["verdict"]) == ("", "", None, "allow")
    assert got[7]["rule"] is None and got[8]["rule"] is None and got[6]["verdict"] == "allow"
    assert got[200]["verdict"] == "block"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_vector_links_like_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 32))
    vectors = [list(map(float, centres[i % 12] + r.normal(size=32) * r.choice([0.05, 0.25, 0.4]))) for i in range(300)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 32, [float("nan")] * 32, [None] + vectors[1][1:], vectors[2][:8]]
    labels = [i % 2 for i in range(300)] + [0, 0] + [0] * 6
    rows = [(i, v, None if i == 12 else label) for i, (v, label) in enumerate(zip(vectors, labels))]
    got = {x["vec_id"]: x for x in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile_rows=40).collect()}
    ok = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 302 and label is not None}
    near = {i: {j for j in ok if j != i and labels[i] == labels[j] and ok[i] @ ok[j] >= 0.93} if i in ok else set() for i in range(len(rows))}
    for i in near:
        reach, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reach
            reach |= new
            todo += new
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (len(near[i]), min(reach), i == min(reach)), i
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
