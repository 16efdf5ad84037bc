"""Corpus operators against brute-force versions, on texts made up for the tests."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm.decontamination import find_passages
from shoplens.llm.language_model import score_texts
from shoplens.llm.line_dedup import LineRuns, drop_shared_lines
from shoplens.llm.passage_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shared_lines(documents):
    texts = [f"own {i}\n Shared Line\t\n\nlast" if i % 2 else f"own {i}\nshared line" for i in range(12)] + [None, "", "SHARED LINE", "last"]
    got = {r["doc_id"]: r for r in drop_shared_lines(documents(texts), min_docs=10).collect()}
    assert got[1]["text"] == "own 1\n\nlast" and (got[1]["n_lines"], got[1]["n_dropped"]) == (4, 1)
    assert got[0]["text"] == "own 0"
    assert got[12]["text"] is None and (got[12]["n_lines"], got[13]["text"], got[14]["text"]) == (1, "", "")
    assert drop_shared_lines(documents([])).count() == 0


def test_line_runs_compact_and_find_unseen(spark):
    runs = LineRuns(fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, 7), (batch, 100 + batch)], "doc_id long, key long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [r["key"] for r in runs.held(5).collect()] == [7]
    new = spark.createDataFrame([(9, 7), (9, 8)], "doc_id long, key long")
    assert [r["key"] for r in runs.unseen(new).collect()] == [8]


def test_language_model_counts_and_order(documents, words):
    texts = [words(60, seed, "abc") for seed in range(40)] + [None, "", "  \t ", "the cat sat on the mat " * 50, "never zzz seen"]
    trained = F.col("doc_id") % 7 != 2
    got = {r["doc_id"]: r for r in score_texts(documents(texts), trained).collect()}
    tokens = [WORD.findall(t or "") + [None] for t in texts]
    counts = Counter(t for i, x in enumerate(tokens) if i % 7 != 2 for t in x)
    total = sum(counts.values())
    for i, x in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in x)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(x), sum(counts[t] > 0 for t in x), total)
        assert got[i]["base_score"] == pytest.approx(base)
        assert got[i]["score"] < 0
    assert got[43]["score"] > got[43]["base_score"]
    assert score_texts(documents([]), trained).count() == 0
    assert all(r["train_tokens"] == 0 for r in score_texts(documents(["a b", None]), F.lit(False)).collect())


def test_long_patterned_words_are_told_apart(documents):
    # Words made up for the test: the Thue-Morse word and its complement, which hashes that are polynomials modulo 2**64 confuse.
    odd_bits = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[b] for b in odd_bits), "".join("ba"[b] for b in odd_bits)]
    rows = {r["doc_id"]: r for r in score_texts(documents(texts), F.col("doc_id") == 0).collect()}
    assert (rows[0]["n_known"], rows[1]["n_known"]) == (2, 1)
    assert rows[1]["base_score"] == pytest.approx(math.log10(1 / 5) + math.log10(2 / 5))


def test_passages_like_brute_force(documents, words):
    length = 100
    passage, copy = words(40, 1), words(100, 2)
    texts = [copy, copy, copy[:200] + "X" + copy[201:], words(30, 3) + passage + words(30, 4), passage + words(9, 5), passage[3:120],
             None, "", "ab" * 300, "é" * 130, words(500, 6), words(20, 7) + words(60, 8) + "!" + words(60, 8)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r["doc_id"]: r for r in drop_repeated_passages(documents(texts), length=length).collect()}
    for i, d in enumerate(data):
        gone = {p + k for p in range(len(d) - length + 1) if seen[d[p:p + length]] > 1 for k in range(length)}
        assert bytes(got[i]["kept"]) == bytes(b for p, b in enumerate(d) if p not in gone), i
        assert sum(s["end"] - s["start"] for s in got[i]["spans"]) == len(gone)
    assert drop_repeated_passages(documents([])).count() == 0


def test_benchmark_phrases(spark, documents, words):
    item, other = words(25, 11), words(12, 12)
    items = spark.createDataFrame([(1, item), (2, "lone"), (3, None), (4, "..."), (5, item), (None, other)], "item_id long, text string")
    parts = item.split()
    texts = [words(20, 13) + " " + " ".join(parts[3:15]).upper() + " tail", " ".join(parts[:9]), "a Lone, lone b", None, "",
             " ".join(parts[4:0:-1] + parts[5:12]), item + " " + item]
    got = {r["doc_id"]: r for r in find_passages(documents(texts), items, slack=3).collect()}
    assert [(m["start"], m["length"], sorted(m["items"])) for m in sorted(got[0]["matches"])] == [(20, 10, ["1", "5"]), (21, 10, ["1", "5"]), (22, 10, ["1", "5"])]
    assert not got[1]["matches"] and got[1]["n_words"] == 9
    assert sorted(m["start"] for m in got[2]["matches"]) == [1, 2]
    assert not got[3]["matches"] and not got[4]["matches"] and got[3]["n_words"] == 0
    assert not got[5]["matches"] and got[5]["near"]
    assert len(got[6]["matches"]) == 32
    assert find_passages(documents([]), items).count() == 0
    assert not find_passages(documents(["a b"]), items.limit(0)).first()["matches"]


def test_rows_that_repeat_an_id_keep_their_own_lines(documents):
    rows = drop_shared_lines(documents(["shared\nkeep one", "keep two\nshared", *["shared"] * 9], [0, 0, *range(1, 10)])).filter("doc_id = 0").collect()
    assert sorted(r["text"] for r in rows) == ["keep one", "keep two"]
