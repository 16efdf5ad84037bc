"""Runs, license notices and conversation tries against direct computation, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.conversation_trie import prefix_trie
from shoplens.llm.license_notices import NOTICES, document_licenses, errors_allowed, find_notices, search
from shoplens.llm.periodic_runs import collapse_runs


def runs_by_comparison(words):
    spans = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(24, 3 * period):
                spans.setdefault((start, i + period), period)
            i += 1
    return sorted((start, period, end - start) for (start, end), period in spans.items())


def test_runs_equal_comparison_of_all_periods(documents):
    r = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "é ü " * 12]
    for _ in range(150):
        parts = [[r.choice("abc"[:r.randint(1, 3)]) for _ in range(r.randint(1, 30))] * r.randint(1, 7) for _ in range(r.randint(1, 5))]
        texts.append(" ".join(w for p in parts for w in p[:r.randint(1, 200)]))
    texts += texts[-3:]
    rows = {x["doc_id"]: x for x in collapse_runs(documents(texts), block_bytes=5000).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = runs_by_comparison(words)
        assert [(x["start"], x["period"], x["length"]) for x in rows[i]["runs"]] == expected
        gone = {j for s, p, n in expected for j in range(s + p, s + n)}
        assert rows[i]["text"] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_runs_of_a_very_long_text(documents, words):
    text = words(40_000, 3) + " again and again" * 50_000
    row = collapse_runs(documents([text])).first()
    assert [(x["length"], x["period"]) for x in row["runs"]] == [(150_000, 3)]
    assert len(row["text"].split()) == 40_003
    assert collapse_runs(documents([])).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(documents([]), least=10)


def edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_every_misspelt_notice_is_found():
    r = random.Random(8)
    for _ in range(300):
        label, notice = r.choice(NOTICES)
        text = list(notice)
        for _ in range(r.randint(0, errors_allowed(notice))):
            place = r.randrange(1, len(text) - 1)
            text[place:place + r.randint(0, 1)] = r.choice(["", "x", "e"])
        copy = " ".join("".join(text).split())
        if edits(copy, notice) <= errors_allowed(notice):
            _, found = search(f"Terms: {copy.title()}; see there.")
            places = [x for x in found if x["notice"] == notice]
            assert places and places[0]["first"] == 1 and places[0]["label"] == label
            assert places[0]["errors"] <= edits(copy, notice)


def test_notices_of_odd_texts(documents, words):
    long_text = words(200_000, 4, "klmnop") + " under the Apache-License, yes"
    rows = find_notices(documents([None, "", "MIT LICENSE mit license", "submit licenses", long_text])).orderBy("doc_id").collect()
    assert [x["n_words"] for x in rows] == [0, 0, 4, 2, 200_005]
    assert [[(n["label"], n["first"], n["last"], n["errors"]) for n in x["notices"]] for x in rows] == [
        [], [], [("mit", 0, 1, 0), ("mit", 2, 3, 0)], [], [("apache", 200_002, 200_003, 0)]]
    assert find_notices(documents([])).count() == 0


def test_license_report(spark, documents, tmp_path):
    documents(["GNU General Public License, CC BY 4.0", "gnu genral public license", "nothing"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [x[:8] for x in document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert rows[0] == (0, 8, 2, 0, 4, "cc-by,gpl", "cc-by,gpl", 1.0)
    assert rows[1][:7] == (1, 4, 0, None, None, "", "gpl") and rows[1][7] == pytest.approx(1 - 1 / 26)
    assert rows[2] == (2, 1, 0, None, None, "", "", 0.0)


def chats(spark):
    """Made-up chats: shared beginnings, copies, a missing role, a repeated row and one very long chat."""
    said = {1: "ab", 2: "abc", 3: "abc", 4: "xy", 5: "abdef", 7: "a", 9: "z" * 60}
    rows = [(c, t, "user", f"{x} {x}", "clash") for c, turns in said.items() for t, x in enumerate(turns)]
    rows += [(8, None, None, "first", "clash"), (8, 1, "user", None, "clash"), (8, 1, "user", None, "clash"), (None, 1, "user", "lost", "clash")]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")


@pytest.mark.parametrize("few_turns", [0, 10_000])
def test_trie_of_small_chats(spark, few_turns):
    nodes = prefix_trie(chats(spark), spark.createDataFrame([(6,), (1,)], "conv_id long"), few_turns)
    rows = {(x["conv_id"], x["depth"]): x for x in nodes.collect()}
    root = rows[1, 0]
    # Nodes: root, a, ab, abc, abd, abde, abdef, x, xy, 3 of chat 8 and 60 of chat 9.
    assert len(rows) == 72
    assert (root["parent_conv_id"], root["n_convs"], root["n_children"], root["n_leaves"]) == (None, 9, 4, 5)
    a, ab, abc = rows[1, 1], rows[1, 2], rows[2, 3]
    assert (a["n_convs"], a["n_children"], a["n_leaves"], a["saved_tokens"]) == (5, 1, 2, 8 + 6 + 2)
    assert (ab["n_convs"], ab["n_children"], ab["saved_tokens"]) == (4, 2, 8)
    assert (abc["parent_conv_id"], abc["n_convs"], abc["n_leaves"], abc["saved_tokens"]) == (1, 2, 1, 2)
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert abc["ends_sha256"] == digest("2,3") and root["ends_sha256"] == digest("6") and rows[5, 3]["ends_sha256"] == digest("")
    assert max(d for c, d in rows if c == 8) == 3


def test_trie_without_chats(spark):
    assert prefix_trie(chats(spark).limit(0)).count() == 0


def test_ids_of_a_large_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr("shoplens.llm.conversation_trie.IDS_PER_TEXT", 7)
    copies = spark.range(100).selectExpr("id as conv_id", "0 as turn", "'user' as role", "'same words' as text")
    rows = {x["depth"]: x for x in prefix_trie(copies).collect()}
    expected = spark.range(1).select(F.sha2(F.lit(",".join(map(str, range(100)))), 256)).first()[0]
    assert (rows[1]["ends_sha256"], rows[1]["saved_tokens"], len(rows)) == (expected, 198, 2)
