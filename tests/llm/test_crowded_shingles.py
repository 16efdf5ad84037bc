"""Texts with much in common are grouped as a comparison of all pairs groups them."""

import random

import numpy as np
import pytest

from shoplens.llm import crowded_shingles, near_duplicates as near
from shoplens.llm.crowded_shingles import crowded_links, shared_counts


def components(n, links):
    group = list(range(n))
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.fixture(scope="module")
def templates(words):
    """Made-up texts around two templates, with 5 to 25 % of own words, some of them shared with a few others."""
    r, texts = random.Random(2), []
    for i in range(90):
        template = words(160, 1000 + i % 2)
        own = words(r.randint(10, 45), 50 + (i // 2) % 17) if i % 3 else words(r.randint(10, 45), 7000 + i)
        texts.append(template + " " + own if i % 5 else own + " " + template)
    return texts


def test_shared_counts(monkeypatch):
    monkeypatch.setattr(crowded_shingles, "SLICE", 7)
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 60, n)).astype(np.uint64) for n in (0, 1, 20, 40, 50, 5)]
    expected = [[len(np.intersect1d(a, b)) for b in sets[2:]] for a in sets]
    assert shared_counts(sets, sets[2:]).tolist() == expected


@pytest.mark.parametrize("block", [300, 1 << 17])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, templates, block):
    monkeypatch.setattr(crowded_shingles, "BLOCK_SHINGLES", block)
    grams = [near.shingles(t) for t in templates]
    n = len(grams)
    expected = components(n, [(i, j) for i in range(n) for j in range(i) if near.aligned_similarity(grams[i], grams[j], 0.8) >= 0.8])
    counts = {}
    for g in grams:
        for x in g.tolist():
            counts[x] = counts.get(x, 0) + 1
    rows = [(int(np.uint64(x).view(np.int64)), i, i, len(g)) for i, g in enumerate(grams) for x in g.tolist() if counts[x] > 20]
    members = spark.createDataFrame(rows, "gram long, doc_id long, component long, size int")
    texts = spark.createDataFrame(list(enumerate(templates)), "doc_id long, text string")
    links = crowded_links(texts, members, near.shingles, near.aligned_similarity, 0.8).collect()
    assert components(n, [(r["a"], r["b"]) for r in links]) == expected
    assert 2 < len(set(expected)) < n


@pytest.mark.parametrize("crowd", [2, 1000])
def test_groups_do_not_depend_on_the_crowd(monkeypatch, documents, templates, crowd):
    monkeypatch.setattr(near, "CROWD", crowd)
    grams = [near.shingles(t) for t in templates]
    n = len(grams)
    expected = components(n, [(i, j) for i in range(n) for j in range(i) if near.aligned_similarity(grams[i], grams[j], 0.8) >= 0.8])
    got = {r["doc_id"]: r["class_id"] for r in near.near_duplicates(documents(templates)).collect()}
    assert [got[i] for i in range(n)] == expected
