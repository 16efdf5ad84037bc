"""Every stage of the pipeline over odd rows made up for the test: nulls, empty texts, repeated rows and none at all."""

import pytest

from corpus_pipeline import COLUMNS, STAGES


@pytest.fixture(scope="module")
def odd_corpus(spark, words, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, words(30, 900)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [words(40, i) for i in range(20)] + [None, "", "12 34", words(40, 3), words(30, 900) + " end"]
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    return folder, spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_chars long")


def test_stages_keep_clean_documents(spark, odd_corpus):
    folder, docs = odd_corpus
    kept = {}
    for name, stage in STAGES:
        rows = stage(spark, docs, folder)
        assert set(COLUMNS) <= set(rows.columns)
        kept[name] = sorted(r["doc_id"] for r in rows.collect())
    everything = sorted([*range(25), 0, 1])
    assert kept["language"] == [i for i in everything if i not in (20, 21, 22)]
    assert kept["shared lines"] == everything
    assert kept["near-duplicates"] == [i for i in everything if i != 23]
    assert kept["benchmark"] == [i for i in everything if i != 24]
    assert len(kept["source mix"]) <= len(everything)


def test_stages_of_an_empty_corpus(spark, odd_corpus):
    folder, docs = odd_corpus
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
