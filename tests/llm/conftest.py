import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def words():
    """A function that makes up ``n`` words of text for a test; equal seeds give equal text."""
    def make(n: int, seed: int = 0, letters: str = "abcdefghij") -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents from texts; columns named like the operators' own are there to clash."""
    def make(texts, ids=None):
        ids = ids if ids is not None else range(len(texts))
        rows = [(int(i), t, "x", "s", 1.0, [1]) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, words string, source string, score double, spans array<int>")
    return make
