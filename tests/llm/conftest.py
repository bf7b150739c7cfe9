"""Small made-up document tables shared by the corpus operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, hash string"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, a shared passage, and odd rows; extra columns clash with names that operators use."""
    base, shared = prose(1, 300), prose(2, 60)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), f"{prose(3, 80)} {shared} {prose(4, 80)}", f"{shared}\n{prose(5, 40)}", prose(6, 5000),
             None, "", "  \t\n ", "one", "ONE", "two  words", "Ünïcode — 数据 ünïcode", "a " * 500, prose(7, 49), prose(7, 50)]
    rows = [(i * 3, t, "en", None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
