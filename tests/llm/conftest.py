from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, part string, tokens string, id string"


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, n)`` returns n words from a vocabulary of 2,000."""

    def make(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join(f"w{int(2000 * draw.random() ** 3)}" for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty and long texts, repeated rows, and extra columns named like the operators' own."""
    rows = [
        (1, prose(1, 120)), (2, None), (3, ""), (4, " \n\t "), (5, prose(5, 60_000)), (6, prose(1, 120)),
        (7, "short"), (8, prose(8, 90)), (8, prose(8, 90)), (None, prose(9, 80)), (10, "é ü 漢字   x"),
    ]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "a", 1.0, "p", "t", "x") for i, t in rows], SCHEMA).cache()
