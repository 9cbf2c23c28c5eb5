"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = ["river", "stone", "light", "garden", "winter", "paper", "engine", "window", "silver", "morning", "über", "café"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", ","]) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """doc_id, text, lang, source, n_chars and a column whose name clashes with an operator's own."""
    long = prose(1, 6000)
    texts = [prose(2, 120), prose(2, 120), None, "", " \n\t", "one", long, long[:20000] + " changed " + long[20000:],
             prose(3, 90) + "\n" + prose(2, 120), "x" * 500, prose(4, 60) + " " + prose(1, 40), "привет мир " * 30]
    made = [(i, t, "en" if i % 3 else None, "src", len(t or ""), "kept") for i, t in enumerate(texts)]
    return [*made, made[0], (None, prose(5, 70), None, None, None, None)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string"


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
