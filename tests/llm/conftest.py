"""Small tables for the corpus operators, built by the tests themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int = 60) -> str:
    """Made-up prose: sentences of random syllables, the same for the same seed."""
    draw = random.Random(seed)
    made = ["".join(draw.choice(["ra", "ti", "on", "ble", "er", "st", "ou", "me"]) for _ in range(draw.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts: list[str | None]):
        return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)

    return make


#: Null, empty and white texts, one word, a repeated row, a very long text.
ODD = [None, "", " \n\t ", "word", prose(1), prose(1), "long " * 30_000 + prose(2)]
