"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, _copy string, block string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(words))


def texts() -> list[str | None]:
    rng = random.Random(7)
    shared, long = sentence(rng, 60), sentence(rng, 400)
    near = long.split()
    near[200] = "changed"
    return [None, "", " \n\t ", "one", "a b", "A  b", "b a", long, long, " ".join(near), shared, "x " + shared, sentence(rng, 30) + "\n" + shared + " é中😀",
            "ha " * 300, "é" * 200, "è" * 200, "#*$ " * 80, sentence(rng, 20_000), "y" * 50_000, "\0 \x0b\x0c\r end",
            *[sentence(rng, rng.randint(1, 150)) for _ in range(30)]]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null, empty, long, equal and similar texts, null labels, and columns named like inner ones."""
    rows = [(i * 3 % 101, t, [None, "en", "de"][i % 3], [None, "web", "web", "Book", "é"][i % 5], len(t or ""), 1, "kept", "kept")
            for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
