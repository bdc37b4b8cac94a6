"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, spans int, _copies int, _repeated int"


def odd_rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, blanks, one very long text, a null id and a repeated row."""
    rng = random.Random(7)
    names = ["".join(rng.choice("abcdeéxyz") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(names) for _ in range(n))
    passage, long = text(60), text(6000)
    texts = [text(rng.randint(1, 150)) for _ in range(40)]
    texts += [texts[3]] * 30 + [f"{text(20)}\n{passage} {text(15)}" for _ in range(8)]
    texts += [long, long.replace(names[0], "NEW", 1), long + " end", None, "", " \n\t ", "one two", "x " * 120, f"{passage}\n" * 3]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4 if i % 3 else 0}", len(t or ""), 1, 2, 3, 4) for i, t in enumerate(texts)]
    return [*rows, (None, passage, None, None, None, None, None, None, None), rows[5]]


@pytest.fixture(scope="session")
def rows():
    return odd_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
