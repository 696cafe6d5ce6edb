"""A small made-up corpus with odd rows: nulls, empty and long texts, repeated rows, clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, word string, n long, row int, start string, bits binary"


def texts(seed: int = 5) -> list[str | None]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeiourstln") for _ in range(draw.randint(1, 9))) for _ in range(600)]
    weights = [1 / (k + 1) for k in range(len(words))]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    found = [text(draw.randint(60, 160)) for _ in range(60)]
    shared = text(30)
    found[10] += " " + shared
    found[20] = shared + "\n" + found[20]
    found[30] = found[3].replace(" ", "\t ")  # equal but for white space
    found[31] = found[3] + " " + words[7]
    found[40] = text(40) + "\n" + "\n".join(["same line here"] * 90)
    found[41] = text(9000) + " " + shared
    return found + [None, "", " \n", "Ünï cödé 東京 \U0001F600 !", found[5], found[5]]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    found = [(k, t, ["a", "b", "a", None][k % 4], "x", 1, 2, "y", None) for k, t in enumerate(texts())]
    return found


@pytest.fixture(scope="session")
def corpus(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_corpus(spark, rows):
    """The corpus with repeated rows and with rows that lack an id or everything."""
    return spark.createDataFrame(rows + rows[:2] + [(None, rows[0][1], None, *[None] * 5)] * 2 + [(None,) * 8], SCHEMA)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
