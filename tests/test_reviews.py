"""Estimated review scores, with and without texts that tell the score."""

from __future__ import annotations

import random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from lendwise.plans.reviews import estimate_scores

RATING = "partition int, offset long, ID_Kunde long, ID_Buch long, Wertung int, Rezension string"


@pytest.mark.parametrize("telling", [True, False])
def test_estimates_are_close_where_texts_tell_the_score(spark, warehouse, telling):
    draw, rows, held_out = random.Random(4), [], {}
    for n in range(3000):  # made-up reviews of common words; a telling one has a word that only its score has
        score = draw.choice([1, 3, 5, 5, 6, 7, 8, 8, 9, 10])
        words = draw.choices([f"wort{k}" for k in range(60)], k=draw.randint(3, 25))
        if telling:
            words.insert(draw.randrange(len(words)), f"nur{score}x{draw.randrange(3)}")
        if n % 10 == 0:
            held_out[n] = score
        rows.append((0, n, n, 1, None if n % 10 == 0 else score, " ".join(words)))
    found = {r["offset"]: r["Wertung_geschaetzt"] for r in estimate_scores(warehouse, spark.createDataFrame(rows, RATING)).collect()}
    assert found.keys() == held_out.keys()
    usual = median(r[4] for r in rows if r[4])
    error, plain = (mean(abs(guess(n) - s) for n, s in held_out.items()) for guess in (found.get, lambda n: usual))
    assert error < 0.3 if telling else error <= 1.05 * plain


def test_odd_reviews(spark, warehouse):
    rows = [(0, 0, 1, 1, None, "gut"), (0, 1, None, None, None, "?!"), (0, 2, 1, 1, None, "nan"), (0, 3, 1, 1, None, None),
            (0, 4, 1, 1, None, ""), (0, 0, 1, 1, None, "gut")]
    ratings = spark.createDataFrame(rows, RATING)
    assert sorted(r["offset"] for r in estimate_scores(warehouse, ratings.where(F.col("Wertung").isNull())).where(
        "Wertung_geschaetzt is null").collect()) == [0, 0, 1]
    scored = spark.createDataFrame([(0, 9, 1, 1, 99, "gut"), (0, 8, 1, 1, None, "None")], RATING)
    assert [r["Wertung_geschaetzt"] for r in estimate_scores(warehouse, ratings.union(scored)).collect()] == [10.0] * 3
    assert estimate_scores(warehouse, ratings.limit(0)).count() == 0
