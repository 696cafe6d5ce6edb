"""Recommendations, book pairs of busy customers, and windows over keys cut into blocks."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.operators.running import neighbour, running_total


def _library(spark, loans, n_books):
    """Made-up stock with one copy per book (copy and book ids are equal), and loans of it."""
    stock = spark.range(1, n_books + 1).select(F.col("id").alias("ID_Bestand"), F.col("id").alias("Nr"))
    return stock, spark.createDataFrame(loans, "KundenID long, ExemplarID long, Fernleihe boolean")


def _hits(found, held_out):
    return sum(book in found.get(customer, ()) for customer, book in held_out.items())


def _recommended(df):
    found = {}
    for r in df.orderBy("ID_Kunde", "rank").collect():
        found.setdefault(r.ID_Kunde, []).append(r.ID_Buch)
    return found


def _popular(loans, n_books, known, k=10):
    counts = Counter(b for _, b, _ in loans)
    order = sorted(range(1, n_books + 1), key=lambda b: (-counts[b], b))
    return {c: [b for b in order if b not in books][:k] for c, books in known.items()}


def _tastes(share_of_taste, n_books=200, n_customers=300):
    """Made-up loans: each customer prefers the books of one of five tastes; one loan of each is held out."""
    rng, loans, held_out, known = random.Random(5), [], {}, {}
    for customer in range(1, n_customers + 1):
        books = set()
        while len(books) < 12:
            book = 1 + int(n_books * rng.random() ** 2)
            if rng.random() >= share_of_taste or book % 5 == customer % 5:
                books.add(book)
        books = rng.sample(sorted(books), len(books))
        held_out[customer], known[customer] = books[0], set(books[1:])
        loans += [(customer, b, None) for b in books[1:]]
    return loans, held_out, known


RATINGS = "ID_Kunde long, ID_Buch long, Wertung int"


def test_no_known_book_is_recommended(spark, small_dir):
    found = jobs.book_recommendations(spark, small_dir).select("ID_Kunde", "rank", "ID_Buch")
    lent = jobs._ledger(spark, small_dir).join(
        jobs._stock(spark, small_dir).select(F.col("ID_Bestand").alias("ExemplarID"), F.col("Nr").alias("ID_Buch")), "ExemplarID")
    assert found.count() > 0
    assert found.join(lent.withColumnRenamed("KundenID", "ID_Kunde"), ["ID_Kunde", "ID_Buch"], "left_semi").isEmpty()


def _readers():
    """Made-up customers: three with many books, of which they share some, and ten with few."""
    rng = random.Random(4)
    return {c: set(rng.sample(range(60), (40, 25, 25)[c] if c < 3 else 4)) for c in range(13)}


def test_blocked_windows(spark):
    rows = [(k, t, (t * 7) % 5 - 2) for k in (None, 1, 2) for t in range(0, 40, 3 if k == 1 else 1)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    block = F.floor(F.col("t") / 10)
    got = neighbour(running_total(df, "k", "t", block, "v", "sum"), "k", ["t"], block, F.col("t"), "before")
    got = neighbour(got, "k", ["t"], block, F.col("t"), "after", after=True)
    for r in got.collect():
        times = [t for k, t, _ in rows if k == r.k]
        assert r["sum"] == sum(v for k, t, v in rows if k == r.k and t <= r.t)
        assert r.before == max((t for t in times if t < r.t), default=None)
        assert r.after == min((t for t in times if t > r.t), default=None)
    assert got.count() == len(rows)
