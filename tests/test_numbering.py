"""Dense numbering across range partitions, with a hot value, and small bounded numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.operators.numbering import dense_ids, small_dense_ids


def test_dense_ids_follow_the_order_without_gaps(spark):
    # A third of the rows share one timestamp-like value; the second order
    # column breaks the ties, so the hot value is split across partitions.
    rows = [(7, i) for i in range(300)] + [(i % 50, 1000 + i) for i in range(600)]
    df = spark.createDataFrame(rows, "hot long, seq long").repartition(5)
    got = dense_ids(df, ["hot", "seq"], "id", start=1, num_partitions=6).collect()
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    assert all(r.id == want[(r.hot, r.seq)] for r in got)


def test_dense_ids_put_nulls_where_the_order_says(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "k string")
    got = {r.k: r.id for r in dense_ids(df, [F.col("k").asc_nulls_first()], "id").collect()}
    assert got == {None: 0, "a": 1, "b": 2}


def test_small_dense_ids(spark):
    df = spark.createDataFrame([(30,), (9,), (12,)], "age int")
    got = sorted((r.age, r.id) for r in small_dense_ids(df, ["age"], "id", start=1).collect())
    assert got == [(9, 1), (12, 2), (30, 3)]
