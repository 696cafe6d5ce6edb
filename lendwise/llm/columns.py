"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space is the six ASCII characters; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_total(lengths: Column) -> Column:
    """Inclusive running totals of an array of numbers, inside the row.

    Stretches of the array are summed first, so that each total adds a few
    stretches and part of one instead of everything before it.
    """
    stretch = 128
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)

    def add(a: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(a) / stretch).cast("int"))
        sums = F.transform(starts, lambda k: total(F.slice(a, k * stretch + 1, stretch)))
        ahead = let(sums, lambda s: F.transform(s, lambda x, k: total(F.slice(s, F.lit(1), k))))
        return let(ahead, lambda s: F.transform(a, lambda x, i: F.get(s, F.floor(i / stretch).cast("int")) + total(
            F.slice(a, F.floor(i / stretch).cast("int") * stretch + 1, i % stretch + 1))))

    return let(lengths, add)


def one_row_each(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``key`` that is in the only column of ``kept``; both are strings."""
    wanted = kept.toDF("_key")
    return docs.withColumn("_key", key).join(wanted, "_key", "left_semi").dropDuplicates(["_key"]).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def salted_join(left: DataFrame, right: DataFrame, key: str, spread: Column, salts: int = 32) -> DataFrame:
    """Left join on ``key`` (null equals null) when a few keys hold most left rows.

    ``right`` has one row per key.  Its rows are repeated once per salt and
    ``spread`` picks a left row's salt, so one key's rows go to many tasks.
    """
    keyed = right.withColumnRenamed(key, "_key").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = left.withColumn("_spread", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    on = salted[key].eqNullSafe(keyed["_key"]) & (salted["_spread"] == keyed["_salt"])
    return salted.join(keyed, on, "left").drop("_key", "_salt", "_spread")
