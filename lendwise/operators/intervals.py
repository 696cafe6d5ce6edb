"""Overlapping loans of one copy.

A loan B of a copy is concurrent when an earlier loan A of the same copy
(earlier start, or equal start and smaller LeihID) is still running at B's
start: A has no return time or returns after B starts.

Time is cut into blocks, and each copy's loans of one block are swept in order of
their start, with a heap of the running loans keyed by return time.  So a copy
with a huge share of all loans is spread over as many tasks as it has blocks.
Of earlier loans, a block needs those that end in it, and for those that run
through it only their number and smallest LeihID.  A loan that runs through many
blocks is noted under a few halving ranges of blocks instead of every one, and a
block adds up the ranges that hold it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN = np.iinfo(np.int64).max

_FIRST = np.iinfo(np.int64).min

#: Days of a block; most loans end in the block after their start, if not in the same.
BLOCK_DAYS = 32
#: Days of all dates, from the year 1 to 9999.
_ALL_DAYS = 3_652_059

CONCURRENT_SCHEMA = "LeihID long, n_running long, first_running_LeihID long"


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    block = None
    running: list[tuple[int, int, int]] = []  # end, LeihID and number of earlier loans
    by_id: list[int] = []                     # their LeihIDs, pruned lazily
    ended: set[int] = set()
    count = 0
    for pdf in batches:
        out_id, out_n, out_first = [], [], []
        for copy, number, start, loan, end, n, own in zip(*(pdf[c].tolist() for c in _SWEPT)):
            if (copy, number) != block:
                block, running, by_id, ended, count = (copy, number), [], [], set(), 0
            while running and running[0][0] <= start:
                _, gone, before = heapq.heappop(running)
                ended.add(gone)
                count -= before
            if len(ended) > len(running) + 100:
                by_id = [x for x in by_id if x not in ended]
                heapq.heapify(by_id)
                ended = set()
            if own and running:
                while by_id[0] in ended:
                    ended.discard(heapq.heappop(by_id))
                out_id.append(loan)
                out_n.append(count)
                out_first.append(by_id[0])
            heapq.heappush(running, (end, loan, n))
            heapq.heappush(by_id, loan)
            count += n
        yield pd.DataFrame({"LeihID": np.asarray(out_id, dtype="int64"),
                            "n_running": np.asarray(out_n, dtype="int64"),
                            "first_running_LeihID": np.asarray(out_first, dtype="int64")})


_SWEPT = ["ExemplarID", "block", "start", "LeihID", "end", "n", "own"]


def _ranges(first: Column, last: Column, sizes: int) -> Column:
    """The fewest halving ranges (size, number) that together hold the blocks ``first`` to ``last`` - 1."""
    def of_size(k: Column) -> Column:
        size = F.pow(F.lit(2), k).cast("long")
        low, high = F.ceil(first / size).cast("long"), F.floor(last / size).cast("long")
        found = lambda odd, number: F.when((odd % 2 == 1) & (low < high), F.struct(k.alias("size"), number.alias("number")))
        return F.array_compact(F.array(found(low, low), found(high, high - 1)))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(sizes - 1)), of_size))


def _running_through(loans: DataFrame, sizes: int) -> DataFrame:
    """Per copy and block with loans: the number and smallest LeihID of loans that run through the whole block."""
    noted = loans.where("last > block + 1").select(
        "ExemplarID", "LeihID", F.explode(_ranges(F.col("block") + 1, F.col("last"), sizes)).alias("_r")).groupBy(
        "ExemplarID", "_r.size", "_r.number").agg(F.count(F.lit(1)).alias("n"), F.min("LeihID").alias("LeihID"))
    blocks = loans.select("ExemplarID", "block").distinct().join(noted.select("ExemplarID").distinct(), "ExemplarID", "left_semi")
    sizes = blocks.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(sizes - 1)))).withColumn(
        "number", F.floor(F.col("block") / F.pow(F.lit(2), "size")).cast("long"))
    return sizes.join(noted, ["ExemplarID", "size", "number"]).groupBy("ExemplarID", "block").agg(
        F.sum("n").alias("n"), F.min("LeihID").alias("LeihID"))


def concurrent_loans(ledger: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Loans that start while an earlier loan of the same copy runs: LeihID,
    ExemplarID, KundenID, Ausleihdatum, n_running, first_running_LeihID."""
    sizes = (_ALL_DAYS // block_days).bit_length()  # ranges of 1, 2, 4 ... blocks; the largest hold all dates
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    block = lambda t: F.floor(F.date_diff(t, F.lit("0001-01-01").cast("date")) / block_days).cast("long")
    micros = lambda t: F.timestamp_diff("MICROSECOND", epoch, t)
    loans = ledger.where(F.col("Ausleihdatum").isNotNull()).select(
        "ExemplarID", block(F.col("Ausleihdatum")).alias("block"), micros(F.col("Ausleihdatum")).alias("start"), "LeihID",
        F.coalesce(micros(F.col("Rueckgabedatum")), F.lit(_OPEN)).alias("end"), F.lit(1).cast("long").alias("n"),
        F.lit(True).alias("own"), F.coalesce(block(F.col("Rueckgabedatum")), F.lit(1 << sizes).cast("long")).alias("last"))
    earlier = lambda df, block, end: df.select(
        "ExemplarID", block.alias("block"), F.lit(_FIRST).alias("start"), "LeihID", end.alias("end"), "n", F.lit(False).alias("own"))
    rows = loans.select(*_SWEPT).unionByName(
        earlier(loans.where((F.col("last") > F.col("block")) & (F.col("end") < _OPEN)), F.col("last"), F.col("end"))).unionByName(
        earlier(_running_through(loans, sizes), F.col("block"), F.lit(_OPEN)))
    swept = (rows.repartition("ExemplarID", "block")
             .sortWithinPartitions("ExemplarID", "block", "start", "LeihID")
             .mapInPandas(_sweep, CONCURRENT_SCHEMA))
    return (swept.join(ledger.select("LeihID", "ExemplarID", "KundenID", "Ausleihdatum"), "LeihID")
            .select("LeihID", "ExemplarID", "KundenID", "Ausleihdatum", "n_running",
                    "first_running_LeihID"))
