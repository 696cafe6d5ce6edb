"""Running totals and neighbouring rows of keys that may hold most of a table.

Each key's rows are cut into blocks, so a window sees the rows of one block.
What a block needs of the others comes from one summary row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_summaries(rows: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    named = carried.select(*[F.col(k).alias(f"_other_{k}") for k in keys], "_carried")
    same = [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]
    return rows.join(named, same).drop(*[f"_other_{k}" for k in keys])


def running_total(rows: DataFrame, key: str, order: str, block: Column, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows up to this one, by ``order``.

    ``block`` must rise with ``order``.  Rows of equal ``order`` get the same total.
    """
    blocked = rows.withColumn("_block", block)
    totals = blocked.groupBy(key, "_block").agg(F.sum(value).alias("_total"))
    carried = totals.withColumn("_carried", F.sum("_total").over(Window.partitionBy(key).orderBy("_block")) - F.col("_total"))
    own = F.sum(value).over(Window.partitionBy(key, "_block").orderBy(order))
    return _with_summaries(blocked.withColumn("_own", own), carried, [key, "_block"]).withColumn(
        name, F.col("_own") + F.col("_carried")).drop("_own", "_carried", "_block")


def neighbour(rows: DataFrame, key: str, order: list[str], block: Column, value: Column, name: str,
              after: bool = False) -> DataFrame:
    """Adds ``name``: ``value`` of the key's row just before this one (or just after), null if there is none.

    ``block`` must rise with ``order``; ``value`` must not be null, so wrap columns that may be in a struct.
    """
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    blocked = rows.withColumn("_block", block).withColumn("_value", value)
    edges = blocked.groupBy(key, "_block").agg(edge("_value", F.struct(*order)).alias("_edge"))
    carried = edges.withColumn("_carried", step("_edge").over(Window.partitionBy(key).orderBy("_block")))
    own = step("_value").over(Window.partitionBy(key, "_block").orderBy(*order))
    return _with_summaries(blocked.withColumn("_own", own), carried, [key, "_block"]).withColumn(
        name, F.coalesce("_own", "_carried")).drop("_own", "_carried", "_block", "_value")
