"""Dense, gap-free numbering of rows in a global order.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task.  Here rows are range-partitioned on the order columns (Spark
samples the bounds, so even a value shared by many rows is split on the
remaining columns), each partition numbers its rows locally while sorted, and
the partitions' cumulative counts (one small row per partition) are added
back.  The staged rows are written once to the shared work folder so that the
local numbers and the counts come from the same execution.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import shared_dir

_PART = "_nb_part"
_LOCAL = "_nb_local"
_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _stage_path(df: DataFrame) -> str:
    return f"{shared_dir(df.sparkSession)}/lendwise/numbering-{uuid.uuid4().hex}"


def dense_ids(df: DataFrame, order: list[Column | str], name: str, start: int = 0,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering all rows from ``start`` in ``order``, without gaps.

    Ties in ``order`` are numbered in an unspecified but consistent way, so
    pass an order that is unique when the ids must be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    part = F.spark_partition_id()
    staged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(_PART, part)
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(part.cast("long"), _SHIFT)))
    path = _stage_path(df)
    staged.write.parquet(path)
    staged = spark.read.parquet(path)
    # One row per range partition: a proven small side for the broadcast.
    offsets = (staged.groupBy(_PART).count()
               .withColumn("_nb_offset", F.sum("count").over(
                   Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
               .select(_PART, F.coalesce("_nb_offset", F.lit(0)).alias("_nb_offset")))
    return (staged.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.lit(start) + F.col("_nb_offset") + F.col(_LOCAL)).cast("long"))
            .drop(_PART, _LOCAL, "_nb_offset"))


def small_dense_ids(df: DataFrame, order: list[Column | str], name: str,
                    start: int = 0) -> DataFrame:
    """Like :func:`dense_ids` for inputs of bounded size (ages, tiers).

    The numbering runs in one task; use it only where the number of rows is
    bounded by the domain, not by the data volume.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order_cols))
                                + F.lit(start - 1)).cast("long"))
