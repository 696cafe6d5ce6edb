"""Tables that a stream keeps current by key.

Rows of such a table can be merged in any order and grouping.  So a micro-batch
writes its own merged rows only, as one partition, and the table is the merge of
all partitions.  Every ``MERGE_EVERY`` batches they are merged into one base, so
that readers meet few of them.  A replayed batch replaces its own partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.warehouse import BATCH_COLUMN, Warehouse

MERGE_EVERY = 16
#: The batch that stands for rows loaded before the stream starts.
BEFORE = -1


class CurrentTable:
    """``merge`` turns rows into one per key; what it returns can be merged again.

    ``loaded`` are the rows that are there before the stream; a restart loads them
    again in place.
    """

    def __init__(self, wh: Warehouse, name: str, merge: Callable[[DataFrame], DataFrame], loaded: DataFrame):
        self.wh, self.name, self.merge, self.base = wh, name, merge, f"{name}_Stand"
        first = merge(loaded)
        self.schema = first.withColumn(BATCH_COLUMN, F.lit(0)).schema
        wh.put_batch(first, name, BEFORE)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Merges a micro-batch's rows into the table."""
        if batch_id and batch_id % MERGE_EVERY == 0 and self._merged_until() < batch_id:
            self.wh.replace(self.read(batch_id).withColumn("_until", F.lit(batch_id)), self.base)
        self.wh.put_batch(self.merge(rows), self.name, batch_id)

    def read(self, until: int | None = None) -> DataFrame:
        """The table as it is now, or as it was before batch ``until``."""
        first = self._merged_until()
        parts = self.wh.spark.read.schema(self.schema).parquet(self.wh.location(self.name)).where(F.col(BATCH_COLUMN) >= first)
        if until is not None:
            parts = parts.where(F.col(BATCH_COLUMN) < until)
        rows = parts.drop(BATCH_COLUMN)
        return self.merge(rows if first == BEFORE else rows.unionByName(self.wh.read(self.base).drop("_until")))

    def _merged_until(self) -> int:
        """The first batch that the base lacks."""
        mark = self.wh.read(self.base).select("_until").first() if self.wh.exists(self.base) else None
        return mark["_until"] if mark else BEFORE
