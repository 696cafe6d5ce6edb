"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema``: columns in its order and types, extra columns
    dropped and missing ones null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting only when it has at most ``max_rows`` rows.

    The count runs as its own job, so call this on tables that were just
    written (cheap to count) rather than on long lazy plans.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def stock_copies(stock_clean: DataFrame) -> DataFrame:
    """Distinct stock copies (non-null ID_Bestand) with their book and genre.

    Duplicate file lines are identical, so any row of a copy will do.
    """
    return (stock_clean.where(F.col("ID_Bestand").isNotNull())
            .select("ID_Bestand", "Nr", "Art")
            .dropDuplicates(["ID_Bestand"]))
