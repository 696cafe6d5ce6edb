"""Rating feeds from the rating files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.operators.relational import conform
from lendwise.sources.warehouse import Warehouse

ALL = "all"
REVIEWED = "RB"
REVIEW_ONLY = "R"


def rating_variants(scanned: DataFrame) -> DataFrame:
    """'all' ratings; 'RB' the ratings with a review; 'R' those with the score withheld."""
    cols = ["path", "record", "ID_Kunde", "ID_Buch", "Wertung", "Rezension"]
    everything = scanned.select(F.lit(ALL).alias("variant"), *cols)
    reviewed = scanned.where(F.col("Rezension").isNotNull())
    rb = reviewed.select(F.lit(REVIEWED).alias("variant"), *cols)
    r = reviewed.select(F.lit(REVIEW_ONLY).alias("variant"), "path", "record", "ID_Kunde",
                        "ID_Buch", F.lit(None).cast("int").alias("Wertung"), "Rezension")
    return everything.unionByName(rb).unionByName(r)


def append_per_file(scanned: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Append each file's ratings to ``table`` in a separate write; the table is
    created by the first one.  Files are parsed once, into folders that the writes
    read; only the list of file paths reaches the driver."""
    folder = wh.scratch(f"ratings-{uuid.uuid4().hex[:12]}")
    scanned.withColumn("folder", F.xxhash64("path")).write.partitionBy("folder").parquet(folder)
    parsed = wh.spark.read.schema(scanned.withColumn("folder", F.lit(0).cast("long")).schema).parquet(folder)
    files = parsed.select("path", "folder").distinct().orderBy("path").collect()
    for path, part in files:
        # Each write opens its own folder only, however many files there are.
        rows = wh.spark.read.schema(scanned.schema).parquet(f"{folder}/folder={part}").where(F.col("path") == path)
        wh.add(conform(rows, S.RATING), table)
    return wh.read(table)
