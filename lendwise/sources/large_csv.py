"""CSV files of any size, each read by many tasks.

Spark cuts a large file into blocks of bytes and gives a task whole lines.
Whether a line break lies inside double quotes depends on all quotes before it,
so each block first counts for both cases: as if it began outside quotes, and
as if inside.  One small row per block then tells how every block really begins,
and which number its first record has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.sources.landing import CP1252, UTF8, decode_cp1252, is_utf8

_BLOCK = ["path", "start"]


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Records of CSV files: path, encoding, rec_no (1-based), record.

    As in ``landing.records``, a record ends at LF or CRLF outside double
    quotes, empty records at the end are dropped, and a file is cp1252 unless
    all of it is valid UTF-8.  A quote that is never closed makes one record
    of the rest of its file, without a line break at its end.
    """
    content = F.col("value").cast("binary")
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), content.alias("content"))
    quotes = F.length("content") - F.length(F.replace(F.col("content").cast("string"), F.lit('"'), F.lit("")).cast("binary"))
    so_far = Window.partitionBy(*_BLOCK).orderBy("line")
    lines = lines.withColumn("quotes", quotes)
    before = F.sum("quotes").over(so_far) - F.col("quotes")
    # Records begun so far in this block, if it begins outside quotes and if inside.
    lines = lines.withColumn("odd", before % 2).withColumn("outside", F.count_if(F.col("odd") == 0).over(so_far)).withColumn(
        "inside", F.count_if(F.col("odd") == 1).over(so_far))

    filled = ~F.col("content").isin(bytearray(b""), bytearray(b"\r"))
    blocks = lines.groupBy(*_BLOCK).agg(
        F.sum("quotes").alias("_quotes"), F.max("outside").alias("_outside"), F.max("inside").alias("_inside"),
        F.max(F.when(filled, F.struct("start", "line"))).alias("_filled"), F.min(is_utf8(F.col("content"))).alias("_utf8"))
    of_file = Window.partitionBy("path")
    earlier = of_file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_begins_inside", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2 == 1).withColumn(
        "_first", F.coalesce(F.sum(F.when(F.col("_begins_inside"), F.col("_inside")).otherwise(F.col("_outside"))).over(earlier), F.lit(0)))
    blocks = blocks.select(*_BLOCK, "_begins_inside", "_first", F.max("_filled").over(of_file).alias("_last"),
                           F.when(F.min("_utf8").over(of_file), UTF8).otherwise(CP1252).alias("encoding"))

    numbered = lines.join(blocks, _BLOCK).where(F.struct("start", "line") <= F.col("_last")).select(
        "path", "encoding", *_BLOCK[1:], "line", "quotes",
        (F.col("_first") + F.when(F.col("_begins_inside"), F.col("inside")).otherwise(F.col("outside"))).alias("rec_no"),
        (F.col("_begins_inside") == (F.col("odd") == 1)).alias("begins"),
        F.when(F.col("encoding") == UTF8, F.col("content").cast("string")).otherwise(decode_cp1252(F.col("content"))).alias("text"))
    # Only records of several lines are put together.
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    several = numbered.where(~whole).groupBy("path", "encoding", "rec_no").agg(
        F.array_sort(F.collect_list(F.struct("start", "line", "text"))).alias("_lines")).select(
        "path", "encoding", "rec_no", F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("text"))
    text = F.regexp_replace(F.regexp_replace("text", "\r\\z", ""), "^﻿", "")
    return numbered.where(whole).select("path", "encoding", "rec_no", "text").unionByName(several).select(
        "path", "encoding", "rec_no", F.when(F.col("rec_no") == 1, text).otherwise(F.regexp_replace("text", "\r\\z", "")).alias("record"))
