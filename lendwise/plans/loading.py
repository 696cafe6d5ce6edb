"""Loading a landing directory and exchanging staged CSV batches.

* ``load_directory``: every CSV file becomes part of a table named after the
  file, with a report of what was loaded and what failed.
* ``export_transactions`` / ``read_transaction_export``: a decoded
  transaction batch written as CSV with a row index and read back unchanged.
* ``staged_transactions``: staged transaction exports, whose two id labels
  are swapped, read back into typed transactions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions import parsing as P
from lendwise.operators.cleaning import transaction_columns
from lendwise.schemas import TRANSACTION_FIELDS
from lendwise.sources import landing as LD
from lendwise.sources.warehouse import Warehouse

LOADED = "loaded"
FAILED = "failed"


def _column_names(header: list[str]) -> list[str]:
    """Header texts as column names: empty ones become _c<i>, repeats in any case get a suffix."""
    names, seen = [], set()
    for i, h in enumerate(header):
        name = base = h or f"_c{i}"
        repeat = 0
        while name.lower() in seen:
            repeat += 1
            name = f"{base}_{repeat}"
        seen.add(name.lower())
        names.append(name)
    return names


def load_plan(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, data): per CSV file path, table_name, encoding, separator,
    header, n_rows and status; and the parsed data records (``fields``)."""
    csv = LD.csv_files(files)
    texts = LD.decoded_text(csv)
    recs = LD.records(texts)
    seps = LD.detect_separators(recs)
    parsed = (recs.join(seps.select("path", "separator"), "path")
              .withColumn("fields", F.when(F.col("separator").isNotNull(),
                                           LD.split_record(F.col("record"), F.col("separator")))))
    header = (parsed.where(F.col("rec_no") == 1)
              .select("path", F.col("fields").alias("header")))
    data = (parsed.where(F.col("rec_no") > 1).join(header, "path")
            .select("path", "rec_no", "fields", F.size("header").alias("_width")))
    checks = data.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.size("fields") != F.col("_width")).alias("_bad"))
    report = (csv.select("path")
              .join(texts.select("path", "encoding"), "path")
              .join(seps.select("path", "separator"), "path", "left")
              .join(header, "path", "left")
              .join(checks, "path", "left"))
    ok = F.col("separator").isNotNull() & (F.coalesce(F.col("_bad"), F.lit(0)) == 0)
    report = report.select(
        "path", F.regexp_replace(LD.file_name(F.col("path")), r"\.csv$", "").alias("table_name"),
        "encoding", "separator", "header",
        F.when(ok, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        F.when(ok, F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("status"))
    return report, data


def load_directory(files: DataFrame, wh: Warehouse) -> DataFrame:
    """Load every CSV file into the table named after it and return the report.

    Files of the same name form one table; a file with no separator or with
    a record of the wrong width fails and loads nothing, and the rest go on.
    If a table can't be written, its files fail too.  Tables are replaced on a rerun.

    However many files there are, their records are sorted into folders by
    table in one write, and each table then reads its own folder.  The driver
    only sees which headers each table's files have.
    """
    report, data = load_plan(files)
    report = wh.replace(report, "_load_report")
    loaded = report.where(F.col("status") == LOADED)
    shapes = loaded.groupBy("table_name", "header").agg(F.min("path").alias("_first")).orderBy("table_name", "_first").collect()
    numbers = wh.spark.createDataFrame([(r["table_name"], r["header"], k) for k, r in enumerate(shapes)],
                                       "table_name string, header array<string>, shape int")
    folder = wh.scratch(f"records-{uuid.uuid4().hex[:12]}")
    shape_of = loaded.select("path", "table_name", "header").join(numbers, ["table_name", "header"])
    # The prefix keeps names of digits from being read as numbers.
    data.join(shape_of, "path").select("shape", "fields", F.concat(F.lit("t_"), "table_name").alias("target")).write.partitionBy(
        "target").parquet(folder)

    # Per table its columns by name in any case: as first spelled, and where each kind of file has it.
    tables: dict[str, dict[str, tuple[str, list[tuple[int, int]]]]] = {}
    for shape, row in enumerate(shapes):
        columns = tables.setdefault(row["table_name"], {})
        for i, name in enumerate(_column_names(list(row["header"] or []))):
            columns.setdefault(name.lower(), (name, []))[1].append((shape, i))
    stored, failed = wh.spark.read.schema("shape int, fields array<string>, target string").parquet(folder), []
    for table, columns in tables.items():
        values = [F.coalesce(*[F.when(F.col("shape") == shape, F.get("fields", F.lit(i))) for shape, i in places]).alias(name)
                  for name, places in columns.values()]
        try:
            wh.replace(stored.where(F.col("target") == f"t_{table}").select(*values), table)
        except PySparkException:  # reported; the other tables are still loaded
            failed.append(table)
    lost = F.col("table_name").isin(failed) & (F.col("status") == LOADED)
    return report.drop("header").withColumn("n_rows", F.when(lost, 0).otherwise(F.col("n_rows"))).withColumn(
        "status", F.when(lost, FAILED).otherwise(F.col("status")))


# --- staged transaction batches ---------------------------------------------

EXPORT_COLUMNS = ["idx", *TRANSACTION_FIELDS]

# CSV options that write every value quoted with RFC-style doubled quotes and
# read them back exactly, spaces and empty values included.  A null is written as
# a private-use character, since an empty field has to stay empty.
_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true", "encoding": "UTF-8", "emptyValue": "", "nullValue": "\ue000",
}


def export_transactions(numbered: DataFrame, path: str) -> None:
    """Write an indexed batch (idx + the 11 decoded fields as text) as CSV."""
    writer = numbered.select(*EXPORT_COLUMNS).write.mode("overwrite")
    for k, v in _CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(path)


def read_transaction_export(spark, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("idx", T.LongType())] +
                          [T.StructField(n, T.StringType()) for n in TRANSACTION_FIELDS])
    reader = spark.read.schema(schema)
    for k, v in _CSV_OPTIONS.items():
        if k != "quoteAll":
            reader = reader.option(k, v)
    return reader.csv(path)


def staged_transactions(files: DataFrame) -> DataFrame:
    """Typed transactions from staged exports (',' separated, UTF-8).

    Columns are found by their header labels; the column labelled
    ID_Exemplar holds the customer and the one labelled ID_Kunde the copy.
    """
    staged = files.where(F.col("path").endswith("/transaktionen_export.csv"))
    texts = LD.decoded_text(staged, F.lit(LD.UTF8))
    recs = LD.records(texts).withColumn("fields", LD.split_record(F.col("record"), ","))
    header = (recs.where(F.col("rec_no") == 1)
              .select("path", F.transform("fields", F.trim).alias("header")))
    data = recs.where(F.col("rec_no") > 1).join(header, "path")
    swapped = {"ID_Kunde": "ID_Exemplar", "ID_Exemplar": "ID_Kunde"}

    def text(name: str):
        label = swapped.get(name, name)
        pos = F.array_position(F.col("header"), label)
        return F.trim(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))))

    idx = F.trim(F.get(F.col("fields"), 0))
    return data.select("path", P.whole_number(idx).alias("idx"), *transaction_columns(text))
