"""The topic transport: building messages from tables and publishing them.

Offline, a topic is a folder of Parquet records shaped like Spark's Kafka
source (key, value, topic, partition, offset, timestamp).  Publishing
assigns each message a partition by its key, so all messages of one key land
in one partition, and numbers them in time order inside that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.messages import encode_value
from lendwise.operators.numbering import dense_ids
from lendwise.schemas import LOAN, RATINGS, RETURN, TRANSACTIONS

CATALOGUE_FIELDS = ("Titel", "Autor", "Jahr", "Art", "Kennung", "Zugriffsort")


def _flag_text(c):
    return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit("None"))


def transaction_messages(ledger: DataFrame, stock_clean: DataFrame) -> DataFrame:
    """A loan message per ledger row and a return message per closed row,
    enriched with the copy's catalogue fields; columns topic, key, value, time.

    The catalogue text is as in the stock file, the year as '<n>.0' or
    'nan'; missing values, and all six fields of a copy not in stock, are
    'None'.
    """
    stock = (stock_clean.where(F.col("ID_Bestand").isNotNull())
             .dropDuplicates(["ID_Bestand"])
             .select("ID_Bestand", *[F.col(c).alias(f"_{c}") for c in CATALOGUE_FIELDS],
                     F.lit(True).alias("_in_stock")))
    rows = ledger.join(stock, ledger["ExemplarID"] == stock["ID_Bestand"], "left")
    year = F.when(F.col("_in_stock") & F.col("_Jahr").isNull(), F.lit("nan")) \
        .otherwise(F.concat(F.col("_Jahr").cast("string"), F.lit(".0")))
    catalogue = [year if c == "Jahr" else F.col(f"_{c}") for c in CATALOGUE_FIELDS]

    def message(action: str, time_col: str) -> DataFrame:
        time = F.col(time_col)
        value = encode_value([
            F.lit(action), F.date_format(time, "yyyy-MM-dd HH:mm:ss"),
            _flag_text(F.col("Fernleihe")), F.col("KundenID"), F.col("ExemplarID"),
            *catalogue])
        return rows.where(time.isNotNull()).select(
            F.lit(TRANSACTIONS).alias("topic"), F.col("ExemplarID").cast("string").alias("key"),
            value.alias("value"), time.alias("time"))

    return message(LOAN, "Ausleihdatum").unionByName(message(RETURN, "Rueckgabedatum"))


def rating_messages(ratings: DataFrame) -> DataFrame:
    """Rating messages from rating rows with a 1-based record number:
    topic, key (record - 1) and value 'Bewertung; <customer>; <book>; <score>; <review>'."""
    value = encode_value(
        [F.col("ID_Kunde"), F.col("ID_Buch"), F.col("Wertung"), F.col("Rezension")],
        missing=["None", "None", "None", "nan"], prefix=RATINGS)
    return ratings.select(F.lit(RATINGS).alias("topic"),
                          (F.col("record") - 1).cast("string").alias("key"),
                          value.alias("value"))


def publish(messages: DataFrame, folder: str, partitions: int,
            order: list[str] | None = None) -> DataFrame:
    """Write messages to a topic folder and return a delivery report.

    The partition is a hash of the key, so one key's messages stay in one
    partition; inside a partition offsets follow ``order`` (then key and
    value, for a stable numbering).  All messages are numbered at once, in as
    many tasks as their volume needs.  The report compares what was sent with
    what a reader finds in the folder, which should hold no earlier messages
    of the topic: one row per partition with delivered and failed messages.
    """
    order = order or []
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int")
    numbered = dense_ids(messages.withColumn("partition", part), ["partition", *order, "key", "value"], "_rank")
    per_partition = numbered.groupBy("topic", "partition").agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_sent"))
    # One row per topic partition: a bounded side for the broadcasts.
    records = (numbered.join(F.broadcast(per_partition), ["topic", "partition"])
               .select(F.col("key").cast("binary").alias("key"),
                       F.col("value").cast("binary").alias("value"),
                       "topic", "partition", (F.col("_rank") - F.col("_first")).alias("offset"),
                       *([F.col(order[0]).alias("event_time")] if order else [])))
    records.write.mode("append").partitionBy("topic").parquet(folder)
    found = (messages.sparkSession.read.parquet(folder).groupBy("topic", "partition")
             .agg(F.count("value").alias("_found")))
    delivered = F.coalesce("_found", F.lit(0))
    return per_partition.join(found, ["topic", "partition"], "left").select(
        "topic", "partition", delivered.alias("delivered"), (F.col("_sent") - delivered).alias("failed"))


def read_topic(spark, folder: str, topic: str) -> DataFrame:
    """Published records of one topic, text decoded: topic, key, value."""
    df = spark.read.parquet(folder).where(F.col("topic") == topic)
    return df.select("topic", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))
