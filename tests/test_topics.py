"""Publishing messages: format, partitioning by key and the delivery report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendwise.sources import topics as TP
from lendwise.operators.cleaning import clean_stock

BASE = dt.datetime(2024, 3, 1, 9)


def test_transaction_messages_and_partitions(spark, warehouse):
    # Made-up stock and ledger rows: one copy in stock, one not.
    stock = spark.createDataFrame(
        [("4001", "7", "Nebel, Licht", "Ada", "X", "1984.0", "Roman", "k1", "z1", None),
         ("4002", "8", "None", None, "Y", "nan", "Krimi", "k2", "z2", None)],
        "ID_Bestand string, Nr string, Titel string, Autor string, Herkunft string, Jahr string, "
        "Art string, Kennung string, Zugriffsort string, Zustand string")
    ledger = spark.createDataFrame(
        [(1, 7, 4001, BASE, BASE + dt.timedelta(days=2), None, None, True),
         (2, 8, 4002, BASE, None, None, None, None),
         (3, 9, 9999, BASE, None, None, None, False)],
        "LeihID long, KundenID long, ExemplarID long, Ausleihdatum timestamp_ntz, "
        "Rueckgabedatum timestamp_ntz, Verlaengerungsstatus int, Mahnstatus int, Fernleihe boolean")
    messages = TP.transaction_messages(ledger, clean_stock(stock))
    folder = warehouse.path("topics")
    report = TP.publish(messages, folder, 4, order=["time"]).collect()
    assert sum(r.delivered for r in report) == 4 and sum(r.failed for r in report) == 0
    values = sorted(r.value for r in TP.read_topic(spark, folder, "Transaktion").collect())
    assert values == sorted([
        "Leihe; 2024-03-01 09:00:00; True; 7; 4001; Nebel, Licht; Ada; 1984.0; Roman; k1; z1",
        "Rückgabe; 2024-03-03 09:00:00; True; 7; 4001; Nebel, Licht; Ada; 1984.0; Roman; k1; z1",
        "Leihe; 2024-03-01 09:00:00; None; 8; 4002; None; None; nan; Krimi; k2; z2",
        "Leihe; 2024-03-01 09:00:00; False; 9; 9999; None; None; None; None; None; None",
    ])
    per_key = (spark.read.parquet(folder).groupBy("key")
               .agg(F.countDistinct("partition").alias("n")).collect())
    assert all(r.n == 1 for r in per_key)
    for part in {r.partition for r in report}:
        rows = spark.read.parquet(folder).where(F.col("partition") == part).orderBy("offset").collect()
        assert [r["offset"] for r in rows] == list(range(len(rows)))
        assert [r["event_time"] for r in rows] == sorted(r["event_time"] for r in rows)


def test_an_undelivered_message_is_reported(spark, warehouse):
    messages = spark.createDataFrame([("t", "a", "x"), ("t", "b", None)], "topic string, key string, value string")
    report = TP.publish(messages, warehouse.path("topics"), 1).collect()
    assert [(r.delivered, r.failed) for r in report] == [(1, 1)]
