"""Restarts of table writes and loads, and files that break a load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.functions import parsing as P
from lendwise.plans import loading
from lendwise.sources import landing


def _loans(spark, offsets):
    """Made-up transaction records whose times run against their offsets."""
    rows = [(b"5", f"Leihe; 2025-01-02 10:00:00; False; {n}; 5; T; A; 1990; Roman; k; z".encode(), S.TRANSACTIONS, 0, n,
             dt.datetime(2025, 1, 3) - dt.timedelta(minutes=n), 0) for n in offsets]
    return spark.createDataFrame(rows, S.TOPIC_RECORD)


def test_exported_transactions_come_back_unchanged(spark, warehouse):
    odd = ["", " a ", 'say "x"; or', "line\nbreak", "ä, ä", None, '"', "None", "\\", "x,y"]
    names = loading.EXPORT_COLUMNS[1:]
    rows = [(k, *[odd[(k + i) % len(odd)] for i in range(len(names))]) for k in range(len(odd))]
    batch = spark.createDataFrame(rows, ", ".join(["idx long", *[f"`{n}` string" for n in names]]))
    path = warehouse.scratch("export")
    loading.export_transactions(batch, path)
    assert sorted(map(tuple, loading.read_transaction_export(spark, path).collect())) == rows


def test_one_odd_header_does_not_stop_the_load(spark, warehouse):
    files = {"/in/a.csv": b"a;A\n1;2\n", "/in/leer.csv": b"", "/in/b.csv": 'x;y\r\n"1\n;";2\r\n\r\n'.encode()}
    table = spark.createDataFrame([(p, None, len(c), c) for p, c in files.items()],
                                  "path string, modificationTime timestamp, length long, content binary")
    report = {r["table_name"]: r["status"] for r in loading.load_directory(table, warehouse).collect()}
    assert report["a"] == report["b"] == loading.LOADED and report["leer"] == loading.FAILED
    assert warehouse.read("a").columns == ["a", "A_1"]
    records = landing.records(landing.decoded_text(table)).where(F.col("path") == "/in/b.csv").orderBy("rec_no")
    assert [r["record"] for r in records.collect()] == ["x;y", '"1\n;";2']


def test_numbers_and_times_followed_by_a_line_break_are_rejected(spark):
    row = spark.createDataFrame([("12\n", "12.0")], "a string, b string").select(
        P.whole_number(F.col("a")).alias("a"), P.whole_number(F.col("b")).alias("b")).first()
    assert (row["a"], row["b"]) == (None, 12)


def test_a_stopped_write_leaves_the_table_as_it_was(spark, warehouse):
    warehouse.replace(spark.range(5), "zahlen")
    stops = spark.range(10, 20).select(F.when(F.col("id") < 19, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    for write in (lambda: warehouse.replace(stops, "zahlen"), lambda: warehouse.replace(stops, "neu")):
        with pytest.raises(Exception, match="stopped"):
            write()
    assert sorted(r["id"] for r in warehouse.read("zahlen").collect()) == [*range(5)] and not warehouse.exists("neu")
    for _ in range(4):  # a table may be replaced by what is computed from it
        warehouse.replace(warehouse.read("zahlen").select((F.col("id") + 1).alias("id")), "zahlen")
    assert sorted(r["id"] for r in warehouse.read("zahlen").collect()) == [*range(4, 9)]


def test_databases_list_the_current_tables(spark, warehouse):
    from lendwise.sources import catalogue
    for rows in (3, 2):
        warehouse.replace(spark.range(rows), "Kunde")
        warehouse.replace(spark.range(rows).select("id", F.lit(rows).alias(f"n{rows}")), "Buch")
        catalogue.publish(warehouse, "Probe_Bank", ["Kunde", "Buch"])
        found = catalogue.table_counts(spark, ["Probe_Bank"]).collect()
        assert sorted(map(tuple, found)) == [("Probe_Bank", "Buch", rows), ("Probe_Bank", "Kunde", rows)]
    spark.sql("DROP DATABASE Probe_Bank CASCADE")


def test_a_repeated_dunning_run_raises_no_level_twice(spark, warehouse):
    from lendwise.plans import lending
    day = dt.datetime(2024, 9, 1)
    ledger = spark.createDataFrame([(1, 7, 1, day, None, None, None, False), (2, 7, 2, day, None, None, 2, False),
                                    (3, 8, 3, day, day, None, 1, False)], S.LEDGER)
    periods = spark.createDataFrame([(1, 1, 0, day.date()), (2, 2, 0, day.date()), (3, 3, 0, day.date())],
                                    "FristID long, LeihID long, Verlaengerung int, Faellig_am date")
    for source in (ledger, None):
        notices = lending.dunning_run(warehouse, source or warehouse.read(lending.LEDGER_TABLE), periods, "2024-10-19")
        assert [tuple(r) for r in notices.collect()] == [(7, 2, day.date(), 3)]
        levels = {r["LeihID"]: r["Mahnstatus"] for r in warehouse.read(lending.LEDGER_TABLE).collect()}
        assert levels == {1: 1, 2: 3, 3: 1}


def test_the_newest_record_gives_a_customer_s_details(spark, warehouse):
    from lendwise.plans import customers
    # Made-up customers: number, id and surname, then arrival for streamed rows.
    def rows(values, extra=""):
        df = spark.createDataFrame(values, f"Kundennr long, ID_Kunde long, Nachname string{extra}")
        missing = [c for c in customers.DETAILS if c != "Nachname"]
        return df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
    file = rows([(1, 10, "Alt"), (1, 9, "Alt"), (2, 20, "Datei"), (None, 30, "Ohne")])
    at = dt.datetime(2025, 1, 1)
    new = rows([(1, 12, None, at, 1, 5), (1, 11, "Davor", at, 1, 4)], ", timestamp timestamp, partition int, offset long")
    master = customers.write_master(warehouse, file, new).select("Kundennr", "ID_Kunde", "n_rows", "Nachname")
    assert sorted(map(tuple, master.collect())) == [(1, 9, 4, None), (2, 20, 1, "Datei")]
    assert sorted(map(tuple, warehouse.read(customers.ID_MAP).collect())) == [(9, 9), (10, 9), (11, 9), (12, 9), (20, 20)]
    assert warehouse.read(customers.UNNUMBERED).count() == 1
