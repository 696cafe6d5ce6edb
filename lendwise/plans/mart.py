"""The loan star schema: D_Buch, D_Kundenalter, D_Kundenort, D_Datum and the
loan fact, rebuilt together with one reference time for all ages.

Dimension keys are dense surrogate keys from 1; every dimension is checked for
null or repeated keys before it replaces the previous version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import parsing as P
from lendwise.operators.numbering import dense_ids, small_dense_ids
from lendwise.operators.relational import broadcast_if_small
from lendwise.sources.warehouse import Warehouse

D_BUCH = "D_Buch"
D_KUNDENALTER = "D_Kundenalter"
D_KUNDENORT = "D_Kundenort"
D_DATUM = "D_Datum"
F_LEIHE = "F_Leihe"

DEFAULT_AS_OF = "2024-10-19 00:00:00"

# Dimensions up to this many rows are broadcast to the fact joins.
BROADCAST_ROWS = 2_000_000

KEY = ["ID_Kunde", "ID_Exemplar"]


def dim_book(copies: DataFrame, books: DataFrame) -> DataFrame:
    """Each copy with every genre its book has in Buch (normally one)."""
    genres = books.select("ID_Buch", F.col("Art").alias("Genre")).distinct()
    return (copies.select("ID_Exemplar", "ID_Buch").join(genres, "ID_Buch")
            .select("ID_Exemplar", F.col("ID_Buch").alias("Buch_ID"), "Genre")
            .distinct())


def customer_age(customers: DataFrame, as_of: str) -> F.Column:
    return P.age_years(F.col("Geburtsdatum"), P.as_of_literal(as_of))


def dim_customer_age(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct ages at ``as_of`` (null ages left out), keys from 1 ascending.

    Ages are bounded by the calendar, not by the data volume, so the final
    numbering runs over at most a few hundred rows.
    """
    ages = (customers.select(customer_age(customers, as_of).alias("Kundenalter"))
            .where(F.col("Kundenalter").isNotNull()).distinct())
    return small_dense_ids(ages, ["Kundenalter"], "ID_Kundenalter", start=1) \
        .select("ID_Kundenalter", F.col("Kundenalter").cast("int"))


def dim_customer_location(customers: DataFrame) -> DataFrame:
    """Distinct postal codes, the null code first, keys from 1."""
    codes = customers.select("PLZ").distinct()
    return dense_ids(codes, [F.col("PLZ").asc_nulls_first()], "ID_Kundenort", start=1) \
        .select("ID_Kundenort", "PLZ")


def dim_date(events: DataFrame) -> DataFrame:
    """Distinct loan timestamps (not days), keys from 1 ascending."""
    times = (events.where(F.col("Ausleihdatum").isNotNull())
             .select(F.col("Ausleihdatum").alias("Datum")).distinct())
    return dense_ids(times, ["Datum"], "ID_Datum", start=1).select("ID_Datum", "Datum")


def dim_date_calendar(dates: DataFrame) -> DataFrame:
    """The date dimension with month, German month name, quarter and year."""
    month = F.month("Datum")
    return dates.select("ID_Datum", "Datum", month.alias("Monat"),
                        P.german_month_name(month).alias("Monatsname"),
                        F.quarter("Datum").alias("Quartal"),
                        F.year("Datum").alias("Jahr"))


def collapse_loans(events: DataFrame) -> DataFrame:
    """Per (customer, copy): latest loan time, latest return time, days between.

    The two maxima are taken independently, as the mart has always done:
    repeat loans merge and a copy lent again after its last return gives a
    negative duration.  The aggregation is partial, so hot keys are combined
    before the shuffle.
    """
    keyed = events.where(F.col("ID_Kunde").isNotNull() & F.col("ID_Exemplar").isNotNull())
    collapsed = keyed.groupBy(*KEY).agg(F.max("Ausleihdatum").alias("Ausleihdatum"),
                                        F.max("Rueckgabedatum").alias("Rueckgabedatum"))
    return collapsed.withColumn("Leihdauer", P.duration_days("Ausleihdatum", "Rueckgabedatum"))


def self_join_loans(events: DataFrame) -> DataFrame:
    """The worksheet's self-join on (customer, copy), left columns only.

    A key with n events yields each event n times.  The result is produced by
    repeating each event by its key's count, which gives the same multiset
    without pairing rows inside a key.
    """
    keyed = events.where(F.col("ID_Kunde").isNotNull() & F.col("ID_Exemplar").isNotNull())
    counts = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (keyed.join(counts, KEY)
            .select(*KEY, "Ausleihdatum", "Rueckgabedatum",
                    F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
            .drop("_copy"))


def customer_keys(customers: DataFrame, ages: DataFrame, locations: DataFrame,
                  as_of: str) -> DataFrame:
    """Each customer row with its age and location keys; rows without either drop out."""
    keyed = customers.select("ID_Kunde", "PLZ", customer_age(customers, as_of).alias("Kundenalter"))
    return (keyed.join(ages, "Kundenalter")
            .join(locations.where(F.col("PLZ").isNotNull()), "PLZ")
            .select("ID_Kunde", "ID_Kundenalter", "ID_Kundenort"))


def fact_loans(collapsed: DataFrame, customers: DataFrame, ages: DataFrame,
               locations: DataFrame, dates: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per collapsed (customer, copy) with a loan time and matching customer row."""
    keys = customer_keys(customers, ages, locations, as_of)
    lent = collapsed.where(F.col("Ausleihdatum").isNotNull())
    return (lent.join(keys, "ID_Kunde")
            .join(dates, lent["Ausleihdatum"] == dates["Datum"])
            .select("ID_Exemplar", "ID_Kundenalter", "ID_Kundenort", "ID_Datum", "Leihdauer"))


def fact_ledger_loans(ledger: DataFrame, customers: DataFrame, ages: DataFrame,
                      locations: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per ledger loan and matching customer row, with the true duration."""
    keys = customer_keys(customers, ages, locations, as_of)
    return (ledger.join(keys, ledger["KundenID"] == keys["ID_Kunde"])
            .select("LeihID", "ExemplarID", "ID_Kundenalter", "ID_Kundenort", "Ausleihdatum",
                    P.duration_days("Ausleihdatum", "Rueckgabedatum").alias("Leihdauer")))


@dataclass
class Mart:
    """The rebuilt star schema, each table read back from the warehouse."""
    book: DataFrame
    age: DataFrame
    location: DataFrame
    date: DataFrame
    fact: DataFrame


def rebuild_mart(wh: Warehouse, copies: DataFrame, books: DataFrame, customers: DataFrame,
                 events: DataFrame, as_of: str = DEFAULT_AS_OF) -> Mart:
    """Rebuild all four dimensions and the fact together, with one ``as_of``.

    Each dimension is key-checked and written first; the fact then joins the
    written dimensions, broadcasting those whose row count is within bounds.
    """
    book = wh.replace(dim_book(copies, books), D_BUCH)
    age = wh.rebuild(dim_customer_age(customers, as_of), D_KUNDENALTER, ["ID_Kundenalter"])
    location = wh.rebuild(dim_customer_location(customers), D_KUNDENORT, ["ID_Kundenort"])
    date = wh.rebuild(dim_date(events), D_DATUM, ["ID_Datum"])
    fact = fact_loans(collapse_loans(events), customers,
                      broadcast_if_small(age, BROADCAST_ROWS),
                      broadcast_if_small(location, BROADCAST_ROWS),
                      broadcast_if_small(date, BROADCAST_ROWS), as_of)
    fact = wh.replace(fact, F_LEIHE)
    return Mart(book, age, location, date, fact)
