"""Core warehouse tables built from the cleaned inputs.

Kunde (customers), Bewertung (ratings), Exemplare (copies), Autor (authors),
Buch (books), Leihe (loan events), Mitgliedsstatus (membership tiers, empty)
and Beitragszahlung (fee-payment stubs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.operators import cleaning as C
from lendwise.operators import records as R
from lendwise.operators.numbering import dense_ids
from lendwise.operators.relational import conform

# Table names of the core warehouse.
KUNDE = "Kunde"
BEWERTUNG = "Bewertung"
EXEMPLARE = "Exemplare"
AUTOR = "Autor"
BUCH = "Buch"
LEIHE = "Leihe"
MITGLIEDSSTATUS = "Mitgliedsstatus"
BEITRAGSZAHLUNG = "Beitragszahlung"

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def transactions(decoded: DataFrame) -> DataFrame:
    """Typed transactions with their arrival time, partition and offset."""
    return C.clean_transactions(R.accepted(decoded, S.TRANSACTIONS),
                                keep=["timestamp", "partition", "offset"])


def ratings(decoded: DataFrame) -> DataFrame:
    return C.clean_ratings(R.accepted(decoded, S.RATINGS))


def new_customers(decoded: DataFrame) -> DataFrame:
    return C.clean_new_customers(R.accepted(decoded, S.NEW_CUSTOMERS))


def customers(existing_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Kunde: file customers and streamed customers as one multiset, 20 columns."""
    return conform(existing_clean, S.CUSTOMER).unionByName(conform(new_clean, S.CUSTOMER))


def core_ratings(ratings_clean: DataFrame) -> DataFrame:
    """Bewertung: every rating row, repeats kept."""
    return conform(ratings_clean, S.RATING)


def copies(stock_clean: DataFrame) -> DataFrame:
    """Exemplare: one row per copy id; stock ids renamed to copy and book ids."""
    return (stock_clean.where(F.col("ID_Bestand").isNotNull())
            .select(F.col("ID_Bestand").alias("ID_Exemplar"), F.col("Nr").alias("ID_Buch"),
                    "Kennung", "Zugriffsort", "Zustand")
            .dropDuplicates(["ID_Exemplar"]))


def authors(stock_clean: DataFrame) -> DataFrame:
    """Autor: distinct (Autor, Herkunft) pairs numbered from 0 by first appearance,
    the pair whose smallest copy id is lowest first."""
    pairs = (stock_clean.groupBy("Autor", "Herkunft")
             .agg(F.min("ID_Bestand").alias("first_copy")))
    order = [F.col("first_copy").asc_nulls_last(), F.col("Autor").asc_nulls_first(),
             F.col("Herkunft").asc_nulls_first()]
    return dense_ids(pairs, order, "ID_Autor", start=0).select("ID_Autor", "Autor", "Herkunft")


def books(stock_clean: DataFrame, authors_table: DataFrame) -> DataFrame:
    """Buch: distinct (ID_Autor, ID_Buch, Titel, Jahr, Art) over all stock rows,
    each row matched to its own author pair (nulls equal)."""
    a = authors_table.select("ID_Autor", F.col("Autor").alias("_a"), F.col("Herkunft").alias("_h"))
    joined = stock_clean.join(
        a, F.col("Autor").eqNullSafe(F.col("_a")) & F.col("Herkunft").eqNullSafe(F.col("_h")))
    return (joined.select("ID_Autor", F.col("Nr").alias("ID_Buch"), "Titel", "Jahr", "Art")
            .distinct())


def routed_events(transactions_clean: DataFrame) -> DataFrame:
    """One row per loan or return, its time routed to the matching column, without ids."""
    moves = transactions_clean.where(F.col("Aktion").isin(S.LOAN, S.RETURN))
    return moves.select(
        "ID_Kunde", "ID_Exemplar",
        F.when(F.col("Aktion") == S.LOAN, F.col("Datum")).alias("Ausleihdatum"),
        F.when(F.col("Aktion") == S.RETURN, F.col("Datum")).alias("Rueckgabedatum"),
        F.lit(None).cast("int").alias("Verlaengerungsstatus"),
        F.lit(None).cast("int").alias("Mahnstatus"),
        "Fernleihe", "timestamp", "partition", "offset")


def loan_events(transactions_clean: DataFrame) -> DataFrame:
    """Leihe: the routed events with ids from 0 in arrival order (timestamp, partition, offset)."""
    numbered = dense_ids(routed_events(transactions_clean), ARRIVAL_ORDER, "ID_Leihe", start=0)
    return numbered.select("ID_Leihe", *[f.name for f in S.LOAN_EVENT.fields if f.name != "ID_Leihe"],
                           "partition", "offset")


def fee_payments(new_clean: DataFrame) -> DataFrame:
    """Beitragszahlung: one stub per new customer, only the customer id set."""
    return conform(new_clean.select("ID_Kunde"), S.FEE_PAYMENT)


def membership_tiers(spark: SparkSession) -> DataFrame:
    """Mitgliedsstatus: the tier table, which no input fills."""
    return spark.createDataFrame([], S.MEMBERSHIP_TIER)
