"""Cleaning pipelines: each is one shuffle-free projection.

They take decoded records (an array column ``fields``) or the raw files and
return typed rows.  Because they are plain ``select`` expressions they work
unchanged on a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import messages as M
from lendwise.functions import parsing as P
from lendwise.schemas import (NEW_CUSTOMER_FIELDS, RATING_FIELDS, TRANSACTION_FIELDS)

ENVELOPE = ["partition", "offset"]

TRANSACTION_TEXT = ("Titel", "Autor", "Art", "Kennung", "Zugriffsort")


def transaction_columns(text) -> list:
    """Typed transaction columns from a function giving each field's trimmed text."""
    clean = {n: P.null_sentinel(text(n)) for n in TRANSACTION_FIELDS}
    return [
        clean["Aktion"].alias("Aktion"),
        P.event_time(clean["Datum"]).alias("Datum"),
        P.flag(text("Fernleihe")).alias("Fernleihe"),
        P.whole_number(clean["ID_Kunde"]).alias("ID_Kunde"),
        P.whole_number(clean["ID_Exemplar"]).alias("ID_Exemplar"),
        clean["Titel"].alias("Titel"),
        clean["Autor"].alias("Autor"),
        P.whole_number(clean["Jahr"], "int").alias("Jahr"),
        clean["Art"].alias("Art"),
        clean["Kennung"].alias("Kennung"),
        clean["Zugriffsort"].alias("Zugriffsort"),
    ]


def clean_transactions(accepted: DataFrame, keep: list[str] = ENVELOPE) -> DataFrame:
    """Type accepted transaction records.

    The first id is the customer and the second the copy, in the sender's
    order.  Missing-value texts become null; 'None' as the inter-library flag
    means false.
    """
    def text(n):
        return M.field("fields", TRANSACTION_FIELDS, n)
    return accepted.select(*keep, *transaction_columns(text))


def clean_ratings(accepted: DataFrame, keep: list[str] = ENVELOPE) -> DataFrame:
    """Type accepted rating records; the review stays exactly as sent."""
    def text(n):
        return M.field("fields", RATING_FIELDS, n)
    return accepted.select(
        *keep,
        text("Aktion").alias("Aktion"),
        P.whole_number(text("ID_Kunde")).alias("ID_Kunde"),
        P.whole_number(text("ID_Buch")).alias("ID_Buch"),
        P.whole_number(text("Wertung"), "int").alias("Wertung"),
        text("Rezension").alias("Rezension"),
    )


CUSTOMER_OUTPUT = (
    "ID_Kunde", "Kundennr", "Vorname_1", "Vorname_2", "Nachname", "Anrede", "Titel",
    "PLZ", "Strasse", "Hausnr", "Mail", "Tel", "Geschlecht", "Geburtsdatum",
    "Beruf", "PersoNr", "PersoValidTo",
)


def _customer_columns(value, hausnr) -> dict:
    """Typed customer columns from a function giving each (already nulled) text."""
    street = value("Strasse")
    return {
        "ID_Kunde": P.whole_number(F.trim(value("ID_Kunde"))),
        "Kundennr": P.whole_number(F.trim(value("Kundennr"))),
        "Anrede": P.salutation(value("Anrede")),
        "PLZ": P.postal_code(value("PLZ")),
        "Strasse": P.street_name(street),
        "Hausnr": P.house_number(hausnr, street),
        "Geschlecht": P.gender(value("Geschlecht")),
        "Geburtsdatum": P.mixed_date(value("Geburtsdatum")),
        "PersoValidTo": P.mixed_date(value("PersoValidTo")),
    }


def clean_new_customers(accepted: DataFrame, keep: list[str] = ENVELOPE) -> DataFrame:
    """Clean accepted new-customer records.

    Any field that is a missing-value text is null.  Salutations are spelled
    out, postal codes padded, a trailing house number moves from the street
    to an empty house number, single-letter genders are spelled out and
    dates are read by the first fitting pattern.  ``c_count`` is dropped.
    """
    def value(n):
        return P.null_sentinel(M.field("fields", NEW_CUSTOMER_FIELDS, n))
    typed = _customer_columns(value, value("Hausnr"))
    cols = [typed[n].alias(n) if n in typed else value(n).alias(n) for n in CUSTOMER_OUTPUT]
    return accepted.select(*keep, *cols)


# In the customer file only the house number uses missing-value texts.
FILE_HOUSE_NUMBER_SENTINELS = ("NaN", "nan")


def clean_existing_customers(customer_file: DataFrame) -> DataFrame:
    """Clean the existing-customer file with the new-customer rules.

    Only a house number of 'NaN'/'nan' counts as missing; every other text
    column is kept as in the file.  Rows are tagged 'Bestandskunde'.
    """
    def value(n):
        return F.col(n)
    hausnr = F.col("Hausnr")
    hausnr = F.when(~hausnr.isin(*FILE_HOUSE_NUMBER_SENTINELS), hausnr)
    typed = _customer_columns(value, hausnr)
    cols = [typed[n].alias(n) if n in typed else F.col(n).alias(n) for n in CUSTOMER_OUTPUT]
    return customer_file.select(F.lit("Bestandskunde").alias("Aktion"), *cols)


STOCK_COLUMNS = ("ID_Bestand", "Nr", "Titel", "Autor", "Herkunft", "Jahr", "Art",
                 "Kennung", "Zugriffsort", "Zustand")


def clean_stock(stock_file: DataFrame) -> DataFrame:
    """Type copy id, book id and publication year; all text passes through."""
    typed = {
        "ID_Bestand": P.whole_number(F.trim(F.col("ID_Bestand"))),
        "Nr": P.whole_number(F.trim(F.col("Nr"))),
        "Jahr": P.whole_number(F.trim(F.col("Jahr")), "int"),
    }
    return stock_file.select(*[typed[n].alias(n) if n in typed else F.col(n)
                               for n in STOCK_COLUMNS])
