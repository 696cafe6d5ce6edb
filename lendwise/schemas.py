"""Message layouts and table schemas.

Column names stay German because they are the data contract of the source
system; the code around them is English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the source system.
TRANSACTIONS = "Transaktion"
RATINGS = "Bewertung"
NEW_CUSTOMERS = "Neukunden"

# Field order of each topic's delimited message, as the sender writes it.
# A transaction names the customer first and the copy second.
TRANSACTION_FIELDS = (
    "Aktion", "Datum", "Fernleihe", "ID_Kunde", "ID_Exemplar", "Titel", "Autor",
    "Jahr", "Art", "Kennung", "Zugriffsort",
)
RATING_FIELDS = ("Aktion", "ID_Kunde", "ID_Buch", "Wertung", "Rezension")
NEW_CUSTOMER_FIELDS = (
    "Aktion", "ID_Kunde", "c_count", "Kundennr", "Vorname_1", "Vorname_2",
    "Nachname", "Anrede", "PLZ", "Strasse", "Hausnr", "Mail", "Tel",
    "Geschlecht", "Geburtsdatum", "Beruf", "Titel", "PersoNr", "PersoValidTo",
)

LAYOUTS = {
    TRANSACTIONS: TRANSACTION_FIELDS,
    RATINGS: RATING_FIELDS,
    NEW_CUSTOMERS: NEW_CUSTOMER_FIELDS,
}

# Actions of a transaction that move a copy.
LOAN = "Leihe"
RETURN = "Rückgabe"

# Raw topic records, shaped like Spark's Kafka source.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Core customer table Kunde, in its column order.
CUSTOMER = T.StructType([
    T.StructField("ID_Kunde", T.LongType()),
    T.StructField("ID_Mitgliedsstatus", T.LongType()),
    T.StructField("Kundennr", T.LongType()),
    T.StructField("Vorname_1", T.StringType()),
    T.StructField("Vorname_2", T.StringType()),
    T.StructField("Nachname", T.StringType()),
    T.StructField("Anrede", T.StringType()),
    T.StructField("Titel", T.StringType()),
    T.StructField("PLZ", T.StringType()),
    T.StructField("Strasse", T.StringType()),
    T.StructField("Hausnr", T.IntegerType()),
    T.StructField("Mail", T.StringType()),
    T.StructField("Tel", T.StringType()),
    T.StructField("Geschlecht", T.StringType()),
    T.StructField("Geburtsdatum", T.DateType()),
    T.StructField("Beruf", T.StringType()),
    T.StructField("PersoNr", T.StringType()),
    T.StructField("PersoValidTo", T.DateType()),
    T.StructField("Mitglied_seit", T.DateType()),
    T.StructField("Mitglied_bis", T.DateType()),
])

MEMBERSHIP_TIER = T.StructType([
    T.StructField("ID_Mitgliedsstatus", T.LongType()),
    T.StructField("Bezeichnung", T.StringType()),
    T.StructField("Jahresbeitrag", T.DecimalType(12, 2)),
    T.StructField("Mahnbetrag", T.DecimalType(12, 2)),
])

FEE_PAYMENT = T.StructType([
    T.StructField("ID_Zahlung", T.LongType()),
    T.StructField("ID_Kunde", T.LongType()),
    T.StructField("Datum", T.DateType()),
    T.StructField("Betrag", T.DecimalType(12, 2)),
])

RATING = T.StructType([
    T.StructField("ID_Kunde", T.LongType()),
    T.StructField("ID_Buch", T.LongType()),
    T.StructField("Wertung", T.IntegerType()),
    T.StructField("Rezension", T.StringType()),
])

COPY = T.StructType([
    T.StructField("ID_Exemplar", T.LongType()),
    T.StructField("ID_Buch", T.LongType()),
    T.StructField("Kennung", T.StringType()),
    T.StructField("Zugriffsort", T.StringType()),
    T.StructField("Zustand", T.StringType()),
])

LOAN_EVENT = T.StructType([
    T.StructField("ID_Leihe", T.LongType()),
    T.StructField("ID_Kunde", T.LongType()),
    T.StructField("ID_Exemplar", T.LongType()),
    T.StructField("Ausleihdatum", T.TimestampNTZType()),
    T.StructField("Rueckgabedatum", T.TimestampNTZType()),
    T.StructField("Verlaengerungsstatus", T.IntegerType()),
    T.StructField("Mahnstatus", T.IntegerType()),
    T.StructField("Fernleihe", T.BooleanType()),
])

# The persisted loan ledger: one row per loan.
LEDGER = T.StructType([
    T.StructField("LeihID", T.LongType(), False),
    T.StructField("KundenID", T.LongType(), False),
    T.StructField("ExemplarID", T.LongType(), False),
    T.StructField("Ausleihdatum", T.TimestampNTZType(), False),
    T.StructField("Rueckgabedatum", T.TimestampNTZType()),
    T.StructField("Verlaengerungsstatus", T.IntegerType()),
    T.StructField("Mahnstatus", T.IntegerType()),
    T.StructField("Fernleihe", T.BooleanType()),
])

LEDGER_COLUMNS = tuple(f.name for f in LEDGER.fields)
CUSTOMER_COLUMNS = tuple(f.name for f in CUSTOMER.fields)
