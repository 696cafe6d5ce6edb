"""The customer master, one current row per customer number, and the history of all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.operators.running import neighbour
from lendwise.sources.warehouse import Warehouse

MASTER = "Kundenstamm"
ID_MAP = "Kundenstamm_ID"
UNNUMBERED = "Kunde_ohne_Nummer"
ARRIVAL = {"timestamp": "timestamp", "partition": "int", "offset": "long"}
DETAILS = ["Vorname_1", "Vorname_2", "Nachname", "Anrede", "Titel", "PLZ", "Strasse", "Hausnr", "Mail", "Tel",
           "Geschlecht", "Geburtsdatum", "Beruf", "PersoNr", "PersoValidTo"]


def master_rows(clean: DataFrame, arrived: bool) -> DataFrame:
    """Each cleaned customer row as a master of its own; ``arrived`` rows carry the arrival columns."""
    arrival = [(F.col(n) if arrived else F.lit(None)).cast(t).alias(n) for n, t in ARRIVAL.items()]
    fields = [F.col(c).cast(S.CUSTOMER[c].dataType).alias(c) for c in DETAILS]
    return clean.select(F.col("Kundennr").cast("long").alias("Kundennr"), F.col("ID_Kunde").cast("long").alias("ID_Kunde"),
                        F.lit(1).cast("long").alias("n_rows"), F.struct(F.struct(*arrival).alias("_arrival"), *fields).alias("_row"))


def merged_masters(rows: DataFrame) -> DataFrame:
    """Master rows merged by customer number; merged rows can be merged again."""
    # The newest row is found by a partial aggregation: nulls sort before all arrivals.
    return rows.groupBy("Kundennr").agg(
        F.min("ID_Kunde").alias("ID_Kunde"), F.sum("n_rows").alias("n_rows"), F.max("_row").alias("_row"))


def master_table(merged: DataFrame) -> DataFrame:
    return merged.select("Kundennr", "ID_Kunde", "n_rows", *[f"_row.{c}" for c in DETAILS])


def write_master(wh: Warehouse, existing_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Writes and returns the customer master.

    ``new_clean`` carries the arrival columns.  A customer's details come from
    the newest record as a whole, or from one file row when there is no record.
    Two more tables hold the kept id of every customer id, and the rows that
    have no customer number.
    """
    known = master_rows(existing_clean, False).unionByName(master_rows(new_clean, True))
    wh.replace(master_table(known.where(F.col("Kundennr").isNull())).drop("n_rows"), UNNUMBERED)
    numbered = known.where(F.col("Kundennr").isNotNull())
    master = wh.replace(master_table(merged_masters(numbered)), MASTER)
    ids = numbered.where(F.col("ID_Kunde").isNotNull()).select("ID_Kunde", "Kundennr").distinct()
    wh.replace(ids.join(master.select("Kundennr", F.col("ID_Kunde").alias("kept_ID_Kunde")), "Kundennr")
               .select("ID_Kunde", "kept_ID_Kunde"), ID_MAP)
    return master


def history(existing_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Every version of each numbered customer, with the time from and until which it holds.

    ``new_clean`` carries the arrival columns.  A record starts a version unless it
    repeats the customer's record just before it.  File rows have no start; they
    end when the customer's first record arrives.
    """
    columns = ["ID_Kunde", *DETAILS]
    fields = [F.col(c).cast(S.CUSTOMER[c].dataType).alias(c) for c in ("Kundennr", *columns)]
    day = F.to_date("timestamp")
    records = new_clean.where(F.col("Kundennr").isNotNull()).select(*fields, *ARRIVAL)
    changed = neighbour(records, "Kundennr", list(ARRIVAL), day, F.struct(*columns), "_before").where(
        ~F.col("_before").eqNullSafe(F.struct(*columns)))
    dated = neighbour(changed, "Kundennr", list(ARRIVAL), day, F.col("timestamp"), "gueltig_bis", after=True).select(
        "Kundennr", F.col("timestamp").alias("gueltig_ab"), "gueltig_bis", *columns)
    first = records.groupBy("Kundennr").agg(F.min("timestamp").alias("gueltig_bis"))
    undated = existing_clean.where(F.col("Kundennr").isNotNull()).select(*fields).distinct().join(first, "Kundennr", "left").select(
        "Kundennr", F.lit(None).cast("timestamp").alias("gueltig_ab"), "gueltig_bis", *columns)
    return undated.unionByName(dated)
