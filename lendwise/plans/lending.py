"""Lending periods and their follow-up: overdue loans, dunning, and the history of copies on loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.plans.ledger import LEDGER_TABLE
from lendwise.plans.reports import stock_copies
from lendwise.sources.warehouse import BATCH_COLUMN, Warehouse

DEFAULT_DAY = "2024-10-19"
DUNNED = "Mahnlauf"
NOTICES = "Mahnungen"

OVERDUE_LOANS_SQL = """
WITH due AS (SELECT LeihID, max(Faellig_am) AS Faellig_am FROM loan_periods GROUP BY LeihID)
SELECT l.LeihID, l.KundenID, l.ExemplarID, l.Ausleihdatum, d.Faellig_am,
       date_diff('day', d.Faellig_am, DATE '2024-10-19')::INT AS days_overdue, l.Mahnstatus,
       count(*) OVER (PARTITION BY l.KundenID) AS n_overdue_customer
FROM ledger_snapshot l JOIN due d USING (LeihID)
WHERE l.Rueckgabedatum IS NULL AND d.Faellig_am < DATE '2024-10-19'
"""

DUNNING_RUN_SQL = f"""
SELECT KundenID, count(*) AS n_loans, min(Faellig_am) AS Faellig_am, max(coalesce(Mahnstatus, 0) + 1)::INT AS Mahnstatus
FROM ({OVERDUE_LOANS_SQL}) GROUP BY KundenID
"""


def overdue_loans(ledger: DataFrame, periods: DataFrame, day: str) -> DataFrame:
    """Open ledger rows whose latest due date is before ``day``, with the number of such rows per customer."""
    due = periods.groupBy("LeihID").agg(F.max("Faellig_am").alias("Faellig_am"))
    as_of = F.lit(day).cast("date")
    overdue = (ledger.where(F.col("Rueckgabedatum").isNull()).join(due, "LeihID")
               .where(F.col("Faellig_am") < as_of)
               .select("LeihID", "KundenID", "ExemplarID", "Ausleihdatum", "Faellig_am",
                       F.date_diff(as_of, "Faellig_am").alias("days_overdue"), "Mahnstatus"))
    counts = overdue.groupBy(F.col("KundenID").alias("_k")).agg(F.count(F.lit(1)).alias("n_overdue_customer"))
    return overdue.join(counts, F.col("KundenID").eqNullSafe(F.col("_k"))).drop("_k")


def dunning_run(wh: Warehouse, ledger: DataFrame, periods: DataFrame, day: str) -> DataFrame:
    """Raises the dunning level of each overdue loan by one; returns one notice per customer.

    The levels that a run sets are recorded under its day before the ledger is
    written.  Repeating the run uses that record, so no level rises twice.
    """
    done = wh.read_batches(DUNNED).where(F.col(BATCH_COLUMN) == day) if wh.exists(DUNNED) else None
    if done is None or done.isEmpty():
        raised = overdue_loans(ledger, periods, day).select(
            "LeihID", "KundenID", "Faellig_am", (F.coalesce("Mahnstatus", F.lit(0)) + 1).alias("_level"))
        wh.put_batch(raised, DUNNED, day)
        if not wh.exists(DUNNED):  # nothing is overdue
            wh.ensure_table(DUNNED, raised.withColumn(BATCH_COLUMN, F.lit(day)).schema)
        done = wh.read_batches(DUNNED).where(F.col(BATCH_COLUMN) == day)
    levels = ledger.join(done.select("LeihID", "_level"), "LeihID", "left").withColumn(
        "Mahnstatus", F.greatest("Mahnstatus", "_level")).select(*ledger.columns)
    wh.replace(levels, LEDGER_TABLE)
    return wh.replace(done.groupBy("KundenID").agg(
        F.count(F.lit(1)).alias("n_loans"), F.min("Faellig_am").alias("Faellig_am"),
        F.max("_level").alias("Mahnstatus")), NOTICES)


def availability_history(stock_clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day and genre: stock copies, and those on loan at the midnight that ends the day.

    Loans become changes of +1 and -1 per copy and day, which are summed before
    the windows, so a copy has at most one row per day however often it is lent.
    """
    first, last = ledger.agg(F.min(F.to_date("Ausleihdatum")), F.max(F.to_date("Ausleihdatum"))).first()
    copies = stock_copies(stock_clean)
    lent = ledger.where(F.col("Ausleihdatum").isNotNull()).select(
        "ExemplarID", F.to_date("Ausleihdatum").alias("_from"),
        F.to_date("Rueckgabedatum").alias("_until"))  # back on that day, so not on loan at its end
    changes = (lent.where(F.col("_until").isNull() | (F.col("_until") > F.col("_from")))
               .select("ExemplarID", F.explode(F.array(
                   F.struct(F.col("_from").alias("Tag"), F.lit(1).alias("_change")),
                   F.struct(F.col("_until").alias("Tag"), F.lit(-1).alias("_change")))).alias("_c"))
               .select("ExemplarID", "_c.*").where(F.col("Tag").isNotNull())
               .groupBy("ExemplarID", "Tag").agg(F.sum("_change").alias("_change")))
    days = Window.partitionBy("ExemplarID").orderBy("Tag")
    running = F.sum("_change").over(days)
    turns = (changes.withColumn("_now", (running > 0).cast("int"))
             .withColumn("_turn", F.col("_now") - F.coalesce(F.lag("_now").over(days), F.lit(0)))
             .where(F.col("_turn") != 0)
             .join(copies, F.col("ExemplarID") == F.col("ID_Bestand"))
             .groupBy(F.col("Art").alias("_genre"), F.col("Tag").alias("_day")).agg(F.sum("_turn").alias("_turn")))
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = copies.groupBy(F.col("Art").alias("Genre")).agg(F.count(F.lit(1)).alias("n_copies")).select(
        F.explode(calendar).alias("Tag"), "Genre", "n_copies")
    return (grid.join(turns, F.col("Genre").eqNullSafe(F.col("_genre")) & (F.col("Tag") == F.col("_day")), "left")
            .select("Tag", "Genre", "n_copies", F.coalesce(F.sum("_turn").over(
                Window.partitionBy("Genre").orderBy("Tag")), F.lit(0)).alias("n_on_loan")))


AVAILABILITY_HISTORY_SQL = r"""
WITH stock AS (SELECT DISTINCT try_cast(regexp_extract(trim(ID_Bestand), '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS copy, Art
               FROM stock_file),
copies AS (SELECT * FROM stock WHERE copy IS NOT NULL),
genres AS (SELECT Art, count(*) AS n_copies FROM copies GROUP BY Art),
days AS (SELECT unnest(generate_series(min(Ausleihdatum)::DATE, max(Ausleihdatum)::DATE, INTERVAL 1 DAY))::DATE AS Tag
         FROM ledger_snapshot),
lent AS (SELECT Tag, c.Art, count(DISTINCT c.copy) AS n
         FROM days JOIN ledger_snapshot l ON l.Ausleihdatum < Tag + INTERVAL 1 DAY
                   AND (l.Rueckgabedatum IS NULL OR l.Rueckgabedatum >= Tag + INTERVAL 1 DAY)
         JOIN copies c ON c.copy = l.ExemplarID GROUP BY Tag, c.Art)
SELECT d.Tag, g.Art AS Genre, g.n_copies, coalesce(n, 0) AS n_on_loan
FROM days d CROSS JOIN genres g LEFT JOIN lent ON lent.Tag = d.Tag AND lent.Art IS NOT DISTINCT FROM g.Art
"""
