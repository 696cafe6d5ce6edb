"""The loan ledger (one row per loan) built from transactions, its warning
rows, and the merge of new transactions into a persisted ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.operators import ledger as L
from lendwise.operators.numbering import dense_ids
from lendwise.session import run_folder
from lendwise.sources.warehouse import Warehouse

LEDGER_TABLE = "Leihe1"
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
LEDGER_OUTPUT = list(S.LEDGER_COLUMNS) + ["partition", "offset"]


def build_ledger(transactions: DataFrame) -> DataFrame:
    """Pair loans with returns; LeihID is the loan's 1-based arrival rank."""
    paired = L.pair(L.ledger_events(transactions))
    loans = L.ledger_rows(paired)
    return dense_ids(loans, ARRIVAL_ORDER, "LeihID", start=1).select(*LEDGER_OUTPUT)


def return_anomalies(transactions: DataFrame) -> DataFrame:
    return L.anomalies(L.pair(L.ledger_events(transactions)))


def write_ledger(wh: Warehouse, ledger: DataFrame) -> DataFrame:
    """Create the ledger table if absent, then replace it with ``ledger``."""
    wh.ensure_table(LEDGER_TABLE, S.LEDGER)
    return wh.replace(ledger, LEDGER_TABLE)


def upsert(snapshot: DataFrame, transactions: DataFrame,
           block_offsets: int = L.BLOCK_OFFSETS) -> DataFrame:
    """Merge new transactions into a persisted ledger.

    Each (customer, copy) starts with the snapshot's open rows as open loans;
    the events then apply by the pairing rules.  Snapshot rows are kept
    unchanged unless a return closes them now; new loans get ids after the
    snapshot's largest LeihID, in arrival order.
    """
    open_rows = snapshot.where(F.col("Rueckgabedatum").isNull())
    open0 = (open_rows.groupBy(F.col("KundenID").alias("ID_Kunde"),
                               F.col("ExemplarID").alias("ID_Exemplar"))
             .agg(F.count(F.lit(1)).alias("n_open0")))
    # Both the closed loans and the new ones come from the paired events, which are made once.
    folder = run_folder(snapshot.sparkSession, "paired-events")
    L.pair(L.ledger_events(transactions), open0, block_offsets).where(F.col("is_loan") | F.col("closes_earlier")).select(
        *L.KEY, *ARRIVAL_ORDER, "Datum", "Fernleihe", "is_loan", "closed_by", "closes_earlier").write.parquet(folder)
    paired = snapshot.sparkSession.read.parquet(folder)
    # A return that closes a loan opened before the events closes the key's
    # single open snapshot row.
    closing = (paired.where(F.col("closes_earlier"))
               .select(F.col("ID_Kunde").alias("KundenID"), F.col("ID_Exemplar").alias("ExemplarID"),
                       F.col("Datum").alias("_closed_at")))
    old = (open_rows.join(closing, ["KundenID", "ExemplarID"], "left")
           .withColumn("Rueckgabedatum", F.col("_closed_at")).select(*S.LEDGER_COLUMNS)
           .unionByName(snapshot.where(F.col("Rueckgabedatum").isNotNull()).select(*S.LEDGER_COLUMNS)))
    top = snapshot.agg(F.max("LeihID")).first()[0] or 0
    new = (dense_ids(L.ledger_rows(paired), ARRIVAL_ORDER, "LeihID", start=top + 1)
           .select(*S.LEDGER_COLUMNS))
    return old.unionByName(new)
