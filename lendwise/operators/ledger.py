"""Pairing loans with returns, in arrival order, per customer and copy.

The pairing rule is sequential - a loan opens a row, a return closes the open
row only when exactly one is open - but it has a closed form, because two open
loans is a state a key never leaves: returns only close single open loans and
every loan adds one.  Per key, ordered by arrival:

* a key is *stuck* from the first loan that directly follows another loan
  (or from the start, when two or more loans are already open);
* a return is *ambiguous* when the key is stuck, *closed* when the previous
  event is a loan, else an *orphan*;
* a loan's return time is that of the next event when that event closes it;
* the open count at an ambiguous return is open loans at the start plus loans
  so far minus closed returns so far.

So the whole ledger is a few running window aggregates instead of a lookup
per event.  They run per block of offsets, with small per-block summaries
carrying the state from block to block (see ``pair``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.schemas import LOAN, RETURN

KEY = ["ID_Kunde", "ID_Exemplar"]
ARRIVAL = ["partition", "offset"]

CLOSED = "closed"
ORPHAN = "orphan"
AMBIGUOUS = "ambiguous"


def ledger_events(transactions: DataFrame) -> DataFrame:
    """Loans and returns that can be paired: exact actions, time and both ids set."""
    return transactions.where(
        F.col("Aktion").isin(LOAN, RETURN) & F.col("Datum").isNotNull()
        & F.col("ID_Kunde").isNotNull() & F.col("ID_Exemplar").isNotNull())


# Events of one key are cut into blocks of this many offsets; each block is
# paired in its own task and blocks pass their state on through one small row
# each, so a key with a huge share of all events still spreads over tasks.
BLOCK_OFFSETS = 100_000


PAIR_COLUMNS = ["n_open0", "is_loan", "first_event", "stuck", "status", "n_open", "closed_by",
                "closes_earlier"]


def pair(events: DataFrame, open_at_start: DataFrame | None = None,
         block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Pair events per key in arrival order.

    Events may hold repeated captures of a record (same partition and
    offset); each counts once.  ``open_at_start`` optionally gives, per key
    (ID_Kunde, ID_Exemplar), the number of loans already open before the
    first event (column ``n_open0``).  Adds to every event: ``is_loan``,
    ``stuck``, ``status`` (returns only), ``n_open`` (open loans just before
    a return), ``closed_by`` (a loan's return time), ``first_event`` and
    ``closes_earlier`` (a return that closes a loan opened before the events).

    The events are shuffled by key and block.  Within a block the
    window functions see the block's events; what crosses a block boundary
    (the neighbouring event, whether the key is already stuck, loans and
    closed returns so far) comes from per-block summary rows, combined with
    windows over the blocks of each key.
    """
    out = [*events.columns, *PAIR_COLUMNS]
    block = [*KEY, "partition", "_blk"]
    blocks_in_order = ["partition", "_blk"]
    # Repeated captures are combined before the shuffle, however many there are.
    ev = (events.dropDuplicates([*KEY, "partition", "offset"])
          .withColumn("_blk", F.floor(F.col("offset") / block_offsets)).repartition(*block)
          .withColumn("is_loan", F.col("Aktion") == LOAN))
    w = Window.partitionBy(*block).orderBy("offset")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = (ev.withColumn("_lag", F.lag("is_loan").over(w))
          .withColumn("_lead", F.lead("is_loan").over(w))
          .withColumn("_lead_datum", F.lead("Datum").over(w)))

    # Block neighbours: the last event of the previous block and the first
    # event of the next one, plus the loans open at the start of the key.
    blocks = ev.groupBy(*block).agg(
        F.min_by("is_loan", "offset").alias("_first_loan"),
        F.min_by("Datum", "offset").alias("_first_datum"),
        F.max_by("is_loan", "offset").alias("_last_loan"))
    if open_at_start is not None:
        blocks = blocks.join(open_at_start.select(*KEY, "n_open0"), KEY, "left")
    else:
        blocks = blocks.withColumn("n_open0", F.lit(None).cast("long"))
    bw = Window.partitionBy(*KEY).orderBy(*blocks_in_order)
    blocks = blocks.select(
        *block, F.coalesce("n_open0", F.lit(0)).cast("long").alias("n_open0"),
        F.lag("_last_loan").over(bw).alias("_prev_last"),
        F.lead("_first_loan").over(bw).alias("_next_first"),
        F.lead("_first_datum").over(bw).alias("_next_first_datum"))
    ev = ev.join(blocks, block)

    n0 = F.col("n_open0")
    first_event = F.col("_lag").isNull() & F.col("_prev_last").isNull()
    prev_loan = (F.when(F.col("_lag").isNotNull(), F.col("_lag"))
                 .when(F.col("_prev_last").isNotNull(), F.col("_prev_last"))
                 .otherwise(n0 >= 1))
    ev = ev.withColumn("first_event", first_event).withColumn("prev_loan", prev_loan)
    starts_stuck = (F.col("is_loan") & F.col("prev_loan")).cast("int")
    ev = ev.withColumn("_ss", starts_stuck).withColumn("_ls", F.max("_ss").over(upto) == 1)
    # A return directly after a loan closes it unless the key is stuck; here
    # only stuck starts inside the block count, the carried part comes later.
    local_close = (~F.col("is_loan") & F.col("prev_loan") & ~F.col("_ls")).cast("long")
    ev = (ev.withColumn("_lclose", local_close)
          .withColumn("_lc", F.sum("_lclose").over(upto))
          .withColumn("_ll", F.sum(F.col("is_loan").cast("long")).over(upto)))

    # What each block passes on: stuck starts, loans and closing returns.
    summary = ev.groupBy(*block).agg(
        F.max("_ss").alias("_any_ss"), F.sum(F.col("is_loan").cast("long")).alias("_nl"),
        F.sum("_lclose").alias("_nc"), F.max("n_open0").alias("_n0"))
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    carried_stuck = (F.coalesce(F.max("_any_ss").over(before), F.lit(0)) == 1) | (F.col("_n0") >= 2)
    summary = summary.withColumn("_cs", carried_stuck)
    summary = summary.select(
        *block, "_cs",
        F.coalesce(F.sum("_nl").over(before), F.lit(0)).alias("_cl"),
        F.coalesce(F.sum(F.when(F.col("_cs"), F.lit(0)).otherwise(F.col("_nc"))).over(before),
                   F.lit(0)).alias("_cc"))
    ev = ev.join(summary, block)

    stuck = F.col("_cs") | F.col("_ls")
    ev = ev.withColumn("stuck", stuck)
    status = (F.when(F.col("is_loan"), F.lit(None).cast("string"))
              .when(F.col("stuck"), F.lit(AMBIGUOUS))
              .when(F.col("prev_loan"), F.lit(CLOSED))
              .otherwise(F.lit(ORPHAN)))
    ev = ev.withColumn("status", status)
    loans_so_far = F.col("_cl") + F.col("_ll")
    closed_so_far = F.col("_cc") + F.when(F.col("_cs"), F.lit(0)).otherwise(F.col("_lc"))
    next_is_loan = F.coalesce(F.col("_lead"), F.col("_next_first"))
    next_datum = F.when(F.col("_lead").isNotNull(), F.col("_lead_datum")) \
        .otherwise(F.col("_next_first_datum"))
    return (ev
            .withColumn("n_open", F.when(
                F.col("status") == AMBIGUOUS, n0 + loans_so_far - closed_so_far)
                .when(F.col("status") == ORPHAN, F.lit(0)).cast("long"))
            .withColumn("closed_by", F.when(
                F.col("is_loan") & (next_is_loan == F.lit(False)) & ~F.col("stuck"), next_datum))
            .withColumn("closes_earlier", (F.col("status") == CLOSED) & F.col("first_event"))
            .select(*out))


def ledger_rows(paired: DataFrame) -> DataFrame:
    """One row per loan: who, which copy, when lent and (if closed) returned."""
    return (paired.where(F.col("is_loan"))
            .select(F.col("ID_Kunde").alias("KundenID"),
                    F.col("ID_Exemplar").alias("ExemplarID"),
                    F.col("Datum").alias("Ausleihdatum"),
                    F.col("closed_by").alias("Rueckgabedatum"),
                    F.lit(None).cast("int").alias("Verlaengerungsstatus"),
                    F.lit(None).cast("int").alias("Mahnstatus"),
                    "Fernleihe", "timestamp", "partition", "offset"))


def anomalies(paired: DataFrame) -> DataFrame:
    """Returns that close nothing, as warning rows."""
    return (paired.where(F.col("status").isin(ORPHAN, AMBIGUOUS))
            .select("partition", "offset", "ID_Kunde", "ID_Exemplar", "Datum",
                    F.col("status").alias("reason"), "n_open"))


def open_counts(ledger: DataFrame) -> DataFrame:
    """Per (KundenID, ExemplarID) with ledger rows: n_loans and n_open."""
    return ledger.groupBy("KundenID", "ExemplarID").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(F.col("Rueckgabedatum").isNull()).alias("n_open"))


def open_state(n_open) -> F.Column:
    """'none', 'one' or 'many' open loans."""
    return (F.when(n_open == 0, F.lit("none")).when(n_open == 1, F.lit("one"))
            .otherwise(F.lit("many")))


def open_copy_ids(ledger: DataFrame) -> DataFrame:
    """Distinct ExemplarID with at least one open ledger row."""
    return (ledger.where(F.col("Rueckgabedatum").isNull())
            .select("ExemplarID").distinct())
