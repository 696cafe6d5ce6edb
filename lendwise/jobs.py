"""Runnable jobs: each reads the raw inputs of a load folder and returns its
result as a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the input tables
(``topic_log``, ``stock_file``, ``customer_file``, ``ledger_snapshot``,
``landing_files``) as Parquet.  Jobs that write tables write them to a fresh
warehouse below the session's ``spark.checkpoint.dir`` and return what they
read back, unless a warehouse is passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.operators import cleaning as C
from lendwise.operators import intervals as I
from lendwise.operators import records as R
from lendwise.operators.numbering import dense_ids
from lendwise.operators.relational import broadcast_if_small
from lendwise.plans import core, customers as CM, ledger as LP, lending as LN, loading as LO, mart as MP, quality as Q
from lendwise.plans import purchasing as PU, ratings as RV, recommendations as RC, reports as RP, reviews as RW
from lendwise.sources import catalogue as CT, landing as LD, tables as TB, topics as TP
from lendwise.sources.warehouse import Warehouse

AS_OF = MP.DEFAULT_AS_OF
QUARANTINE = "Quarantaene"
CORE_DATABASE, MART_DATABASE = "core_test", "M_Leihe"
DELIVERY_REPORT = "Zustellbericht"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TB.read_input(spark, data_dir, name)


def _warehouse(spark: SparkSession, wh: Warehouse | None, label: str) -> Warehouse:
    return wh or Warehouse.fresh(spark, label)


def _decoded(spark, data_dir):
    return R.decoded_records(_read(spark, data_dir, TB.TOPIC_LOG))


def _transactions(spark, data_dir):
    return core.transactions(_decoded(spark, data_dir))


def _ledger_transactions(spark, data_dir):
    """Typed transactions without the record deduplication, which the pairing
    does inside its own key partitioning."""
    return core.transactions(R.decode(_read(spark, data_dir, TB.TOPIC_LOG)))


def _stock(spark, data_dir):
    return C.clean_stock(_read(spark, data_dir, TB.STOCK_FILE))


def _ledger(spark, data_dir):
    return _read(spark, data_dir, TB.LEDGER_SNAPSHOT)


def _customers(spark, data_dir):
    decoded = _decoded(spark, data_dir)
    existing = C.clean_existing_customers(_read(spark, data_dir, TB.CUSTOMER_FILE))
    return core.customers(existing, core.new_customers(decoded))


def _ratings(spark, data_dir):
    return core.core_ratings(core.ratings(_decoded(spark, data_dir)))


# --- topic records --------------------------------------------------------

def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct topic record split into its layout's fields, or rejected."""
    return _decoded(spark, data_dir).select("topic", "partition", "offset", "fields",
                                            "reject_reason")


def message_rejects(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Records that cannot become typed rows, written to the quarantine table."""
    wh = _warehouse(spark, wh, "message_rejects")
    return wh.replace(R.rejects(_decoded(spark, data_dir)), QUARANTINE)


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record, flagging redelivered copies of an earlier message."""
    return R.flag_redeliveries(_read(spark, data_dir, TB.TOPIC_LOG))


# --- cleaning -------------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    return C.clean_transactions(R.accepted(decoded, S.TRANSACTIONS))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.ratings(_decoded(spark, data_dir))


def clean_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return core.new_customers(_decoded(spark, data_dir))


def clean_existing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_existing_customers(_read(spark, data_dir, TB.CUSTOMER_FILE))


def clean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_transactions(_transactions(spark, data_dir))


def author_origin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.author_origin_conflicts(_read(spark, data_dir, TB.STOCK_FILE))


# --- core tables ----------------------------------------------------------

def core_customers(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Kunde from the customer file and new-customer records; also writes the
    empty Mitgliedsstatus table."""
    wh = _warehouse(spark, wh, "core_customers")
    wh.replace(core.membership_tiers(spark), core.MITGLIEDSSTATUS)
    return wh.replace(_customers(spark, data_dir), core.KUNDE)


def core_ratings(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "core_ratings")
    return wh.replace(_ratings(spark, data_dir), core.BEWERTUNG)


def core_copies(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "core_copies")
    return wh.replace(core.copies(_stock(spark, data_dir)), core.EXEMPLARE)


def core_authors(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "core_authors")
    return wh.replace(core.authors(_stock(spark, data_dir)), core.AUTOR)


def core_books(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "core_books")
    stock = _stock(spark, data_dir)
    authors = wh.replace(core.authors(stock), core.AUTOR)
    return wh.replace(core.books(stock, authors), core.BUCH)


def core_loan_events(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "core_loan_events")
    return wh.replace(core.loan_events(_transactions(spark, data_dir)), core.LEIHE)


def core_fee_payments(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "core_fee_payments")
    new = core.new_customers(_decoded(spark, data_dir))
    return wh.replace(core.fee_payments(new), core.BEITRAGSZAHLUNG)


def customer_master(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """One current row per customer number; also writes the id map and the rows without a number."""
    wh = _warehouse(spark, wh, "customer_master")
    new = C.clean_new_customers(R.accepted(_decoded(spark, data_dir), S.NEW_CUSTOMERS), keep=core.ARRIVAL_ORDER)
    return CM.write_master(wh, C.clean_existing_customers(_read(spark, data_dir, TB.CUSTOMER_FILE)), new)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer with its period of validity."""
    new = C.clean_new_customers(R.accepted(_decoded(spark, data_dir), S.NEW_CUSTOMERS), keep=core.ARRIVAL_ORDER)
    return CM.history(C.clean_existing_customers(_read(spark, data_dir, TB.CUSTOMER_FILE)), new)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_customers(_customers(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys of the customer file, stock file and ledger."""
    return Q.primary_key_report([
        (TB.CUSTOMER_FILE, _read(spark, data_dir, TB.CUSTOMER_FILE), "ID_Kunde"),
        (TB.STOCK_FILE, _read(spark, data_dir, TB.STOCK_FILE), "ID_Bestand"),
        (TB.LEDGER_SNAPSHOT, _ledger(spark, data_dir), "LeihID"),
    ])


def foreign_key_check(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loans and ratings whose customer, copy or book no core table knows."""
    decoded = _warehouse(spark, wh, "foreign_keys").replace(_decoded(spark, data_dir), "_records")  # decoded once
    existing = C.clean_existing_customers(_read(spark, data_dir, TB.CUSTOMER_FILE))
    stock = _stock(spark, data_dir)
    return Q.unknown_references(
        [(core.routed_events(core.transactions(decoded)), core.LEIHE, {"ID_Kunde": core.KUNDE, "ID_Exemplar": core.EXEMPLARE}),
         (_ledger(spark, data_dir), LP.LEDGER_TABLE, {"KundenID": core.KUNDE, "ExemplarID": core.EXEMPLARE}),
         (core.ratings(decoded), core.BEWERTUNG, {"ID_Kunde": core.KUNDE, "ID_Buch": core.BUCH})],
        {core.KUNDE: core.customers(existing, core.new_customers(decoded)).select("ID_Kunde"),
         core.EXEMPLARE: stock.select("ID_Bestand"), core.BUCH: stock.select("Nr")})


# --- ledger ---------------------------------------------------------------

def loan_ledger(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loans paired with their returns, one row per loan, written as the ledger."""
    wh = _warehouse(spark, wh, "loan_ledger")
    return LP.write_ledger(wh, LP.build_ledger(_ledger_transactions(spark, data_dir)))


def return_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.return_anomalies(_ledger_transactions(spark, data_dir))


def ledger_upsert(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The persisted ledger with the log's transactions merged in."""
    wh = _warehouse(spark, wh, "ledger_upsert")
    wh.ensure_table(LP.LEDGER_TABLE, S.LEDGER)
    merged = LP.upsert(_ledger(spark, data_dir), _ledger_transactions(spark, data_dir))
    return wh.replace(merged, LP.LEDGER_TABLE)


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.open_loans(_ledger(spark, data_dir))


def count_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.count_open_loans(_ledger(spark, data_dir))


def available_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.available_copies(_stock(spark, data_dir), _ledger(spark, data_dir))


def availability_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.availability_ratio(_stock(spark, data_dir), _ledger(spark, data_dir))


def concurrent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.concurrent_loans(_ledger(spark, data_dir))


def overdue_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open loans past their due date, with each customer's count."""
    return LN.overdue_loans(_ledger(spark, data_dir), _read(spark, data_dir, TB.LOAN_PERIODS), LN.DEFAULT_DAY)


def dunning_run(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Raises the dunning level of overdue loans, and returns one notice per customer."""
    wh = _warehouse(spark, wh, "dunning_run")
    return LN.dunning_run(wh, _ledger(spark, data_dir), _read(spark, data_dir, TB.LOAN_PERIODS), LN.DEFAULT_DAY)


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and genre: stock copies, and how many of them were on loan."""
    return LN.availability_history(_stock(spark, data_dir), _ledger(spark, data_dir))


def ledger_loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.ledger_loan_durations(_ledger(spark, data_dir))


# --- mart -----------------------------------------------------------------

def _events(spark, data_dir):
    """Loan and return events without ids, which the mart has no use for."""
    return core.routed_events(_transactions(spark, data_dir))


def self_join_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return MP.self_join_loans(_events(spark, data_dir))


def collapse_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return MP.collapse_loans(_events(spark, data_dir))


def dim_book(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "dim_book")
    stock = _stock(spark, data_dir)
    authors = wh.replace(core.authors(stock), core.AUTOR)
    books = wh.replace(core.books(stock, authors), core.BUCH)
    copies = wh.replace(core.copies(stock), core.EXEMPLARE)
    return wh.replace(MP.dim_book(copies, books), MP.D_BUCH)


def _kunde(spark, data_dir, wh):
    return wh.replace(_customers(spark, data_dir), core.KUNDE)


def dim_customer_age(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "dim_customer_age")
    ages = MP.dim_customer_age(_kunde(spark, data_dir, wh), AS_OF)
    return wh.rebuild(ages, MP.D_KUNDENALTER, ["ID_Kundenalter"])


def dim_customer_location(spark: SparkSession, data_dir: str,
                          wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "dim_customer_location")
    locations = MP.dim_customer_location(_kunde(spark, data_dir, wh))
    return wh.rebuild(locations, MP.D_KUNDENORT, ["ID_Kundenort"])


def dim_date(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "dim_date")
    return wh.rebuild(MP.dim_date(_events(spark, data_dir)), MP.D_DATUM, ["ID_Datum"])


def dim_date_calendar(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "dim_date_calendar")
    return MP.dim_date_calendar(dim_date(spark, data_dir, wh))


def build_mart(spark: SparkSession, data_dir: str, wh: Warehouse | None = None,
               as_of: str = AS_OF) -> MP.Mart:
    """Core tables and the whole star schema from one load folder."""
    wh = _warehouse(spark, wh, "mart")
    stock = _stock(spark, data_dir)
    authors = wh.replace(core.authors(stock), core.AUTOR)
    books = wh.replace(core.books(stock, authors), core.BUCH)
    copies = wh.replace(core.copies(stock), core.EXEMPLARE)
    customers = _kunde(spark, data_dir, wh)
    events = _events(spark, data_dir)
    return MP.rebuild_mart(wh, copies, books, customers, events, as_of)


def fact_loans(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The loan fact of the star schema (all dimensions rebuilt with it)."""
    return build_mart(spark, data_dir, wh).fact


def warehouse_database(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The core tables and the star schema as named tables of two databases, and how many rows each holds.

    Afterwards ``spark.table("core_test.Kunde")`` and the like read them.
    """
    wh = _warehouse(spark, wh, "database")
    decoded = wh.replace(_decoded(spark, data_dir), "_records")  # decoded once for all tables
    transactions = core.transactions(decoded)
    stock = wh.replace(_stock(spark, data_dir), "_stock")
    new = core.new_customers(decoded)
    authors = wh.replace(core.authors(stock), core.AUTOR)
    books = wh.replace(core.books(stock, authors), core.BUCH)
    copies = wh.replace(core.copies(stock), core.EXEMPLARE)
    existing = C.clean_existing_customers(_read(spark, data_dir, TB.CUSTOMER_FILE))
    customers = wh.replace(core.customers(existing, new), core.KUNDE)
    wh.replace(core.core_ratings(core.ratings(decoded)), core.BEWERTUNG)
    wh.replace(core.fee_payments(new), core.BEITRAGSZAHLUNG)
    wh.replace(core.membership_tiers(spark), core.MITGLIEDSSTATUS)
    wh.replace(core.loan_events(transactions), core.LEIHE)
    LP.write_ledger(wh, LP.build_ledger(transactions))
    MP.rebuild_mart(wh, copies, books, customers, core.routed_events(transactions), AS_OF)
    CT.publish(wh, CORE_DATABASE, [core.KUNDE, core.BEWERTUNG, core.EXEMPLARE, core.AUTOR, core.BUCH, core.LEIHE,
                                   LP.LEDGER_TABLE, core.BEITRAGSZAHLUNG, core.MITGLIEDSSTATUS])
    CT.publish(wh, MART_DATABASE, [MP.D_BUCH, MP.D_KUNDENALTER, MP.D_KUNDENORT, MP.D_DATUM, MP.F_LEIHE])
    return CT.table_counts(spark, [CORE_DATABASE, MART_DATABASE])


def fact_ledger_loans(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, wh, "fact_ledger_loans")
    customers = _kunde(spark, data_dir, wh)
    ages = wh.rebuild(MP.dim_customer_age(customers, AS_OF), MP.D_KUNDENALTER, ["ID_Kundenalter"])
    locations = wh.rebuild(MP.dim_customer_location(customers), MP.D_KUNDENORT, ["ID_Kundenort"])
    # The age dimension has one row per age in whole years (a few thousand at
    # most over Spark's date range), so it is broadcast without a count.
    return MP.fact_ledger_loans(_ledger(spark, data_dir), customers, F.broadcast(ages),
                                broadcast_if_small(locations, MP.BROADCAST_ROWS), AS_OF)


def loan_durations_by_age(spark: SparkSession, data_dir: str,
                          wh: Warehouse | None = None) -> DataFrame:
    """True loan durations from the ledger per customer age at the reference time."""
    wh = _warehouse(spark, wh, "loan_durations_by_age")
    customers = _kunde(spark, data_dir, wh)
    ages = wh.rebuild(MP.dim_customer_age(customers, AS_OF), MP.D_KUNDENALTER, ["ID_Kundenalter"])
    locations = wh.rebuild(MP.dim_customer_location(customers), MP.D_KUNDENORT, ["ID_Kundenort"])
    # Ages in whole years: a bounded dimension, broadcast without a count.
    fact = MP.fact_ledger_loans(_ledger(spark, data_dir), customers, F.broadcast(ages),
                                broadcast_if_small(locations, MP.BROADCAST_ROWS), AS_OF)
    return RP.loan_durations_by_age(fact, ages)


# --- reports --------------------------------------------------------------

def report_book_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.book_status(_stock(spark, data_dir), _ledger(spark, data_dir))


def report_genre_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.genre_status(_stock(spark, data_dir), _ledger(spark, data_dir))


def report_loans_by_location(spark: SparkSession, data_dir: str,
                             wh: Warehouse | None = None) -> DataFrame:
    mart = build_mart(spark, data_dir, wh)
    return RP.loans_by_location(mart.fact, mart.location)


def report_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.popularity(_stock(spark, data_dir), _ledger(spark, data_dir),
                         _ratings(spark, data_dir))


def report_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.genre_popularity(_stock(spark, data_dir), _ledger(spark, data_dir),
                               _ratings(spark, data_dir))


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.approx_distinct_borrowers(_stock(spark, data_dir), _ledger(spark, data_dir))


# --- books to buy and to recommend ------------------------------------------

def book_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per book, merged from the differing entries of its copies."""
    return PU.book_master(_stock(spark, data_dir))


def fully_lent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose copies were all on loan at once, and for how long."""
    return PU.fully_lent_books(_stock(spark, data_dir), _ledger(spark, data_dir), AS_OF)


def books_borrowed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of books that the same customers borrowed."""
    return PU.books_borrowed_together(_stock(spark, data_dir), _ledger(spark, data_dir))


def book_recommendations(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Ten books for each customer, learned from the loans and ratings of all customers."""
    wh = _warehouse(spark, wh, "recommendations")
    decoded = wh.replace(_decoded(spark, data_dir), "_records")
    lent = core.transactions(decoded).where(F.col("Aktion") == S.LOAN).select(
        F.col("ID_Kunde").alias("KundenID"), F.col("ID_Exemplar").alias("ExemplarID"), "Fernleihe")
    loans = _ledger(spark, data_dir).select("KundenID", "ExemplarID", "Fernleihe").unionByName(lent)
    return RC.recommend(wh, _stock(spark, data_dir), loans, core.ratings(decoded))


def review_scores(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """A score for each review that was sent without one, learned from the scored reviews."""
    return RW.estimate_scores(_warehouse(spark, wh, "review_scores"), core.ratings(_decoded(spark, data_dir)))


# --- landing files ----------------------------------------------------------

def _files(spark, data_dir):
    return _read(spark, data_dir, TB.LANDING_FILES)


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: UTF-8 or cp1252, byte-order mark and character count."""
    return LD.file_encodings(_files(spark, data_dir))


def csv_detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file of the landing directory: its separator and record count."""
    files = LD.csv_files(_files(spark, data_dir))
    found = LD.detect_separators(LD.records(LD.decoded_text(files)))
    return files.select("path").join(found, "path", "left").select(
        "path", "separator", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the rating CSV files, by their known formats."""
    return LD.scan_ratings(_files(spark, data_dir))


def rating_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rating feeds of the Bewertung.csv files: all, RB and R."""
    scanned = LD.scan_ratings(_files(spark, data_dir), ("/Bewertung.csv",))
    return RV.rating_variants(scanned)


def write_append(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Append each rating file to one table in its own write."""
    wh = _warehouse(spark, wh, "write_append")
    return RV.append_per_file(LD.scan_ratings(_files(spark, data_dir)), wh, core.BEWERTUNG)


def initial_load_directory(spark: SparkSession, data_dir: str,
                           wh: Warehouse | None = None) -> DataFrame:
    """Load every landing CSV file into a table named after it; the load report."""
    wh = _warehouse(spark, wh, "initial_load")
    return LO.load_directory(_files(spark, data_dir), wh)


def staged_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transaction exports read back into typed transactions."""
    return LO.staged_transactions(_files(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Decoded transactions exported with a row index as CSV and read back."""
    wh = _warehouse(spark, wh, "csv_export")
    decoded = R.accepted(_decoded(spark, data_dir), S.TRANSACTIONS)
    fields = decoded.select("timestamp", "partition", "offset",
                            *[F.get("fields", i).alias(n) for i, n in enumerate(S.TRANSACTION_FIELDS)])
    numbered = dense_ids(fields, core.ARRIVAL_ORDER, "idx", start=0)
    path = wh.path("transaktionen_export_csv")
    LO.export_transactions(numbered, path)
    return LO.read_transaction_export(spark, path)


def publish_transactions(spark: SparkSession, data_dir: str, wh: Warehouse | None = None,
                         partitions: int = 8) -> DataFrame:
    """Ledger loans and returns published as enriched transaction messages."""
    wh = _warehouse(spark, wh, "publish_transactions")
    messages = TP.transaction_messages(_ledger(spark, data_dir), _stock(spark, data_dir))
    folder = wh.path("topics")
    wh.replace(TP.publish(messages, folder, partitions, order=["time"]), DELIVERY_REPORT)
    return TP.read_topic(spark, folder, S.TRANSACTIONS)


def publish_ratings(spark: SparkSession, data_dir: str, wh: Warehouse | None = None,
                    variant: str = "RB", partitions: int = 4) -> DataFrame:
    """One rating variant of the Bewertung.csv files published as rating messages."""
    wh = _warehouse(spark, wh, "publish_ratings")
    scanned = LD.scan_ratings(_files(spark, data_dir), ("/Bewertung.csv",))
    chosen = RV.rating_variants(scanned).where(F.col("variant") == variant)
    folder = wh.path("topics")
    wh.replace(TP.publish(TP.rating_messages(chosen), folder, partitions), DELIVERY_REPORT)
    return TP.read_topic(spark, folder, S.RATINGS)
