"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one complete query over the input tables registered as
views under their own names (topic_log, stock_file, customer_file,
ledger_snapshot).  The tests run them next to the Spark jobs and compare the
results as multisets.  They are written independently of the Spark plans:
plain joins, GROUP BY and window functions, with the cleaning rules spelled
out in SQL.
"""

from __future__ import annotations

from lendwise.plans.lending import AVAILABILITY_HISTORY_SQL, DUNNING_RUN_SQL, OVERDUE_LOANS_SQL

SENTINELS = "('None', 'nan', 'NaN')"
AS_OF = "TIMESTAMP '2024-10-19 00:00:00'"


def _whole(x: str, t: str = "BIGINT") -> str:
    """A whole-number text as an integer, else NULL."""
    return (f"(CASE WHEN regexp_matches({x}, '^-?[0-9]+(\\.0+)?$') "
            f"THEN try_cast(regexp_extract({x}, '^(-?[0-9]+)', 1) AS {t}) END)")


def _null_sentinel(x: str) -> str:
    return f"(CASE WHEN trim({x}) IN {SENTINELS} THEN NULL ELSE {x} END)"


def _date(x: str) -> str:
    x = f"trim({x})"
    fmts = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%d-%m-%Y", "%m/%d/%Y"]
    return "coalesce(" + ", ".join(f"CAST(try_strptime({x}, '{f}') AS DATE)" for f in fmts) + ")"


_STREET = "'^(.*[^ ]) +([0-9]+)$'"


def _street(x: str) -> str:
    s = f"trim({x})"
    return f"(CASE WHEN regexp_matches({s}, {_STREET}) THEN regexp_extract({s}, {_STREET}, 1) ELSE {s} END)"


def _street_number(x: str) -> str:
    s = f"trim({x})"
    return (f"(CASE WHEN regexp_matches({s}, {_STREET}) "
            f"THEN try_cast(regexp_extract({s}, {_STREET}, 2) AS INTEGER) END)")


def _plz(x: str) -> str:
    s = f"trim({x})"
    return f"(CASE WHEN length({s}) < 5 THEN lpad({s}, 5, '0') ELSE {s} END)"


def _gender(x: str) -> str:
    s = f"trim({x})"
    return (f"(CASE WHEN {s} IN ('w', 'W') THEN 'Weiblich' WHEN {s} IN ('m', 'M') "
            f"THEN 'Männlich' ELSE {s} END)")


def _salutation(x: str) -> str:
    return f"replace(replace({x}, 'Fr.', 'Frau'), 'Hr.', 'Herr')"


# Distinct records, decoded into their fields or rejected.
DECODED = """
records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM topic_log)
  WHERE rn = 1
),
texts AS (
  SELECT *, try(decode(value)) AS txt FROM records
),
parts AS (
  SELECT *,
    CASE WHEN topic = 'Bewertung' THEN
      CASE WHEN length(txt) - length(replace(txt, ';', '')) >= 4 THEN
        [trim(regexp_extract(txt, '(?s)^([^;]*);([^;]*);([^;]*);([^;]*);(.*)$', 1)),
         trim(regexp_extract(txt, '(?s)^([^;]*);([^;]*);([^;]*);([^;]*);(.*)$', 2)),
         trim(regexp_extract(txt, '(?s)^([^;]*);([^;]*);([^;]*);([^;]*);(.*)$', 3)),
         trim(regexp_extract(txt, '(?s)^([^;]*);([^;]*);([^;]*);([^;]*);(.*)$', 4)),
         trim(regexp_extract(txt, '(?s)^([^;]*);([^;]*);([^;]*);([^;]*);(.*)$', 5))]
      END
    ELSE list_transform(string_split(txt, ';'), lambda x: trim(x)) END AS p
  FROM texts
),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN txt IS NULL THEN 'bad_utf8'
         WHEN topic = 'Transaktion' AND len(p) <> 11 THEN 'arity'
         WHEN topic = 'Neukunden' AND len(p) <> 19 THEN 'arity'
         WHEN topic = 'Bewertung' AND p IS NULL THEN 'arity'
    END AS reject_reason,
    p
  FROM parts
),
accepted AS (
  SELECT * FROM decoded WHERE reject_reason IS NULL
)
"""

DECODE_MESSAGE_SQL = f"""
WITH {DECODED}
SELECT topic, "partition", "offset", CASE WHEN reject_reason IS NULL THEN p END AS fields,
       reject_reason
FROM decoded
"""

_TIME_OK = ("(regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            "AND try_strptime({x}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def _bad_number(x: str) -> str:
    return f"(trim({x}) NOT IN {SENTINELS} AND NOT regexp_matches({x}, '^-?[0-9]+(\\.0+)?$'))"


def _bad_time(x: str) -> str:
    return f"(trim({x}) NOT IN {SENTINELS} AND NOT {_TIME_OK.format(x=x)})"


MESSAGE_REJECTS_SQL = f"""
WITH {DECODED},
checked AS (
  SELECT *,
    CASE
      WHEN topic = 'Transaktion' THEN
        CASE WHEN {_bad_time('p[2]')} THEN 'Datum'
             WHEN {_bad_number('p[4]')} THEN 'ID_Kunde'
             WHEN {_bad_number('p[5]')} THEN 'ID_Exemplar' END
      WHEN topic = 'Bewertung' THEN
        CASE WHEN {_bad_number('p[2]')} THEN 'ID_Kunde'
             WHEN {_bad_number('p[3]')} THEN 'ID_Buch'
             WHEN {_bad_number('p[4]')} THEN 'Wertung' END
      WHEN topic = 'Neukunden' THEN
        CASE WHEN {_bad_number('p[2]')} THEN 'ID_Kunde'
             WHEN {_bad_number('p[4]')} THEN 'Kundennr' END
    END AS bad_field
  FROM decoded WHERE reject_reason IS NULL
)
SELECT topic, "partition", "offset", reject_reason AS reason, NULL AS field, value
FROM decoded WHERE reject_reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset",
       CASE WHEN bad_field = 'Datum' THEN 'bad_time' ELSE 'bad_number' END, bad_field, value
FROM checked WHERE bad_field IS NOT NULL
"""

_TX = {n: f"p[{i + 1}]" for i, n in enumerate(
    ["Aktion", "Datum", "Fernleihe", "ID_Kunde", "ID_Exemplar", "Titel", "Autor", "Jahr", "Art",
     "Kennung", "Zugriffsort"])}


def _tx_columns() -> str:
    ns = {n: _null_sentinel(v) for n, v in _TX.items()}
    datum = ns["Datum"]
    return f""" {ns['Aktion']} AS Aktion,
    CASE WHEN regexp_matches({datum}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN try_strptime({datum}, '%Y-%m-%d %H:%M:%S') END AS Datum,
    CASE WHEN {_TX['Fernleihe']} = 'True' THEN true
         WHEN {_TX['Fernleihe']} IN ('False', 'None') THEN false END AS Fernleihe,
    {_whole(ns['ID_Kunde'])} AS ID_Kunde,
    {_whole(ns['ID_Exemplar'])} AS ID_Exemplar,
    {ns['Titel']} AS Titel, {ns['Autor']} AS Autor,
    {_whole(ns['Jahr'], 'INTEGER')} AS Jahr,
    {ns['Art']} AS Art, {ns['Kennung']} AS Kennung, {ns['Zugriffsort']} AS Zugriffsort"""


TRANSACTIONS = f"""
transactions AS (
  SELECT "timestamp", "partition", "offset", {_tx_columns()}
  FROM accepted WHERE topic = 'Transaktion'
)
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}
SELECT * EXCLUDE ("timestamp") FROM transactions
"""

CLEAN_RATINGS_SQL = f"""
WITH {DECODED}
SELECT "partition", "offset", p[1] AS Aktion,
       {_whole('p[2]')} AS ID_Kunde, {_whole('p[3]')} AS ID_Buch,
       {_whole('p[4]', 'INTEGER')} AS Wertung, p[5] AS Rezension
FROM accepted WHERE topic = 'Bewertung'
"""

_NK = ["Aktion", "ID_Kunde", "c_count", "Kundennr", "Vorname_1", "Vorname_2", "Nachname", "Anrede",
       "PLZ", "Strasse", "Hausnr", "Mail", "Tel", "Geschlecht", "Geburtsdatum", "Beruf", "Titel",
       "PersoNr", "PersoValidTo"]


def _customer_select(v, hausnr: str) -> str:
    return f"""{_whole(f"trim({v('ID_Kunde')})")} AS ID_Kunde,
    {_whole(f"trim({v('Kundennr')})")} AS Kundennr,
    {v('Vorname_1')} AS Vorname_1, {v('Vorname_2')} AS Vorname_2, {v('Nachname')} AS Nachname,
    {_salutation(v('Anrede'))} AS Anrede, {v('Titel')} AS Titel,
    {_plz(v('PLZ'))} AS PLZ, {_street(v('Strasse'))} AS Strasse,
    coalesce({_whole(f"trim({hausnr})", 'INTEGER')}, {_street_number(v('Strasse'))}) AS Hausnr,
    {v('Mail')} AS Mail, {v('Tel')} AS Tel, {_gender(v('Geschlecht'))} AS Geschlecht,
    {_date(v('Geburtsdatum'))} AS Geburtsdatum, {v('Beruf')} AS Beruf, {v('PersoNr')} AS PersoNr,
    {_date(v('PersoValidTo'))} AS PersoValidTo"""


def _nk(name: str) -> str:
    return _null_sentinel(f"p[{_NK.index(name) + 1}]")


NEW_CUSTOMERS = f"""
new_customers AS (
  SELECT "partition", "offset", {_customer_select(_nk, _nk('Hausnr'))}
  FROM accepted WHERE topic = 'Neukunden'
)
"""

CLEAN_NEW_CUSTOMERS_SQL = f"""
WITH {DECODED}, {NEW_CUSTOMERS}
SELECT * FROM new_customers
"""


def _file(name: str) -> str:
    return name


EXISTING_CUSTOMERS = f"""
existing_customers AS (
  SELECT 'Bestandskunde' AS Aktion,
    {_customer_select(_file, "(CASE WHEN Hausnr IN ('NaN', 'nan') THEN NULL ELSE Hausnr END)")}
  FROM customer_file
)
"""

CLEAN_EXISTING_CUSTOMERS_SQL = f"""
WITH {EXISTING_CUSTOMERS}
SELECT * FROM existing_customers
"""

_KUNDE_COLS = ("ID_Kunde, CAST(NULL AS BIGINT) AS ID_Mitgliedsstatus, Kundennr, Vorname_1, "
               "Vorname_2, Nachname, Anrede, Titel, PLZ, Strasse, Hausnr, Mail, Tel, Geschlecht, "
               "Geburtsdatum, Beruf, PersoNr, PersoValidTo, CAST(NULL AS DATE) AS Mitglied_seit, "
               "CAST(NULL AS DATE) AS Mitglied_bis")

KUNDE = f"""
kunde AS (
  SELECT {_KUNDE_COLS} FROM existing_customers
  UNION ALL
  SELECT {_KUNDE_COLS} FROM new_customers
)
"""

CORE_CUSTOMERS_SQL = f"""
WITH {DECODED}, {NEW_CUSTOMERS}, {EXISTING_CUSTOMERS}, {KUNDE}
SELECT * FROM kunde
"""

CORE_FEE_PAYMENTS_SQL = f"""
WITH {DECODED}, {NEW_CUSTOMERS}
SELECT CAST(NULL AS BIGINT) AS ID_Zahlung, ID_Kunde, CAST(NULL AS DATE) AS Datum,
       CAST(NULL AS DECIMAL(12, 2)) AS Betrag
FROM new_customers
"""

CORE_RATINGS_SQL = f"""
WITH {DECODED}
SELECT {_whole('p[2]')} AS ID_Kunde, {_whole('p[3]')} AS ID_Buch,
       {_whole('p[4]', 'INTEGER')} AS Wertung, p[5] AS Rezension
FROM accepted WHERE topic = 'Bewertung'
"""

STOCK = f"""
stock AS (
  SELECT {_whole('trim(ID_Bestand)')} AS ID_Bestand, {_whole('trim(Nr)')} AS Nr, Titel, Autor,
         Herkunft, {_whole('trim(Jahr)', 'INTEGER')} AS Jahr, Art, Kennung, Zugriffsort, Zustand
  FROM stock_file
),
copies AS (
  SELECT DISTINCT ON (ID_Bestand) ID_Bestand, Nr, Art FROM stock WHERE ID_Bestand IS NOT NULL
)
"""

CLEAN_STOCK_SQL = f"""
WITH {STOCK}
SELECT * FROM stock
"""

CORE_COPIES_SQL = f"""
WITH {STOCK}
SELECT DISTINCT ID_Bestand AS ID_Exemplar, Nr AS ID_Buch, Kennung, Zugriffsort, Zustand
FROM stock WHERE ID_Bestand IS NOT NULL
"""

AUTHORS = """
authors AS (
  SELECT row_number() OVER (ORDER BY first_copy NULLS LAST, Autor NULLS FIRST,
                                     Herkunft NULLS FIRST) - 1 AS ID_Autor, Autor, Herkunft
  FROM (SELECT Autor, Herkunft, min(ID_Bestand) AS first_copy FROM stock GROUP BY Autor, Herkunft)
)
"""

CORE_AUTHORS_SQL = f"""
WITH {STOCK}, {AUTHORS}
SELECT * FROM authors
"""

BOOKS = """
books AS (
  SELECT DISTINCT a.ID_Autor, s.Nr AS ID_Buch, s.Titel, s.Jahr, s.Art
  FROM stock s JOIN authors a
    ON s.Autor IS NOT DISTINCT FROM a.Autor AND s.Herkunft IS NOT DISTINCT FROM a.Herkunft
)
"""

CORE_BOOKS_SQL = f"""
WITH {STOCK}, {AUTHORS}, {BOOKS}
SELECT * FROM books
"""

DIM_BOOK_SQL = f"""
WITH {STOCK}, {AUTHORS}, {BOOKS}
SELECT DISTINCT c.ID_Bestand AS ID_Exemplar, b.ID_Buch AS Buch_ID, b.Art AS Genre
FROM (SELECT DISTINCT ID_Bestand, Nr FROM stock WHERE ID_Bestand IS NOT NULL) c
JOIN books b ON c.Nr = b.ID_Buch
"""

EVENTS = """
events AS (
  SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1 AS ID_Leihe,
         ID_Kunde, ID_Exemplar,
         CASE WHEN Aktion = 'Leihe' THEN Datum END AS Ausleihdatum,
         CASE WHEN Aktion = 'Rückgabe' THEN Datum END AS Rueckgabedatum,
         CAST(NULL AS INTEGER) AS Verlaengerungsstatus, CAST(NULL AS INTEGER) AS Mahnstatus,
         Fernleihe, "partition", "offset"
  FROM transactions WHERE Aktion IN ('Leihe', 'Rückgabe')
)
"""

CORE_LOAN_EVENTS_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}, {EVENTS}
SELECT * FROM events
"""

COLLAPSED = """
collapsed AS (
  SELECT ID_Kunde, ID_Exemplar, max(Ausleihdatum) AS Ausleihdatum,
         max(Rueckgabedatum) AS Rueckgabedatum,
         CAST(date_sub('day', max(Ausleihdatum), max(Rueckgabedatum)) AS INTEGER) AS Leihdauer
  FROM events WHERE ID_Kunde IS NOT NULL AND ID_Exemplar IS NOT NULL
  GROUP BY ID_Kunde, ID_Exemplar
)
"""

COLLAPSE_LOANS_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}, {EVENTS}, {COLLAPSED}
SELECT * FROM collapsed
"""

SELF_JOIN_LOANS_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}, {EVENTS}
SELECT a.ID_Kunde, a.ID_Exemplar, a.Ausleihdatum, a.Rueckgabedatum
FROM events a JOIN events b ON a.ID_Kunde = b.ID_Kunde AND a.ID_Exemplar = b.ID_Exemplar
"""

DIMS = f"""
dim_date AS (
  SELECT row_number() OVER (ORDER BY Datum) AS ID_Datum, Datum
  FROM (SELECT DISTINCT Ausleihdatum AS Datum FROM events WHERE Ausleihdatum IS NOT NULL)
),
ages AS (
  SELECT *, CAST(date_sub('year', CAST(Geburtsdatum AS TIMESTAMP), {AS_OF}) AS INTEGER) AS age
  FROM kunde
),
dim_age AS (
  SELECT row_number() OVER (ORDER BY Kundenalter) AS ID_Kundenalter, Kundenalter
  FROM (SELECT DISTINCT age AS Kundenalter FROM ages WHERE age IS NOT NULL)
),
dim_location AS (
  SELECT row_number() OVER (ORDER BY PLZ NULLS FIRST) AS ID_Kundenort, PLZ
  FROM (SELECT DISTINCT PLZ FROM kunde)
)
"""

_MART = f"{DECODED}, {TRANSACTIONS}, {EVENTS}, {NEW_CUSTOMERS}, {EXISTING_CUSTOMERS}, {KUNDE}, {DIMS}"

DIM_DATE_SQL = f"""
WITH {_MART}
SELECT * FROM dim_date
"""

DIM_DATE_CALENDAR_SQL = f"""
WITH {_MART}
SELECT ID_Datum, Datum, CAST(month(Datum) AS INTEGER) AS Monat,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
        'Oktober', 'November', 'Dezember'][month(Datum)] AS Monatsname,
       CAST(quarter(Datum) AS INTEGER) AS Quartal, CAST(year(Datum) AS INTEGER) AS Jahr
FROM dim_date
"""

DIM_CUSTOMER_AGE_SQL = f"""
WITH {_MART}
SELECT * FROM dim_age
"""

DIM_CUSTOMER_LOCATION_SQL = f"""
WITH {_MART}
SELECT * FROM dim_location
"""

CUSTOMER_KEYS = """
customer_keys AS (
  SELECT a.ID_Kunde, d.ID_Kundenalter, l.ID_Kundenort
  FROM ages a JOIN dim_age d ON a.age = d.Kundenalter JOIN dim_location l ON a.PLZ = l.PLZ
)
"""

FACT_LOANS_SQL = f"""
WITH {_MART}, {COLLAPSED}, {CUSTOMER_KEYS}
SELECT c.ID_Exemplar, k.ID_Kundenalter, k.ID_Kundenort, d.ID_Datum, c.Leihdauer
FROM collapsed c
JOIN customer_keys k ON c.ID_Kunde = k.ID_Kunde
JOIN dim_date d ON c.Ausleihdatum = d.Datum
"""

REPORT_LOANS_BY_LOCATION_SQL = f"""
WITH {_MART}, {COLLAPSED}, {CUSTOMER_KEYS},
fact AS (
  SELECT c.ID_Exemplar, k.ID_Kundenalter, k.ID_Kundenort, d.ID_Datum, c.Leihdauer
  FROM collapsed c JOIN customer_keys k ON c.ID_Kunde = k.ID_Kunde
  JOIN dim_date d ON c.Ausleihdatum = d.Datum
)
SELECT l.PLZ, count(*) AS n_loans, count(*) FILTER (WHERE f.Leihdauer IS NULL) AS n_open,
       avg(f.Leihdauer) AS avg_leihdauer
FROM fact f JOIN dim_location l ON f.ID_Kundenort = l.ID_Kundenort
GROUP BY l.PLZ
"""

FACT_LEDGER_LOANS_SQL = f"""
WITH {_MART}, {CUSTOMER_KEYS}
SELECT s.LeihID, s.ExemplarID, k.ID_Kundenalter, k.ID_Kundenort, s.Ausleihdatum,
       CAST(date_sub('day', s.Ausleihdatum, s.Rueckgabedatum) AS INTEGER) AS Leihdauer
FROM ledger_snapshot s JOIN customer_keys k ON s.KundenID = k.ID_Kunde
"""

DUPLICATE_CUSTOMERS_SQL = f"""
WITH {DECODED}, {NEW_CUSTOMERS}, {EXISTING_CUSTOMERS}, {KUNDE},
versions AS (
  SELECT *, count(*) AS n FROM kunde WHERE Kundennr IS NOT NULL GROUP BY ALL
)
SELECT Kundennr, sum(n) AS n_rows, count(DISTINCT ID_Kunde) AS n_ids,
       list_sort(list(DISTINCT ID_Kunde) FILTER (WHERE ID_Kunde IS NOT NULL)) AS ids,
       count(*) = 1 AS identical
FROM versions GROUP BY Kundennr HAVING sum(n) >= 2
"""

# The pairing rule as a sequential model is hard to state in SQL; this is the
# closed form over windows: a key is stuck from the first loan directly after
# a loan, a return closes the loan directly before it unless the key is stuck.
PAIRED = """
ledger_events AS (
  SELECT * FROM transactions
  WHERE Aktion IN ('Leihe', 'Rückgabe') AND Datum IS NOT NULL AND ID_Kunde IS NOT NULL
    AND ID_Exemplar IS NOT NULL
),
step1 AS (
  SELECT *, Aktion = 'Leihe' AS is_loan,
    coalesce(lag(Aktion = 'Leihe') OVER w, false) AS prev_loan,
    lead(Aktion) OVER w AS next_action, lead(Datum) OVER w AS next_datum
  FROM ledger_events WINDOW w AS (PARTITION BY ID_Kunde, ID_Exemplar ORDER BY "partition", "offset")
),
step2 AS (
  SELECT *, max(CASE WHEN is_loan AND prev_loan THEN 1 ELSE 0 END) OVER (
      PARTITION BY ID_Kunde, ID_Exemplar ORDER BY "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1 AS stuck
  FROM step1
),
step3 AS (
  SELECT *, CASE WHEN is_loan THEN NULL WHEN stuck THEN 'ambiguous' WHEN prev_loan THEN 'closed'
                 ELSE 'orphan' END AS status
  FROM step2
),
paired AS (
  SELECT *,
    sum(CASE WHEN is_loan THEN 1 ELSE 0 END) OVER w
      - sum(CASE WHEN status = 'closed' THEN 1 ELSE 0 END) OVER w AS open_now
  FROM step3 WINDOW w AS (PARTITION BY ID_Kunde, ID_Exemplar ORDER BY "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

LOAN_LEDGER_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}, {PAIRED}
SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS LeihID,
       ID_Kunde AS KundenID, ID_Exemplar AS ExemplarID, Datum AS Ausleihdatum,
       CASE WHEN next_action = 'Rückgabe' AND NOT stuck THEN next_datum END AS Rueckgabedatum,
       CAST(NULL AS INTEGER) AS Verlaengerungsstatus, CAST(NULL AS INTEGER) AS Mahnstatus,
       Fernleihe, "partition", "offset"
FROM paired WHERE is_loan
"""

RETURN_ANOMALIES_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}, {PAIRED}
SELECT "partition", "offset", ID_Kunde, ID_Exemplar, Datum, status AS reason,
       CASE WHEN status = 'orphan' THEN 0 ELSE open_now END AS n_open
FROM paired WHERE status IN ('orphan', 'ambiguous')
"""

LATE_TRANSACTIONS_SQL = f"""
WITH {DECODED}, {TRANSACTIONS},
prior AS (
  SELECT "partition", "offset", ID_Exemplar, Datum,
         max(Datum) OVER (PARTITION BY "partition", ID_Exemplar ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_datum
  FROM transactions WHERE Datum IS NOT NULL AND ID_Exemplar IS NOT NULL
)
SELECT *, CAST(date_sub('second', Datum, max_prior_datum) AS BIGINT) AS lag_seconds
FROM prior WHERE max_prior_datum > Datum
"""

DEDUP_MESSAGES_SQL = """
WITH records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM topic_log)
  WHERE rn = 1
)
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       "offset" > min("offset") OVER (PARTITION BY topic, "partition", key, value) AS redelivery
FROM records
"""

AUTHOR_ORIGIN_CONFLICTS_SQL = """
SELECT Autor, count(DISTINCT Herkunft) AS n_origins,
       list_sort(list(DISTINCT Herkunft) FILTER (WHERE Herkunft IS NOT NULL)) AS origins,
       count(DISTINCT Nr) AS n_books
FROM stock_file WHERE Autor IS NOT NULL
GROUP BY Autor HAVING count(DISTINCT Herkunft) >= 2
"""


def _key_report(table: str, key: str) -> str:
    value = _whole(f"trim(CAST({key} AS VARCHAR))")
    return (f"SELECT '{table}' AS table_name, CAST(k AS VARCHAR) AS key_value, count(*) AS n_rows "
            f"FROM (SELECT {value} AS k FROM {table}) GROUP BY k "
            f"HAVING k IS NULL OR count(*) > 1")


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join([
    _key_report("customer_file", "ID_Kunde"),
    _key_report("stock_file", "ID_Bestand"),
    _key_report("ledger_snapshot", "LeihID"),
])

OPEN_LOANS_SQL = """
SELECT LeihID, KundenID, ExemplarID, Ausleihdatum,
       count(*) OVER (PARTITION BY KundenID, ExemplarID) AS n_open_for_key
FROM ledger_snapshot WHERE Rueckgabedatum IS NULL
"""

COUNT_OPEN_LOANS_SQL = """
SELECT KundenID, ExemplarID, count(*) AS n_loans,
       count(*) FILTER (WHERE Rueckgabedatum IS NULL) AS n_open,
       CASE count(*) FILTER (WHERE Rueckgabedatum IS NULL) WHEN 0 THEN 'none' WHEN 1 THEN 'one'
            ELSE 'many' END AS state
FROM ledger_snapshot GROUP BY KundenID, ExemplarID
"""

COPY_STATUS = f"""
{STOCK.strip()},
status AS (
  SELECT c.ID_Bestand, c.Nr, c.Art,
         CASE WHEN EXISTS (SELECT 1 FROM ledger_snapshot l
                           WHERE l.ExemplarID = c.ID_Bestand AND l.Rueckgabedatum IS NULL)
              THEN 'on_loan' ELSE 'available' END AS status
  FROM copies c
)
"""

AVAILABLE_COPIES_SQL = f"""
WITH {COPY_STATUS}
SELECT ID_Bestand AS ID_Exemplar, Nr AS ID_Buch FROM status WHERE status = 'available'
"""

AVAILABILITY_RATIO_SQL = f"""
WITH {COPY_STATUS}
SELECT count(*) AS n_copies, count(*) FILTER (WHERE status = 'on_loan') AS n_on_loan,
       CASE WHEN count(*) > 0 THEN 1 - count(*) FILTER (WHERE status = 'on_loan') / count(*) END
         AS ratio
FROM status
"""

REPORT_BOOK_STATUS_SQL = f"""
WITH {COPY_STATUS}
SELECT Nr AS ID_Buch, status, count(*) AS n_copies FROM status GROUP BY Nr, status
"""

REPORT_GENRE_STATUS_SQL = f"""
WITH {COPY_STATUS}
SELECT Art AS Genre, status, count(*) AS n_copies FROM status GROUP BY Art, status
"""

LEDGER_LOAN_DURATIONS_SQL = """
SELECT LeihID, KundenID, ExemplarID,
       CAST(date_sub('day', Ausleihdatum, Rueckgabedatum) AS INTEGER) AS Leihdauer
FROM ledger_snapshot WHERE Rueckgabedatum IS NOT NULL
"""

CONCURRENT_LOANS_SQL = """
SELECT b.LeihID, b.ExemplarID, b.KundenID, b.Ausleihdatum, count(*) AS n_running,
       min(a.LeihID) AS first_running_LeihID
FROM ledger_snapshot b JOIN ledger_snapshot a
  ON a.ExemplarID = b.ExemplarID
 AND (a.Ausleihdatum < b.Ausleihdatum OR (a.Ausleihdatum = b.Ausleihdatum AND a.LeihID < b.LeihID))
 AND (a.Rueckgabedatum IS NULL OR a.Rueckgabedatum > b.Ausleihdatum)
GROUP BY b.LeihID, b.ExemplarID, b.KundenID, b.Ausleihdatum
"""

_LENT = f"""
{STOCK.strip()},
lent AS (
  SELECT c.Nr, c.Art, count(*) AS n FROM ledger_snapshot l JOIN copies c ON l.ExemplarID = c.ID_Bestand
  GROUP BY c.Nr, c.Art
)
"""

REPORT_POPULARITY_SQL = f"""
WITH {DECODED}, {_LENT},
per_book AS (SELECT Nr AS ID_Buch, sum(n) AS n_loans FROM lent GROUP BY Nr),
scores AS (
  SELECT {_whole('p[3]')} AS ID_Buch, avg({_whole('p[4]', 'INTEGER')}) AS avg_wertung
  FROM accepted WHERE topic = 'Bewertung' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_loans DESC, b.ID_Buch NULLS LAST) AS INTEGER) AS rank,
       b.ID_Buch, CAST(n_loans AS BIGINT) AS n_loans, s.avg_wertung
FROM per_book b LEFT JOIN scores s ON b.ID_Buch = s.ID_Buch
ORDER BY n_loans DESC, b.ID_Buch NULLS LAST LIMIT 10
"""

REPORT_GENRE_POPULARITY_SQL = f"""
WITH {DECODED}, {_LENT},
per_genre AS (SELECT Art AS Genre, sum(n) AS n_loans FROM lent GROUP BY Art),
ratings AS (
  SELECT {_whole('p[3]')} AS ID_Buch, {_whole('p[4]', 'INTEGER')} AS Wertung
  FROM accepted WHERE topic = 'Bewertung'
),
book_genres AS (SELECT DISTINCT Nr AS ID_Buch, Art AS Genre FROM stock WHERE Nr IS NOT NULL),
scores AS (
  SELECT g.Genre, avg(r.Wertung) AS avg_wertung
  FROM ratings r JOIN book_genres g ON r.ID_Buch = g.ID_Buch GROUP BY g.Genre
)
SELECT CAST(row_number() OVER (ORDER BY n_loans DESC, p.Genre NULLS LAST) AS INTEGER) AS rank,
       p.Genre, CAST(n_loans AS BIGINT) AS n_loans, s.avg_wertung
FROM per_genre p LEFT JOIN scores s ON p.Genre IS NOT DISTINCT FROM s.Genre
ORDER BY n_loans DESC, p.Genre NULLS LAST LIMIT 10
"""

LEDGER_UPSERT_SQL = f"""
WITH {DECODED}, {TRANSACTIONS},
open0 AS (
  SELECT KundenID AS ID_Kunde, ExemplarID AS ID_Exemplar, count(*) AS n0
  FROM ledger_snapshot WHERE Rueckgabedatum IS NULL GROUP BY 1, 2
),
ledger_events AS (
  SELECT t.*, coalesce(o.n0, 0) AS n0
  FROM transactions t LEFT JOIN open0 o USING (ID_Kunde, ID_Exemplar)
  WHERE t.Aktion IN ('Leihe', 'Rückgabe') AND t.Datum IS NOT NULL AND t.ID_Kunde IS NOT NULL
    AND t.ID_Exemplar IS NOT NULL
),
step1 AS (
  SELECT *, Aktion = 'Leihe' AS is_loan, lag(Aktion = 'Leihe') OVER w AS lag_loan,
         lead(Aktion) OVER w AS next_action, lead(Datum) OVER w AS next_datum
  FROM ledger_events WINDOW w AS (PARTITION BY ID_Kunde, ID_Exemplar ORDER BY "partition", "offset")
),
step2 AS (
  SELECT *, lag_loan IS NULL AS first_event,
         CASE WHEN lag_loan IS NULL THEN n0 >= 1 ELSE lag_loan END AS prev_loan
  FROM step1
),
step3 AS (
  SELECT *, (max(CASE WHEN is_loan AND prev_loan THEN 1 ELSE 0 END) OVER (
               PARTITION BY ID_Kunde, ID_Exemplar ORDER BY "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1) OR n0 >= 2 AS stuck
  FROM step2
),
closing AS (
  SELECT ID_Kunde AS KundenID, ID_Exemplar AS ExemplarID, Datum AS closed_at
  FROM step3 WHERE NOT is_loan AND NOT stuck AND prev_loan AND first_event
),
top AS (SELECT coalesce(max(LeihID), 0) AS m FROM ledger_snapshot)
SELECT s.LeihID, s.KundenID, s.ExemplarID, s.Ausleihdatum,
       CASE WHEN s.Rueckgabedatum IS NULL THEN c.closed_at ELSE s.Rueckgabedatum END AS Rueckgabedatum,
       s.Verlaengerungsstatus, s.Mahnstatus, s.Fernleihe
FROM ledger_snapshot s LEFT JOIN closing c
  ON s.KundenID = c.KundenID AND s.ExemplarID = c.ExemplarID AND s.Rueckgabedatum IS NULL
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY "timestamp", "partition", "offset"),
       ID_Kunde, ID_Exemplar, Datum,
       CASE WHEN next_action = 'Rückgabe' AND NOT stuck THEN next_datum END,
       CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), Fernleihe
FROM step3 WHERE is_loan
"""

def _most_common(column: str, rows: str = "TRUE") -> str:
    return (f"(SELECT {column} FROM texts t WHERE t.Nr = b.Nr AND {column} IS NOT NULL AND {rows} "
            f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)")


def _composed(column: str) -> str:
    text = f"trim(nfc_normalize({column}))"
    return f"CASE WHEN {text} NOT IN ('', 'None', 'nan', 'NaN') THEN {text} END AS {column}"


BOOK_MASTER_SQL = f"""
WITH {STOCK},
texts AS (
  SELECT Nr, Jahr, {_composed('Titel')}, {_composed('Autor')}, {_composed('Herkunft')}, {_composed('Art')}
  FROM (SELECT DISTINCT ON (ID_Bestand) * FROM stock WHERE ID_Bestand IS NOT NULL AND Nr IS NOT NULL)
),
b AS (SELECT b.*, {_most_common('Autor')} AS Autor FROM (SELECT Nr, count(*) AS n_copies FROM texts GROUP BY Nr) b)
SELECT Nr AS ID_Buch, n_copies, {_most_common('Titel')} AS Titel, Autor,
       {_most_common('Herkunft', '(b.Autor IS NULL OR t.Autor = b.Autor)')} AS Herkunft,
       {_most_common('Jahr')} AS Jahr, {_most_common('Art')} AS Art
FROM b
"""

FULLY_LENT_BOOKS_SQL = f"""
WITH {STOCK},
owned AS (SELECT DISTINCT ID_Bestand, Nr FROM stock WHERE ID_Bestand IS NOT NULL AND Nr IS NOT NULL),
sizes AS (SELECT Nr, count(*) AS n_copies FROM owned GROUP BY Nr),
loans AS (
  SELECT o.Nr, l.ExemplarID AS copy, l.Ausleihdatum AS a, least(coalesce(l.Rueckgabedatum, {AS_OF}), {AS_OF}) AS z
  FROM ledger_snapshot l JOIN owned o ON l.ExemplarID = o.ID_Bestand
),
lent AS (SELECT * FROM loans WHERE z > a),
moments AS (SELECT Nr, a AS t FROM lent UNION SELECT Nr, z FROM lent),
spans AS (SELECT Nr, t, lead(t) OVER (PARTITION BY Nr ORDER BY t) AS next FROM moments),
judged AS (
  SELECT s.Nr, s.t, s.next, any_value(n_copies) AS n_copies, count(DISTINCT copy) = any_value(n_copies) AS whole
  FROM spans s JOIN sizes USING (Nr) LEFT JOIN lent l ON l.Nr = s.Nr AND l.a <= s.t AND l.z > s.t
  GROUP BY s.Nr, s.t, s.next
),
starts AS (SELECT *, whole AND NOT coalesce(lag(whole) OVER (PARTITION BY Nr ORDER BY t), FALSE) AS begins FROM judged)
SELECT Nr AS ID_Buch, n_copies, count(*) FILTER (WHERE begins) AS n_periods,
       sum(epoch_us(next) - epoch_us(t)) / 3.6e9 AS hours_total, max(t) FILTER (WHERE begins) AS last_from
FROM starts WHERE whole GROUP BY Nr, n_copies
"""

BOOKS_BORROWED_TOGETHER_SQL = f"""
WITH {STOCK},
borrowed AS (
  SELECT DISTINCT l.KundenID AS k, c.Nr FROM ledger_snapshot l JOIN copies c ON l.ExemplarID = c.ID_Bestand
  WHERE c.Nr IS NOT NULL AND l.KundenID IS NOT NULL AND NOT coalesce(l.Fernleihe, FALSE)
),
sizes AS (SELECT Nr, count(*) AS n FROM borrowed GROUP BY Nr)
SELECT a.Nr AS ID_Buch_1, b.Nr AS ID_Buch_2, count(*) AS n_common, any_value(x.n) AS n_borrowers_1,
       any_value(y.n) AS n_borrowers_2
FROM borrowed a JOIN borrowed b ON a.k = b.k AND a.Nr < b.Nr JOIN sizes x ON x.Nr = a.Nr JOIN sizes y ON y.Nr = b.Nr
GROUP BY a.Nr, b.Nr HAVING count(*) > 1
"""


def _unknown(table: str, rows: str, column: str, keys: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS n_rows "
            f"FROM {rows} WHERE {column} IS NOT NULL AND {column} NOT IN ({keys}) GROUP BY {column}")


_CUSTOMER_IDS = "SELECT ID_Kunde FROM kunde WHERE ID_Kunde IS NOT NULL"
_COPY_IDS = "SELECT ID_Bestand FROM stock WHERE ID_Bestand IS NOT NULL"

FOREIGN_KEY_CHECK_SQL = f"""
WITH {DECODED}, {TRANSACTIONS}, {EVENTS}, {NEW_CUSTOMERS}, {EXISTING_CUSTOMERS}, {KUNDE}, {STOCK},
ratings AS ({CORE_RATINGS_SQL.split("WITH " + DECODED)[1]})
""" + "\nUNION ALL\n".join([
    _unknown("Leihe", "events", "ID_Kunde", _CUSTOMER_IDS), _unknown("Leihe", "events", "ID_Exemplar", _COPY_IDS),
    _unknown("Leihe1", "ledger_snapshot", "KundenID", _CUSTOMER_IDS),
    _unknown("Leihe1", "ledger_snapshot", "ExemplarID", _COPY_IDS),
    _unknown("Bewertung", "ratings", "ID_Kunde", _CUSTOMER_IDS),
    _unknown("Bewertung", "ratings", "ID_Buch", "SELECT Nr FROM stock WHERE Nr IS NOT NULL")])

_DETAILS = ("ID_Kunde, Vorname_1, Vorname_2, Nachname, Anrede, Titel, PLZ, Strasse, Hausnr, Mail, Tel, Geschlecht, "
            "Geburtsdatum, Beruf, PersoNr, PersoValidTo")

CUSTOMER_HISTORY_SQL = f"""
WITH {DECODED}, {NEW_CUSTOMERS}, {EXISTING_CUSTOMERS},
arrived AS (
  SELECT n.*, r."timestamp" AS arrival, row({_DETAILS}) AS details
  FROM new_customers n JOIN records r ON r.topic = 'Neukunden' AND r."partition" = n."partition" AND r."offset" = n."offset"
  WHERE Kundennr IS NOT NULL
),
compared AS (
  SELECT *, row_number() OVER w = 1 OR CAST(details AS VARCHAR) <> CAST(lag(details) OVER w AS VARCHAR) AS starts
  FROM arrived WINDOW w AS (PARTITION BY Kundennr ORDER BY arrival, "partition", "offset")
)
SELECT Kundennr, arrival AS gueltig_ab, lead(arrival) OVER (PARTITION BY Kundennr ORDER BY arrival, "partition", "offset") AS gueltig_bis,
       {_DETAILS} FROM compared WHERE starts
UNION ALL
SELECT Kundennr, NULL, (SELECT min(arrival) FROM arrived a WHERE a.Kundennr = e.Kundennr), {_DETAILS}
FROM (SELECT DISTINCT * FROM existing_customers WHERE Kundennr IS NOT NULL) e
"""

# Query name -> reference SQL, for the jobs of the same names.
ORACLE_SQL = {
    "decode_message": DECODE_MESSAGE_SQL,
    "message_rejects": MESSAGE_REJECTS_SQL,
    "dedup_messages": DEDUP_MESSAGES_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "clean_new_customers": CLEAN_NEW_CUSTOMERS_SQL,
    "clean_existing_customers": CLEAN_EXISTING_CUSTOMERS_SQL,
    "clean_stock": CLEAN_STOCK_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "author_origin_conflicts": AUTHOR_ORIGIN_CONFLICTS_SQL,
    "core_customers": CORE_CUSTOMERS_SQL,
    "core_ratings": CORE_RATINGS_SQL,
    "core_copies": CORE_COPIES_SQL,
    "core_authors": CORE_AUTHORS_SQL,
    "core_books": CORE_BOOKS_SQL,
    "core_loan_events": CORE_LOAN_EVENTS_SQL,
    "core_fee_payments": CORE_FEE_PAYMENTS_SQL,
    "duplicate_customers": DUPLICATE_CUSTOMERS_SQL,
    "primary_key_check": PRIMARY_KEY_CHECK_SQL,
    "loan_ledger": LOAN_LEDGER_SQL,
    "ledger_upsert": LEDGER_UPSERT_SQL,
    "return_anomalies": RETURN_ANOMALIES_SQL,
    "overdue_loans": OVERDUE_LOANS_SQL,
    "dunning_run": DUNNING_RUN_SQL,
    "availability_history": AVAILABILITY_HISTORY_SQL,
    "open_loans": OPEN_LOANS_SQL,
    "count_open_loans": COUNT_OPEN_LOANS_SQL,
    "available_copies": AVAILABLE_COPIES_SQL,
    "availability_ratio": AVAILABILITY_RATIO_SQL,
    "concurrent_loans": CONCURRENT_LOANS_SQL,
    "ledger_loan_durations": LEDGER_LOAN_DURATIONS_SQL,
    "self_join_loans": SELF_JOIN_LOANS_SQL,
    "collapse_loans": COLLAPSE_LOANS_SQL,
    "dim_book": DIM_BOOK_SQL,
    "dim_customer_age": DIM_CUSTOMER_AGE_SQL,
    "dim_customer_location": DIM_CUSTOMER_LOCATION_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_date_calendar": DIM_DATE_CALENDAR_SQL,
    "fact_loans": FACT_LOANS_SQL,
    "fact_ledger_loans": FACT_LEDGER_LOANS_SQL,
    "report_book_status": REPORT_BOOK_STATUS_SQL,
    "report_genre_status": REPORT_GENRE_STATUS_SQL,
    "report_loans_by_location": REPORT_LOANS_BY_LOCATION_SQL,
    "report_popularity": REPORT_POPULARITY_SQL,
    "report_genre_popularity": REPORT_GENRE_POPULARITY_SQL,
    "book_master": BOOK_MASTER_SQL,
    "fully_lent_books": FULLY_LENT_BOOKS_SQL,
    "books_borrowed_together": BOOKS_BORROWED_TOGETHER_SQL,
    "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
}
