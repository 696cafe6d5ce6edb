"""Every job with reference SQL returns the same multiset of rows as the SQL."""

from __future__ import annotations

import pytest

from lendwise import jobs
from lendwise.plans.reference_sql import ORACLE_SQL
from tests.conftest import load_folder
from tests.multiset import diff, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, con, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = rows_of_spark(df)
    want = rows_of_sql(con, ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["fact_loans", "loan_ledger", "clean_new_customers",
                                  "message_rejects", "book_master", "fully_lent_books",
                                  "books_borrowed_together", "foreign_key_check", "customer_history"])
def test_odd_rows_match_reference_sql(spark, name):
    folder = load_folder("odd")
    df = getattr(jobs, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(folder), ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)


DURATIONS_BY_AGE_SQL = """
SELECT Kundenalter, n_loans, n_open, avg_leihdauer FROM (
  SELECT k.ID_Kundenalter, count(*) AS n_loans, count(*) FILTER (WHERE f.Leihdauer IS NULL) AS n_open,
         avg(f.Leihdauer) AS avg_leihdauer
  FROM ({fact}) f JOIN ({ages}) k USING (ID_Kundenalter) GROUP BY k.ID_Kundenalter) g
JOIN ({ages}) a USING (ID_Kundenalter)
"""


def test_loan_durations_by_age_exact_columns(spark, con, small_dir):
    import re
    fact = re.sub(r"^\s*", "", ORACLE_SQL["fact_ledger_loans"])
    ages = ORACLE_SQL["dim_customer_age"]
    sql = DURATIONS_BY_AGE_SQL.format(fact=fact, ages=ages)
    df = jobs.loan_durations_by_age(spark, small_dir)
    cols = ["Kundenalter", "n_loans", "n_open", "avg_leihdauer"]
    got = rows_of_spark(df, cols)
    want = rows_of_sql(con, sql, cols)
    assert got == want, diff(got, want)
