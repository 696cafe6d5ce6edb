"""Edge cases of the column functions, evaluated by Spark."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise.functions import messages as M
from lendwise.functions import parsing as P


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_number(spark):
    got = _eval(spark, ["14", "-44.0", "1923.0", "7.5", "12x", "abc", "", None, "nan", "1.00"],
                lambda c: P.whole_number(c))
    assert got == [14, -44, 1923, None, None, None, None, None, None, 1]


def test_whole_number_out_of_range_is_null(spark):
    assert _eval(spark, ["99999999999999999999"], lambda c: P.whole_number(c)) == [None]
    assert _eval(spark, ["3000000000"], lambda c: P.whole_number(c, "int")) == [None]


def test_sentinels_match_whole_values_only(spark):
    got = _eval(spark, ["nan", " None ", "NaN", "Ferdinand", "nana", None],
                lambda c: P.null_sentinel(c))
    assert got == [None, None, None, "Ferdinand", "nana", None]


def test_flag(spark):
    got = _eval(spark, ["True", "False", "None", "nan", "true", None], lambda c: P.flag(c))
    assert got == [True, False, False, None, None, None]


def test_salutation(spark):
    got = _eval(spark, ["Fr.", "Hr. Dr.", "fr.", "Frau", None], lambda c: P.salutation(c))
    assert got == ["Frau", "Herr Dr.", "fr.", "Frau", None]


def test_gender(spark):
    got = _eval(spark, [" w", "M", "m ", "divers", "weiblich", None], lambda c: P.gender(c))
    assert got == ["Weiblich", "Männlich", "Männlich", "divers", "weiblich", None]


def test_postal_code(spark):
    got = _eval(spark, [" 1067", "123456", "04109", "9", None], lambda c: P.postal_code(c))
    assert got == ["01067", "123456", "04109", "00009", None]


def test_street_and_house_number(spark):
    streets = ["Am Markt 12", "Ring 12a", "12", None, "Zum Anger  22", " Lindenweg "]
    assert _eval(spark, streets, lambda c: P.street_number(c)) == [12, None, None, None, 22, None]
    assert _eval(spark, streets, lambda c: P.street_name(c)) == [
        "Am Markt", "Ring 12a", "12", None, "Zum Anger", "Lindenweg"]


def test_house_number_prefers_the_given_one(spark):
    df = spark.createDataFrame([("3", "Ring 12"), (None, "Ring 12"), ("NaN", "Ring")],
                               "h string, s string")
    got = [r[0] for r in df.select(P.house_number(F.col("h"), F.col("s"))).collect()]
    assert got == [3, 12, None]


def test_mixed_date(spark):
    got = _eval(spark, ["03.04.1985", "3.4.1985", "1985-04-03", "04/25/1985", "25/04/1985",
                        "03-04-1985", "31.02.1985", "", None],
                lambda c: P.mixed_date(c))
    april3 = dt.date(1985, 4, 3)
    assert got == [april3, april3, april3, dt.date(1985, 4, 25), dt.date(1985, 4, 25),
                   april3, None, None, None]


def test_event_time(spark):
    got = _eval(spark, ["2024-03-01 23:00:00", "2024-02-30 10:00:00", "2024-03-01",
                        "2024-03-01T23:00:00", None], lambda c: P.event_time(c))
    assert got == [dt.datetime(2024, 3, 1, 23), None, None, None, None]


def test_age_at_reference_time(spark):
    as_of = P.as_of_literal("2024-10-19 00:00:00")
    got = _eval(spark, ["2000-10-19", "2000-10-20"], lambda c: P.age_years(c.cast("date"), as_of))
    assert got == [24, 23]


def test_duration_counts_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 23), dt.datetime(2024, 3, 2, 5)),
         (dt.datetime(2024, 3, 1, 0), dt.datetime(2024, 3, 3, 0)),
         (dt.datetime(2024, 3, 3, 0), dt.datetime(2024, 3, 1, 1)),
         (dt.datetime(2024, 3, 3, 0), None)],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(P.duration_days("a", "b")).collect()]
    assert got == [0, 2, -1, None]


def test_german_month_names(spark):
    got = _eval(spark, [1, 3, 12], lambda c: P.german_month_name(c), "int")
    assert got == ["Januar", "März", "Dezember"]


@pytest.mark.parametrize("topic,value,fields,reason", [
    ("Transaktion", "Leihe; 2024-03-01 23:00:00; True; 7; 4001; Nebel, Licht; Ada Beispiel; "
     "1984.0; Roman; abC00001; xyZ00001",
     ["Leihe", "2024-03-01 23:00:00", "True", "7", "4001", "Nebel, Licht", "Ada Beispiel",
      "1984.0", "Roman", "abC00001", "xyZ00001"], None),
    ("Transaktion", "Leihe; a; b", None, "arity"),
    ("Bewertung", "Bewertung; 1; 2; 3; gut; aber lang", ["Bewertung", "1", "2", "3", "gut; aber lang"],
     None),
    ("Bewertung", "Bewertung; 1; 2; 3", None, "arity"),
    ("Bewertung", "Bewertung; 1; 2; 3; ", ["Bewertung", "1", "2", "3", ""], None),
])
def test_decode(spark, topic, value, fields, reason):
    df = spark.createDataFrame([(topic, value.encode("utf-8"))], "topic string, value binary")
    f, r = M.decode_columns("topic", "value")
    row = df.select(f.alias("f"), r.alias("r")).first()
    assert row["f"] == fields and row["r"] == reason


def test_decode_rejects_null_and_bad_bytes(spark):
    # Made-up records: one without a value, one with Latin-1 bytes instead of UTF-8.
    df = spark.createDataFrame([("Transaktion", None), ("Bewertung", "Bewertung; 1; 2; 3; schön".encode("latin-1"))],
                               "topic string, value binary")
    f, r = M.decode_columns("topic", "value")
    rows = df.select(f.alias("f"), r.alias("r")).collect()
    assert [(x["f"], x["r"]) for x in rows] == [(None, "null_value"), (None, "bad_utf8")]


def test_encode_then_decode_round_trips(spark):
    values = ["Leihe", "2024-03-01 23:00:00", None, "7", "4001", "Titel", None, "1984.0", "Roman",
              "k", "z"]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"c{i} string" for i in range(11)))
    encoded = df.select(M.encode_value([F.col(f"c{i}") for i in range(11)]).cast("binary").alias("v"),
                        F.lit("Transaktion").alias("t"))
    f, r = M.decode_columns("t", "v")
    row = encoded.select(f.alias("f"), r.alias("r")).first()
    assert row["r"] is None
    assert row["f"] == [v if v is not None else "None" for v in values]
