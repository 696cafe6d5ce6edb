"""Loan pairing: the window formulation against a plain sequential model."""

from __future__ import annotations

import datetime as dt
import random
import itertools

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendwise import schemas as S
from lendwise.operators import ledger as L
from lendwise.operators.intervals import concurrent_loans
from lendwise.plans import ledger as LP

BASE = dt.datetime(2024, 3, 1)
EVENT_SCHEMA = ("Aktion string, Datum timestamp_ntz, Fernleihe boolean, ID_Kunde long, "
                "ID_Exemplar long, timestamp timestamp, partition int, offset long")


def sequential_model(seqs, open0=None):
    """The pairing rule applied one event at a time: (loans, anomalies, closed snapshot keys)."""
    open0 = open0 or {}
    loans, anomalies, closed_old = [], [], {}
    for key, events in seqs.items():
        n_open = open0.get(key, 0)
        single = ("old", None) if n_open == 1 else None
        for offset, (action, when) in events:
            if action == "L":
                n_open += 1
                loans.append([key, offset, when, None])
                single = ("new", loans[-1]) if n_open == 1 else None
            elif n_open == 1:
                kind, row = single
                if kind == "new":
                    row[3] = when
                else:
                    closed_old[key] = when
                n_open, single = 0, None
            else:
                anomalies.append((key, offset, "orphan" if n_open == 0 else "ambiguous", n_open))
    return ([(k, o, w, r) for k, o, w, r in loans], anomalies, closed_old)


def _events(spark, seqs):
    rows = []
    for (kunde, copy), events in seqs.items():
        for offset, (action, when) in events:
            rows.append(("Leihe" if action == "L" else "Rückgabe", when, False, kunde, copy,
                         BASE, 0, offset))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _sequences(patterns):
    """Map pattern strings like 'LRR' to keys with events two days apart."""
    seqs, offset = {}, 0
    for i, pattern in enumerate(patterns):
        events = []
        for j, a in enumerate(pattern):
            events.append((offset, (a, BASE + dt.timedelta(days=2 * j))))
            offset += 1
        seqs[(i + 1, 100 + i)] = events
    return seqs


def _check(spark, patterns, block_offsets=L.BLOCK_OFFSETS):
    seqs = _sequences(patterns)
    loans, anomalies, _ = sequential_model(seqs)
    paired = L.pair(_events(spark, seqs), block_offsets=block_offsets)
    got_loans = sorted((r.KundenID, r.ExemplarID, r.offset, r.Ausleihdatum, r.Rueckgabedatum)
                       for r in L.ledger_rows(paired).collect())
    want_loans = sorted((k[0], k[1], o, w, r) for k, o, w, r in loans)
    assert got_loans == want_loans
    got_anom = sorted((r.ID_Kunde, r.ID_Exemplar, r.offset, r.reason, r.n_open)
                      for r in L.anomalies(paired).collect())
    want_anom = sorted((k[0], k[1], o, reason, n) for k, o, reason, n in anomalies)
    assert got_anom == want_anom


def test_documented_sequences(spark):
    _check(spark, ["L", "LR", "R", "RL", "LRR", "LRL", "LRLR", "LLRR"])


@pytest.mark.parametrize("block_offsets", [1, 2, 3, L.BLOCK_OFFSETS])
def test_every_sequence_up_to_length_seven(spark, block_offsets):
    # Small blocks cut each key into many, so the state carried between
    # blocks is exercised as much as the windows inside them.
    patterns = ["".join(p) for n in range(1, 8) for p in itertools.product("LR", repeat=n)]
    _check(spark, patterns, block_offsets)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="LR", min_size=1, max_size=12), min_size=1, max_size=6),
       st.sampled_from([1, 2, 5, L.BLOCK_OFFSETS]))
def test_random_sequences(spark, patterns, block_offsets):
    _check(spark, patterns, block_offsets)


def test_ledger_ids_follow_arrival_and_null_keys_are_skipped(spark):
    rows = [("Leihe", BASE, True, 1, 10, BASE + dt.timedelta(seconds=2), 0, 5),
            ("Leihe", BASE, None, 2, 20, BASE + dt.timedelta(seconds=1), 1, 9),
            ("Leihe", BASE, False, None, 30, BASE, 0, 1),
            ("Vormerkung", BASE, False, 3, 30, BASE, 0, 2)]
    tx = spark.createDataFrame(rows, EVENT_SCHEMA)
    ledger = LP.build_ledger(tx).orderBy("LeihID").collect()
    assert [(r.LeihID, r.KundenID, r.Fernleihe) for r in ledger] == [(1, 2, None), (2, 1, True)]


@pytest.mark.parametrize("block_offsets", [L.BLOCK_OFFSETS, 1])
def test_upsert_closes_single_open_snapshot_loans(spark, block_offsets):
    snapshot = spark.createDataFrame([
        (1, 1, 10, BASE - dt.timedelta(days=9), None, None, None, True),
        (2, 2, 20, BASE - dt.timedelta(days=9), None, None, None, False),
        (3, 2, 20, BASE - dt.timedelta(days=8), None, None, None, False),
        (4, 3, 30, BASE - dt.timedelta(days=7), BASE - dt.timedelta(days=6), 1, None, False),
    ], "LeihID long, KundenID long, ExemplarID long, Ausleihdatum timestamp_ntz, "
       "Rueckgabedatum timestamp_ntz, Verlaengerungsstatus int, Mahnstatus int, Fernleihe boolean")
    seqs = {(1, 10): [(0, ("R", BASE)), (1, ("L", BASE + dt.timedelta(days=1)))],
            (2, 20): [(2, ("R", BASE))],
            (3, 30): [(3, ("R", BASE)), (4, ("L", BASE + dt.timedelta(days=2))),
                      (5, ("R", BASE + dt.timedelta(days=3)))]}
    merged = {r.LeihID: r for r in
              LP.upsert(snapshot, _events(spark, seqs), block_offsets).collect()}
    assert merged[1].Rueckgabedatum == BASE
    assert merged[2].Rueckgabedatum is None and merged[3].Rueckgabedatum is None
    assert merged[4].Rueckgabedatum == BASE - dt.timedelta(days=6)
    new = sorted((r.KundenID, r.Ausleihdatum, r.Rueckgabedatum) for i, r in merged.items() if i > 4)
    assert new == [(1, BASE + dt.timedelta(days=1), None),
                   (3, BASE + dt.timedelta(days=2), BASE + dt.timedelta(days=3))]
    assert sorted(i for i in merged if i > 4) == [5, 6]


def test_upsert_reads_and_pairs_the_events_once(spark, warehouse):
    folder = warehouse.scratch("events")
    _events(spark, {(1, 10): [(0, ("L", BASE)), (1, ("R", BASE + dt.timedelta(days=1)))]}).write.parquet(folder)
    merged = LP.upsert(spark.createDataFrame([], S.LEDGER), spark.read.parquet(folder))
    assert [r.LeihID for r in merged.collect()] == [1]
    assert not [f for f in merged.inputFiles() if "/events/" in f]


def _brute_force_concurrent(rows):
    out = {}
    for b in rows:
        running = [a for a in rows if a[2] == b[2] and a[0] != b[0]
                   and (a[3] < b[3] or (a[3] == b[3] and a[0] < b[0]))
                   and (a[4] is None or a[4] > b[3])]
        if running:
            out[b[0]] = (len(running), min(a[0] for a in running))
    return out


def test_concurrent_loans_match_brute_force(spark):
    day = dt.timedelta(days=1)
    rows = [  # LeihID, KundenID, ExemplarID, start, end
        (1, 1, 7, BASE, BASE + 5 * day), (2, 2, 7, BASE + day, BASE + 2 * day),
        (3, 3, 7, BASE + 2 * day, None), (4, 4, 7, BASE + 5 * day, BASE + 6 * day),
        (5, 5, 7, BASE + 5 * day, BASE + 4 * day), (9, 6, 7, BASE + 5 * day, BASE + 9 * day),
        (6, 1, 8, BASE, BASE), (7, 2, 8, BASE, BASE + day), (8, 3, 9, BASE, None)]
    df = spark.createDataFrame(
        [(i, k, e, s, r, None, None, None) for i, k, e, s, r in rows],
        "LeihID long, KundenID long, ExemplarID long, Ausleihdatum timestamp_ntz, "
        "Rueckgabedatum timestamp_ntz, Verlaengerungsstatus int, Mahnstatus int, Fernleihe boolean")
    got = {r.LeihID: (r.n_running, r.first_running_LeihID) for r in concurrent_loans(df).collect()}
    assert got == _brute_force_concurrent(rows)


@pytest.mark.parametrize("block_days", [1, 5, 32])
def test_loans_of_a_busy_copy_match_brute_force_across_blocks(spark, block_days):
    draw, hour = random.Random(4), dt.timedelta(hours=1)
    rows = []
    for n in range(400):  # short loans, long ones, open ones and returns before the loan
        start = BASE + hour * draw.randrange(0, 24 * 90, 6)
        length = draw.choice([6, 30, 24 * 20, 24 * 80, -12, None])
        rows.append((n * 7 % 401, 1, draw.choice([5, 5, 5, 6]), start, None if length is None else start + hour * length))
    df = spark.createDataFrame(rows, "LeihID long, KundenID long, ExemplarID long, Ausleihdatum timestamp_ntz, "
                                     "Rueckgabedatum timestamp_ntz")
    got = {r.LeihID: (r.n_running, r.first_running_LeihID) for r in concurrent_loans(df, block_days).collect()}
    assert got == _brute_force_concurrent(rows)


def test_open_state_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (5,)], "n long")
    assert [r[0] for r in df.select(L.open_state(F.col("n"))).collect()] == ["none", "one", "many"]


def test_late_transactions_are_the_same_for_any_block_size(spark):
    from lendwise.plans.quality import late_transactions
    day = dt.timedelta(days=1)
    # Made-up events of two copies in one partition, with dates going backwards.
    dates = [3, 1, 5, 2, 2, 6, 4, 7, 1]
    rows = [("Leihe", BASE + d * day, False, 1, 10 + (i % 2), BASE, 0, i) for i, d in enumerate(dates)]
    tx = spark.createDataFrame(rows, EVENT_SCHEMA)
    results = [sorted(tuple(r) for r in late_transactions(tx, b).collect()) for b in (1, 2, 3, 1000)]
    assert results[0] == results[1] == results[2] == results[3]
    want = []
    for i, d in enumerate(dates):
        prior = [dates[j] for j in range(i) if j % 2 == i % 2]
        if prior and max(prior) > d:
            want.append((0, i, 10 + i % 2, BASE + d * day, BASE + max(prior) * day,
                         (max(prior) - d) * 86400))
    assert results[0] == sorted(want)
