"""Landing-directory CSV jobs against a plain Python reading of the same bytes."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pyarrow.parquet as pq
import pytest

from lendwise.sources import landing as LD
from lendwise.plans import loading as LO, ratings as RV

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _decode(content: bytes) -> tuple[str, str]:
    try:
        text, enc = content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = content.decode("cp1252", errors="replace"), "cp1252"
    return (text[1:] if text.startswith("﻿") else text), enc


def _records(text: str) -> list[str]:
    """Records split at line breaks outside quotes; trailing empty ones dropped."""
    out, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "\n" and not inside:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    out = [r[:-1] if r.endswith("\r") else r for r in out]
    while out and out[-1] == "":
        out.pop()
    return out


def _outside(record: str, sep: str) -> int:
    n, inside = 0, False
    for ch in record:
        if ch == '"':
            inside = not inside
        elif ch == sep and not inside:
            n += 1
    return n


def _separator(records: list[str]) -> str | None:
    ok = {}
    for sep in (";", ","):
        counts = [_outside(r, sep) for r in records]
        ok[sep] = counts[0] > 0 and len(set(counts)) == 1
    if ok[";"] and ok[","]:
        return "," if _outside(records[0], ",") > _outside(records[0], ";") else ";"
    return ";" if ok[";"] else "," if ok[","] else None


def _files(spark, rows):
    now = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in rows], FILE_SCHEMA)


# Made-up landing files: quoted separators and line breaks, doubled quotes,
# CRLF, a byte-order mark, cp1252 text and trailing empty lines.
ODD_FILES = [
    ("/in/a/Bewertung.csv", 'ID_Kunde;ID_Buch;Wertung;Rezension\n1;2;3;"gut; aber\nlang"\n4;5;6;\n7;8;9;"sagt ""hallo"""\n\n\n'.encode()),
    ("/in/a/Rezensionen.csv", "ID_Kunde;ID_Buch;Wertung;Rezension\r\n1;2;3;Preis 5 €, schön\r\n".encode("cp1252")),
    ("/in/Bewertung_alt.csv", b"\xef\xbb\xbfID_Kunde,ID_Buch,Wertung,Rezension\n1,2,3,\"a, b; c\"\n"),
    ("/in/leer.csv", b"ID_Kunde;ID_Buch;Wertung;Rezension\n"),
    ("/in/kaputt.csv", b"a;b\n1;2;3\n"),
    ("/in/liesmich.txt", b"kein csv"),
]


def test_encodings_and_separators_of_made_up_files(spark):
    files = _files(spark, ODD_FILES)
    enc = {r.path: (r.encoding, r.has_bom, r.n_chars) for r in LD.file_encodings(files).collect()}
    for path, content in ODD_FILES:
        text, e = _decode(content)
        assert enc[path] == (e, content.startswith(b"\xef\xbb\xbf"), len(text))
    csvs = LD.csv_files(files)
    seps = {r.path: (r.separator, r.n_records)
            for r in LD.detect_separators(LD.records(LD.decoded_text(csvs))).collect()}
    for path, content in ODD_FILES:
        if path.endswith(".csv"):
            recs = _records(_decode(content)[0])
            assert seps[path] == (_separator(recs), len(recs)), path


def test_rating_scan_of_made_up_files(spark):
    got = sorted(tuple(r) for r in LD.scan_ratings(_files(spark, ODD_FILES)).collect())
    assert got == [
        ("/in/Bewertung_alt.csv", 1, 1, 2, 3, "a, b; c"),
        ("/in/a/Bewertung.csv", 1, 1, 2, 3, "gut; aber\nlang"),
        ("/in/a/Bewertung.csv", 2, 4, 5, 6, None),
        ("/in/a/Bewertung.csv", 3, 7, 8, 9, 'sagt "hallo"'),
        ("/in/a/Rezensionen.csv", 1, 1, 2, 3, "Preis 5 €, schön"),
    ]


def test_load_report_of_made_up_files(spark, warehouse):
    report = {r.path: (r.table_name, r.separator, r.n_rows, r.status)
              for r in LO.load_directory(_files(spark, ODD_FILES), warehouse).collect()}
    assert report == {
        "/in/a/Bewertung.csv": ("Bewertung", ";", 3, "loaded"),
        "/in/a/Rezensionen.csv": ("Rezensionen", ";", 1, "loaded"),
        "/in/Bewertung_alt.csv": ("Bewertung_alt", ",", 1, "loaded"),
        "/in/leer.csv": ("leer", ";", 0, "loaded"),
        "/in/kaputt.csv": ("kaputt", None, 0, "failed"),
    }
    table = warehouse.read("Bewertung").collect()
    assert sorted(r.Rezension for r in table) == ["", "gut; aber\nlang", 'sagt "hallo"']


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rating_scan_matches_python_csv(spark, scale):
    from tests.conftest import load_folder
    folder = load_folder(scale)
    table = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    want = []
    for row in table:
        path, content = row["path"], row["content"]
        fmt = next((f for f in LD.RATING_FILES if path.endswith(f[0])), None)
        if fmt is None:
            continue
        text = content.decode("utf-8") if fmt[1] == LD.UTF8 else content.decode("cp1252")
        text = text[1:] if text.startswith("﻿") else text
        reader = list(csv.reader(io.StringIO(text, newline=""), delimiter=fmt[2]))
        for i, rec in enumerate([r for r in reader if r][1:], start=1):
            want.append((path, i, int(rec[0]), int(rec[1]), int(rec[2]), rec[3] or None))
    files = spark.read.parquet(f"{folder}/landing_files.parquet")
    got = [tuple(r) for r in LD.scan_ratings(files).collect()]
    assert sorted(got) == sorted(want)


def test_staged_export_undoes_the_swapped_labels(spark):
    # A made-up staged export: the column labelled ID_Exemplar holds the customer.
    content = (",Aktion,Datum,Fernleihe,ID_Exemplar,ID_Kunde,Titel,Autor,Jahr,Art,Kennung,Zugriffsort\n"
               '0,Leihe, 2024-10-19 16:00:00, False, 36, 139, "Licht, Nebel", Ada, 2024.0, Roman, k1, z1\n')
    files = _files(spark, [("/in/transaktionen_export.csv", content.encode())])
    row = LO.staged_transactions(files).first()
    assert (row.idx, row.ID_Kunde, row.ID_Exemplar, row.Titel, row.Jahr, row.Fernleihe) == \
        (0, 36, 139, "Licht, Nebel", 2024, False)


def test_a_file_cut_into_many_blocks_gives_the_same_records(spark, tmp_path):
    from lendwise.sources.large_csv import read_records
    # Made-up files: line breaks and separators in quotes, CRLF, empty lines, a byte-order mark, cp1252.
    draw, parts = random.Random(8), ["a;b", '"x\ny"', '"say ""hi""\r\n;"', "\r\n", "\n", "\n", "é;", '""', "long " * 9, "1;2\n"]
    texts = ["".join(draw.choices(parts, k=n)) for n in (1, 40, 300, 300)]
    contents = {f"f{k}.csv": t.encode() for k, t in enumerate(texts)} | {
        "bom.csv": b"\xef\xbb\xbfa;b\n1;2\n\n\n", "latin.csv": "Größe;€\n\"a\nb\";2\n".encode("cp1252") * 30, "empty.csv": b"",
        "open.csv": b'a;b\n"never closed\n1;2\n3;4'}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        cut = read_records(spark, str(tmp_path))
        found = {(r["path"].rsplit("/", 1)[1], r["rec_no"]): r["record"] for r in cut.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    whole = spark.createDataFrame(list(contents.items()), "path string, content binary")
    want = {(r["path"], r["rec_no"]): r["record"] for r in LD.records(LD.decoded_text(whole)).collect()}
    assert found == want and len(want) > 200


def test_ratings_are_appended_without_opening_the_table_each_time(spark, warehouse, monkeypatch):
    rows = spark.createDataFrame([(f"/landing/{k}/Bewertung.csv", 1, k, 1, 5, None) for k in range(5)],
                                 "path string, record long, ID_Kunde long, ID_Buch long, Wertung int, Rezension string")
    opened, read = [], warehouse.read
    monkeypatch.setattr(warehouse, "read", lambda table: opened.append(table) or read(table))
    got = RV.append_per_file(rows, warehouse, "Bewertung")
    assert sorted(r.ID_Kunde for r in got.collect()) == [0, 1, 2, 3, 4]
    assert len(opened) == 2  # after the first write, and for the result
