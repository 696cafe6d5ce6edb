"""Quality rules, secrets and licenses against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lendwise.llm import licenses, quality, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measurements(corpus, rows):
    found = {r["doc_id"]: r for r in quality.apply_quality_rules(corpus).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, key in enumerate(zip(words, words[1:], words[2:])) if windows[key] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["kept"] and row["base_failed"])


def test_a_host_of_failures_loses_its_good_documents(spark):
    good = " ".join(f"word{k}" for k in range(80))
    docs = [(k, good if k % 100 == 0 else "short", "bad") for k in range(300)]
    docs += [(1000 + k, good, f"host{k % 7}") for k in range(200)]
    kept = quality.passing_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r["source"] for r in kept.select("source").distinct().collect()} == {f"host{k}" for k in range(7)}
    assert kept.count() == 200


def test_secrets_keep_their_positions_and_random_tokens_are_added(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 9
    token = "q8Zt3LmX0vRb7KdP2sWy9HcN4gJf6TaE"
    text = f"ü\U0001F600 password = \"hunter22\" and {key}; api_key:abc then {'0123456789abcdef' * 2} last {token}"
    docs = [(1, text), (2, None), (3, "password: short no " + "plain words " * 50), (4, "internationalisation/of_everything_here")]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(
        spark.createDataFrame(docs, "doc_id long, text string")).withColumn("spans", secret_scan.spans_text(F.col("spans"))).collect()}
    spans = [x.split(":") for x in found[1].split(",")]
    assert [(kind, text[int(a):int(b)]) for kind, a, b in spans if kind != "random"] == [
        ("assign", 'password = "hunter22'), ("access", key), ("hex", "0123456789abcdef" * 2)]
    assert token in [text[int(a):int(b)] for kind, a, b in spans if kind == "random"]
    assert found[2] == "" and found[4] == "" and "random" not in found[3]


def test_random_keys_of_every_encoding_differ_from_ordinary_tokens(spark):
    # All keys here are drawn at random for the test.
    draw = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = {"upper hex": ("0123456789ABCDEF", 40), "mixed hex": ("0123456789abcdefABCDEF", 40),
                 "base32": (letters + "234567", 40), "base62": (letters + letters.lower() + "0123456789", 24)}
    keys = [(kind, "".join(draw.choices(a, k=n))) for kind, (a, n) in alphabets.items() for _ in range(100)]
    plain = ["GroupedTransactionTableReader42", "loans-by-customer-and-genre-2024", "reports/2024/03/17/overdue_loans",
             "2024-03-17T12-30-59_export", "MAXIMUM_NUMBER_OF_COPIES_12", "00000000000000000000000a", "--------------------------"]
    found = spark.createDataFrame(keys + [("plain", t) for t in plain], "kind string, token string").withColumn(
        "p", secret_scan.text_p_value(F.col("token"))).collect()
    low = Counter(r["kind"] for r in found if r["p"] < 0.001)
    assert low["plain"] == 0 and all(low[kind] >= 85 for kind in alphabets), low


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["mpl-2"].split()
    docs = [(1, "x Under the MIT-license, y. CC BY-NC cc by nc"), (2, None), (3, "under the mit"),
            (4, "so: " + " ".join(notice[:9] + ["added"] + notice[9:]) + " end")]
    found = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).withColumn(
        "labels", licenses.labels(F.col("spans"))).collect()}
    assert [(s["start"], s["end"], s["label"]) for s in found[1]["spans"]] == [(1, 5, "mit"), (6, 9, "cc-by-nc"), (9, 12, "cc-by-nc")]
    assert (found[2]["n_words"], found[2]["spans"], found[3]["spans"]) == (0, [], [])
    assert found[4]["labels"] == "mpl-2" and 0.6 <= found[4]["spans"][0]["cover"] < 1


def test_notices_are_told_by_their_words_in_order(spark):
    work = "This work is licensed under a Creative Commons Attribution"
    gpl = licenses.NOTICES["gpl"].split()
    texts = {
        "the terms of " * 20: "", "in the software " * 20: "", " ".join(reversed(gpl)): "",
        f"{work}-NonCommercial 4.0 License": "cc-by-nc", f"{work} 4.0 License": "cc-by", f"x {work}-ShareAlike 3.0": "cc-by-sa",
        f"{work}-NonCommercial-NoDerivatives 4.0. All rights reserved.": "cc-by-nc-nd,reserved",
        " ".join(gpl[:20] + ["changed"] + gpl[20:]): "gpl", " ".join(gpl[:9]): "",
        licenses.NOTICES["lgpl"].upper() + " and " + licenses.NOTICES["mit"]: "lgpl,mit",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r[0]: r[1] for r in found.select("doc_id", licenses.labels(F.col("spans"))).collect()}
    assert got == dict(enumerate(texts.values()))
