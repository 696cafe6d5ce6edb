"""Rule-based quality filtering with host-level verdicts.

Each document is tested by four rules.  Rule failures are then summed per host
(the ``source`` column), every host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to the hosts themselves, and a host whose
shrunken rate stays above a limit loses all its documents: with few documents
a host needs much stronger evidence than with many.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import WORD, let, salted_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

#: Document rules; each is true where the document fails it.
RULES = {
    "too_short": lambda: F.col("n_words") < MIN_WORDS,
    "repetitive": lambda: 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("word_chars"),
    "repeated_lines": lambda: (F.col("n_lines") > 0) & (2 * F.col("n_dup_lines") > F.col("n_lines")),
}


def _window_hashes(words: Column) -> Column:
    """Hashes of all runs of three consecutive words, in order."""
    def windows(hashes: Column) -> Column:
        n = F.greatest(F.size(hashes) - 2, F.lit(0))
        pairs = F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(hashes, 3, n), lambda ab, c: F.xxhash64(ab, c))

    return let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def _bit(window: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), window.bitwiseAND(F.lit(63)).cast("int"))


def _repeated_words(windows: Column, ordered: Column) -> Column:
    """Words inside 3-word windows that occur at least twice; ``ordered`` has the window hashes sorted.

    One bit for each repeated window (of 64) rules out most other windows
    before the costly sort of windows with their positions.
    """
    marks = F.aggregate(
        F.filter(F.slice(ordered, 2, F.size(ordered)), lambda h, i: h == F.get(ordered, i)),
        F.lit(0).cast("long"), lambda seen, h: seen.bitwiseOR(_bit(h)))

    def candidates(marked: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.when(
            marked.bitwiseAND(_bit(h)) != 0, F.struct(h.alias("h"), i.alias("i"))))
        return F.when(marked != 0, F.sort_array(F.filter(placed, lambda p: p.isNotNull())))

    def repeated_starts(pairs: Column) -> Column:
        again = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i + 1)["h"]) | (p["h"] == F.get(pairs, i - 1)["h"]))
        return F.sort_array(F.transform(again, lambda p: p["i"]))

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window's start, three at most.
        gaps = F.transform(starts, lambda a, i: F.least(F.get(starts, i + 1) - a, F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    return F.coalesce(let(let(let(marks, candidates), repeated_starts), covered), F.lit(0).cast("long"))


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """One row per document with its id, host and rule measurements; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("source"), text.alias("text"))
        .select("doc_id", "source", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                let(lines, lambda a: F.struct(F.size(a).cast("long").alias("n"),
                                              F.size(F.array_distinct(a)).cast("long").alias("distinct"))).alias("lines"))
        .withColumn("windows", _window_hashes(F.col("words"))).withColumn("ordered", F.sort_array("windows"))
        .select("doc_id", "source", F.size("words").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                F.col("lines.n").alias("n_lines"), (F.col("lines.n") - F.col("lines.distinct")).alias("n_dup_lines"),
                _repeated_words(F.col("windows"), F.col("ordered")).alias("n_repeat_words")))


def host_verdicts(measured: DataFrame, max_host_rate: float = 0.9) -> DataFrame:
    """One row per host: shrunken failure rate of each rule and ``host_failed``.

    The beta prior of a rule has the mean and variance of the hosts' own
    rates.  A null host is a host of its own.
    """
    failures = measured.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"),
        *[F.avg(rule().cast("double")).alias(name) for name, rule in RULES.items()])
    fitted = failures.agg(*[x for name in RULES for x in (
        F.avg(name).alias(f"{name}_mean"), F.var_pop(name).alias(f"{name}_var"))])
    moments = fitted.first()  # one row of two numbers per rule

    def shrunken(name: str) -> Column:
        mean, variance = moments[f"{name}_mean"] or 0.0, moments[f"{name}_var"] or 0.0
        weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1e6) if variance > 0 else 1e6
        return (F.col(name) * F.col("n_docs") + mean * weight) / (F.col("n_docs") + weight)

    rates = failures.select("source", *[shrunken(name).alias(f"{name}_rate") for name in RULES])
    return rates.withColumn(
        "host_failed", reduce(lambda a, b: a | b, [F.col(f"{name}_rate") > max_host_rate for name in RULES]))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        max_host_rate: float = 0.9) -> DataFrame:
    """Measurements and verdict of every document.

    ``base_failed`` is the document's own failure (too short or too
    repetitive); ``kept`` is false for those and for all documents of a failed
    host.  Repeated rows stay repeated, an empty table gives an empty result,
    and other columns of ``docs`` are ignored.  The measurements are
    checkpointed: both the host totals and the documents' verdicts use them.
    """
    measured = document_features(docs, id_col, text_col, host_col).checkpoint()
    joined = salted_join(measured, host_verdicts(measured, max_host_rate).select("source", "host_failed"),
                         "source", F.col("doc_id"))
    base = RULES["too_short"]() | RULES["repetitive"]()
    return joined.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & ~F.col("host_failed")).alias("kept"))


def passing_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that the quality rules reject; of rows that share an id, all stay if one passes."""
    kept = apply_quality_rules(docs, id_col, **options).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_id"]), "left_semi")
