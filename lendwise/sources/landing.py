"""CSV files of a landing directory, read from a binary-file table.

The table has Spark's binary-file schema (path, modificationTime, length,
content), as ``spark.read.format("binaryFile")`` gives it.  Files are decoded
per file (UTF-8 when the whole content is valid, else cp1252), split into
records at line breaks outside double quotes, and records into fields at the
separator outside double quotes.  All of it is Spark expressions: lines are
exploded, quote parity and record numbers are running sums computed in
blocks, so one large file is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions import parsing as P

UTF8 = "UTF-8"
CP1252 = "cp1252"
BOM = b"\xef\xbb\xbf"
SEPARATORS = (";", ",")

# Stands in for a separator outside quotes while a record is split; it is a
# control character that does not occur in text files.
_FIELD_MARK = "\u001f"
# Likewise for a line break inside quotes.
_LINE_MARK = "\u001e"


def _cp1252_high_range() -> tuple[str, str]:
    """Latin-1 characters U+0080..U+009F and what cp1252 makes of those bytes.

    Built from Python's own cp1252 codec; the five bytes cp1252 leaves
    undefined keep their Latin-1 reading.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_FROM, _CP1252_TO = _cp1252_high_range()


def has_bom(content: Column) -> Column:
    return F.substring(content, 1, 3) == F.lit(BOM)


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def decode_cp1252(content: Column) -> Column:
    """cp1252 bytes as text: Latin-1 decoding plus the cp1252 high range."""
    return F.translate(F.decode(content, "ISO-8859-1"), _CP1252_FROM, _CP1252_TO)


def file_encodings(files: DataFrame) -> DataFrame:
    """Per file: encoding, has_bom and n_chars (code points, without the BOM)."""
    content = F.col("content")
    utf8 = is_utf8(content)
    bom = has_bom(content)
    text = F.when(utf8, content.cast("string")).otherwise(decode_cp1252(content))
    n_chars = F.length(text) - F.when(bom, F.when(utf8, 1).otherwise(3)).otherwise(0)
    return files.select("path", F.when(utf8, F.lit(UTF8)).otherwise(F.lit(CP1252)).alias("encoding"),
                        bom.alias("has_bom"), n_chars.cast("long").alias("n_chars"))


def decoded_text(files: DataFrame, encoding: Column | None = None) -> DataFrame:
    """path, encoding and the file's text with a leading byte-order mark removed.

    ``encoding`` (a column of 'UTF-8'/'cp1252') overrides the detection.
    """
    content = F.col("content")
    enc = encoding if encoding is not None else \
        F.when(is_utf8(content), F.lit(UTF8)).otherwise(F.lit(CP1252))
    text = F.when(enc == UTF8, content.cast("string")).otherwise(decode_cp1252(content))
    text = F.regexp_replace(text, "^\uFEFF", "")
    return files.select("path", enc.alias("encoding"), text.alias("text"))


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def records(texts: DataFrame) -> DataFrame:
    """Split each file's text into records: path, rec_no (1-based), record.

    A record ends at LF (or CRLF) outside double quotes; empty records after
    the last non-empty one are dropped.  A file is one row, so it is split
    there, without a shuffle.
    """
    kept = F.array_join(F.transform(F.split("text", '"', -1), lambda s, i: F.when(
        i % 2 == 1, F.replace(s, F.lit("\n"), F.lit(_LINE_MARK))).otherwise(s)), '"')
    recs = texts.select("path", F.transform(F.split(kept, "\n", -1), lambda r: F.replace(
        F.regexp_replace(r, "\r\\z", ""), F.lit(_LINE_MARK), F.lit("\n"))).alias("_recs"))
    last = F.array_max(F.transform("_recs", lambda r, i: F.when(r != "", i + 1)))
    return (recs.select("path", F.posexplode(F.slice("_recs", 1, F.coalesce(last, F.lit(0)))).alias("rec_no", "record"))
            .withColumn("rec_no", (F.col("rec_no") + 1).cast("long")))


def _segments(record: Column) -> Column:
    return F.split(record, '"', -1)


def count_outside_quotes(record: Column, sep: str) -> Column:
    """Occurrences of ``sep`` outside double quotes."""
    segs = _segments(record)
    counts = F.transform(segs, lambda s, i: F.when(i % 2 == 0, _count(s, sep)).otherwise(0))
    return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)


def split_record(record: Column, sep: Column | str) -> Column:
    """Fields of a record: split at ``sep`` outside double quotes, enclosing
    quotes removed and '""' read as one quote."""
    sep = F.lit(sep) if isinstance(sep, str) else sep
    segs = _segments(record)
    n = F.size(segs)
    pieces = F.transform(segs, lambda s, i: (
        F.when(i % 2 == 1, s)
        .when((s == "") & (i > 0) & (i < n - 1), F.lit('"'))
        .otherwise(F.replace(s, sep, F.lit(_FIELD_MARK)))))
    return F.split(F.array_join(pieces, ""), _FIELD_MARK, -1)


def detect_separators(recs: DataFrame) -> DataFrame:
    """Per file: separator (';' or ',' or null) and n_records.

    A candidate qualifies when it occurs outside quotes in the header and
    equally often in every record; with both qualifying the one more frequent
    in the header wins, ';' on a tie.
    """
    counted = recs.select("path", "rec_no", *[
        count_outside_quotes(F.col("record"), s).alias(f"_c{i}") for i, s in enumerate(SEPARATORS)])
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for i in range(len(SEPARATORS)):
        c = F.col(f"_c{i}")
        aggs += [F.max(F.when(F.col("rec_no") == 1, c)).alias(f"_h{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    per_file = counted.groupBy("path").agg(*aggs)
    ok = [(F.col(f"_h{i}") > 0) & (F.col(f"_lo{i}") == F.col(f"_hi{i}"))
          for i in range(len(SEPARATORS))]
    semi, comma = SEPARATORS
    separator = (F.when(ok[0] & ok[1], F.when(F.col("_h1") > F.col("_h0"), F.lit(comma))
                        .otherwise(F.lit(semi)))
                 .when(ok[0], F.lit(semi)).when(ok[1], F.lit(comma)))
    return per_file.select("path", separator.alias("separator"),
                           F.col("n_records").cast("long"))


def csv_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("path").endswith(".csv"))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def rating_rows(recs_with_sep: DataFrame) -> DataFrame:
    """Typed ratings from records of rating files (header ID_Kunde, ID_Buch,
    Wertung, Rezension): path, record, ID_Kunde, ID_Buch, Wertung, Rezension."""
    data = recs_with_sep.where(F.col("rec_no") > 1)
    fields = split_record(F.col("record"), F.col("separator"))
    data = data.select("path", (F.col("rec_no") - 1).alias("_rec"), fields.alias("_f"))
    review = F.get(F.col("_f"), 3)
    return data.select(
        "path", F.col("_rec").cast("long").alias("record"),
        P.whole_number(F.get(F.col("_f"), 0)).alias("ID_Kunde"),
        P.whole_number(F.get(F.col("_f"), 1)).alias("ID_Buch"),
        P.whole_number(F.get(F.col("_f"), 2), "int").alias("Wertung"),
        F.when(review != "", review).alias("Rezension"))


# Rating files of a landing directory and how they are written.
RATING_FILES = (
    ("/Bewertung.csv", UTF8, ";"),
    ("/Rezensionen.csv", CP1252, ";"),
    ("/Bewertung_alt.csv", UTF8, ","),
)


def known_format(path: Column, formats=RATING_FILES) -> tuple[Column, Column]:
    """(encoding, separator) columns for paths with a known suffix, else null."""
    enc, sep = None, None
    for suffix, e, s in formats:
        cond = path.endswith(suffix)
        enc = F.when(cond, F.lit(e)) if enc is None else enc.when(cond, F.lit(e))
        sep = F.when(cond, F.lit(s)) if sep is None else sep.when(cond, F.lit(s))
    return enc, sep


def scan_ratings(files: DataFrame, suffixes: tuple[str, ...] | None = None) -> DataFrame:
    """Ratings of the landing directory's rating files, by their known format."""
    formats = [f for f in RATING_FILES if suffixes is None or f[0] in suffixes]
    enc, sep = known_format(F.col("path"), formats)
    chosen = files.withColumn("_enc", enc).withColumn("_sep", sep).where(F.col("_enc").isNotNull())
    texts = decoded_text(chosen, F.col("_enc"))
    seps = chosen.select("path", F.col("_sep").alias("separator"))
    recs = records(texts).join(seps, "path")
    return rating_rows(recs)
