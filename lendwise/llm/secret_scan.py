"""Secrets in documents: known formats, and tokens that look randomly generated.

Three patterns find assignments, access keys and hex strings.  Any other long
token is put through a battery of three tests against the hypothesis that it
is ordinary text: evenness of its alphabet (chi-squared), runs of character
classes, and correlation between neighbouring characters.  Expected values
follow the token's length and its encoding, and the three results are combined
into one p-value.  A false-discovery control over
the whole corpus, separate for each encoding and length band, then decides
which tokens are reported as ``random``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.columns import let, running_total

#: kind: (pattern, group that holds the secret, its least length), in the order spans are listed.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = r"[A-Za-z0-9+/=_-]{20,}"
KINDS = [*PATTERNS, "random"]

#: Ordinary text: chance that two characters of a token are equal, whatever their case.  Ordinary
#: tokens of hex digits are numbers with a few letters and repeat about eight symbols.
TEXT_COINCIDENCE = {"hex": 0.125, "base32": 0.066, "alphanumeric": 0.066, "base64": 0.066}
#: Ordinary text: chance that neighbours differ in class, and correlation of their classes.
TEXT_CLASS_CHANGE = 0.1
TEXT_CORRELATION = 0.6
_BIN = 0.05  # step of -ln p in the corpus histogram
_SPAN = "array<struct<start:bigint,kind:int,end:bigint,token:string>>"


def _matches(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the pattern's matches whose ``group`` has at least ``least`` characters.

    The texts between matches and the matches themselves alternate, so their
    running lengths are the positions.
    """
    between = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x).cast("long"))
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits

    def spans(hit: Column) -> Column:
        ends = running_total(F.zip_with(F.slice(between, 1, F.size(hit)), hit, lambda gap, x: gap + F.char_length(x)))
        found = F.transform(F.arrays_zip(ends.alias("end"), hit.alias("hit"), held.alias("held")), lambda x: F.struct(
            (x["end"] - F.char_length(x["hit"])).alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"),
            x["held"].alias("token")))
        return F.filter(found, lambda x: F.char_length(x["token"]) >= least)

    return F.when(text.rlike(pattern), let(hits, spans)).otherwise(F.array().cast(_SPAN))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by the logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def _encoding(token: Column) -> Column:
    return (F.when(token.rlike("^[0-9a-fA-F]+$"), "hex").when(token.rlike("^[A-Z2-7=]+$"), "base32")
            .when(token.rlike("^[A-Za-z0-9]+$"), "alphanumeric").otherwise("base64"))


def _combined(p_values: list[Column]) -> Column:
    """One p-value of three, by Fisher's method.

    The tests of classes depend on each other, which spreads the sum of the
    logarithms more: it is compared with 1.5 times a chi-squared variable of
    four degrees of freedom, which has the mean and about the variance.
    """
    total = -sum(F.log(p + 1e-22) for p in p_values) * 2 / 3
    return let(total, lambda x: F.least(F.exp(-x) * (1 + x), F.lit(1.0)))


def text_p_value(token: Column) -> Column:
    """How likely ordinary text of the token's length and encoding is to look as random as the token does.

    Punctuation joins the words of ordinary tokens, so it is left out, and a
    capital before small letters counts as one of them.  Tokens without both
    letters and digits get 1.
    """
    coincidence = F.create_map(*[F.lit(x) for item in TEXT_COINCIDENCE.items() for x in item])[_encoding(token)]

    def battery(t: Column) -> Column:
        n = F.greatest(F.char_length(t), F.lit(2)).cast("double")
        folded = F.lower(t)
        equal = F.aggregate(F.array_distinct(F.split(folded, "")), F.lit(0.0), lambda total, c: total + F.when(c != "", F.pow(
            n - F.char_length(F.replace(folded, c, F.lit(""))), F.lit(2))).otherwise(0.0))
        pairs = coincidence * n * (n - 1) / 2
        evenness = (pairs - (equal - n) / 2) / F.sqrt(pairs)

        # Text stays within a class, random tokens jump between them.  Square roots make the count of jumps near normal.
        classes = F.regexp_replace(t, "[A-Z](?=[a-z][a-z])", "x")
        runs = F.char_length(F.regexp_replace(classes, "[A-Z]+|[a-z]+|[0-9]+", "x")) - 1
        alternation = 2 * (F.sqrt(runs + 0.375) - F.sqrt(TEXT_CLASS_CHANGE * (n - 1) + 0.375))

        def serial(codes: Column) -> Column:
            total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
            mean = total(codes) / n
            spread = total(F.transform(codes, lambda x: (x - mean) * (x - mean)))
            joint = total(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                                     lambda x, y: (x - mean) * (y - mean)))
            return F.when(spread > 0, (TEXT_CORRELATION - joint / spread) * F.sqrt(n)).otherwise(F.lit(-9.0))

        codes = F.transform(F.filter(F.split(classes, ""), lambda c: c != ""), lambda c: F.when(
            c.rlike("[0-9]"), 0.0).when(c.rlike("[a-z]"), 1.0).otherwise(2.0))
        return F.when(t.rlike("[0-9]") & t.rlike("[A-Za-z]"), _combined(
            [_upper_tail(evenness), _upper_tail(alternation), _upper_tail(let(codes, serial))])).otherwise(F.lit(1.0))

    return let(F.regexp_replace(token, "[^A-Za-z0-9]", ""), battery)


def _stratum(token: Column) -> Column:
    """Encoding and length band: tokens of one stratum are compared with each other."""
    return F.concat_ws(":", _encoding(token), F.floor(F.log2(F.char_length(token))).cast("string"))


def _thresholds(candidates: DataFrame, rate: float) -> dict[str, float]:
    """Per stratum, the least -ln p at which the expected share of false discoveries is within ``rate``.

    The histogram has at most 1,000 steps per stratum whatever the corpus
    holds, and one number per stratum comes to the driver.
    """
    by_level = Window.partitionBy("stratum").orderBy(F.desc("level"))
    steps = candidates.groupBy("stratum", "level").agg(F.count(F.lit(1)).alias("n"))
    ranked = steps.select("stratum", "level", F.sum("n").over(by_level).alias("rank"),
                          F.sum("n").over(Window.partitionBy("stratum")).alias("tests"))
    held = ranked.where(F.exp(-F.col("level") * _BIN) * F.col("tests") <= rate * F.col("rank"))
    return {r["stratum"]: r["least"] for r in held.groupBy("stratum").agg(F.min("level").alias("least")).collect()}


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_discovery_rate: float = 0.001) -> DataFrame:
    """Per document an array ``spans`` of (start, kind, end): code points, end exclusive, ``kind`` indexes KINDS.

    A null text counts as empty and has no spans; repeated rows stay repeated;
    other columns are ignored.  Found candidates are checkpointed, because the
    corpus-wide control needs all of them before any can be reported.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.concat(*[_matches(F.col("text"), *rule, k) for k, rule in enumerate(PATTERNS.values())]).alias("base"),
        _matches(F.col("text"), TOKEN, 0, 20, len(PATTERNS)).alias("tokens"))
    scored = found.select("doc_id", F.transform("base", lambda x: x.dropFields("token")).alias("base"), F.transform(
        "tokens", lambda x: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
            _stratum(x["token"]).alias("stratum"),
            F.floor(F.least(-F.log(text_p_value(x["token"]) + 1e-22), F.lit(50.0)) / _BIN).cast("int").alias("level"))
    ).alias("tokens")).checkpoint()
    limits = _thresholds(scored.select(F.explode("tokens").alias("t")).select("t.stratum", "t.level"), false_discovery_rate)
    least = F.create_map(*[F.lit(x) for item in limits.items() for x in item]) if limits else \
        F.lit(None).cast("map<string,int>")
    random = F.transform(F.filter("tokens", lambda x: x["level"] >= least[x["stratum"]]),
                         lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return scored.select("doc_id", F.sort_array(F.concat("base", random)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")
