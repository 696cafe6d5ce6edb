"""Column functions that type and normalise the source system's text values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the source system writes for a missing value.
SENTINELS = ("None", "nan", "NaN")

# A whole number: optional minus, digits, optionally '.' followed only by zeros.
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?\z"

# Event times as the sender formats them.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Date patterns tried in order for birth and ID-card dates: ISO first, then
# day-first with '.', '/' or '-', then month-first.
DATE_PATTERNS = ("yyyy-MM-dd", "d.M.yyyy", "d/M/yyyy", "d-M-yyyy", "M/d/yyyy")

# A street whose last space-separated token is a house number.
STREET_WITH_NUMBER = r"^(.*[^ ]) +([0-9]+)$"

# German month names, January to December.
GERMAN_MONTHS = (
    "Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
    "September", "Oktober", "November", "Dezember",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: Column | str, tokens: tuple[str, ...] = SENTINELS) -> Column:
    """True when the whole trimmed value is one of the missing-value texts."""
    return F.trim(_col(c)).isin(*tokens)


def null_sentinel(c: Column | str, tokens: tuple[str, ...] = SENTINELS) -> Column:
    """The value, or null when it is a missing-value text."""
    c = _col(c)
    return F.when(~is_sentinel(c, tokens), c)


def is_whole_number(c: Column | str) -> Column:
    return _col(c).rlike(WHOLE_NUMBER)


def whole_number(c: Column | str, dtype: str = "bigint") -> Column:
    """Whole-number text ('14', '-44.0') as an integer; anything else is null.

    '7.5', '12x', '' and sentinels give null; so does a value out of range.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(is_whole_number(c), digits.try_cast(dtype))


def is_event_time(c: Column | str) -> Column:
    """True for a valid 'yyyy-MM-dd HH:mm:ss' text (real calendar date and time)."""
    c = _col(c)
    return c.rlike(EVENT_TIME) & c.try_cast("timestamp_ntz").isNotNull()


def event_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a zone-less timestamp, else null."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME), c.try_cast("timestamp_ntz"))


def flag(c: Column | str) -> Column:
    """'True' is true; 'False' and 'None' are false; anything else is null."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c.isin("False", "None"), F.lit(False))


def salutation(c: Column | str) -> Column:
    """Spell out the abbreviations 'Fr.' and 'Hr.' wherever they occur."""
    c = _col(c)
    return F.replace(F.replace(c, F.lit("Fr."), F.lit("Frau")), F.lit("Hr."), F.lit("Herr"))


def gender(c: Column | str) -> Column:
    """Single-letter genders spelled out; other values kept (after trimming)."""
    c = F.trim(_col(c))
    return (F.when(c.isin("w", "W"), F.lit("Weiblich"))
            .when(c.isin("m", "M"), F.lit("Männlich"))
            .otherwise(c))


def postal_code(c: Column | str) -> Column:
    """Trimmed and left-padded with zeros to five characters, never cut."""
    c = F.trim(_col(c))
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def street_number(street: Column | str) -> Column:
    """The house number at the end of a street of two or more tokens, else null."""
    s = F.trim(_col(street))
    return F.when(s.rlike(STREET_WITH_NUMBER),
                  F.regexp_extract(s, STREET_WITH_NUMBER, 2).try_cast("int"))


def street_name(street: Column | str) -> Column:
    """The trimmed street without a trailing house number ('Am Markt 12' -> 'Am Markt')."""
    s = F.trim(_col(street))
    return F.when(s.rlike(STREET_WITH_NUMBER),
                  F.regexp_extract(s, STREET_WITH_NUMBER, 1)).otherwise(s)


def house_number(hausnr: Column | str, street: Column | str) -> Column:
    """The typed house number, filled from the street when it is missing."""
    return F.coalesce(whole_number(F.trim(_col(hausnr)), "int"), street_number(street))


def mixed_date(c: Column | str, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """A date by the first pattern that fits; impossible dates are null."""
    c = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(c, p) for p in patterns])


def age_years(birth: Column | str, as_of: Column) -> Column:
    """Completed years from a birth date to a reference time."""
    return F.timestamp_diff("YEAR", _col(birth).cast("timestamp_ntz"), as_of)


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Completed 24-hour periods from start to end, truncated towards zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def as_of_literal(as_of: str) -> Column:
    """A zone-less reference time such as '2024-10-19 00:00:00'."""
    return F.lit(as_of).cast("timestamp_ntz")


def german_month_name(month: Column | str) -> Column:
    names = F.array(*[F.lit(m) for m in GERMAN_MONTHS])
    return F.get(names, _col(month) - 1)
