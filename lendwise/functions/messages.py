"""Encoding and decoding of the delimited topic messages.

A message is UTF-8 text whose fields are joined with '; ' and never quoted.
Decoding splits at every ';' and trims spaces; a rating's review is the last
field and keeps any ';' it contains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.schemas import LAYOUTS, RATINGS

# Reasons a record cannot be decoded.
NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"
ARITY = "arity"
UNKNOWN_TOPIC = "unknown_topic"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value: Column | str) -> Column:
    """The message bytes as a string (bytes are not validated here)."""
    return _col(value).cast("string")


def split_fields(text: Column, limit: int = -1) -> Column:
    """Split at ';' (at most ``limit`` parts when positive) and trim each part."""
    return F.transform(F.split(text, ";", limit), lambda part: F.trim(part))


def decode_columns(topic: Column | str, value: Column | str) -> tuple[Column, Column]:
    """(fields, reject_reason) of a raw record by its topic's layout.

    ``fields`` is null for a rejected record.  A rating with more than five
    parts keeps everything after the fourth ';' as its review.
    """
    topic, value = _col(topic), _col(value)
    text = message_text(value)
    parts = F.when(topic == RATINGS, split_fields(text, len(LAYOUTS[RATINGS]))) \
        .otherwise(split_fields(text))
    n = F.size(parts)
    arity_ok = F.when(topic == RATINGS, n == len(LAYOUTS[RATINGS]))
    for name, layout in LAYOUTS.items():
        if name != RATINGS:
            arity_ok = arity_ok.when(topic == name, n == len(layout))
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(~F.is_valid_utf8(text), F.lit(BAD_UTF8))
              .when(~topic.isin(*LAYOUTS), F.lit(UNKNOWN_TOPIC))
              .when(~arity_ok, F.lit(ARITY)))
    return F.when(reason.isNull(), parts), reason


def field(fields: Column | str, layout: tuple[str, ...], name: str) -> Column:
    """One named field of a decoded record."""
    return F.get(_col(fields), layout.index(name))


def named_fields(fields: Column | str, layout: tuple[str, ...],
                 skip: tuple[str, ...] = ()) -> list[Column]:
    """All fields of a layout as named columns."""
    return [field(fields, layout, n).alias(n) for n in layout if n not in skip]


def encode_value(values: list[Column], missing: list[str] | str = "None",
                 prefix: str | None = None) -> Column:
    """Join values with '; ' the way the sender does, nulls as missing-value texts.

    ``missing`` is one text for all values or one per value.  Values are cast
    to text; a null never shifts the later fields.
    """
    if isinstance(missing, str):
        missing = [missing] * len(values)
    parts = [F.coalesce(v.cast("string"), F.lit(m)) for v, m in zip(values, missing)]
    if prefix is not None:
        parts = [F.lit(prefix)] + parts
    return F.concat_ws("; ", *parts)
