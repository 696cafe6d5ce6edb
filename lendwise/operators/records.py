"""Topic records: one row per record, decoding, redeliveries and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import messages as M
from lendwise.functions import parsing as P
from lendwise.schemas import (LAYOUTS, NEW_CUSTOMERS, RATINGS, TRANSACTIONS)

RECORD_KEY = ["topic", "partition", "offset"]

# Fields whose type is checked when a record is admitted, in layout order.
CHECKED_FIELDS = {
    TRANSACTIONS: (("Datum", "time"), ("ID_Kunde", "number"), ("ID_Exemplar", "number")),
    RATINGS: (("ID_Kunde", "number"), ("ID_Buch", "number"), ("Wertung", "number")),
    NEW_CUSTOMERS: (("ID_Kunde", "number"), ("Kundennr", "number")),
}
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows equal in these columns are repeated captures of one record, so any
    of them will do; the aggregation is partial, so repeats collapse before
    the shuffle.
    """
    return records.dropDuplicates(RECORD_KEY)


def decode(records: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reject_reason`` to each record by its topic's layout."""
    fields, reason = M.decode_columns("topic", "value")
    return records.withColumn("fields", fields).withColumn("reject_reason", reason)


def decoded_records(records: DataFrame) -> DataFrame:
    """Distinct records, decoded."""
    return decode(distinct_records(records))


def accepted(decoded: DataFrame, topic: str) -> DataFrame:
    """The decoded records of one topic that passed decoding."""
    return decoded.where((F.col("topic") == topic) & F.col("reject_reason").isNull())


MESSAGE = ["topic", "partition", "key", "value"]


def flag_redeliveries(records: DataFrame) -> DataFrame:
    """Distinct records with ``redelivery``: an earlier offset of the same topic
    partition carries byte-equal key and value (nulls equal).

    The first offset of each message comes from a partial aggregation, so the
    copies of a message are combined before the shuffle however many there
    are; joining it back is a plain equi-join that adaptive execution can
    split when one message has a huge number of copies.
    """
    rows = distinct_records(records)
    first = (rows.groupBy(*MESSAGE).agg(F.min("offset").alias("_first"))
             .select(*[F.col(c).alias(f"_m_{c}") for c in MESSAGE], "_first"))
    cond = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in MESSAGE]
    return (rows.join(first, cond)
            .select(*rows.columns, (F.col("offset") > F.col("_first")).alias("redelivery")))


def _failure(fields, layout, name: str, kind: str):
    value = M.field(fields, layout, name)
    ok = P.is_event_time(value) if kind == "time" else P.is_whole_number(value)
    return ~P.is_sentinel(value) & ~ok


def type_failures(decoded: DataFrame) -> DataFrame:
    """Add ``failed_field`` and ``failed_reason`` for accepted records whose
    checked fields do not type; a missing-value text is never a failure."""
    fields = F.col("fields")
    name_expr = None
    for topic, checks in CHECKED_FIELDS.items():
        layout = LAYOUTS[topic]
        first_bad = F.coalesce(*[F.when(_failure(fields, layout, n, k), F.lit(n))
                                 for n, k in checks])
        cond = F.col("topic") == topic
        name_expr = F.when(cond, first_bad) if name_expr is None else name_expr.when(cond, first_bad)
    time_fields = [n for checks in CHECKED_FIELDS.values() for n, k in checks if k == "time"]
    accepted_row = F.col("reject_reason").isNull()
    checked = decoded.withColumn("failed_field", F.when(accepted_row, name_expr))
    reason = (F.when(F.col("failed_field").isin(*time_fields), F.lit(BAD_TIME))
              .when(F.col("failed_field").isNotNull(), F.lit(BAD_NUMBER)))
    return checked.withColumn("failed_reason", reason)


def rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot become typed rows: topic, partition, offset, reason,
    field (the first failing field, null for decoding rejects) and the raw value."""
    checked = type_failures(decoded)
    return (checked
            .where(F.col("reject_reason").isNotNull() | F.col("failed_reason").isNotNull())
            .select("topic", "partition", "offset",
                    F.coalesce("reject_reason", "failed_reason").alias("reason"),
                    F.col("failed_field").alias("field"),
                    "value"))
