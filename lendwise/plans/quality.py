"""Data-quality checks: key violations, duplicate customers, late events and
authors with conflicting origins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import parsing as P
from lendwise.schemas import CUSTOMER_COLUMNS


def key_report(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Null or repeated key values of one table: table_name, key_value, n_rows.

    Keys are compared as whole numbers after trimming (' 42' equals '42'),
    so text that is not a whole number counts as a null key.
    """
    value = P.whole_number(F.trim(F.col(key).cast("string")))
    counted = (df.select(value.alias("_k")).groupBy("_k")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return (counted.where(F.col("_k").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("_k").cast("string").alias("key_value"), "n_rows"))


def primary_key_report(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key violations of several (name, table, key column) triples."""
    reports = [key_report(name, df, key) for name, df, key in tables]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer numbers held by two or more Kunde rows.

    The rows are first reduced to their distinct versions (all 20 columns,
    nulls equal) with a count, so a group is identical exactly when it has a
    single version; only distinct ids are gathered per customer number.
    """
    versions = (customers.where(F.col("Kundennr").isNotNull())
                .groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    grouped = versions.groupBy("Kundennr").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.array_sort(F.collect_set("ID_Kunde")).alias("ids"))
    return (grouped.where(F.col("n_rows") >= 2)
            .select("Kundennr", "n_rows", F.size("ids").cast("long").alias("n_ids"), "ids",
                    (F.col("_versions") == 1).alias("identical")))


# Offsets per block of the running maximum in late_transactions.
LATE_BLOCK_OFFSETS = 100_000


def late_transactions(transactions: DataFrame, block_offsets: int = LATE_BLOCK_OFFSETS) -> DataFrame:
    """Transactions dated before an event of the same copy that arrived earlier
    in the same partition, with the latest such date and the lag in seconds.

    The running maximum is taken within blocks of offsets and combined with
    the largest date of all earlier blocks of the same (partition, copy); the
    block maxima come from a partial aggregation, so no task holds all
    events of a busy copy.
    """
    key = ["partition", "ID_Exemplar"]
    rows = (transactions.where(F.col("Datum").isNotNull() & F.col("ID_Exemplar").isNotNull())
            .withColumn("_blk", F.floor(F.col("offset") / block_offsets)))
    earlier = (Window.partitionBy(*key, "_blk").orderBy("offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.withColumn("_local", F.max("Datum").over(earlier))
    blocks = rows.groupBy(*key, "_blk").agg(F.max("Datum").alias("_bmax"))
    carried = blocks.select(*key, "_blk", F.max("_bmax").over(
        Window.partitionBy(*key).orderBy("_blk")
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    with_prior = (local.join(carried, [*key, "_blk"])
                  .withColumn("max_prior_datum", F.greatest("_local", "_carry")))
    return (with_prior.where(F.col("max_prior_datum") > F.col("Datum"))
            .select("partition", "offset", "ID_Exemplar", "Datum", "max_prior_datum",
                    F.timestamp_diff("SECOND", F.col("Datum"), F.col("max_prior_datum"))
                    .alias("lag_seconds")))


def author_origin_conflicts(stock_file: DataFrame) -> DataFrame:
    """Authors (exact text) whose stock rows carry two or more origins."""
    rows = stock_file.where(F.col("Autor").isNotNull())
    pairs = rows.groupBy("Autor").agg(
        F.array_sort(F.collect_set("Herkunft")).alias("origins"),
        F.count_distinct("Nr").alias("n_books"))
    return (pairs.where(F.size("origins") >= 2)
            .select("Autor", F.size("origins").cast("long").alias("n_origins"), "origins",
                    "n_books"))


def unknown_references(referring: list[tuple[DataFrame, str, dict[str, str]]], known: dict[str, DataFrame]) -> DataFrame:
    """Values of referring columns that the table referred to lacks: table_name, column_name, missing_id, n_rows.

    ``referring`` lists tables with their names and, per column, the name of the
    table it refers to; ``known`` gives that table's keys as its only column.
    Each table is read once, and its values are counted before they are looked up.
    """
    def counted(df: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(target).alias("_target"),
                                    F.col(c).cast("long").alias("missing_id")) for c, target in columns.items()])
        return (df.select(F.explode(values).alias("_v")).select(F.lit(name).alias("table_name"), "_v.*")
                .where(F.col("missing_id").isNotNull())
                .groupBy("table_name", "column_name", "_target", "missing_id").agg(F.count(F.lit(1)).alias("n_rows")))

    values = reduce(DataFrame.unionByName, [counted(*r) for r in referring])
    keys = reduce(DataFrame.unionByName, [df.toDF("missing_id").select(F.lit(name).alias("_target"), "missing_id")
                                          for name, df in known.items()])
    return values.join(keys, ["_target", "missing_id"], "left_anti").select(
        "table_name", "column_name", "missing_id", "n_rows")
