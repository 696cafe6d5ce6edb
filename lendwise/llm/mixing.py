"""Mixing sources to target weights with a low-discrepancy schedule.

Each source gets a target number of words from its weight, limited by how often
its words may repeat.  The documents of a source are shuffled and cut into
blocks of equal word count.  Points of the golden-ratio sequence, mapped through
the cumulative targets, name the source of every slot of the mix, so that each
stretch of the schedule has the sources in their target shares; the slots of a
source take its blocks in order, starting again when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.columns import WORD, salted_join

#: Weights given to the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 256
_CELLS = 4096


def ranked_totals(rows: DataFrame, group: str, bucket: str, order: list[Column], value: Column) -> DataFrame:
    """Adds ``ahead``: the sum of ``value`` over the group's earlier rows by bucket, then ``order``.

    Buckets are summed before the running totals, so no window holds more than
    one bucket of a group, and a group with most of the rows is spread out.
    ``group`` and ``bucket`` are never null.
    """
    totals = rows.groupBy(group, bucket).agg(F.sum(value).alias("_n"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(totals, [group, bucket]).withColumn("ahead", F.col("_before") + F.col("_within"))
            .drop("_before", "_within"))


def source_targets(sizes: DataFrame, share: float, max_repeats: float, weights: tuple[int, ...]) -> DataFrame:
    """Per source its number, size and target: ``share`` of all words, dealt by weight.

    No target exceeds ``max_repeats`` times the source; the excess goes to the
    other sources by weight.  The sources that reach their limit are those
    with the smallest ratio of limit to weight, so one sorted pass over the
    sources (one row each) finds the level at which the rest share.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), F.col("source"))
    by_ratio = everything.orderBy(F.col("limit") / F.col("weight"), F.col("sid"))
    weight = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("sid", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight[F.col("sid") % len(weights)])
               .withColumn("limit", F.col("source_size") * max_repeats))
    spent = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - spent) / sharing
    # Sources in this order reach their limits until one stays below it; its level is the highest that fits.
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                        .over(everything))
            .select("sid", "source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def _golden_point(slot: Column) -> Column:
    """Fraction of slot / golden ratio; high and low parts apart keep it exact for trillions of slots."""
    ratio = 0.6180339887498949
    high = ratio * 2 ** 20 % 1
    return (F.shiftright(slot, 20) * high + slot.bitwiseAND(F.lit(2 ** 20 - 1)) * ratio) % 1


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Slots of the mix: slot number, source and the rank of the slot within its source."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    upto = Window.partitionBy(F.lit(0)).orderBy("sid")
    shares = sources.where("slots > 0").select("sid", "slots", (F.sum("slots").over(upto) / total).alias("high"))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
    # Slots meet sources by the cell of [0, 1) that both lie in: an equality join with evenly filled keys.
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    points = spark.range(total).select(F.col("id").alias("slot"), _golden_point(F.col("id")).alias("point"))
    named = points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell").where(
        "point >= low AND (point < high)").select("sid", "slot", F.shiftright("slot", 16).alias("stretch"))
    ranked = ranked_totals(named, "sid", "stretch", [F.col("slot")], F.lit(1)).select("sid", "slot", F.col("ahead").alias("rank"))
    # A source can be a few slots short or over at the end of the sequence: the last slots complete it.
    counted = ranked.groupBy("sid").agg(F.count(F.lit(1)).alias("named"))
    missing = sources.join(counted, "sid", "left").withColumn("named", F.coalesce("named", F.lit(0))).where(
        "named < slots").select("sid", F.lit(total).alias("slot"), F.explode(F.sequence("named", F.col("slots") - 1)).alias("rank"))
    return ranked.unionByName(missing)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                share: float = 1.5, max_repeats: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """One row per document and slot of the mix that takes words of it.

    Columns: doc_id, document (a number that tells repeated rows apart), size,
    source_size, target, ``slot`` (position in the mix; null if no slot takes
    the document), ``first_word`` and ``taken`` (words, from 0).  A null text
    has size 0; a null source is a source of its own, sorted last; other
    columns are ignored.  The same rows and seed give the same mix.
    """
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.coalesce(
        F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    blocks = F.ceil(F.col("source_size") / block_words)
    words = F.floor("target")
    sources = (source_targets(sizes, share, max_repeats, weights)
               .withColumn("blocks", blocks).withColumn("words", words)
               .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0))
               .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(
                   (F.col("words") - F.col("rounds") * F.col("source_size")) / block_words))).checkpoint()

    drawn = salted_join(sizes, sources, "source", F.col("doc_id")).withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.shiftrightunsigned("draw", 52))
    order = [F.col("draw"), F.col("doc_id"), F.col("size")]
    placed = ranked_totals(drawn, "sid", "bucket", order, F.col("size")).withColumn(
        "document", F.row_number().over(Window.partitionBy("sid", "bucket").orderBy(*order)) + F.shiftleft(F.col("bucket"), 40))
    start, end = F.col("ahead"), F.col("ahead") + F.col("size")
    first = F.floor(start / block_words)
    pieces = placed.withColumn("block", F.explode(F.when(
        F.col("size") > 0, F.sequence(first, F.floor((end - 1) / block_words))).otherwise(F.array(F.lit(-1).cast("long")))))
    begin = F.greatest(start, F.col("block") * block_words)
    pieces = pieces.select(
        "doc_id", "document", "sid", "size", "source_size", "target", "block",
        (begin - start).alias("first_word"), (begin - F.col("block") * block_words).alias("offset"),
        (F.least(end, (F.col("block") + 1) * block_words) - begin).alias("length"))

    # What a slot's block may give before the source's target is reached.
    slots = _schedule(sources.select("sid", "slots"), block_words).join(
        sources.select("sid", "slots", "blocks", "words", "source_size"), "sid").where("rank < slots").select(
        "sid", "slot", (F.col("rank") % F.col("blocks")).alias("block"),
        (F.col("words") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size")
         - (F.col("rank") % F.col("blocks")) * block_words).alias("room"))
    taken = F.greatest(F.least(F.col("length"), F.col("room") - F.col("offset")), F.lit(0))
    return pieces.join(slots, ["sid", "block"], "left").select(
        "doc_id", "document", "sid", "size", "source_size", "target", "slot", "first_word",
        F.when(F.col("slot").isNull(), 0).otherwise(taken).cast("long").alias("taken"))


def words_taken(mix: DataFrame) -> DataFrame:
    """One row per document of a mix: how many of its words the mix takes, repeats counted."""
    return mix.groupBy("sid", "document", "doc_id", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken")).drop("sid", "document")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix uses them: a document taken twice is there twice, one not taken is not there.

    The document at which a source reaches its target is kept whole.
    """
    copies = words_taken(mix_sources(docs, **options)).where("taken > 0").groupBy(
        F.col("doc_id").alias("_id")).agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    again = F.explode(F.array_repeat(F.lit(0), F.col("_copies")))
    return docs.join(copies, F.col(options.get("id_col", "doc_id")).eqNullSafe(copies["_id"])).select(
        *[docs[c] for c in docs.columns], again.alias("_copy")).drop("_copy")
