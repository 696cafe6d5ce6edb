"""Scores for reviews that were sent without one, learned from the scored reviews.

A word speaks for the scores whose reviews hold it more often than others do.
The evidence of a review's words is weighed against how common each score is,
and the median of the likely scores is the estimate.  How much the words count
is found by estimating each scored review from all the others: where texts tell
nothing, they count nothing, and the median of all scores remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.relational import broadcast_if_small
from lendwise.sources.warehouse import Warehouse

SCORES = range(1, 11)
#: Texts that stand for a missing review.
NO_REVIEW = ["", "None", "nan", "NaN"]
#: Reviews of average scores that each word is given besides its own; the best number is used.
SMOOTHING = [1.0, 10.0]
#: How much the evidence of words counts; the best weight is used.
WEIGHTS = [0.0, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0]
#: Word tables up to this many rows are broadcast.
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    """A text's distinct words in lower case, with and without the punctuation around them."""
    low = F.lower(text)
    return F.array_remove(F.array_union(F.split(low, r"\s+"), F.split(low, r"[^\p{L}\p{N}]+")), "")


def _evidence(texts: DataFrame, shares: list[float]) -> DataFrame:
    """Rows (text, score, e0, e1, ...): per entry of ``SMOOTHING``, how the words speak for each score.

    A scored text does not speak for itself.
    """
    words = texts.select("text", "score", "n", F.explode(_words(F.col("text"))).alias("word"))
    held = words.where(F.col("score").isNotNull()).groupBy("word").agg(
        *[F.sum(F.when(F.col("score") == s, F.col("n")).otherwise(0)).alias(f"n{s}") for s in SCORES], F.sum("n").alias("met"))
    own = lambda s: F.when(F.col("score") == s, 1).otherwise(0)
    others = F.col("met") - F.when(F.col("score").isNotNull(), 1).otherwise(0)

    def speaks(s: int, share: float, smoothing: float) -> Column:
        if not share:
            return F.lit(-1e9)
        return F.sum(F.log((F.col(f"n{s}") - own(s) + smoothing * share) / ((others + smoothing) * share)))

    return words.join(broadcast_if_small(held, BROADCAST_ROWS), "word").groupBy("text", "score").agg(*[
        F.array(*[speaks(s, share, smoothing) for s, share in zip(SCORES, shares)]).alias(f"e{k}")
        for k, smoothing in enumerate(SMOOTHING)])


def _estimated(rows: DataFrame, evidence: Column, weight: Column, shares: list[float]) -> DataFrame:
    """Adds ``estimate``: the median of the scores, each as likely as its share and the evidence make it."""
    likely = F.zip_with(F.array(*map(F.lit, shares)), evidence, lambda share, e: share * F.exp(weight * (e - F.array_max(evidence))))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    below = F.filter(F.array(*map(F.lit, SCORES)), lambda s: total(F.slice("_likely", F.lit(1), s)) < total(F.col("_likely")) / 2)
    return rows.withColumn("_likely", likely).withColumn("estimate", (F.size(below) + SCORES[0]).cast("double"))


def estimate_scores(wh: Warehouse, ratings: DataFrame) -> DataFrame:
    """Rows (partition, offset, ID_Kunde, ID_Buch, Wertung_geschaetzt): one per rating with a review but no score.

    ``ratings`` are cleaned ratings.  Scores beyond 1 to 10 count as the nearest
    of these.  Without any scored review the estimates are null.
    """
    reviewed = ratings.where(F.col("Rezension").isNotNull() & ~F.col("Rezension").isin(NO_REVIEW))
    # Equal reviews are counted first, so a text sent a million times is one row from here on.
    score = F.when(F.col("Wertung").isNotNull(), F.least(F.greatest("Wertung", F.lit(SCORES[0])), F.lit(SCORES[-1])))
    texts = wh.replace(reviewed.groupBy(F.col("Rezension").alias("text"), score.alias("score")).agg(
        F.count(F.lit(1)).alias("n")), "_reviews")
    counts = {r["score"]: r["n"] for r in texts.where("score is not null").groupBy("score").agg(F.sum("n").alias("n")).collect()}
    wanted = reviewed.where(F.col("Wertung").isNull()).select("partition", "offset", "ID_Kunde", "ID_Buch", "Rezension")
    if not counts:
        return wanted.drop("Rezension").withColumn("Wertung_geschaetzt", F.lit(None).cast("double"))
    shares = [counts.get(s, 0) / sum(counts.values()) for s in SCORES]

    found = wh.replace(_evidence(texts, shares), "_evidence")
    silent = F.array(*[F.lit(0.0 if share else -1e9) for share in shares])
    judged = texts.join(found.withColumnRenamed("text", "_text").withColumnRenamed("score", "_score"), (
        F.col("text") == F.col("_text")) & F.col("score").eqNullSafe(F.col("_score")), "left").select(
        "text", "score", "n", *[F.coalesce(f"e{k}", silent).alias(f"e{k}") for k in range(len(SMOOTHING))])

    ways = F.explode(F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(k).alias("k")) for w in WEIGHTS for k in range(len(SMOOTHING))]))
    tried = judged.where("score is not null").withColumn("way", ways).withColumn(
        "_e", F.array(*[f"e{k}" for k in range(len(SMOOTHING))])[F.col("way.k")])
    best = _estimated(tried, F.col("_e"), F.col("way.weight"), shares).groupBy("way").agg(
        F.sum(F.col("n") * F.abs(F.col("estimate") - F.col("score"))).alias("error")).orderBy("error", "way").first()["way"]
    scores = _estimated(judged.where("score is null"), F.col(f"e{best['k']}"), F.lit(best["weight"]), shares).select(
        F.col("text").alias("Rezension"), F.col("estimate").alias("Wertung_geschaetzt"))
    return wanted.join(scores, "Rezension").drop("Rezension")
