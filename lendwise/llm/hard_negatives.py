"""Hard negatives: rows of other labels that are almost as close to an anchor as its positives.

Anchors are scored against all rows, block by block.  Of each block only rows
that can be in the result leave a task: an anchor's closest rows of its own
label, and, when its positives are known, the closest rows of other labels below
each positive.  They are shuffled by anchor and sorted by descending score, then
id.  A reader goes through them once: a positive opens a window, and the rows of
other labels that follow belong to all windows open at that point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import run_folder

#: Bytes of the anchors that are scored in one pass over the rows.
PASS_BYTES = 1 << 26
#: Scores are exact below this number, which no embedding comes near; larger ones count as it.
MOST = 1 << 50
_NO_ROW = -4 * MOST
#: Rows that are scored together; their places must fit beside a score.
_BLOCK = 2048


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.zeros((len(sizes), sizes.max(initial=0)))
    values[np.arange(values.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(float))
    return values


@dataclass
class Anchors:
    """The anchors of one pass; ``windows`` has the scores of each one's positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: np.ndarray | None = None


class _Best:
    """Each anchor's first ``n`` rows so far, by descending score, then id: scores, ids and places in the task."""

    def __init__(self, anchors: int, n: int):
        self.found = np.full((3, anchors, n), _NO_ROW)

    def add(self, some: slice, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, place: np.ndarray) -> None:
        """``ids`` ascend, so rows with equal scores are told apart by their number."""
        n, rows = self.found.shape[2], len(ids)
        keys = np.where(wanted, scores * _BLOCK + np.arange(rows - 1, -1, -1), _NO_ROW * _BLOCK)
        keys = np.partition(keys, rows - n, axis=1)[:, -n:] if rows > n else keys
        row = rows - 1 - keys % _BLOCK
        new = np.where(keys > _NO_ROW * _BLOCK, [keys // _BLOCK, ids[row % rows], place[row % rows]], _NO_ROW)
        both = np.concatenate([self.found[:, some], new], axis=2)
        order = np.lexsort((both[1], -both[0]), axis=1)[:, :n]
        self.found[:, some] = np.take_along_axis(both, order[None], 2)


def _scan(anchors: Anchors, scale: int, n: int, percent: int):
    """Per task, each anchor's first ``n`` rows of its label or, with windows, of other labels in each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, start = len(anchors.ids), 0
        slots = 1 if anchors.windows is None else anchors.windows.shape[1]
        best = [_Best(count, n) for _ in range(slots)]
        for rows in (batch.slice(at, _BLOCK) for batch in batches for at in range(0, len(batch), _BLOCK)):
            ids = rows.column("row_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, labels, place = ids[order], rows.column("label").to_numpy()[order], start + order
            vectors = _matrix(rows.column("vector"), scale)[order]
            width, start = min(vectors.shape[1], anchors.vectors.shape[1]), start + len(ids)
            for some in (slice(a, a + _BLOCK // 4) for a in range(0, count, _BLOCK // 4)):
                scores = np.clip(anchors.vectors[some, :width] @ vectors[:, :width].T, -MOST, MOST).astype(np.int64)
                same = anchors.labels[some, None] == labels
                for k in range(slots):
                    if anchors.windows is None:
                        wanted = same & (anchors.ids[some, None] != ids)
                    else:
                        top = anchors.windows[some, k, None]
                        wanted = ~same & (scores <= top) & (percent * top <= 100 * scores)
                    if wanted.any():
                        best[k].add(some, scores, wanted, ids, place)
        found = np.concatenate([x.found for x in best], axis=2)
        anchor, slot = np.nonzero(found[0] > _NO_ROW)
        # A row can lie in several windows of an anchor.
        _, first = np.unique(np.stack([anchor, found[2, anchor, slot]]), axis=1, return_index=True)
        anchor, slot = anchor[first], slot[first]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, *found[:2, anchor, slot])], ["anchor", "score", "row_id"])
    return run


def _read_through(anchors: Anchors, n: int, percent: int):
    """Rows sorted by anchor, descending score, positives first, and id: the negatives of each positive."""
    names = [c.split()[0] for c in _MINED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = -1, []
        for batch in batches:
            mined = []
            for anchor, score, negative, row_id in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([row_id, score, 0])
                    continue
                windows = [x for x in windows if x[2] < n and percent * x[1] <= 100 * score]
                for window in windows:
                    window[2] += 1
                    mined.append((int(anchors.ids[anchor]), window[0], window[2], row_id, window[1], score))
            columns = zip(*mined) if mined else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(names, columns)], names)
    return run


_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5,
                        percent: int = 80, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its ``positives`` closest rows.

    Scores are inner products of vectors whose components are multiplied by
    ``scale`` and rounded down.  A negative has at most its positive's score, and
    at least ``percent`` of it.  Higher scores come first, then smaller ids.

    Rows lacking an id, a label, a vector or a finite component take no part.
    A shorter vector counts as ending in zeros.  An anchor that is repeated
    with the same label and vector counts once as an anchor, and is never its
    own positive; other repeated rows are rows of their own.  An anchor without
    positives or negatives has no result.  Other columns are ignored.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("row_id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("_anchor"))
    chosen = valid.where("_anchor").drop("_anchor").distinct()
    others = valid.drop("_anchor")
    passes = 1 + (chosen.agg(F.sum(F.size("vector") * 8)).first()[0] or 0) // pass_bytes
    for k in range(passes):
        # A pass holds a bounded part of the anchors, and the scores of their positives.
        table = chosen.where(F.pmod(F.xxhash64("row_id", "label", "vector"), F.lit(passes)) == k).toArrow().combine_chunks()
        vectors = _matrix(table["vector"].chunk(0), scale) if len(table) else np.zeros((0, 0))
        anchors = Anchors(table["row_id"].to_numpy(), table["label"].to_numpy(), vectors)
        order = Window.partitionBy("anchor").orderBy(F.desc("score"), "row_id")
        others.mapInArrow(_scan(anchors, scale, positives, percent), "anchor long, score long, row_id long").withColumn(
            "place", F.row_number().over(order) - 1).where(F.col("place") < positives).write.parquet(f"{folder}/positives-{k}")
        found = spark.read.parquet(f"{folder}/positives-{k}")
        known = found.select("anchor", "place", "score").toArrow()
        windows = np.full((len(anchors.ids), positives), _NO_ROW)
        windows[known["anchor"].to_numpy(), known["place"].to_numpy()] = known["score"].to_numpy()
        near = others.mapInArrow(_scan(replace(anchors, windows=windows), scale, negatives, percent),
                                 "anchor long, score long, row_id long")
        keyed = found.select("anchor", "score", F.lit(False).alias("negative"), "row_id").union(
            near.select("anchor", "score", F.lit(True), "row_id"))
        keyed.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "row_id").mapInArrow(
            _read_through(anchors, negatives, percent), _MINED).write.mode("append").parquet(f"{folder}/mined")
    return spark.read.parquet(f"{folder}/mined")
