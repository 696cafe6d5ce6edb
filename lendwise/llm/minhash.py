"""Near duplicates by the shared word shingles of documents.

One hash function orders all shingles.  A document's sketch is the smallest
hashes of its shingle set, so the sketches of two similar documents share most
values.  Each sketch puts its document into the lists of its rarest values
only: the values that most documents hold would make the longest lists, and
similar documents meet without them.

Documents of a short list are paired, and the union of two sketches estimates
how similar they are; pairs that may reach the limit are checked on their full
sets.  The documents of a long list are compared where they lie, in pieces of
bounded size, and only links that join what was apart leave a task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from lendwise.llm import words as w
from lendwise.llm.components import smallest_reachable
from lendwise.session import run_folder

SHINGLE = 2
PERCENT = 80
#: Values of a sketch.
SKETCH = 32
#: Two sketches of documents at the limit share less than this part of their values once in a hundred million cases.
LEAST_SHARED = 0.3
#: Documents of a list that are paired; longer lists are compared in pieces.
SHORT_LIST = 32
#: Up to so many sets with candidates, their names are broadcast (about 70 MB); beyond, texts are shuffled to meet them.
BROADCAST_ROWS = 1_000_000
#: Shingles of one piece.
PIECE = 1 << 19


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for _, _, data, offsets in w.chunks(texts):
        starts, hashes = w.split_words(w.LOWER[data], offsets).shingles(shingle)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield hashes[a:b]


def packed(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash.  Of 280 million pairs of sets of 1,000 shingles, one has different shingles that look equal."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The hashes that were packed, with zeros for what was left out."""
    hashes = np.zeros((len(data) // 6, 8), np.uint8)
    hashes[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return hashes.view(np.uint64).ravel()


def _sets(docs: DataFrame, shingle: int, kept: int | None) -> DataFrame:
    """``docs`` with (node, size, hashes) instead of ``text``: ``node`` names a set, ``hashes`` are its ``kept`` smallest (None: all, packed)."""
    others = docs.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(xxhash.xxh3_128_digest(s.tobytes()), len(s), s[:kept].tobytes() if kept else packed(s))
                     for s in shingle_sets(batch.column(0), shingle)]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.binary())))],
                [*batch.schema.names[1:], "node", "size", "hashes"])

    return docs.select("text", *others.columns).mapInArrow(
        run, StructType([*others.schema, *StructType.fromDDL("node binary, size long, hashes binary")]))


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (entry, size, band, hashes) as one row for each hash of each band."""
    for batch in batches:
        sketches = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("hashes")]
        row = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([*sketches, np.empty(0, np.int64)])), *(batch.column(c).take(pa.array(row)) for c in ("entry", "size", "band"))],
            ["value", "entry", "size", "band"])


def rounded(hashes: np.ndarray) -> np.ndarray:
    """Each hash in 16 bits, by its size and its ten leading digits, so larger hashes never get smaller numbers."""
    return np.maximum((hashes.astype(np.float32).view(np.uint32) >> 13).astype(np.int64) - (128 << 10), 0).astype(np.uint16)


@F.pandas_udf(BinaryType())
def _rounded(hashes: pd.Series) -> pd.Series:
    """Rounded hashes are enough to estimate by and take a quarter of the room."""
    return hashes.map(lambda x: rounded(np.frombuffer(x, np.uint64)).tobytes())


def _maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each list whose sketches say that they may reach the limit."""
    for batch in batches:
        pairs = []
        for members in batch.column("members").to_pylist():
            members = [(m["number"], len(m["rough"]) // 2, np.unique(np.frombuffer(m["rough"], np.uint16)).tolist()) for m in members]
            members = sorted((number, values, set(values), values[-1] if n == SKETCH else 1 << 32) for number, n, values in members)
            for k, (a, some, held, top) in enumerate(members):
                for b, others, held_too, top_too in members[k + 1:]:
                    # Up to the smaller of both last values, the two sketches hold all of the union.
                    end, both = min(top, top_too), len(held & held_too)
                    if both >= LEAST_SHARED * (bisect_right(some, end) + bisect_right(others, end) - both):
                        pairs.append((a, b))
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirmed(percent: int):
    """The pairs whose full sets reach the limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_set"), batch.column("b_set")):
                a, b = unpacked(a.as_py()), unpacked(b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all that any such links would join."""
    size = np.array([len(s) for s in sets])
    values, held = np.unique(np.concatenate(sets), return_inverse=True)
    starts, group, links = np.cumsum(size) - size, np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        others = k + 1 + np.flatnonzero(group[k + 1:] != group[k])
        others = others[100 * np.minimum(size[others], size[k]) >= percent * np.maximum(size[others], size[k])]
        if not len(others):
            continue
        mine = np.zeros(len(values), np.int64)
        mine[held[starts[k]:starts[k] + size[k]]] = 1
        ends = np.cumsum(size[others])
        theirs = held[np.repeat(starts[others] - ends + size[others], size[others]) + np.arange(ends[-1])]
        both = np.add.reduceat(mine[theirs], ends - size[others])
        for other in others[100 * both >= percent * (size[others] + size[k] - both)].tolist():
            if group[other] != group[k]:
                links.append((k, other))
                group[group == group[other]] = group[k]
    return links


def _piece_links(percent: int):
    def run(piece: pa.Table) -> pa.Table:
        numbers = piece["number"].to_pylist()
        links = links_within([unpacked(x) for x in piece["hashes"].to_pylist()], percent)
        return pa.table({c: pa.array([numbers[link[k]] for link in links], pa.int64()) for k, c in enumerate("ab")})
    return run


def _rare_values(nodes: DataFrame, percent: int) -> DataFrame:
    """Rows (value, number, size): the lists that each set enters.

    Similar documents have similar sizes, so each value has a list for every band
    of sizes, and a document near the end of its band enters the next one too.  Of
    a sketch's values, those that fewest documents of the band hold are taken; two
    sketches that share ``LEAST_SHARED`` of their values share one of these.
    """
    ratio = 100 / percent
    band = lambda size: F.floor(F.log(size) / (2 * math.log(max(ratio, 1.1)))).cast("int")
    bands = F.array_distinct(F.array(band(F.col("size")), band(F.col("size") * (ratio + 1e-6))))
    entries = nodes.select("number", "size", "hashes", F.posexplode(bands).alias("which", "band")).select(
        (F.col("number") * 2 + F.col("which")).alias("entry"), F.col("size").cast("int"), "band", "hashes")
    held = entries.mapInArrow(_values, "value long, entry long, size int, band int").select(
        F.xxhash64("value", "band").alias("value"), "entry", "size")
    common = held.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_entry = Window.partitionBy("entry")
    left_out = F.floor(F.least("size", F.lit(SKETCH)) * LEAST_SHARED)
    return held.join(common, "value").select(
        "value", "entry", "size", F.row_number().over(of_entry.orderBy("n", "value")).alias("rank"),
        (F.count(F.lit(1)).over(of_entry) - left_out).alias("last")).where("rank <= last").select(
        "value", F.shiftright("entry", 1).alias("number"), "size")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    percent: int = PERCENT, short_list: int = SHORT_LIST, piece: int = PIECE) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) per row of ``docs``.

    Documents are linked if the shingles that both have are ``percent`` of
    those that either has; ``component_id`` is the smallest id that links lead
    to, and ``kept`` tells the rows with that id.  Words are in lower case (A-Z).  A text of fewer words than a shingle
    is one shingle.  A null text, or one without words, is linked with nothing.
    A null id is never a ``component_id`` unless all ids of the component are
    null.  Repeated rows stay repeated, other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    marks = stored(_sets(texts, shingle, SKETCH), "sketches")
    # From here on a number stands for each set: it takes less room in a shuffle than the set's name.
    nodes = stored(marks.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min("key").alias("key"), F.first("size").alias("size"), F.first("hashes").alias("hashes")).withColumn(
        "number", F.monotonically_increasing_id()), "nodes")
    rare = stored(_rare_values(nodes, percent), "rare-values")
    lists = rare.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")).where("n > 1")

    members = rare.join(lists.where(F.col("n") <= short_list), "value").join(
        nodes.select("number", _rounded("hashes").alias("rough")), "number")
    pairs = stored(members.groupBy("value").agg(F.collect_list(F.struct("number", "rough")).alias("members")).mapInArrow(
        _maybe_similar, "a long, b long").distinct(), "pairs")
    # Members of a long list are dealt to pieces, and every two pieces meet in a task of their own.
    pieces, own = F.ceil(F.col("total") / piece), F.pmod(F.xxhash64("number"), F.col("pieces"))
    long_lists = stored(rare.join(lists.where(F.col("n") > short_list), "value").withColumn("pieces", pieces).withColumn(
        "own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).select(
        "value", (F.least("own", "other") * F.col("pieces") + F.greatest("own", "other")).alias("cell"), "number"), "long-lists")

    # Full sets are made again, for the documents that need them: a text takes less room than its set.
    wanted = pairs.select(F.col("a").alias("number")).union(pairs.select("b")).union(long_lists.select("number")).distinct()
    chosen = stored(nodes.join(wanted, "number").select("key", "number", F.col("node").alias("_node")), "chosen")
    few = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen
    sets = stored(_sets(texts.join(few, "key"), shingle, None).where("node = _node").select("number", "hashes"), "sets")
    if not sets.groupBy("number").count().where("count > 1").isEmpty():  # rows that share id and text
        sets = sets.dropDuplicates(["number"])

    near = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b").mapInArrow(
        _confirmed(percent), "a long, b long")
    dense = long_lists.join(sets, "number").groupBy("value", "cell").applyInArrow(_piece_links(percent), "a long, b long")
    joined = smallest_reachable(near.unionByName(dense))
    named = nodes.join(joined, nodes["number"] == joined["node"], "left").select(
        nodes["node"].alias("_node"), "least", F.coalesce("component", "number").alias("component"))
    owners = named.groupBy(F.col("component").alias("_component")).agg(F.min("least").alias("_owner"))
    owned = named.join(owners, named["component"] == owners["_component"]).select("_node", "_owner")
    component = F.when(F.col("size") > 0, F.col("_owner")).otherwise(F.col("doc_id"))
    return marks.join(owned, marks["node"] == owned["_node"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))
