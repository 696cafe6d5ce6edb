"""A tokenised corpus as compact files.

Ids are replaced by their rank among the corpus's tokens, the most frequent
first, so most of them fit one byte.  A document's ranks are written with one
to four bytes each, without gaps; their lengths, two bits each, stand apart in
control bytes.  A reader looks the lengths up in a table and gathers all ranks
of a document at once.  Files are Parquet, in ascending order of document ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.stretches import few_rows, is_word, kept_encoder, packed_ids

#: How byte-level tokenizers write the bytes: printed Latin-1 characters as they are, the others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
WRITTEN = {byte: 0x100 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTED)}

#: Byte lengths of the four numbers that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[:len(numbers)] = extra
    control = fours[::4] | fours[1::4] << 2 | fours[2::4] << 4 | fours[3::4] << 6
    ends = np.cumsum(extra, dtype=np.int64) + np.arange(1, len(numbers) + 1)
    data, starts = np.empty(ends[-1] if len(ends) else 0, np.uint8), ends - extra - 1
    data[starts] = numbers.astype(np.uint8)
    for k in range(1, 4):
        longer = np.flatnonzero(extra >= k)
        data[starts[longer] + k] = (numbers[longer] >> np.uint32(8 * k)).astype(np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` made these bytes of."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    raw, starts = np.frombuffer(data, np.uint8), np.cumsum(lengths, dtype=np.int64) - lengths
    numbers = raw[starts].astype("<u4")
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        numbers[longer] |= raw[starts[longer] + k].astype("<u4") << np.uint32(8 * k)
    return numbers


def pack_texts(texts: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each text's numbers, packed all at once."""
    sizes = np.array([*map(len, texts)], np.int64)
    ends = np.cumsum(-(-sizes // 4) * 4)  # each text starts with a control byte of its own
    starts = np.concatenate([[0], ends[:-1]])
    numbers = np.zeros(ends[-1], np.uint32)
    for at, text in zip(starts.tolist(), texts):
        numbers[at:at + len(text)] = text
    control, data = pack(numbers)
    data_ends = np.concatenate([[0], np.cumsum(LENGTHS[np.frombuffer(control, np.uint8)], dtype=np.int64)])
    cut = lambda whole, a, b: [whole[i:j] for i, j in zip(a.tolist(), b.tolist())]
    return cut(control, starts // 4, ends // 4), cut(data, data_ends[starts], data_ends[starts + sizes])


def unpack_texts(control: list[bytes], data: list[bytes], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of texts that ``pack_texts`` has packed, with fillers between the texts, and where each text starts."""
    filled = b"".join([x + bytes(-n % 4) for x, n in zip(data, sizes)])
    ends = np.cumsum([4 * len(x) for x in control])
    return unpack(b"".join(control), filled, int(ends[-1])), np.concatenate([[0], ends[:-1]])


def stretch_ids(tokenizer_json: str) -> Callable[[list[str]], Iterator[list[int]]]:
    """Gives the token ids of each stretch of a list by the tokenizers library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    merge, space = tokenizer.model.tokenize, chr(WRITTEN[0x20])

    def ids(stretch: str) -> list[int]:
        if is_word(stretch):
            # Of an ASCII word, only the space is written differently.
            written = stretch.replace(" ", space) if stretch.isascii() else stretch.encode().decode("latin-1").translate(WRITTEN)
            return [token.id for token in merge(written)]
        return tokenizer.encode(stretch, add_special_tokens=False).ids

    return lambda new: map(ids, new)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row (doc_id, ids) per row of ``docs``: packed ids, ``end_id`` last.

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file without a
    prefix space.  A null text counts as empty, repeated rows stay repeated,
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer_json, lambda: stretch_ids(tokenizer_json))
        return packed_ids(batches, encoder, np.array([end_id], "<u4").tobytes())

    return docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        run, "doc_id long, ids binary")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=len(counts))
        found[:len(counts)] += counts
        counts = found
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Writes rows (doc_id, ids) to ``path``; ``tokens`` is read several times, so it should be a stored table.

    The ids by rank go to ``path``/ranks, the documents to ``path``/documents.
    Only the vocabulary, one row per token, passes through Spark's driver.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_frequencies, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    # Ranges are found from the ids alone: repartitionByRange would pack every document twice, once to sample it.
    n = tokens.rdd.getNumPartitions()
    found = tokens.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5])).head()[0]
    bounds, least = np.array(found or [], np.int64), np.iinfo(np.int64).min

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            target = np.searchsorted(bounds, batch.column("doc_id").fill_null(least).to_numpy()).astype(np.int32)
            texts = [ranks[np.frombuffer(ids, "<u4")] for ids in batch.column("ids").to_pylist()]
            control, data = pack_texts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(control, pa.binary()),
                 pa.array(data, pa.binary()), pa.array(target)], ["doc_id", "n_tokens", "control", "data", "target"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = start + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = ends - batch.column("n_tokens").to_numpy()
            start = int(ends[-1]) if len(ends) else start
            yield batch.append_column("part", pa.array(np.full(len(ends), part, np.int32))).append_column("start", pa.array(starts))

    # Packed ids are a third of the size, so documents are packed before they are put in order.
    columns = "doc_id long, n_tokens long, control binary, data binary"
    ordered = tokens.mapInArrow(packed, f"{columns}, target int").repartitionById(len(bounds) + 1, "target").drop("target")
    ordered.sortWithinPartitions("doc_id", "control", "data").mapInArrow(
        placed, f"{columns}, part int, start long").write.option("compression", "zstd").parquet(f"{path}/documents")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of a written corpus; ``start`` counts the ids of all documents before."""
    by_rank = np.array([row["id"] for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            control, data, sizes = (batch.column(c).to_pylist() for c in ("control", "data", "n_tokens"))
            numbers, starts = unpack_texts(control, data, sizes)
            found = by_rank[numbers].tobytes()
            ids = [found[4 * at:4 * (at + n)] for at, n in zip(starts.tolist(), sizes)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")),
                                              pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition: small enough for one window and a broadcast.
    offsets = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
