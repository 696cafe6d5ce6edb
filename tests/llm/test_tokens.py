"""Encoding, decoding and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lendwise.llm import byte_bpe, queries, token_files
from lendwise.llm.stretches import Remembered, StretchEncoder, stretches
from lendwise.session import run_folder

PARTS = ["a", "The", " ", " ", "  ", "\n", "\r\n", "'s", "!", ",", "é", "\x1c", "\x85", " ", "　", "12", "٣", "中文",
         "\U0001F600", "<|endoftext|>", "'", "\t", "_", "straße"]


def _json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_the_libraries():
    ranks = byte_bpe.read_ranks()
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_str(_json())
    tokenizer.encode_special_tokens = True
    own = StretchEncoder(byte_bpe.stretch_ids(ranks))
    cached = StretchEncoder(token_files.stretch_ids(_json()), remembered=9000)
    draw = random.Random(3)
    for text in ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(4000)] + ["xy" * 20000, "a b  " * 300000]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == theirs.encode_ordinary(text)
        if len(text) < 1000:
            assert np.frombuffer(cached.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_decoding_gives_the_text_back(corpus, rows):
    ranks = byte_bpe.read_ranks()
    found = byte_bpe.decode(byte_bpe.encode(corpus, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["content"]).decode() for r in found} == {r[0]: r[1] or "" for r in rows}


def test_numbers_survive_packing():
    draw = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        numbers = (draw.integers(0, 1 << 32, n, dtype=np.uint64) >> draw.integers(0, 32, n).astype(np.uint64)).astype(np.uint32)
        control, data = token_files.pack(numbers)
        assert len(control) == -(-n // 4)
        assert np.array_equal(token_files.unpack(control, data, n), numbers)


def test_texts_are_packed_together():
    draw = np.random.default_rng(2)
    for sizes in ([0], [0, 0], [3, 0, 4, 5, 0, 1000, 1]):
        texts = [(1 << draw.integers(0, 32, n)).astype(np.uint32) for n in sizes]
        control, data = token_files.pack_texts(texts)
        assert [*zip(control, data)] == [*map(token_files.pack, texts)]
        numbers, starts = token_files.unpack_texts(control, data, sizes)
        assert all(np.array_equal(numbers[at:at + len(text)], text) for at, text in zip(starts, texts))


def test_new_stretches_are_encoded_together_and_once():
    asked = []
    known = Remembered(lambda new: [asked.append(new), *map(str.upper, new)][1:], limit=2000)
    long = "x" * 100
    assert known.of(["a", "b", "a", long]) == ["A", "B", "A", long.upper()]
    assert known.of(["b", "c", long]) == ["B", "C", long.upper()]
    assert asked == [["a", "b", long], ["c", long]]
    for k in range(100):
        assert known.of([f"w{k}", "a"]) == [f"W{k}", "A"]
    assert len(known) + len(known.older) < 20 and sum("a" in new for new in asked) == 1


def test_known_stretches_are_looked_up_once():
    class Counted(Remembered):
        looked_up = 0

        def __contains__(self, stretch):
            Counted.looked_up += 1
            return super().__contains__(stretch)

        def __getitem__(self, stretch):
            Counted.looked_up += 1
            return super().__getitem__(stretch)

    known = Counted(lambda new: map(str.upper, new))
    known.of(["a", "b"])
    Counted.looked_up = 0
    assert known.of(["b", "a", "b"]) == ["B", "A", "B"] and Counted.looked_up == 3


def test_new_stretches_fill_their_places_without_a_second_lookup():
    class Counted(Remembered):
        looked_up = 0

        def __getitem__(self, stretch):
            Counted.looked_up += 1
            return super().__getitem__(stretch)

    known = Counted(lambda new: map(str.upper, new))
    known.of(["a", "b"])
    Counted.looked_up = 0
    assert known.of(["c", "a", "d", "c", "b"]) == ["C", "A", "D", "C", "B"] and Counted.looked_up == 5


def test_accented_words_are_cut_from_punctuation():
    """So that a word is encoded once, whatever follows it."""
    assert [*stretches("Été, déjà. naïve文 x")] == [["Été", ",", " déjà", ".", " naïve文", " x"]]


def test_token_files_hold_all_ids_in_order(spark, corpus, rows):
    tokenizer = Tokenizer.from_str(_json())
    tokenizer.encode_special_tokens = True
    folder = run_folder(spark, "test-tokens")
    token_files.write_tokens(token_files.tokenize(corpus, _json()), folder)
    found = {r["doc_id"]: r for r in token_files.read_tokens(spark, folder).collect()}
    start = 0
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = found[doc_id]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_stored_tokens_take_little_space(spark, tmp_path, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 9))) for _ in range(20000)]  # made up for this test
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = [(k, " ".join(draw.choices(words, weights, k=2000))) for k in range(200)]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "run_folder", lambda *_: f"{tmp_path}/tokens")
    n_tokens = sum(row["n_tokens"] for row in queries.token_file_index(spark, str(tmp_path)).collect())
    stored = {part: sum(file.stat().st_size for file in (tmp_path / "tokens" / part).glob("*.parquet"))
              for part in ("staged", "corpus/documents")}
    assert stored["staged"] < 1.5 * n_tokens and stored["corpus/documents"] < 0.95 * n_tokens
