"""Token alignment against a plain version that looks at whole texts."""

from __future__ import annotations

import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from lendwise.llm import alignment
from lendwise.llm.token_files import WRITTEN

PARTS = ["a", "The", " ", " ", "  ", "   ", "\n", "\r\n", "\r", "'s", "!", ",", ");", "é", "\x1c", "\x85", "　", "12", "中文",
         "\U0001F600", "<s>", "<|endoftext|>", "\t", "_", "straße", "word", "x,"]


def _ends(tokens: list[bytes]) -> list[int]:
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return ends


def _plain(texts: list[str | None]) -> list[tuple]:
    tokenizer_json, model = alignment.read_tokenizers()
    first = Tokenizer.from_str(tokenizer_json)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    written = {c: byte for byte, c in WRITTEN.items()}
    a_bytes = lambda i: bytes(written.get(ord(c), ord(c)) for c in first.id_to_token(i))
    b_bytes = lambda i: (bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                         else second.id_to_piece(i).replace("\u2581", " ").encode())
    found, holding = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [a_bytes(i) for i in a], [b_bytes(i) for i in b]
        if not text or any(b"".join(x) != (" " + text).encode() for x in parts):
            found.append(None)
            continue
        a_ends, b_ends = map(_ends, parts)
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if a_ends[i] < b_ends[j + 1] and b_ends[j] < a_ends[i + 1]]
        cuts = sorted(set(a_ends) & set(b_ends))
        ids = lambda ids, ends, lo, hi: ",".join(str(x) for x, e in zip(ids, ends[1:]) if lo < e <= hi)
        groups = ";".join(f"{ids(a, a_ends, lo, hi)}|{ids(b, b_ends, lo, hi)}" for lo, hi in zip(cuts, cuts[1:]))
        found.append((len(a), len(b), len(cuts) - 1, links, groups))
        holding.update(set(links))
    most = {}
    for (a, _), n in holding.items():
        most[a] = max(n, most.get(a, 0))
    return [(0, 0, 0, 0, 0, 0, "") if x is None else (*x[:3], len(x[3]), sum(holding[p] == most[p[0]] for p in x[3]),
                                                      sum(holding[p] for p in x[3]), x[4]) for x in found]


def test_alignment_equals_that_of_whole_texts(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", " ", "it\u2581changes", "nul \x00 byte", "ab" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = dict(enumerate(_plain(texts)))
    for sizes in ({}, {"block_links": 2000, "part_pairs": 300}):  # the small sizes give many blocks and runs
        found = alignment.align_tokens(docs, *alignment.read_tokenizers(), **sizes).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == want


def test_stretches_are_linked_together():
    """A stretch that a tokenizer changes has no links; those beside it keep theirs, as eight bytes each."""
    links = alignment.stretch_links(*alignment.read_tokenizers())
    new = [" the", "it\u2581changes", " déjà", "\n", ",", " unheardofword"]
    assert links(new) == [links([stretch])[0] for stretch in new]
    assert [len(x) % 8 for x in links(new)] == [0] * 6 and [n for n, x in enumerate(links(new)) if not x] == [1]


def test_a_very_long_text_is_aligned(spark):
    text = "some words, again and again; " * 300_000
    row = alignment.align_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), *alignment.read_tokenizers()).first()
    assert row["n_groups"] == row["groups"].count(";") + 1 and row["n_links"] == row["count_sum"] > 2_000_000
