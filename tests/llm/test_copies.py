"""Exact copies, near copies and repeated passages against plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash

from lendwise.llm import exact_dedup, minhash, passages, simhash
from lendwise.llm.components import smallest_reachable

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_copies(corpus, rows):
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(SPACES.sub(" ", text or ""), []).append(doc_id)
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    for limit in (exact_dedup.TRIE_BYTES, 2000):  # the small limit hands subtrees over again and again
        found = exact_dedup.exact_duplicates(corpus, trie_bytes=limit).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == want
    assert exact_dedup.without_copies(corpus).count() == len(groups)


def test_trie_keeps_texts_and_smallest_owners():
    draw, trie, want = random.Random(1), exact_dedup.PatriciaTrie(), {}
    for owner in draw.sample(range(3000), 3000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 9)))
        trie.insert(text, owner, 1)
        least, n = want.get(text, (owner, 0))
        want[text] = min(owner, least), n + 1
    assert [(t, (o, n)) for t, o, n in trie.take()] == sorted(want.items())


def test_trie_counts_the_memory_of_short_texts():
    texts = [xxhash.xxh3_128_digest(str(k)) for k in range(100_000)]
    tracemalloc.start()
    trie = exact_dedup.PatriciaTrie()
    for k, text in enumerate(texts):
        trie.insert(text, k, 1)
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert 0.7 * trie.held < taken < 1.2 * trie.held
    assert sum(1 for _ in trie.spill()) + sum(1 for _ in trie.take()) == len(texts)


def test_fingerprints_follow_the_bits_of_all_shingles():
    def plain(text: str) -> int:
        words = [x for x in SPACES.split(text.translate({k: k + 32 for k in range(65, 91)})) if x]
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    for text in ("", " \n", "One", "one two Three", "a b c d", "Ä b  c\td e f É g", "again " * 30):
        assert simhash.fingerprint(text) == plain(text)


def test_near_links_join_what_brute_force_joins(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for start in list(prints)[:12]:  # chains and dense groups around some fingerprints
        for _ in range(40):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.choice((1, 2, 4, 5))))
            prints.add(start)
    prints = np.array(sorted(prints), np.uint64)
    component = {}
    for k in range(len(prints)):
        if k not in component:
            stack, component[k] = [k], k
            while stack:
                for j in np.flatnonzero(np.bitwise_count(prints ^ prints[stack.pop()]) <= 4).tolist():
                    if j not in component:
                        component[j] = k
                        stack.append(j)
    marks = spark.createDataFrame([(k, int(x)) for k, x in enumerate(prints.view(np.int64))], "node long, bits long")
    for part in (simhash.GROUP_PART, 5):  # the small part cuts dense groups into pieces
        found = {r["node"]: r["component"] for r in smallest_reachable(simhash.near_links(marks, 4, part)).collect()}
        assert {k: found.get(k, k) for k in component} == component


def test_near_copies_form_groups(corpus):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(corpus).collect()}
    assert found[3] == found[30] == 3 and found[60] == found[61] == found[62] and found[64] == found[65] == 5


@pytest.mark.parametrize("stage", [exact_dedup.without_copies, simhash.without_near_duplicates])
def test_one_row_of_each_text_stays_though_ids_repeat(spark, stage):
    draw = random.Random(7)
    a, b, c = (" ".join(str(draw.random()) for _ in range(80)) for _ in range(3))
    docs = [(1, a), (1, a), (1, b), (0, b), (2, c), (2, a), (None, c), (None, None), (None, None)]
    found = stage(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(1, a), (0, b), (2, c), (None, None)])


def test_components_of_a_long_chain(spark):
    ids = random.Random(4).sample(range(1, 400), 300)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (900, 901), (7000, 7000)], "a long, b long")
    found = {r["node"]: r["component"] for r in smallest_reachable(links).collect()}
    assert found == {**{k: min(ids) for k in ids if k != min(ids)}, 901: 900}


def test_repeated_passages(corpus, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        words, gone = [x for x in SPACES.split(text or "") if x], set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (len(words), len(gone), " ".join(x for i, x in enumerate(words) if i not in gone))
    assert want[20][1] == 30 and want[40][1] > 200
    for power in (20, 16):  # the small sketch takes many windows for repeated
        found = passages.remove_repeated_passages(corpus, sketch_power=power).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == want


def _word_pairs(text: str | None) -> frozenset:
    words = [x for x in SPACES.split((text or "").translate({k: k + 32 for k in range(65, 91)})) if x]
    return frozenset(tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))) if words else frozenset()


@pytest.mark.parametrize("short_list, piece", [(minhash.SHORT_LIST, minhash.PIECE), (3, 400)])
def test_similar_documents_join_what_brute_force_joins(spark, rows, short_list, piece):
    draw, texts = random.Random(9), [r[1] for r in rows]
    for _ in range(150):  # near copies of near copies, around the limit
        words = draw.choice(texts[:5] + texts[66:] or texts[:5]).split()
        for _ in range(draw.randint(0, 12)):
            words[draw.randrange(len(words))] = str(draw.random())
        texts.append(" ".join(words))
    texts += ["One", "one", "two", "a b", "A  b", "b a"]
    sets = [_word_pairs(t) for t in texts]
    least = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash.near_duplicates(docs, short_list=short_list, piece=piece).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), least[k], k == least[k]) for k in range(len(texts))}


def test_hashes_that_travel_are_short_and_keep_their_order():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64))
    assert len(minhash.packed(hashes)) == 6000
    assert (minhash.unpacked(minhash.packed(hashes)) >> np.uint64(16) == hashes >> np.uint64(16)).all()
    ends = np.array([0, 1, 2, *hashes, (1 << 64) - 1], np.uint64)
    rough = minhash.rounded(np.sort(ends))
    assert rough.dtype == np.uint16 and (np.diff(rough.astype(int)) >= 0).all() and len(set(rough.tolist())) > 600
