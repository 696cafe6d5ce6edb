"""Source mixing and the class-based language model."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from lendwise.llm import class_model, mixing


def test_sources_come_near_their_targets(spark):
    draw = random.Random(6)
    docs = [(k, " ".join(["w"] * draw.randint(0, 400)), draw.choice(["a", "a", "a", "b", "c", "d", None])) for k in range(900)]
    found = mixing.words_taken(mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"))).collect()
    again = mixing.words_taken(mixing.mix_sources(spark.createDataFrame(docs[::-1], "doc_id long, text string, source string"))).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    source = {d[0]: d[2] for d in docs}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["taken"] <= 2 * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    left, free, want = 1.5 * sum(sizes.values()), {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, {}
    while over := [s for s, k in free.items() if left * k / sum(free.values()) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2 * sizes[s]
            del free[s]
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * k / sum(free.values()) for s, k in free.items()}
    for s in want:
        assert math.isclose(target[s], want[s], rel_tol=1e-9) and abs(taken[s] - want[s]) < 2


def test_the_class_model_beats_single_words_on_held_out_texts(spark):
    # Words come in pairs of kinds that alternate, which only a model of neighbours can learn.
    draw = random.Random(8)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "pqr"]
    docs = [(d, " ".join(draw.choice(kinds[i % 3]) for i in range(120))) for d in range(150)] + [(150, None), (151, "new NEW")]
    found = class_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 == 0, classes=6).collect()
    tokens = {d: [*(t or "").lower().split(), None] for d, t in docs}
    counts = Counter(t for d, ts in tokens.items() if d % 5 for t in ts)
    total = sum(counts.values())
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    held = [r for r in found if r["held_out"] and r["n_tokens"] > 100]
    assert sum(r["score"] for r in held) > 0.85 * sum(r["base_score"] for r in held)


def test_rare_words_get_classes_too(spark):
    # Nearly all words are rare beside one frequent filler, and only their kind tells which word comes next.
    draw = random.Random(9)
    kinds = [[f"{k}{i}" for i in range(400)] for k in "pqr"]
    docs = [(d, " ".join(draw.choice(kinds[i % 3]) for i in range(60))) for d in range(300)] + [(300 + d, "the " * 20_000) for d in range(240)]
    found = class_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 == 0,
                                        classes=6, sweeps=8, part_words=200).where("held_out and doc_id < 300").collect()
    # Without classes each of the 1,200 words is as likely as the next; with them, one of 400.
    assert sum(r["score"] for r in found) > -math.log10(800) * sum(r["n_tokens"] for r in found)
