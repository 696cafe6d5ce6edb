"""Hard negatives against a comparison of all rows in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lendwise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, anchor string"


def _rows() -> list[tuple]:
    draw = random.Random(6)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(k, draw.randrange(3), [c + draw.gauss(0, 0.4) for c in draw.choice(centres)]) for k in range(400)]
    rows += [(500 + k, k % 2, [0.5] * 6) for k in range(60)]  # ties
    rows += rows[10:12] + [rows[0], (600, 1, [1.0, 2.0]), (601, 9, [1.0] * 6), (700, 1, [-9.0] * 6), (800, 2, [])]
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (901, 1, None), (902, 1, [None, 1.0]), (1000, 1, [math.nan] * 6),
           (1001, 2, [math.inf] * 6)]
    return rows + odd


def _plain(rows: list[tuple]) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, of, vector in {(i, label, tuple(v)) for i, label, v in usable if i % 100 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, label, v in usable)
        for best, positive, _ in [x for x in scored if x[2] == of and x[1] != anchor][:5]:
            near = [(s, i) for s, i, label in scored if label != of and 80 * -best <= 100 * -s <= 100 * -best]
            found += [(anchor, positive, k + 1, i, -best, -s) for k, (s, i) in enumerate(near[:5])]
    return sorted(found)


@pytest.mark.parametrize("pass_bytes", [1 << 26, 100])
def test_negatives_equal_those_of_all_pairs(spark, pass_bytes):
    import numpy as np
    rows = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in _rows()]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    found = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 100 == 0, pass_bytes=pass_bytes).collect()))
    assert found == _plain(rows) and len({r[0] for r in found}) > 4


def test_no_rows_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(nothing, F.col("vec_id") % 100 == 0).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], 1, "x")], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") % 100 == 0).count() == 0
