"""Hard negatives against scoring every pair; vectors are made up, some close together."""

import math

import numpy as np
from pyspark.sql import functions as F
import pytest

from featherlake.llm import hard_negatives as hn


def by_hand(rows):
    rows = {(i, label, tuple(math.floor(256 * float(x)) for x in v)) for i, v, label in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if len(w) == len(v))
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            near = [(t, n) for t, n, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            out |= {(i, j, rank, n, -s, -t) for rank, (t, n) in enumerate(near[:3], 1)}
    return out


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_equal_to_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = np.round(centres[rng.integers(0, 6, 400)] + spread * rng.normal(size=(400, 8)), 2).astype(np.float32)
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(400 + i, rows[5][1], 1) for i in range(60)]  # ties
    rows += [(500, None, 1), (501, [1.0, None] * 4, 1), (502, [float("nan")] * 8, 1), (503, [float("inf")] * 8, 1),
             (504, [], 1), (505, [0.0] * 8, 1), (510, [1.0] * 8, None), (None, [1.0] * 8, 1), rows[10], (520, [1.0, 2.0], 1),
             (521, [1.0, 2.5], 1), (522, [1.0, 1.5], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit(1))
    got = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == by_hand(rows)
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_close_anchors_save_scores():
    rng = np.random.default_rng(1)
    centres = np.round(rng.normal(size=(10, 32)) * 256)
    anchors = centres.repeat(20, axis=0) + rng.integers(-3, 4, (200, 32))
    rows = centres.repeat(200, axis=0) + rng.integers(-3, 4, (2000, 32))
    least = np.sort(anchors @ rows.T)[:, -100]
    scored = sum(exact.sum() for _, _, exact in hn.tree_scores(
        anchors, rows, lambda level, low, high: high >= least[level][:, None]))
    assert scored < 0.25 * len(anchors) * len(rows)
