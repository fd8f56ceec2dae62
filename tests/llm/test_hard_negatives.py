"""Hard negatives against a brute-force version, and the recursive product against the plain one."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from contrail.llm import hard_negatives, jobs
from contrail.llm.hard_negatives import mine_hard_negatives, strassen


def brute_force(rows, anchors):
    """(anchor, positive, rank, negative, scores) from all pairs of (id, label, vector)."""
    out = set()
    for a, label, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard[:10], 1)}
    return out


@pytest.mark.parametrize("shape", [(7, 5, 9), (33, 8, 41), (64, 1, 64)])
def test_recursive_product_is_exact(monkeypatch, shape):
    monkeypatch.setattr(hard_negatives, "DIRECT", 4)
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**40, 2**40, shape[:2]), rng.integers(-2**15, 2**15, shape[1:])
    assert (strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("round_values", [4_000_000, 40])
def test_job_matches_all_pairs(spark, scratch, monkeypatch, round_values):
    monkeypatch.setattr(hard_negatives, "ROUND_VALUES", round_values)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 2)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 32)
    rng, common = random.Random(4), [0.5, 0.25, -0.125, 0.75]
    rows = [(i, rng.randrange(3), common if i % 3 == 0 else [rng.uniform(-1, 1) for _ in range(4)]) for i in range(900)]
    odd = [(1000, 1, None), (1100, None, common), (1200, 1, [None, 1.0, 1.0, 1.0]), (1300, 1, [math.nan, 1.0, 1.0, 1.0]), (1400, 2, [math.inf] * 4), (1500, 2, [])]
    folder = f"{scratch}/hard-{round_values}"
    spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    scaled = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows]
    scaled.append((1500, 2, []))
    got = {tuple(r) for r in jobs.hard_negatives(spark, folder).collect()}
    want = brute_force(scaled, [r for r in scaled if r[0] % 100 == 0])
    assert got == want and len(want) > 100


def test_few_rows_and_shared_ids(spark):
    schema = "vec_id long, label int, vector array<long>, rank string"
    assert mine_hard_negatives(*(spark.createDataFrame([], schema),) * 2).count() == 0
    rows = spark.createDataFrame([(0, 1, [10], ""), (0, 1, [10], ""), (0, 2, [99], ""), (1, 1, [10], ""), (1, 1, [10], ""), (2, 2, [5], ""), (None, 2, [5], "")], schema)
    assert [tuple(r) for r in mine_hard_negatives(rows, rows.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 100, 50)]
