"""Nearest neighbours against exact distances."""

from __future__ import annotations

import numpy as np

from peerlens.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows: dict[int, np.ndarray], query_id: int, k: int) -> list[int]:
    far = {i: float(np.sqrt(((v.astype(float) - rows[query_id]) ** 2).sum())) for i, v in rows.items() if i != query_id}
    return sorted(far, key=lambda i: (far[i], i))[:k]


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 24))
    rows = {i: (centres[i % 8] + 0.6 * rng.standard_normal(24)).astype(np.float32) for i in range(3000)}
    df = spark.createDataFrame([(i, v.tolist(), 7) for i, v in rows.items()], SCHEMA)
    found: dict[int, list] = {}
    for r in nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        exact = np.sqrt(((rows[r["vec_id"]].astype(float) - rows[r["query_id"]]) ** 2).sum())
        assert abs(r["score"] - exact) < 1e-12
    assert len(found) == 60 and all(len(v) == 10 for v in found.values())
    hits = sum(len(set(v) & set(brute_force(rows, q, 10))) for q, v in found.items())
    assert hits >= 0.9 * 600


def test_far_off_group_finds_enough(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.standard_normal(8) + (1000 if i < 4 else 0)).tolist(), 0) for i in range(1200)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest(df, df.where("vec_id < 4")).collect()
    assert len(found) == 40 and all({r["vec_id"] for r in found if r["query_id"] == q} >= set(range(4)) - {q} for q in range(4))


def test_odd_vectors(spark):
    nan, one = float("nan"), [1.0, 0.0]
    rows = [(0, one), (5, one), (3, one), (3, one), (4, [0.0, 0.0]), (6, None), (7, [nan, 1.0]), (8, [None, 1.0]), (9, [1.0]), (2, [3.0, 0.0]), (None, one)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = [tuple(r) for r in nearest(df, df).where("query_id = 0").orderBy("rank").collect()]
    assert found == [(0, 1, 3, 0.0), (0, 2, 5, 0.0), (0, 3, 2, 2.0)]
    assert nearest(df.where("false"), df).collect() == []
