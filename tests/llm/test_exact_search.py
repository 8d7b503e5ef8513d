"""Exact search by inner product against comparing everything."""

from __future__ import annotations

import numpy as np
import pytest

from peerlens.llm import exact_search
from peerlens.llm.exact_search import highest_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows: dict[int, list[float]], asked: list[int], k: int) -> list[tuple]:
    whole = {i: np.floor(256 * np.asarray(v, float)).astype(np.int64) for i, v in rows.items()}
    found = []
    for q in asked:
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        found += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [4096, 20])
def test_equals_comparing_everything(spark, monkeypatch, at_once):
    monkeypatch.setattr(exact_search, "QUERIES_AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    rows = {i: rng.standard_normal(12).astype(np.float32).tolist() for i in range(1500)}
    rows |= {i: rows[3] for i in range(1500, 1900)}  # a large group of equal vectors
    rows |= {1900: [1000.0] + [0.0] * 11, 1901: [0.0] * 12}
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], SCHEMA)
    found = highest_products(df, df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, [i for i in rows if i % 50 == 0], 5)


def test_odd_vectors(spark):
    nan, one = float("nan"), [1.0, 0.0]
    good = {0: one, 5: one, 3: one, 2: [-3.0, 0.5]}
    rows = [*good.items(), (3, one), (6, None), (7, [nan, 1.0]), (8, [None, 1.0]), (9, [1.0]), (10, []), (11, [float("inf"), 0.0]), (None, one)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, highest_products(df, df).collect())) == brute_force(good, list(good), 5)
    assert highest_products(df.where("false"), df).collect() == []
    assert highest_products(df, df.where("false")).collect() == []
