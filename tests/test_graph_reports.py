"""Graph reports and survival shares against plain searches and hand-worked tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from peerlens.operators.points import point_rings
from peerlens.operators.progress import time_to_pass
from peerlens.operators.social import friend_triangles, reviewer_standing
from peerlens.sources.tables import read_table


def plain_rings(edges: set[tuple[str, str]]) -> list[tuple]:
    """Search from every node; two that find each other share a ring."""
    onward: dict[str, set[str]] = {}
    for a, b in edges:
        onward.setdefault(a, set()).add(b)

    def reach(node: str) -> set[str]:
        seen, open_ = set(), [node]
        while open_:
            new = onward.get(open_.pop(), set()) - seen
            seen |= new
            open_ += new
        return seen

    reached = {a: reach(a) for a, _ in edges}
    rows = []
    for a, found in reached.items():
        ring = {b for b in found if a in reached.get(b, ())} | {a}
        if len(ring) > 1:
            rows.append((a, min(ring), len(ring)))
    return sorted(rows)


def test_rings_equal_a_plain_search(spark):
    rng = random.Random(6)
    # A long circle, circles joined one way only, and random payments.
    pairs = [(f"l{i}", f"l{(i + 1) % 60}") for i in range(60)]
    pairs += [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e"), ("self", "self")]
    pairs += [(f"r{rng.randint(0, 80)}", f"r{rng.randint(0, 80)}") for _ in range(110)]
    rows = [(i, to, payer, 1) for i, (payer, to) in enumerate(pairs)]
    rows += [(900, "b", "e", 3), (901, "b", "e", -3), (902, "a", "e", None)]  # these sums stay below one point
    ledger = spark.createDataFrame(rows, "id long, checking_peer string, checked_peer string, points_amount long")
    assert sorted(map(tuple, point_rings(ledger).collect())) == plain_rings({p for p in pairs if p[0] != p[1]})
    assert point_rings(ledger, min_points=50).collect() == []


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_rings_of_stored_ledgers(spark, sample_dirs, sample):
    ledger, sums = read_table(spark, sample_dirs[sample], "ledger"), {}
    for r in ledger.collect():
        pair = (r["checked_peer"], r["checking_peer"])
        sums[pair] = sums.get(pair, 0) + (r["points_amount"] or 0)
    expected = plain_rings({p for p, n in sums.items() if n >= 1 and p[0] != p[1]})
    assert sorted(map(tuple, point_rings(ledger).collect())) == expected


def test_triangles_of_a_popular_learner(spark):
    # hub knows everybody; a-b and b-c know each other as well, written both ways and twice.
    rows = [(i, "hub", p) for i, p in enumerate("abcd")] + [(10, "a", "b"), (11, "b", "a"), (12, "b", "c"), (13, "b", "c"), (14, "a", "a")]
    found = friend_triangles(spark.createDataFrame(rows, "id long, peer1 string, peer2 string")).collect()
    expected = {"hub": (4, 2, 2 / 6), "a": (2, 1, 1.0), "b": (3, 2, 2 / 3), "c": (2, 1, 1.0), "d": (1, 0, None)}
    assert {r["peer"]: (r["friends"], r["linked_pairs"], r["closeness"]) for r in found} == expected


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_standing_equals_the_dense_solution(spark, sample_dirs, sample):
    rows = [(r["peer"], r["recommended_peer"]) for r in read_table(spark, sample_dirs[sample], "recommendations").collect()]
    rows = [r for r in rows if None not in r and r[0] != r[1]]
    names = sorted({name for r in rows for name in r})
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for p, r in rows:
        passed[place[r], place[p]] += 1
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    found = {r["peer"]: r["standing"] for r in reviewer_standing(read_table(spark, sample_dirs[sample], "recommendations")).collect()}
    assert sorted(found) == names
    assert all(abs(found[n] / exact[place[n]] - 1) < 1e-3 for n in names)


def test_standing_without_recommendations(spark):
    empty = spark.createDataFrame([(1, "a", "a")], "id long, peer string, recommended_peer string")
    assert reviewer_standing(empty).collect() == []


def test_shares_of_a_hand_worked_table(spark):
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(days=n)
    checks = [
        (1, "a", "t", day(0)), (2, "a", "t", day(2)), (2, "a", "t", day(2)),  # passes on day 2
        (3, "b", "t", day(1)), (4, "c", "t", day(8)),  # b passes at once; c is followed for 2 days
        (5, "d", "t", day(0)), (6, "d", "t", day(5)), (7, "e", "u", day(10)), (8, "f", "t", None),
    ]
    xp = [(1, 2, 10), (2, 3, None), (3, 6, 5), (4, 6, 5), (5, 99, 1)]
    found = time_to_pass(
        spark.createDataFrame(checks, "id long, peer string, task string, date date"), spark.createDataFrame(xp, "id long, check_id long, xp_amount long")
    ).orderBy("day").collect()
    assert [tuple(r)[:4] for r in found] == [("t", 0, 4, 1), ("t", 2, 3, 1), ("t", 5, 1, 1)]
    assert np.allclose([r["share_passed"] for r in found], [1 / 4, 1 / 2, 1])
