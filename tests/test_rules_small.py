"""Integrity rules and writes on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from peerlens.operators import commands, integrity
from peerlens.sources.tables import School

from .test_reports_small import AUTOTESTS, CHECKS, GATE, LEDGER, PEERS, REVIEWS, TASKS, XP, rows

D = dt.date(2026, 3, 10)
FRIENDS = "id long, peer1 string, peer2 string"
RECS = "id long, peer string, recommended_peer string"


def school(spark, **tables):
    schemas = dict(
        peers=PEERS, tasks=TASKS, checks=CHECKS, reviews=REVIEWS, autotests=AUTOTESTS, ledger=LEDGER,
        friends=FRIENDS, recommendations=RECS, xp=XP, gate_events=GATE,
    )
    return School(**{k: spark.createDataFrame(tables.get(k, []), v) for k, v in schemas.items()})


def test_unique_groups_with_null_never_collide(spark):
    s = school(spark, checks=[(1, "p", "C1_x", None), (2, "p", "C1_x", None), (3, "p", "C1_x", D), (4, "p", "C1_x", D)])
    got = rows(integrity.unique_violations(s))
    assert got == [("checks", ["p", "C1_x", "2026-03-10"], 2, 3)]


def test_award_rules(spark):
    s = school(
        spark,
        tasks=[("C1_x", None, 100), ("C2_y", None, None)],
        checks=[(1, "p", "C1_x", D), (2, "p", "C1_x", D), (3, "p", "C2_y", D), (4, "p", "C1_x", D)],
        reviews=[(1, 1, "q", "Success", 10), (2, 2, "q", "Success", 10), (3, 3, "q", "Success", 10), (4, 4, "q", "Failure", 10)],
        autotests=[(1, 1, "Start", 20)],
        xp=[(1, 1, 101), (2, 2, 100), (3, 3, 50), (4, 4, 10), (5, 9, 10)],
    )
    elig = dict(rows(integrity.xp_eligibility(s.xp, s.reviews, s.autotests)))
    assert elig == {1: True, 2: True, 3: True, 4: False, 9: False}
    cap = {r[0]: r[2] for r in rows(integrity.xp_cap(s.xp, s.checks, s.tasks))}
    assert cap == {1: False, 2: True, 3: None, 4: True, 5: None}
    admitted = {r["id"]: (r["accepted"], r["reason"]) for r in integrity.admit_xp(s.xp, s.checks, s.tasks, s.reviews, s.autotests).collect()}
    assert admitted == {
        1: (False, "over the cap"),
        2: (True, None),
        3: (False, "task has no cap"),
        4: (False, "check not passed"),
        5: (False, "unknown check"),
    }


def test_violation_reports(spark):
    s = school(
        spark,
        peers=[("p", None), ("q", None), ("q", None)],
        tasks=[("C1_x", None, 1), ("C10_bad", "X_y", 1)],
        checks=[(1, "p", "C1_x", D), (1, "p", "C1_x", D), (2, "P", "C1_x", D), (3, None, "C1_x", D)],
        reviews=[(1, 1, "q", "start", 10), (2, 7, "q", None, 10)],
        gate_events=[(1, "p", D, 10, 3)],
    )
    assert ("peers", "q", 2) in rows(integrity.pk_violations(s))
    assert ("checks", "1", 2) in rows(integrity.pk_violations(s))
    fk = rows(integrity.fk_violations(s))
    assert ("checks", "peer", "P", 1) in fk and ("reviews", "check_id", "7", 1) in fk
    assert all(r[2] is not None for r in fk)
    nulls = {(r[0], r[1]): r[2] for r in rows(integrity.null_violations(s))}
    assert len(nulls) == 14 and nulls[("checks", "peer")] == 1 and nulls[("xp", "xp_amount")] == 0
    assert rows(integrity.title_violations(s.tasks)) == [("C10_bad", True, True)]
    assert sorted(rows(integrity.domain_violations(s.reviews, s.autotests, s.gate_events))) == [
        ("gate_events", "3", 1),
        ("reviews", "start", 1),
    ]


def test_audit_counts_every_rule_with_zeros(spark):
    s = school(spark, checks=[(1, "p", "C1_x", D), (1, "p", "C1_x", D)])
    violations = integrity.integrity_violations(s)
    counts = {(r[0], r[1]): r[2] for r in rows(integrity.audit_counts(spark, violations))}
    assert counts[("checks", "primary_key")] == 2
    assert counts[("checks", "unique")] == 2
    assert counts[("checks", "foreign_key")] == 2
    assert counts[("gate_events", "state")] == 0


def test_apply_defaults_only_fills_absent_columns(spark):
    batch = spark.createDataFrame([(1, "a", "b")], "id long, checking_peer string, checked_peer string")
    assert rows(integrity.apply_defaults(batch, "ledger")) == [(1, "a", "b", 0)]
    explicit = spark.createDataFrame([(1, "a", "b", None)], LEDGER)
    assert rows(integrity.apply_defaults(explicit, "ledger")) == [(1, "a", "b", None)]
    tasks = spark.createDataFrame([("C1_x",)], "title string")
    assert rows(integrity.apply_defaults(tasks, "tasks")) == [("C1_x", None, None)]


def test_verdict_must_follow_its_start(spark):
    s = school(spark, peers=[("p", None), ("q", None)], tasks=[("C1_x", None, 100)], ledger=[(1, "q", "p", 0)])
    log = spark.createDataFrame(
        [
            (1, D, "p", "q", "C1_x", "Start", 14 * 3600),
            (2, D, "p", "q", "C1_x", "Success", 13 * 3600),
            (3, D, "p", "q", "C1_x", "Success", 14 * 3600),
            (4, D, "p", "q", "C1_x", "Success", 14 * 3600 + 1800),
        ],
        "seq long, call_date date, checked_peer string, checking_peer string, task string, state string, time_s int",
    )
    result = commands.record_review_commands(log, s)
    assert [r["accepted"] for r in result.calls.orderBy("seq").collect()] == [True, False, False, True]
    assert rows(result.new_checks) == [(1, "p", "C1_x", D)]
    assert rows(result.ledger) == [(1, "q", "p", 1)]


def test_autotests_need_block_c_and_a_passed_review(spark):
    s = school(
        spark,
        checks=[(1, "p", "C1_x", D), (2, "p", "A1_y", D), (3, "p", "C2_z", D)],
        reviews=[(1, 1, "q", "Start", 100), (2, 1, "q", "Success", 200), (3, 2, "q", "Success", 200),
                 (4, 3, "q", "Start", 100), (5, 3, "q", "Failure", 200)],
    )
    log = spark.createDataFrame(
        [
            (1, D, "p", "A1_y", "Start", 300),
            (2, D, "p", "C2_z", "Start", 300),
            (3, D, "p", "C1_x", "Start", 300),
            (4, D, "p", "C1_x", "Success", 250),
            (5, D, "p", "C1_x", "Success", 400),
        ],
        "seq long, call_date date, checked_peer string, task string, state string, time_s int",
    )
    result = commands.record_autotest_commands(log, s)
    got = [(r["accepted"], r["check_id"], r["autotest_id"]) for r in result.calls.orderBy("seq").collect()]
    assert got == [(False, None, None), (False, None, None), (True, 1, 1), (False, None, None), (True, 1, 2)]


def test_seed_ledger_pairs_new_learners_with_everyone(spark):
    peers = spark.createDataFrame([("a", D), ("b", D), ("c", D), ("d", None), ("e", None)], PEERS)
    ledger = spark.createDataFrame([(40, "a", "b", 3)], LEDGER)
    new = peers.where(F.col("birthday").isNull())
    out = rows(commands.seed_ledger(peers, ledger, new))
    assert len(out) == 14
    assert sorted(r[0] for r in out) == list(range(41, 55))
    assert len({(r[1], r[2]) for r in out}) == 14 and all(r[3] == 0 for r in out)


def test_stored_pairs_take_less_than_a_byte_each(spark, tmp_path):
    from peerlens.plans import jobs

    names = [(f"learner{i:04}", None if i % 4 == 0 else D) for i in range(1100)]
    spark.createDataFrame(names, PEERS).write.parquet(f"{tmp_path}/peers.parquet")
    spark.createDataFrame([(40, "a", "b", 3)], LEDGER).write.parquet(f"{tmp_path}/ledger.parquet")
    out = jobs.seed_ledger(spark, str(tmp_path))
    pairs = 2 * 275 * 825 + 275 * 274
    found = out.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id"), F.count_distinct("checking_peer", "checked_peer")).first()
    assert tuple(found) == (pairs, pairs, 41, 40 + pairs, pairs)
    assert out.where("checking_peer = checked_peer").isEmpty()
    assert sum(os.path.getsize(urlparse(f).path) for f in out.inputFiles()) < pairs


def test_append_with_ids_follows_batch_order(spark):
    table = spark.createDataFrame([(10,), (12,)], "id long")
    batch = spark.createDataFrame([(s,) for s in (30, 5, 17, 2)], "seq long")
    got = sorted(rows(commands.append_with_ids(batch, table, "seq", "id")))
    assert got == [(2, 13), (5, 14), (17, 15), (30, 16)]
    empty = spark.createDataFrame([], "id long")
    assert sorted(rows(commands.append_with_ids(batch, empty, "seq", "id")))[0] == (2, 1)


def test_delete_rows(spark):
    gate = spark.createDataFrame([(i, "p", D, 10, 1) for i in (1, 7, 8, 1000, 5000, 5001, 5001)], GATE)
    assert [r[0] for r in rows(commands.delete_rows(gate, 1000, 5000, [7, 8, 9]))] == [1, 5001, 5001]


def test_cascade_keeps_what_a_deleted_reviewer_did_not_own(spark):
    s = school(
        spark,
        peers=[("p", None), ("r", None)],
        tasks=[("C1_x", None, 100), ("C2_y", "C1_x", 100)],
        checks=[(1, "p", "C1_x", D), (2, "p", "C2_y", D)],
        reviews=[(1, 1, "r", "Start", 10), (2, 1, "r", "Success", 20), (3, 2, "p", "Start", 10)],
        xp=[(1, 1, 100)],
        ledger=[(1, "r", "p", 2), (2, "p", "r", 0)],
        gate_events=[(1, "r", D, 10, 1)],
    )
    learners = s.peers.where("nickname = 'r'")
    pruned, summary = commands.cascade_delete(s, learners, s.tasks.limit(0))
    assert rows(pruned.checks.orderBy("id")) == [(1, "p", "C1_x", D), (2, "p", "C2_y", D)]
    assert rows(pruned.reviews) == [(3, 2, "p", "Start", 10)]
    assert rows(pruned.xp) == [(1, 1, 100)]
    assert rows(pruned.ledger) == [] and rows(pruned.gate_events) == []
    pruned2, _ = commands.cascade_delete(s, s.peers.limit(0), s.tasks.where("title = 'C1_x'"))
    assert rows(pruned2.tasks) == [("C2_y", "C1_x", 100)]
    assert rows(pruned2.xp) == [] and [r[0] for r in rows(pruned2.reviews)] == [3]
    counts = {r[0]: (r[1], r[2]) for r in rows(summary)}
    assert counts["peers"] == (1, 1) and counts["reviews"] == (2, 1)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_seed_ledger_laws_on_samples(spark, sample_dirs, sample):
    from peerlens.plans import jobs

    root = sample_dirs[sample]
    peers = spark.read.parquet(f"{root}/peers.parquet")
    names = {r[0] for r in peers.select("nickname").collect()}
    new = {r[0] for r in peers.where("birthday IS NULL").select("nickname").collect()}
    top = spark.read.parquet(f"{root}/ledger.parquet").agg(F.max("id")).first()[0] or 0
    got = jobs.seed_ledger(spark, root).collect()
    pairs = {(r["checking_peer"], r["checked_peer"]) for r in got}
    expected = {(a, b) for a in names for b in names if a != b and (a in new or b in new)}
    assert pairs == expected and len(got) == len(expected)
    assert sorted(r["id"] for r in got) == list(range(top + 1, top + 1 + len(got)))
    assert all(r["points_amount"] == 0 for r in got)
