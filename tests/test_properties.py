"""Property tests on generated logs: set-based results equal one-call-at-a-time application."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlens.operators import commands
from peerlens.sources.tables import School

from .sequential_model import AutotestModel, ReviewModel
from .test_reports_small import AUTOTESTS, CHECKS, GATE, LEDGER, PEERS, REVIEWS, TASKS, XP

PEER_NAMES = ["a", "b", "c", "ghost"]  # "ghost" is not a registered learner
TASK_NAMES = ["C1_x", "C2_y", "A1_z", "C9_gone"]  # "C9_gone" is not a task
STATES = ["Start", "Success", "Failure", "Sucess"]  # the last is misspelt on purpose
DAYS = [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
FRIENDS = "id long, peer1 string, peer2 string"
RECS = "id long, peer string, recommended_peer string"
REVIEW_LOG = "seq long, call_date date, checked_peer string, checking_peer string, task string, state string, time_s int"
AUTOTEST_LOG = "seq long, call_date date, checked_peer string, task string, state string, time_s int"

times = st.one_of(st.none(), st.integers(0, 6).map(lambda x: 3600 * 9 + 600 * x))
review_calls = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(PEER_NAMES), st.sampled_from(PEER_NAMES),
              st.sampled_from(TASK_NAMES), st.sampled_from(STATES), times),
    min_size=1, max_size=14,
)
autotest_calls = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(PEER_NAMES), st.sampled_from(TASK_NAMES),
              st.sampled_from(STATES), times),
    min_size=1, max_size=10,
)


def small_school(spark) -> School:
    frames = dict(
        peers=([("a", None), ("b", None), ("c", None)], PEERS),
        tasks=([("C1_x", None, 100), ("C2_y", "C1_x", 100), ("A1_z", None, 100)], TASKS),
        checks=([(5, "a", "C1_x", DAYS[0]), (7, "b", "C2_y", DAYS[0])], CHECKS),
        reviews=([(3, 5, "b", "Start", 32400), (4, 5, "b", "Success", 33000), (6, 7, "a", "Start", 34000)], REVIEWS),
        autotests=([(2, 5, "Start", 33600)], AUTOTESTS),
        ledger=([(1, "b", "a", 0), (2, "a", "b", None), (3, "c", "a", 4)], LEDGER),
        friends=([], FRIENDS),
        recommendations=([], RECS),
        xp=([], XP),
        gate_events=([], GATE),
    )
    return School(**{k: spark.createDataFrame(rows, schema) for k, (rows, schema) in frames.items()})


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(calls=review_calls)
def test_random_review_logs(spark, calls):
    school = small_school(spark)
    log = spark.createDataFrame([(i * 3 + 1, *c) for i, c in enumerate(calls)], REVIEW_LOG)
    result = commands.record_review_commands(log, school)
    got = {r["seq"]: (r["accepted"], r["check_id"], r["review_id"]) for r in result.calls.collect()}
    model = ReviewModel(school.peers, school.tasks, school.checks, school.reviews, school.ledger)
    assert got == model.apply([r.asDict() for r in log.collect()])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(calls=autotest_calls)
def test_random_autotest_logs(spark, calls):
    school = small_school(spark)
    log = spark.createDataFrame([(i * 2 + 1, *c) for i, c in enumerate(calls)], AUTOTEST_LOG)
    result = commands.record_autotest_commands(log, school)
    got = {r["seq"]: (r["accepted"], r["check_id"], r["autotest_id"]) for r in result.calls.collect()}
    model = AutotestModel(school.checks, school.reviews, school.autotests)
    assert got == model.apply([r.asDict() for r in log.collect()])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(gone=st.lists(st.sampled_from(["a", "b", "c"]), max_size=2), task_gone=st.booleans())
def test_cascade_leaves_no_orphan(spark, gone, task_gone):
    school = small_school(spark)
    learners = school.peers.where(F.col("nickname").isin(gone or ["nobody"]))
    tasks = school.tasks.where(F.col("title") == ("C1_x" if task_gone else "nothing"))
    pruned, _ = commands.cascade_delete(school, learners, tasks)
    names = {r[0] for r in pruned.peers.collect()}
    ids = {r[0] for r in pruned.checks.select("id").collect()}
    assert all(r["peer"] in names for r in pruned.checks.collect())
    assert all(r["check_id"] in ids and r["checking_peer"] in names for r in pruned.reviews.collect())
    assert all(r["check_id"] in ids for r in pruned.autotests.collect())
    assert all(r["checking_peer"] in names and r["checked_peer"] in names for r in pruned.ledger.collect())
