"""Set-based command logs equal applying the calls one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerlens.operators import commands
from peerlens.sources.tables import load_school, read_table

from .sequential_model import AutotestModel, ReviewModel

REVIEW_MODES = {
    "record_review_commands": dict(starts=True, verdicts=True),
    "start_reviews": dict(starts=True, verdicts=False),
    "finish_reviews": dict(starts=False, verdicts=True, reviewer_must_exist=True),
}
AUTOTEST_MODES = {
    "record_autotest_commands": dict(starts=True, verdicts=True),
    "start_autotests": dict(starts=True, verdicts=False),
    "finish_autotests": dict(starts=False, verdicts=True),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REVIEW_MODES))
def test_review_log_equals_sequential(spark, sample_dirs, name, sample):
    root = sample_dirs[sample]
    school = load_school(spark, root)
    log = read_table(spark, root, "review_commands")
    result = getattr(commands, name)(log, school)
    got = {r["seq"]: (r["accepted"], r["check_id"], r["review_id"]) for r in result.calls.collect()}
    model = ReviewModel(school.peers, school.tasks, school.checks, school.reviews, school.ledger)
    expected = model.apply([r.asDict() for r in log.collect()], **REVIEW_MODES[name])
    assert len(got) == len(expected)
    bad = [(s, expected[s], got.get(s)) for s in expected if expected[s] != got.get(s)]
    assert not bad, bad[:5]
    if name == "record_review_commands":
        added = {(r["checking_peer"], r["checked_peer"]): r["points_amount"] for r in result.ledger.collect()}
        before = {(r["checking_peer"], r["checked_peer"]): r["points_amount"] for r in school.ledger.collect()}
        for pair, n in model.points.items():
            if pair in before and before[pair] is not None:
                assert added[pair] == before[pair] + n


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(AUTOTEST_MODES))
def test_autotest_log_equals_sequential(spark, sample_dirs, name, sample):
    root = sample_dirs[sample]
    school = load_school(spark, root)
    log = read_table(spark, root, "autotest_commands")
    result = getattr(commands, name)(log, school)
    got = {r["seq"]: (r["accepted"], r["check_id"], r["autotest_id"]) for r in result.calls.collect()}
    model = AutotestModel(school.checks, school.reviews, school.autotests)
    expected = model.apply([r.asDict() for r in log.collect()], **AUTOTEST_MODES[name])
    assert len(got) == len(expected)
    bad = [(s, expected[s], got.get(s)) for s in expected if expected[s] != got.get(s)]
    assert not bad, bad[:5]


def test_new_rows_carry_the_new_ids(spark, sample_dirs):
    root = sample_dirs["sf0.01"]
    school = load_school(spark, root)
    log = read_table(spark, root, "review_commands")
    result = commands.record_review_commands(log, school)
    accepted = result.calls.where("accepted")
    n_checks = result.new_checks.count()
    n_reviews = result.new_reviews.count()
    assert n_reviews == accepted.count()
    assert n_checks == accepted.join(log.where(F.col("state") == "Start"), "seq").count()
    ids = sorted(r["id"] for r in result.new_reviews.select("id").collect())
    top = school.reviews.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_changes_rebuild_the_full_tables(spark, sample_dirs):
    root = sample_dirs["odd"]
    school = load_school(spark, root)
    log = read_table(spark, root, "review_commands")
    result = commands.record_review_commands(log, school)
    full = sorted(map(tuple, result.ledger.collect()), key=str)
    rebuilt = commands.with_changes(school.ledger, changed=result.ledger_changes)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == full
    checks = commands.with_changes(school.checks, added=result.new_checks)
    assert checks.count() == school.checks.count() + result.new_checks.count()
