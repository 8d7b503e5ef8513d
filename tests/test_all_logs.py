"""All command logs in one run: each log sees what the earlier ones recorded, and a stopped run goes on."""

from __future__ import annotations

import pytest

from peerlens.operators import commands
from peerlens.operators.sql import reference_sql
from peerlens.plans import jobs
from peerlens.schema import TABLES
from peerlens.sources.tables import load_school, read_table

from .oracle import run_sql
from .sequential_model import AutotestModel, ReviewModel
from .test_gate_order import log_model

LOGS = ("review_commands", "autotest_commands", "award_commands", "gate_commands")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sample_dirs):
    return sample_dirs[request.param]


def verdicts(rows, log):
    return {r["seq"]: (r["accepted"], r["new_id"]) for r in rows if r["log"] == log}


def test_equals_one_call_at_a_time(spark, folder, tmp_path):
    found = jobs.apply_command_logs(spark, folder)
    rows = found.collect()
    assert all(r["accepted"] == (r["reason"] is None) == (r["new_id"] is not None) for r in rows)
    out = found.inputFiles()[0].rsplit("/calls_", 1)[0]
    school = load_school(spark, folder)
    calls = {name: [r.asDict() for r in read_table(spark, folder, name).collect()] for name in LOGS}

    model = ReviewModel(school.peers, school.tasks, school.checks, school.reviews, school.ledger).apply(calls["review_commands"])
    assert verdicts(rows, "review") == {seq: (ok, new) for seq, (ok, _, new) in model.items()}
    # The tables that each log wrote are what the next one starts from.
    written = {name: spark.read.parquet(f"{out}/{name}") for name in ("checks", "reviews", "ledger", "autotests", "xp", "gate_events")}
    model = AutotestModel(written["checks"], written["reviews"], school.autotests).apply(calls["autotest_commands"])
    assert verdicts(rows, "autotest") == {seq: (ok, new) for seq, (ok, _, new) in model.items()}
    for name in (*TABLES, *LOGS):
        df = written[name] if name in ("checks", "reviews", "ledger", "autotests") else read_table(spark, folder, name)
        df.toPandas().to_parquet(f"{tmp_path}/{name}.parquet")
    _, expected = run_sql(str(tmp_path), reference_sql()["record_award_commands"])
    assert verdicts(rows, "award") == {seq: (ok, new) for seq, ok, new, *_ in expected}
    learners = {r["nickname"] for r in school.peers.collect()}
    assert verdicts(rows, "gate") == log_model([r.asDict() for r in school.gate_events.collect()], calls["gate_commands"], learners)
    for name in ("reviews", "autotests", "xp", "gate_events"):
        log = {"reviews": "review", "autotests": "autotest", "xp": "award", "gate_events": "gate"}[name]
        added = sum(ok for ok, _ in verdicts(rows, log).values())
        assert written[name].count() == school.table(name).count() + added


def test_stopped_run_goes_on(spark, sample_dirs, tmp_path, monkeypatch):
    folder = sample_dirs["sf0.001"]
    expected = sorted(map(tuple, jobs.apply_command_logs(spark, folder).collect()), key=str)

    def stop(*tables):
        raise InterruptedError

    spark.conf.set("spark.peerlens.runId", tmp_path.name)
    try:
        with monkeypatch.context() as patch:
            patch.setattr(commands, "record_award_commands", stop)
            with pytest.raises(InterruptedError):
                jobs.apply_command_logs(spark, folder)
        with monkeypatch.context() as patch:
            patch.setattr(commands, "record_review_commands", stop)  # done before, so it isn't called again
            assert sorted(map(tuple, jobs.apply_command_logs(spark, folder).collect()), key=str) == expected
    finally:
        spark.conf.unset("spark.peerlens.runId")
