"""Work that must not outgrow large tables, seen in the plans and stored columns of small ones."""

from __future__ import annotations

import datetime as dt

import pytest

from peerlens.functions import frames, graphs
from peerlens.operators import attendance, integrity

from .test_reports_small import GATE, rows
from .test_rules_small import school

D = dt.date(2026, 3, 10)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("rule", [integrity.pk_violations, integrity.fk_violations, integrity.unique_violations])
def test_keys_are_grouped_in_tasks_of_bounded_rows(spark, capsys, monkeypatch, rule):
    monkeypatch.setattr(frames, "TASK_ROWS", 10)
    s = school(spark, peers=[("p", D)], checks=[(i, "p" if i else "q", "C1_x", D) for i in range(25)])
    moves = [line for line in plan(rule(s), capsys).splitlines() if "Exchange" in line]
    assert moves and all("REPARTITION_BY_NUM" in line for line in moves)
    assert any(", 3)" in line for line in moves)


def test_audit_marks_broken_references_without_moving_the_table(spark, capsys):
    s = school(spark, peers=[("p", D)], tasks=[("C1_x", None, 10)], checks=[(1, "p", "C1_x", D), (2, "q", "C1_x", D), (2, "p", "C1_y", D)])
    found = integrity.integrity_violations(s).where("table = 'checks'")
    assert sorted(rows(found)) == [("checks", "foreign_key", "2"), ("checks", "foreign_key", "2"), ("checks", "primary_key", "2"), ("checks", "primary_key", "2")]
    assert "hashpartitioning" not in plan(found, capsys)


def test_visits_move_the_gate_events_once(spark, capsys):
    gate = spark.createDataFrame([(1, "p", D, 10, 1), (2, "p", D, 20, 2), (2, "p", D, 20, 2)], GATE)
    visits = attendance.daily_visits(gate)
    assert plan(visits, capsys).count("Exchange") == 1
    assert rows(visits) == [("p", D, 10, 20)]


def test_rings_are_searched_by_number(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graphs, "written", lambda df, name: stored.append((name, df.dtypes)) or frames.written(df, name))
    steps = spark.createDataFrame([("x", "y"), ("y", "z"), ("z", "x"), ("z", "w"), ("w", "w")], "a string, b string")
    assert sorted(rows(graphs.strong_components(steps))) == [("x", "x"), ("y", "x"), ("z", "x")]
    assert all(kind == "bigint" for name, dtypes in stored if name != "nodes" for _, kind in dtypes)


def test_rows_of_no_key_are_dropped_before_a_join_moves_them(spark, capsys):
    rows = spark.range(20_000).selectExpr("id", "if(id % 9 = 0, null, 'p' || id % 5000) as peer", "date_add(date'2026-01-01', int(id % 7)) as day")
    keys = rows.where("id % 100 = 0 and peer is not null").select("peer", "day").distinct()
    wanted = rows.join(keys, ["peer", "day"], "left_semi")
    kept = frames.maybe_in(rows, keys)
    assert wanted.count() > 100 and wanted.select(*rows.columns).exceptAll(kept).count() == 0
    assert kept.count() < wanted.count() + 3_000
    assert frames.maybe_in(rows, keys.limit(0)).count() == 0
    steps = plan(kept.join(keys.hint("merge"), ["peer", "day"], "left_semi"), capsys)
    assert 0 < steps.index("SortMergeJoin") < steps.index("Exchange hashpartitioning") < steps.index("BroadcastHashJoin")
