"""Review plans, campus figures, mended names and published reports against plain models."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from peerlens.operators.attendance import daily_reach, reach_between, rolling_reach
from peerlens.operators.matching import match_reviewers
from peerlens.operators.references import NAMING, broken_names, with_registered_names
from peerlens.plans import jobs
from peerlens.schema import SCHEMAS
from peerlens.sources.tables import load_school, read_table

TABLES_OF_A_PLAN = ("peers", "tasks", "checks", "xp")


def assert_full_plan(peers, tasks, checks, xp, plan):
    """Every review of the plan is allowed, and no other one could be added."""
    learners, awarded = {r["nickname"] for r in peers}, {r["check_id"] for r in xp}
    passed = defaultdict(set)
    for r in checks:
        if r["id"] in awarded and r["peer"] in learners:
            passed[r["task"]].add(r["peer"])
    open_to = {t["title"]: (learners if t["parent_task"] is None else passed[t["parent_task"]]) - passed[t["title"]] for t in tasks}
    for peer, task, reviewer in plan:
        assert peer in open_to[task] and reviewer in passed[task]
    reviewed, reviewing = {p for p, _, _ in plan}, {r for _, _, r in plan}
    assert len(reviewed) == len(reviewing) == len(plan)
    assert not [t for t in open_to if open_to[t] - reviewed and passed[t] - reviewing]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_review_plan_is_full(spark, sample_dirs, sample):
    tables = [read_table(spark, sample_dirs[sample], t) for t in TABLES_OF_A_PLAN]
    plan = [tuple(r) for r in match_reviewers(*tables).collect()]
    assert plan
    assert_full_plan(*[t.collect() for t in tables], plan)


def test_no_reviews_without_awards(spark, sample_dirs):
    peers, tasks, checks, xp = (read_table(spark, sample_dirs["sf0.001"], t) for t in TABLES_OF_A_PLAN)
    assert match_reviewers(peers, tasks, checks, xp.where("false")).collect() == []


def plain_reach(events, first, last):
    """Visits, visitors, median and ninth tenth of the visit lengths in a range of days."""
    days = defaultdict(list)
    for _, peer, date, time_s, state in sorted(set(events), key=lambda e: (str(e[3]), e[0])):
        if date and time_s is not None and state in (1, 2) and first <= date <= last:
            days[peer, date].append((time_s, _, state))
    lengths, badges = [], set()
    for (peer, _), rows in days.items():
        rows.sort()
        for (start, _, state), (end, _, following) in zip(rows, rows[1:]):
            if (state, following) == (1, 2):
                lengths.append(end - start)
                badges.add(peer)
    lengths.sort()
    return (len(lengths), len(badges), *(lengths[-(-len(lengths) * q // 100) - 1] for q in (50, 90))) if lengths else None


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_reach_equals_a_plain_count(spark, sample_dirs, sample):
    gate = read_table(spark, sample_dirs[sample], "gate_events")
    events = [tuple(r) for r in gate.collect()]
    summaries = daily_reach(gate).cache()
    found = {r["date"]: tuple(r)[1:] for r in rolling_reach(summaries).collect()}
    assert set(found) == {r["date"] for r in summaries.select("date").collect()}
    spans = {day: (day - dt.timedelta(days=27), day) for day in sorted(found)[::9]}
    for day, span in spans.items():
        visits, visitors, *lengths = plain_reach(events, *span)
        assert (found[day][0], *found[day][2:]) == (visits, *lengths)
        assert abs(found[day][1] - visitors) <= max(1, 0.05 * visitors)
    first, last = min(found), max(found)
    whole = reach_between(summaries, first, last).first()
    assert (whole["visits"], whole["median_s"], whole["p90_s"]) == tuple(plain_reach(events, first, last)[i] for i in (0, 2, 3))
    assert reach_between(summaries, "1990-01-01", "1990-02-01").collect() == []


def test_names_are_mended_once(spark, sample_dirs):
    school = load_school(spark, sample_dirs["sf0.001"])
    peers = [("Ann", None), ("bob", None), ("BOB", None), ("Zoë", None)]
    friends = [(1, " ann\t", "Ann"), (2, "Bob", "Zoe"), (3, "ZOË", "ann"), (4, "ZOË", None), (5, "", "BOB")]
    school = school.with_tables(
        peers=spark.createDataFrame(peers, SCHEMAS["peers"]), friends=spark.createDataFrame(friends, SCHEMAS["friends"])
    )
    broken = broken_names(school).cache()
    found = {tuple(r)[1:] for r in broken.where("table = 'friends'").collect()}
    # Bob is like two registered names, Zoe like none.
    assert found == {
        ("peer1", " ann\t", "Ann", 1), ("peer1", "Bob", None, 1), ("peer1", "ZOË", "Zoë", 2), ("peer1", "", None, 1),
        ("peer2", "Zoe", None, 1), ("peer2", "ann", "Ann", 1),
    }
    mended = with_registered_names(school.friends, "friends", broken)
    assert sorted(mended.collect()) == [(1, "Ann", "Ann"), (2, "Bob", "Zoe"), (3, "Zoë", "Ann"), (4, "Zoë", None), (5, "", "BOB")]
    again = broken_names(school.with_tables(friends=mended)).where("table = 'friends' and registered is not null")
    assert again.collect() == []


def test_mending_keeps_all_rows(spark, sample_dirs):
    school = load_school(spark, sample_dirs["odd"])
    broken = broken_names(school).cache()
    for table, columns in NAMING.items():
        names = {(r["column"], r["value"]): r["registered"] for r in broken.where(f"table = '{table}'").collect()}
        rows = [r.asDict() for r in school.table(table).collect()]
        expected = Counter(tuple((names.get((c, v)) or v) if c in columns else v for c, v in r.items()) for r in rows)
        assert Counter(map(tuple, with_registered_names(school.table(table), table, broken).collect())) == expected


def test_a_failed_report_does_not_stop_the_others(spark, sample_dirs, monkeypatch):
    def broken_report(spark, root):
        return spark.sql("select raise_error('no such day') as day")

    monkeypatch.setattr(jobs, "NIGHTLY_REPORTS", (jobs.total_xp, broken_report, jobs.most_friends))
    found = {r["report"]: r["rows"] for r in jobs.publish_reports(spark, sample_dirs["sf0.001"]).collect()}
    assert found == {"total_xp": jobs.total_xp(spark, sample_dirs["sf0.001"]).count(), "broken_report": None, "most_friends": 10}
