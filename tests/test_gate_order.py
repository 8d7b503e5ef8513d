"""The gate order fold against a direct, row-by-row reading of the rule."""

from __future__ import annotations

import datetime as dt

import pytest

from peerlens.operators.gate_order import admit_gate_events, record_gate_commands
from peerlens.sources.tables import read_table


def _greatest(times):
    if not times:
        return None
    if any(t is None for t in times):
        return None  # a NULL time counts as the greatest, and reads as NULL
    return max(times)


def gate_model(rows):
    """Judge rows one by one in id order; one verdict per distinct id."""
    verdict, accepted_ids, days = {}, set(), {}
    for r in sorted(rows, key=lambda r: r["id"]):
        if r["id"] in verdict:
            continue
        if r["id"] in accepted_ids:
            verdict[r["id"]] = False
            continue
        key = (r["peer"], r["date"])
        day = days.setdefault(key, []) if r["date"] is not None else []
        n = len(day)
        last_entry = _greatest([t for s, t in day if s == 1])
        last_exit = _greatest([t for s, t in day if s == 2])
        t, s = r["time_s"], r["state"]
        if s == 1:
            ok = n % 2 == 0 and (last_exit is None or (t is not None and t > last_exit))
        elif s is None or s == 2:
            ok = n % 2 == 1 and t is not None and last_entry is not None and t > last_entry
        else:
            ok = False
        verdict[r["id"]] = ok
        if ok:
            accepted_ids.add(r["id"])
            if r["date"] is not None:
                day.append((s, t))
    return verdict


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_fold_equals_row_by_row_rule(spark, sample_dirs, sample):
    gate = read_table(spark, sample_dirs[sample], "gate_events")
    got = {r["id"]: r["accepted"] for r in admit_gate_events(gate).collect()}
    expected = gate_model([r.asDict() for r in gate.collect()])
    assert len(got) == len(expected)
    bad = [(i, expected[i], got.get(i)) for i in expected if expected[i] != got.get(i)]
    assert not bad, bad[:5]


def test_rule_examples(spark):
    d = dt.date(2026, 1, 5)
    rows = [
        # in 09:00, in 10:00, out 09:30, in 09:30: accept, reject, accept, reject
        (1, "a", d, 9 * 3600, 1),
        (2, "a", d, 10 * 3600, 1),
        (3, "a", d, 9 * 3600 + 1800, 2),
        (4, "a", d, 9 * 3600 + 1800, 1),
        # an exit with no entry, an overnight exit dated the next day
        (5, "b", d, 8 * 3600, 2),
        (6, "c", d, 23 * 3600, 1),
        (7, "c", d + dt.timedelta(days=1), 3600, 2),
        # unknown state, and an entry without a date (always accepted)
        (8, "d", d, 3600, 3),
        (9, "e", None, None, 1),
        # the same read stored twice keeps the first verdict
        (10, "f", d, 3600, 1),
        (10, "f", d, 3600, 1),
    ]
    df = spark.createDataFrame(rows, "id long, peer string, date date, time_s int, state int")
    got = {r["id"]: r["accepted"] for r in admit_gate_events(df).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: True, 7: False, 8: False, 9: True, 10: True}


def log_model(stored, calls, learners):
    """Apply the calls one by one to the stored rows: accepted, new id."""
    days, ids = {}, set()
    for r in stored:
        if r["id"] not in ids and r["date"] is not None:
            days.setdefault((r["peer"], r["date"]), []).append((r["state"], r["time_s"]))
        ids.add(r["id"])
    top, out = max(ids, default=0), {}
    for c in sorted(calls, key=lambda c: c["seq"]):
        day = days.setdefault((c["peer"], c["date"]), []) if c["date"] is not None else []
        last_entry, last_exit = (_greatest([t for s, t in day if s == kind]) for kind in (1, 2))
        t, s = c["time_s"], c["state"]
        if s == 1:
            ok = len(day) % 2 == 0 and (last_exit is None or (t is not None and t > last_exit))
        else:
            ok = s in (None, 2) and len(day) % 2 == 1 and None not in (t, last_entry) and t > last_entry
        ok = ok and c["peer"] in learners
        if ok:
            day.append((s, t))
            top += 1
        out[c["seq"]] = (ok, top if ok else None)
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_log_equals_one_call_at_a_time(spark, sample_dirs, sample):
    log, gate, peers = (read_table(spark, sample_dirs[sample], n) for n in ("gate_commands", "gate_events", "peers"))
    rows = record_gate_commands(log, gate, peers).collect()
    learners = {r["nickname"] for r in peers.collect()}
    expected = log_model([r.asDict() for r in gate.collect()], [r.asDict() for r in log.collect()], learners)
    assert {r["seq"]: (r["accepted"], r["gate_event_id"]) for r in rows} == expected
    assert all(r["accepted"] == (r["reason"] is None) for r in rows) and len(rows) == len(expected)


def test_log_goes_on_from_stored_rows(spark):
    d = dt.date(2026, 1, 5)
    event, call = "id long, peer string, date date, time_s int, state int", "seq long, peer string, date date, time_s int, state int"
    # a is inside since 100; b's exit without a time reads as no exit; c has only an exit, which the rule would not admit.
    stored = [(5, "a", d, 100, 1), (5, "a", d, 100, 1), (6, "b", d, 50, 1), (7, "b", d, None, 2), (9, "c", d, 70, 2)]
    calls = [(1, "a", d, 90, 2), (2, "a", d, 110, 2), (3, "a", d, 110, 1), (4, "b", d, None, 1), (5, "b", d, 60, 2), (6, "c", d, 80, 2), (7, "A", d, 1, 1), (8, "a", None, 1, 1)]
    peers = spark.createDataFrame([(p,) for p in "abc"], "nickname string")
    rows = record_gate_commands(spark.createDataFrame(calls, call), spark.createDataFrame(stored, event), peers).collect()
    assert {r["seq"]: r["gate_event_id"] for r in rows if r["accepted"]} == {2: 10, 4: 11, 8: 12}
    empty = record_gate_commands(spark.createDataFrame(calls, call), spark.createDataFrame([], event), peers).collect()
    assert {r["seq"]: r["gate_event_id"] for r in empty if r["accepted"]} == {3: 1, 4: 2, 8: 3}
