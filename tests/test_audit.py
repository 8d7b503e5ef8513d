"""The audit's counts against a row-by-row reading of the rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from peerlens.operators.integrity import audit_counts, integrity_violations
from peerlens.sources.tables import load_school

PATTERN = re.compile(r"^(CPP|C|DO|A|SQL)._", re.S)
KEYS = {t: "id" for t in ("checks", "reviews", "autotests", "ledger", "friends", "recommendations", "xp", "gate_events")}
KEYS.update(peers="nickname", tasks="title")
NOT_NULL = {
    "checks": ("peer", "task"), "reviews": ("check_id", "checking_peer"), "autotests": ("check_id",),
    "ledger": ("checking_peer", "checked_peer"), "friends": ("peer1", "peer2"),
    "recommendations": ("peer", "recommended_peer"), "xp": ("check_id", "xp_amount"), "gate_events": ("peer",),
}
UNIQUE = {
    "checks": ("peer", "task", "date"), "reviews": ("check_id", "checking_peer", "state", "time_s"),
    "autotests": ("check_id", "state", "time_s"), "xp": ("check_id", "xp_amount"),
}
REFS = {
    "checks": (("peer", "peers"), ("task", "tasks")), "reviews": (("check_id", "checks"), ("checking_peer", "peers")),
    "autotests": (("check_id", "checks"),), "ledger": (("checking_peer", "peers"), ("checked_peer", "peers")),
    "friends": (("peer1", "peers"), ("peer2", "peers")),
    "recommendations": (("peer", "peers"), ("recommended_peer", "peers")),
    "xp": (("check_id", "checks"),), "gate_events": (("peer", "peers"),),
}


def expected_counts(t: dict[str, list[dict]]) -> Counter:
    parents = {name: {r[KEYS[name]] for r in t[name] if r[KEYS[name]] is not None} for name in ("peers", "tasks", "checks")}
    passed = {r["check_id"] for r in t["reviews"] if r["state"] == "Success"}
    verdict = {r["check_id"] for r in t["autotests"] if r["state"] is not None and r["state"] != "Start"}
    auto_ok = {r["check_id"] for r in t["autotests"] if r["state"] == "Success"}
    eligible = {c for c in passed if c not in verdict or c in auto_ok}
    task_of = {r["id"]: r["task"] for r in t["checks"]}
    cap = {r["title"]: r["max_xp"] for r in t["tasks"]}
    out = Counter()
    for name, rows in t.items():
        key = KEYS[name]
        held = Counter(r[key] for r in rows)
        groups = Counter(tuple(r[c] for c in UNIQUE[name]) for r in rows) if name in UNIQUE else Counter()
        for r in rows:
            if r[key] is None or held[r[key]] > 1:
                out[(name, "primary_key")] += 1
            if name in NOT_NULL and any(r[c] is None for c in NOT_NULL[name]):
                out[(name, "not_null")] += 1
            if name in UNIQUE:
                g = tuple(r[c] for c in UNIQUE[name])
                if None not in g and groups[g] > 1:
                    out[(name, "unique")] += 1
            if name in REFS and any(r[c] is not None and r[c] not in parents[p] for c, p in REFS[name]):
                out[(name, "foreign_key")] += 1
            if name == "tasks":
                bad = r["title"] is None or not PATTERN.match(r["title"])
                bad = bad or (r["parent_task"] is not None and not PATTERN.match(r["parent_task"]))
                if bad:
                    out[(name, "title")] += 1
            if name in ("reviews", "autotests") and r["state"] is not None and r["state"] not in ("Start", "Success", "Failure"):
                out[(name, "state")] += 1
            if name == "gate_events" and r["state"] is not None and r["state"] not in (1, 2):
                out[(name, "state")] += 1
            if name == "autotests" and r["check_id"] not in passed:
                out[(name, "autotest")] += 1
            if name == "xp":
                c = cap.get(task_of.get(r["check_id"]))
                over = r["xp_amount"] is not None and c is not None and r["xp_amount"] > c
                if r["check_id"] not in eligible or over:
                    out[(name, "award")] += 1
    return out


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_audit_counts_equal_row_by_row_rules(spark, sample_dirs, sample):
    school = load_school(spark, sample_dirs[sample])
    tables = {name: [r.asDict() for r in df.collect()] for name, df in school.items()}
    got = {(r[0], r[1]): r[2] for r in audit_counts(spark, integrity_violations(school)).collect()}
    expected = expected_counts(tables)
    assert len(got) == 36
    bad = {k: (expected.get(k, 0), v) for k, v in got.items() if expected.get(k, 0) != v}
    assert not bad, bad
