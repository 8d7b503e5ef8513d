"""Plain-Python models that apply command logs one call at a time.

They follow the rules literally, call by call, and serve as the expected
result for the set-based Spark operators.  They read small sample tables only.
"""

from __future__ import annotations

import re

C_BLOCK = re.compile(r"^C._", re.S)


def _rows(df):
    return [r.asDict() for r in df.collect()]


class ReviewModel:
    def __init__(self, peers, tasks, checks, reviews, ledger):
        self.peers = {r["nickname"] for r in _rows(peers)}
        self.tasks = {r["title"] for r in _rows(tasks)}
        checks = _rows(checks)
        reviews = _rows(reviews)
        self.check_peer, self.check_task = {}, {}
        self.check_keys = set()
        for c in checks:
            self.check_peer[c["id"]] = c["peer"]
            self.check_task[c["id"]] = c["task"]
            if c["peer"] is not None and c["task"] is not None and c["date"] is not None:
                self.check_keys.add((c["peer"], c["task"], c["date"]))
        self.review_keys = {
            (r["check_id"], r["checking_peer"], r["state"], r["time_s"])
            for r in reviews
            if None not in (r["check_id"], r["checking_peer"], r["state"], r["time_s"])
        }
        self.latest = {}
        for r in sorted(reviews, key=lambda r: r["id"]):
            if r["state"] != "Start" or r["check_id"] not in self.check_peer:
                continue
            triple = (self.check_peer[r["check_id"]], r["checking_peer"], self.check_task[r["check_id"]])
            if None in triple:
                continue
            self.latest[triple] = (r["check_id"], r["time_s"])
        self.next_check = max([c["id"] for c in checks] or [0])
        self.next_review = max([r["id"] for r in reviews] or [0])
        self.points = {}

    def apply(self, calls, starts=True, verdicts=True, reviewer_must_exist=False):
        out = {}
        for c in sorted(calls, key=lambda c: c["seq"]):
            is_start = c["state"] == "Start"
            if (is_start and not starts) or (not is_start and not verdicts):
                continue
            triple = (c["checked_peer"], c["checking_peer"], c["task"])
            if is_start:
                key = (c["checked_peer"], c["task"], c["call_date"])
                ok = (
                    c["checked_peer"] in self.peers
                    and c["checking_peer"] in self.peers
                    and c["task"] in self.tasks
                    and c["call_date"] is not None
                    and key not in self.check_keys
                )
                if not ok:
                    out[c["seq"]] = (False, None, None)
                    continue
                self.next_check += 1
                self.next_review += 1
                self.check_keys.add(key)
                self.latest[triple] = (self.next_check, c["time_s"])
                pair = (c["checking_peer"], c["checked_peer"])
                self.points[pair] = self.points.get(pair, 0) + 1
                out[c["seq"]] = (True, self.next_check, self.next_review)
                continue
            start = self.latest.get(triple)
            ok = (
                c["state"] in ("Success", "Failure")
                and start is not None
                and (not reviewer_must_exist or c["checking_peer"] in self.peers)
                and c["time_s"] is not None
                and start[1] is not None
                and c["time_s"] > start[1]
                and (start[0], c["checking_peer"], c["state"], c["time_s"]) not in self.review_keys
            )
            if not ok:
                out[c["seq"]] = (False, None, None)
                continue
            self.next_review += 1
            self.review_keys.add((start[0], c["checking_peer"], c["state"], c["time_s"]))
            out[c["seq"]] = (True, start[0], self.next_review)
        return out


class AutotestModel:
    def __init__(self, checks, reviews, autotests):
        checks = _rows(checks)
        reviews = _rows(reviews)
        autotests = _rows(autotests)
        peer = {c["id"]: c["peer"] for c in checks}
        task = {c["id"]: c["task"] for c in checks}
        self.passed = {r["check_id"] for r in reviews if r["state"] == "Success"}
        self.review_check = {}
        for r in sorted(reviews, key=lambda r: r["id"]):
            if r["check_id"] in peer:
                self.review_check[(peer[r["check_id"]], task[r["check_id"]])] = r["check_id"]
        self.keys = {
            (a["check_id"], a["state"], a["time_s"])
            for a in autotests
            if None not in (a["check_id"], a["state"], a["time_s"])
        }
        self.latest = {}
        for a in sorted(autotests, key=lambda a: a["id"]):
            if a["state"] == "Start" and a["check_id"] in peer:
                pair = (peer[a["check_id"]], task[a["check_id"]])
                if None not in pair:
                    self.latest[pair] = (a["check_id"], a["time_s"])
        self.next_id = max([a["id"] for a in autotests] or [0])

    def apply(self, calls, starts=True, verdicts=True):
        out = {}
        for c in sorted(calls, key=lambda c: c["seq"]):
            is_start = c["state"] == "Start"
            if (is_start and not starts) or (not is_start and not verdicts):
                continue
            pair = (c["checked_peer"], c["task"])
            c_task = c["task"] is not None and bool(C_BLOCK.match(c["task"]))
            if is_start:
                check = self.review_check.get(pair)
                ok = (
                    c_task
                    and check is not None
                    and check in self.passed
                    and (c["time_s"] is None or (check, "Start", c["time_s"]) not in self.keys)
                )
                if not ok:
                    out[c["seq"]] = (False, None, None)
                    continue
                self.next_id += 1
                if c["time_s"] is not None:
                    self.keys.add((check, "Start", c["time_s"]))
                self.latest[pair] = (check, c["time_s"])
                out[c["seq"]] = (True, check, self.next_id)
                continue
            start = self.latest.get(pair)
            ok = (
                c_task
                and c["state"] in ("Success", "Failure")
                and start is not None
                and c["time_s"] is not None
                and start[1] is not None
                and c["time_s"] > start[1]
                and start[0] in self.passed
                and (start[0], c["state"], c["time_s"]) not in self.keys
            )
            if not ok:
                out[c["seq"]] = (False, None, None)
                continue
            self.next_id += 1
            self.keys.add((start[0], c["state"], c["time_s"]))
            out[c["seq"]] = (True, start[0], self.next_id)
        return out
