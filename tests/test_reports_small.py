"""Reports on small hand-built tables: edge cases and sort orders."""

from __future__ import annotations

import datetime as dt

import pytest

from peerlens.operators import attendance, points, progress

D = dt.date(2026, 3, 10)

PEERS = "nickname string, birthday date"
TASKS = "title string, parent_task string, max_xp bigint"
CHECKS = "id long, peer string, task string, date date"
REVIEWS = "id long, check_id long, checking_peer string, state string, time_s int"
AUTOTESTS = "id long, check_id long, state string, time_s int"
XP = "id long, check_id long, xp_amount long"
LEDGER = "id long, checking_peer string, checked_peer string, points_amount long"
GATE = "id long, peer string, date date, time_s int, state int"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def frame(spark):
    return lambda data, schema: spark.createDataFrame(data, schema)


def test_ledger_reports(frame):
    ledger = frame([(1, "a", "b", 3), (2, "b", "a", 1), (3, "a", "c", 5)], LEDGER)
    assert rows(points.net_transfers(ledger)) == [("a", "b", 2), ("b", "a", -2)]
    assert rows(points.points_change(ledger)) == [("a", 7), ("b", -2)]
    assert rows(points.points_change_from_net(ledger)) == [("a", 2), ("b", -2)]


def test_points_change_sums_to_zero_on_a_dense_ledger(frame):
    names = ["a", "b", "c", "d"]
    data = [(i, x, y, (i * 7) % 5) for i, (x, y) in enumerate((x, y) for x in names for y in names if x != y)]
    total = sum(r[1] for r in rows(points.points_change(frame(data, LEDGER))))
    assert total == 0


def test_success_rate_rounds_each_share_exactly(frame):
    checks = frame([(i, "p", "C1_x", D) for i in range(200)], CHECKS)
    xp = frame([(i, i, 100) for i in range(29)], XP)
    assert rows(progress.check_success_rate(checks, xp)) == [(15, 86)]


def test_last_review_without_verdict_is_null(frame):
    checks = frame([(1, "p", "C1_x", D), (2, "p", "C2_x", D + dt.timedelta(days=1))], CHECKS)
    reviews = frame(
        [(1, 1, "q", "Start", 3600), (2, 1, "q", "Success", 5100), (3, 2, "q", "Start", 7200)], REVIEWS
    )
    assert rows(progress.last_review_duration(checks, reviews)) == [(None,)]
    reviews2 = frame([(1, 1, "q", "Start", 86000), (2, 1, "q", "Success", 400)], REVIEWS)
    assert rows(progress.last_review_duration(checks.limit(1), reviews2)) == [("00:13:20",)]


def test_block_completers_forms(frame):
    tasks = frame(
        [("A1_x", None, 100), ("A2_y", "A1_x", 100), ("A3_z", "A2_y", 100), ("SQL1_q", None, 100), ("SQL2_r", "SQL1_q", 100)],
        TASKS,
    )
    checks = frame([(1, "p", "A1_x", D), (2, "p", "A2_y", D)], CHECKS)
    xp = frame([(1, 1, 100), (2, 2, 100)], XP)
    # Two awards in the three-task block A match the two-task block SQL.
    assert rows(progress.block_completers(checks, tasks, xp)) == [("p", D)]
    assert rows(progress.block_completers_intended(checks, tasks, xp, "A")) == []
    checks3 = frame([(1, "p", "A1_x", D), (2, "p", "A2_y", D), (3, "p", "A3_z", D + dt.timedelta(days=2))], CHECKS)
    xp3 = frame([(1, 1, 100), (2, 2, 100), (3, 3, 100)], XP)
    assert rows(progress.block_completers_intended(checks3, tasks, xp3, "A")) == [("p", D + dt.timedelta(days=2))]


def test_block_start_shares_forms(frame):
    peers = frame([("a", None), ("b", None), ("c", None), ("d", None)], PEERS)
    checks = frame([(1, "a", "A1_x", D), (2, "b", "DO1_y", D), (3, "c", "A1_x", D), (4, "c", "DO1_y", D)], CHECKS)
    assert rows(progress.block_start_shares(peers, checks, "A", "DO")) == [(50, 50, 75, 25)]
    assert rows(progress.block_start_shares_intended(peers, checks, "A", "DO")) == [(50, 50, 25, 25)]
    only_a = checks.where("task = 'A1_x'")
    assert rows(progress.block_start_shares(peers, only_a, "A", "DO")) == []
    assert rows(progress.block_start_shares_intended(peers, only_a, "A", "DO")) == [(50, 0, 0, 50)]


def test_birthday_rates_forms(frame):
    peers = frame([("a", dt.date(2000, 3, 10)), ("b", None), ("c", None), ("d", None)], PEERS)
    checks = frame([(1, "a", "C1_x", D)], CHECKS)
    reviews = frame([(1, 1, "b", "Start", 100), (2, 1, "b", "Success", 200)], REVIEWS)
    autotests = frame([(1, 1, "Start", 300), (2, 1, "Success", 400)], AUTOTESTS)
    assert rows(progress.birthday_check_rates(peers, checks, reviews, autotests)) == [(75, 0)]
    assert rows(progress.birthday_check_rates_intended(peers, checks, reviews, autotests)) == [(25, 0)]


def test_passed_two_not_third_forms(frame):
    peers = frame([("p", None), ("q", None)], PEERS)
    checks = frame(
        [
            (1, "p", "C1_a", D), (2, "p", "C1_b", D),
            (3, "q", "C1_a", D), (4, "q", "C1_b", D), (5, "q", "C2_c", D), (6, "q", "C2_c", D + dt.timedelta(days=1)),
        ],
        CHECKS,
    )
    xp = frame([(1, 1, 10), (2, 2, 10), (3, 3, 10), (4, 4, 10), (6, 6, 10)], XP)
    assert rows(progress.passed_two_not_third(peers, checks, xp, "C1_a", "C1_b", "C2_c")) == [("q",)]
    assert rows(progress.passed_two_not_third_intended(peers, checks, xp, "C1_a", "C1_b", "C2_c")) == [("p",)]


def test_task_depth_skips_orphans_and_cycles(frame):
    tasks = frame(
        [("C1_root", None, 1), ("C2_child", "C1_root", 1), ("C3_orphan", "C9_missing", 1), ("C4_x", "C5_y", 1), ("C5_y", "C4_x", 1), ("C6_self", "C6_self", 1)],
        TASKS,
    )
    assert sorted(rows(progress.task_depth(tasks))) == [("C1_root", 0), ("C2_child", 1)]


def test_task_depth_of_a_deep_chain(frame):
    chain = [("C0_t", None, 1)] + [(f"C{i % 10}_t{i}", (f"C{(i - 1) % 10}_t{i - 1}" if i > 1 else "C0_t"), 1) for i in range(1, 80)]
    depth = dict(rows(progress.task_depth(frame(chain, TASKS))))
    assert depth["C0_t"] == 0 and depth["C9_t79"] == 79 and len(depth) == 80


def _lucky_tables(frame, outcomes, max_xp=200):
    tasks = frame([("C1_x", None, max_xp)], TASKS)
    checks = frame([(i + 1, "p", "C1_x", D) for i in range(len(outcomes))], CHECKS)
    reviews = frame(
        [(2 * i + 1, i + 1, "q", "Start", 1000 + 10 * i) for i in range(len(outcomes))]
        + [(2 * i + 2, i + 1, "q", st, 1005 + 10 * i) for i, (st, _) in enumerate(outcomes)],
        REVIEWS,
    )
    autotests = frame([], AUTOTESTS)
    xp = frame([(i + 1, i + 1, amt) for i, (_, amt) in enumerate(outcomes) if amt is not None], XP)
    return checks, tasks, reviews, autotests, xp


def test_lucky_days_forms(frame):
    t = _lucky_tables(frame, [("Failure", None), ("Success", 200), ("Success", 200)])
    assert rows(progress.lucky_days(*t, 2)) == []
    assert rows(progress.lucky_days_intended(*t, 2)) == [(D,)]
    assert rows(progress.lucky_days(*_lucky_tables(frame, [("Success", 159)]), 1)) == [(D,)]
    assert rows(progress.lucky_days(*_lucky_tables(frame, [("Success", 158)]), 1)) == []


def test_most_tasks_forms(frame):
    peers = frame([("a", None), ("b", None)], PEERS)
    checks = frame([(1, "a", "C1_x", D), (2, "a", "C1_x", D), (3, "b", "C1_x", D), (4, "b", "C2_y", D)], CHECKS)
    xp = frame([(1, 1, 10), (2, 2, 20), (3, 3, 10), (4, 4, 10)], XP)
    assert sorted(rows(progress.most_tasks_peer(peers, checks, xp))) == [("a", 2), ("b", 2)]
    assert rows(progress.most_tasks_peer_intended(peers, checks, xp)) == [("b", 2)]
    assert rows(progress.most_xp_peer(peers, checks, xp)) == [("a", 30)]
    assert rows(progress.total_xp(peers, checks, xp)) == [("a", 20), ("b", 20)]


def test_visits_pair_each_entry_with_the_same_learners_next_exit(frame):
    gate = frame(
        [(1, "a", D, 9 * 3600, 1), (2, "b", D, 10 * 3600, 1), (3, "b", D, 11 * 3600, 2), (4, "a", D, 18 * 3600, 2)], GATE
    )
    assert rows(attendance.longest_on_campus(gate, D)) == [("a",)]


def test_last_arrival_forms(frame):
    gate = frame([(1, "a", D, 16 * 3600, 1), (2, "b", D - dt.timedelta(days=7), 16 * 3600, 1), (3, "c", D, 9 * 3600, 1)], GATE)
    assert sorted(rows(attendance.last_arrival(gate, D))) == [("a",), ("b",)]
    assert rows(attendance.last_arrival_intended(gate, D)) == [("a",)]


def test_long_absences_sums_breaks(frame):
    y = D - dt.timedelta(days=1)
    h = 3600
    gate = frame(
        [(1, "a", y, 9 * h, 1), (2, "a", y, 10 * h, 2), (3, "a", y, 10 * h + 900, 1), (4, "a", y, 11 * h, 2),
         (5, "a", y, 11 * h + 900, 1), (6, "a", y, 12 * h, 2)],
        GATE,
    )
    assert rows(attendance.long_absences(gate, D, 20 * 60)) == [("a",)]
    assert rows(attendance.long_absences(gate, D, 30 * 60)) == []


def test_attendance_counts_and_order(frame):
    gate = frame(
        [(i, p, D - dt.timedelta(days=d), 8 * 3600, s) for i, (p, d, s) in enumerate(
            [("z", 0, 1), ("z", 1, 1), ("a", 0, 1), ("a", 1, 1), ("m", 0, 2), ("m", 1, 2), ("m", 9, 2)])],
        GATE,
    )
    assert rows(attendance.early_arrivals(gate, 12 * 3600, 2)) == [("a",), ("z",)]
    assert rows(attendance.frequent_leavers(gate, D, 3, 1)) == [("m",)]
    assert rows(attendance.stayed_on_campus(gate, D)) == []


def test_runs_cross_time_buckets(frame):
    tasks = frame([("C1_x", None, 100)], TASKS)

    def day(states_and_times):
        checks = frame([(i + 1, "p", "C1_x", D) for i in range(len(states_and_times))], CHECKS)
        reviews = frame(
            [(i + 1, i + 1, "q", st, t) for i, (st, t) in enumerate(states_and_times)], REVIEWS
        )
        xp = frame([(i + 1, i + 1, 100) for i, (st, _) in enumerate(states_and_times) if st == "Success"], XP)
        return checks, tasks, reviews, frame([], AUTOTESTS), xp

    # A run of three spread over three ten-minute buckets, then one broken by a failure.
    spread = day([("Success", 590), ("Success", 1190), ("Success", 1810), ("Failure", 1900), ("Success", 1950)])
    assert rows(progress.lucky_days_intended(*spread, 3)) == [(D,)]
    assert rows(progress.lucky_days_intended(*spread, 4)) == []
    broken = day([("Success", 590), ("Failure", 600), ("Success", 1190), ("Success", None)])
    assert rows(progress.lucky_days_intended(*broken, 2)) == [(D,)]
    assert rows(progress.lucky_days_intended(*broken, 3)) == []
