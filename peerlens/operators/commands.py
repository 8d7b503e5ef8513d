"""The write path: logs of commands applied as set operations.

The school records one review or autotest call at a time; each call is
checked against the stored rows and against the calls accepted before it, and
a rejected call changes nothing.  Here a whole log is applied at once and the
result equals applying the calls one by one in ``seq`` order:

1. Start calls do not depend on verdicts, so they are decided first.  Among
   the starts that pass the row-level checks, the first of each unique key
   (by ``seq``) wins unless a stored row already holds the key.
2. Each verdict is matched to the latest accepted start of its key that came
   before it - an as-of lookup done with ``last(..., ignorenulls=True)`` over a
   window partitioned by the key and ordered by ``seq`` - falling back to the
   latest stored start.
3. Verdicts are deduplicated the same way as starts.
4. New ids continue from the stored maximum in ``seq`` order
   (:func:`peerlens.functions.ids.consecutive_ids`).

Every step is a join, an aggregation or a keyed window; no call is looked up
one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.frames import maybe_in
from peerlens.functions.ids import consecutive_ids, max_id
from peerlens.operators.integrity import award_eligible_checks, judge_awards
from peerlens.session import checkpoint_dir
from peerlens.schema import VERDICTS
from peerlens.sources.tables import School

C_BLOCK = "(?s)^C._"

# Learners that a new one meets in a row, and about how many pairs one task makes.
TILE = 256
TASK_PAIRS = 2_000_000


def latest_review_start(reviews: DataFrame, checks: DataFrame) -> DataFrame:
    """Latest review Start per (learner, reviewer, task): its check and time.

    "Latest" is the highest review id, finished or not, any date.
    Columns: checked_peer, checking_peer, task, found_check_id, found_check_time.
    """
    starts = reviews.where(F.col("state") == "Start").select(
        F.col("id").alias("rid"), "check_id", "checking_peer", "time_s"
    )
    chk = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"), "task").dropDuplicates(
        ["check_id"]
    )
    j = starts.join(chk, "check_id", "inner").where(
        F.col("checked_peer").isNotNull() & F.col("checking_peer").isNotNull() & F.col("task").isNotNull()
    )
    best = j.groupBy("checked_peer", "checking_peer", "task").agg(
        F.max_by(F.struct("check_id", "time_s"), "rid").alias("s")
    )
    return best.select(
        "checked_peer",
        "checking_peer",
        "task",
        F.col("s.check_id").alias("found_check_id"),
        F.col("s.time_s").alias("found_check_time"),
    )


def latest_autotest_start(autotests: DataFrame, checks: DataFrame) -> DataFrame:
    """Latest autotest Start per (learner, task): its check and time (highest autotest id).

    Columns: checked_peer, task, found_check_id, found_check_time.
    """
    starts = autotests.where(F.col("state") == "Start").select(F.col("id").alias("aid"), "check_id", "time_s")
    chk = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"), "task").dropDuplicates(
        ["check_id"]
    )
    j = starts.join(chk, "check_id", "inner").where(F.col("checked_peer").isNotNull() & F.col("task").isNotNull())
    best = j.groupBy("checked_peer", "task").agg(F.max_by(F.struct("check_id", "time_s"), "aid").alias("s"))
    return best.select(
        "checked_peer", "task", F.col("s.check_id").alias("found_check_id"), F.col("s.time_s").alias("found_check_time")
    )


def _known(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    k = keys.select(F.col(key).alias(flag + "_k")).where(F.col(flag + "_k").isNotNull()).distinct()
    return df.join(k.withColumn(flag, F.lit(True)), F.col(col) == F.col(flag + "_k"), "left").drop(flag + "_k")


def _stored_for(school: School, log: DataFrame, **needed: list[str]) -> School:
    """The school with only the checks of learners and tasks in a log, and the needed columns of their events.

    A call looks at nothing else of these tables, which are far larger than a
    log of some days; so they are cut before they are grouped or joined again.
    ``needed`` names the columns of each table of events that the log looks at.
    """
    pairs = log.select(F.col("checked_peer").alias("peer"), "task").distinct()
    checks = maybe_in(school.checks, pairs).join(pairs, ["peer", "task"], "left_semi").select(*school.checks.columns).checkpoint()
    ids = checks.select(F.col("id").alias("check_id")).distinct()

    def of_checks(events: DataFrame) -> DataFrame:
        return maybe_in(events, ids).join(ids, "check_id", "left_semi").select(*events.columns).checkpoint()

    return school.with_tables(checks=checks, **{name: of_checks(school.table(name).select(*cols)) for name, cols in needed.items()})


def _first_per_key(df: DataFrame, ok: str, key: list[str], flag: str) -> DataFrame:
    """Mark rows that repeat the key of an earlier row (by seq) among rows where ``ok`` holds.

    The first seq of each key is an aggregate joined back by key, so a key
    shared by many calls is not gathered in one window partition.
    """
    first = (
        df.where(F.col(ok))
        .groupBy(*[F.col(c).alias(f"_g_{c}") for c in key])
        .agg(F.min("seq").alias("_first_seq"))
    )
    cond = F.col(ok)
    for c in key:
        cond = cond & (F.col(c) == F.col(f"_g_{c}"))
    joined = df.join(first, cond, "left").drop(*[f"_g_{c}" for c in key])
    return joined.withColumn(flag, F.coalesce(F.col(ok) & (F.col("seq") != F.col("_first_seq")), F.lit(False))).drop(
        "_first_seq"
    )


def _reason(*checks: tuple[F.Column, str]) -> F.Column:
    expr = None
    for cond, label in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr


@dataclass(frozen=True)
class ReviewLogResult:
    """Outcome of a review call log.

    ``calls``: one row per call (seq, accepted, check_id, review_id, reason).
    ``new_checks`` / ``new_reviews``: the rows to append.  ``ledger``: the
    ledger with points accrued for the accepted starts; ``ledger_changes``:
    only its rows whose points changed.
    """

    calls: DataFrame
    new_checks: DataFrame
    new_reviews: DataFrame
    ledger: DataFrame
    ledger_changes: DataFrame

    def rejected(self, commands: DataFrame) -> DataFrame:
        return commands.join(self.calls.where(~F.col("accepted")).select("seq", "reason"), "seq", "inner")


def _decide_review_starts(starts: DataFrame, school: School) -> DataFrame:
    """Row verdicts for review Start calls (check ids are not given yet)."""
    s = _known(starts, "checked_peer", school.peers, "nickname", "_p1")
    s = _known(s, "checking_peer", school.peers, "nickname", "_p2")
    s = _known(s, "task", school.tasks, "title", "_t")
    stored = school.checks.select(
        F.col("peer").alias("_sp"), F.col("task").alias("_st"), F.col("date").alias("_sd"), F.lit(True).alias("_exists")
    ).where(F.col("_sp").isNotNull() & F.col("_st").isNotNull() & F.col("_sd").isNotNull()).distinct()
    s = s.join(
        stored,
        (F.col("checked_peer") == F.col("_sp")) & (F.col("task") == F.col("_st")) & (F.col("call_date") == F.col("_sd")),
        "left",
    ).drop("_sp", "_st", "_sd")
    known = F.col("_p1").isNotNull() & F.col("_p2").isNotNull() & F.col("_t").isNotNull()
    s = s.withColumn("_row_ok", known & F.col("_exists").isNull() & F.col("call_date").isNotNull())
    s = _first_per_key(s, "_row_ok", ["checked_peer", "task", "call_date"], "_repeat")
    reason = _reason(
        (F.col("_p1").isNull(), "unknown learner"),
        (F.col("_p2").isNull(), "unknown reviewer"),
        (F.col("_t").isNull(), "unknown task"),
        (F.col("call_date").isNull(), "no call date"),
        (F.col("_exists").isNotNull(), "check already exists"),
        (F.col("_repeat"), "check already exists"),
    )
    return s.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _decide_review_verdicts(
    verdicts: DataFrame,
    accepted_starts: DataFrame,
    school: School,
    reviewer_must_exist: bool,
) -> DataFrame:
    """Row verdicts for review verdict calls.

    ``accepted_starts`` holds (seq, checked_peer, checking_peer, task, time_s)
    of the Start calls accepted in the same log; a verdict sees those with a
    smaller seq before the stored starts.
    """
    triple = ["checked_peer", "checking_peer", "task"]
    mark = verdicts.select("seq", *triple, F.lit(None).cast("struct<seq:bigint,time_s:int>").alias("_start"))
    opened = accepted_starts.select(
        "seq", *triple, F.struct(F.col("seq").cast("long").alias("seq"), F.col("time_s")).alias("_start")
    )
    w = Window.partitionBy(*triple).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    asof = (
        mark.withColumn("_v", F.lit(True))
        .unionByName(opened.withColumn("_v", F.lit(False)))
        .withColumn("_prior", F.last("_start", ignorenulls=True).over(w))
        .where("_v")
        .select("seq", F.col("_prior.seq").alias("start_seq"), F.col("_prior.time_s").alias("_cmd_time"))
    )
    stored = latest_review_start(school.reviews, school.checks)
    v = verdicts.join(asof, "seq", "left").join(stored, triple, "left")
    has_cmd = F.col("start_seq").isNotNull()
    v = v.withColumn("start_check", F.when(has_cmd, F.lit(None).cast("long")).otherwise(F.col("found_check_id")))
    v = v.withColumn("start_time", F.when(has_cmd, F.col("_cmd_time")).otherwise(F.col("found_check_time")))
    v = v.withColumn("_found", has_cmd | F.col("found_check_id").isNotNull())
    if reviewer_must_exist:
        v = _known(v, "checking_peer", school.peers, "nickname", "_p2")
    else:
        v = v.withColumn("_p2", F.lit(True))
    # A verdict equal to a stored review row on (check, reviewer, state, time) repeats it.
    stored_rows = school.reviews.select(
        F.col("check_id").alias("_rc"),
        F.col("checking_peer").alias("_rp"),
        F.col("state").alias("_rs"),
        F.col("time_s").alias("_rt"),
        F.lit(True).alias("_dup_stored"),
    ).where(F.col("_rc").isNotNull() & F.col("_rt").isNotNull()).distinct()
    v = v.join(
        stored_rows,
        (F.col("start_check") == F.col("_rc"))
        & (F.col("checking_peer") == F.col("_rp"))
        & (F.col("state") == F.col("_rs"))
        & (F.col("time_s") == F.col("_rt")),
        "left",
    ).drop("_rc", "_rp", "_rs", "_rt")
    good_state = F.coalesce(F.col("state").isin(list(VERDICTS)), F.lit(False))
    timed = F.col("time_s").isNotNull() & F.col("start_time").isNotNull()
    later = F.col("time_s") > F.col("start_time")
    v = v.withColumn(
        "_row_ok", good_state & F.col("_found") & F.col("_p2").isNotNull() & timed & later & F.col("_dup_stored").isNull()
    )
    v = v.withColumn("_check_key", F.coalesce(F.col("start_check"), -F.col("start_seq")))
    v = _first_per_key(v, "_row_ok", ["_check_key", "checking_peer", "state", "time_s"], "_repeat")
    reason = _reason(
        (~good_state, "not a verdict state"),
        (~F.col("_found"), "no start"),
        (F.col("_p2").isNull(), "unknown reviewer"),
        (~timed, "time is null"),
        (~later, "not after the start"),
        (F.col("_dup_stored").isNotNull(), "verdict already recorded"),
        (F.col("_repeat"), "verdict already recorded"),
    )
    return v.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _no_review_starts(calls: DataFrame) -> DataFrame:
    """An empty start decision with the columns later steps read."""
    return calls.limit(0).select(
        "seq", "checked_peer", "checking_peer", "task", "time_s", "call_date",
        F.lit(None).cast("string").alias("reason"), F.lit(False).alias("accepted"),
    )


def _no_review_verdicts(calls: DataFrame) -> DataFrame:
    """An empty verdict decision with the columns later steps read."""
    return calls.limit(0).select(
        "seq", "checking_peer", "state", "time_s",
        F.lit(None).cast("long").alias("start_seq"), F.lit(None).cast("long").alias("start_check"),
        F.lit(None).cast("string").alias("reason"), F.lit(False).alias("accepted"),
    )


def apply_review_log(
    commands: DataFrame,
    school: School,
    starts: bool = True,
    verdicts: bool = True,
    reviewer_must_exist: bool = False,
) -> ReviewLogResult:
    """Apply a review call log (state Start opens a check, a verdict closes one).

    With ``starts`` or ``verdicts`` off, calls of that kind are left out of the
    log.  Ledger points accrue for every accepted start.
    """
    cols = ["seq", "call_date", "checked_peer", "checking_peer", "task", "state", "time_s"]
    log = commands.select(*cols)
    spark = commands.sparkSession
    empty = log.limit(0)
    start_calls = log.where(F.col("state") == "Start") if starts else empty
    verdict_calls = log.where(~F.coalesce(F.col("state") == "Start", F.lit(False))) if verdicts else empty

    checkpoint_dir(spark)
    known = _stored_for(school, log, reviews=school.reviews.columns)
    # Decisions are checkpointed once: the id numbering and every output read
    # them back instead of recomputing the joins and windows behind them.
    s = _decide_review_starts(start_calls, known).checkpoint() if starts else _no_review_starts(start_calls)
    ok_starts = s.where("accepted").select("seq", "checked_peer", "checking_peer", "task", "time_s", "call_date")
    if verdicts:
        v = _decide_review_verdicts(verdict_calls, ok_starts, known, reviewer_must_exist).checkpoint()
    else:
        v = _no_review_verdicts(verdict_calls)

    check_base = max_id(school.checks)
    review_base = max_id(school.reviews)
    new_check_ids = consecutive_ids(ok_starts.select("seq"), ["seq"], check_base, "check_id")
    accepted_rows = s.where("accepted").select("seq").unionByName(v.where("accepted").select("seq"))
    new_review_ids = consecutive_ids(accepted_rows, ["seq"], review_base, "review_id")

    start_out = (
        s.select("seq", "accepted", "reason")
        .join(new_check_ids, "seq", "left")
        .join(new_review_ids, "seq", "left")
    )
    start_ids = new_check_ids.select(F.col("seq").alias("start_seq"), F.col("check_id").alias("_new_check"))
    verdict_full = v.join(start_ids, "start_seq", "left").withColumn(
        "check_id", F.coalesce(F.col("start_check"), F.col("_new_check"))
    )
    verdict_out = verdict_full.select("seq", "accepted", "reason", "check_id").join(new_review_ids, "seq", "left")
    calls = start_out.unionByName(verdict_out).select(
        "seq",
        "accepted",
        F.when(F.col("accepted"), F.col("check_id")).alias("check_id"),
        F.when(F.col("accepted"), F.col("review_id")).alias("review_id"),
        "reason",
    )

    new_checks = ok_starts.join(new_check_ids, "seq", "inner").select(
        F.col("check_id").alias("id"), F.col("checked_peer").alias("peer"), "task", F.col("call_date").alias("date")
    )
    new_start_rows = ok_starts.join(new_check_ids, "seq", "inner").join(new_review_ids, "seq", "inner").select(
        F.col("review_id").alias("id"), "check_id", "checking_peer", F.lit("Start").alias("state"), "time_s"
    )
    new_verdict_rows = verdict_full.where("accepted").join(new_review_ids, "seq", "inner").select(
        F.col("review_id").alias("id"), "check_id", "checking_peer", "state", "time_s"
    )
    new_reviews = new_start_rows.unionByName(new_verdict_rows)
    pair_checks = new_checks.select("id", "peer")
    ledger = accrue_points(school.ledger, pair_checks, new_start_rows)
    changes = accrued_rows(school.ledger, pair_checks, new_start_rows)
    return ReviewLogResult(
        calls=calls, new_checks=new_checks, new_reviews=new_reviews, ledger=ledger, ledger_changes=changes
    )


def start_reviews(commands: DataFrame, school: School) -> ReviewLogResult:
    """Open checks from the Start calls of a review log (verdict calls are ignored)."""
    return apply_review_log(commands, school, starts=True, verdicts=False)


def finish_reviews(commands: DataFrame, school: School) -> ReviewLogResult:
    """Record the verdict calls of a review log against the stored starts only."""
    return apply_review_log(commands, school, starts=False, verdicts=True, reviewer_must_exist=True)


def record_review_commands(commands: DataFrame, school: School) -> ReviewLogResult:
    """Apply a whole review call log: open checks, record verdicts, accrue points."""
    return apply_review_log(commands, school, starts=True, verdicts=True)


@dataclass(frozen=True)
class AutotestLogResult:
    """Outcome of an autotest call log: per-call verdicts and the rows to append."""

    calls: DataFrame
    new_autotests: DataFrame

    def rejected(self, commands: DataFrame) -> DataFrame:
        return commands.join(self.calls.where(~F.col("accepted")).select("seq", "reason"), "seq", "inner")


def apply_autotest_log(
    commands: DataFrame, school: School, starts: bool = True, verdicts: bool = True
) -> AutotestLogResult:
    """Apply an autotest call log; only block C tasks take autotests.

    A Start attaches to the check of the learner and task's latest review row
    (any state), which must have a Success review.  A verdict closes the
    latest autotest Start of the learner and task, stored or accepted earlier
    in the log, when strictly later.
    """
    cols = ["seq", "call_date", "checked_peer", "task", "state", "time_s"]
    log = commands.select(*cols)
    checkpoint_dir(commands.sparkSession)
    last_id, pair = max_id(school.autotests), ["checked_peer", "task"]
    c_task = F.coalesce(F.col("task").rlike(C_BLOCK), F.lit(False))
    # Calls for other tasks are rejected, whatever is stored.
    school = _stored_for(school, log.where(c_task), reviews=["id", "check_id", "state"], autotests=school.autotests.columns)
    empty = log.limit(0)
    start_calls = log.where(F.col("state") == "Start") if starts else empty
    verdict_calls = log.where(~F.coalesce(F.col("state") == "Start", F.lit(False))) if verdicts else empty
    passed = school.reviews.where(F.col("state") == "Success").select(F.col("check_id").alias("_pc")).distinct()
    passed = passed.withColumn("_passed", F.lit(True))

    # Starts: the check of the latest review row of (learner, task).
    chk = school.checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"), "task").dropDuplicates(
        ["check_id"]
    )
    latest_review = (
        school.reviews.select(F.col("id").alias("rid"), "check_id")
        .join(chk, "check_id", "inner")
        .groupBy(*pair)
        .agg(F.max_by("check_id", "rid").alias("review_check"))
    )
    s = start_calls.join(latest_review, pair, "left").join(passed, F.col("review_check") == F.col("_pc"), "left")
    stored_starts = school.autotests.where((F.col("state") == "Start") & F.col("time_s").isNotNull()).select(
        F.col("check_id").alias("_ac"), F.col("time_s").alias("_at"), F.lit(True).alias("_dup_stored")
    ).distinct()
    s = s.join(
        stored_starts, (F.col("review_check") == F.col("_ac")) & (F.col("time_s") == F.col("_at")), "left"
    ).drop("_ac", "_at")
    s = s.withColumn(
        "_row_ok", c_task & F.col("review_check").isNotNull() & F.col("_passed").isNotNull() & F.col("_dup_stored").isNull()
    )
    s = s.withColumn("_tkey", F.coalesce(F.col("time_s"), -F.col("seq")))
    s = _first_per_key(s, "_row_ok", ["review_check", "_tkey"], "_repeat")
    s_reason = _reason(
        (~c_task, "not a block C task"),
        (F.col("review_check").isNull(), "no reviewed check"),
        (F.col("_passed").isNull(), "review not passed"),
        (F.col("_dup_stored").isNotNull(), "autotest already recorded"),
        (F.col("_repeat"), "autotest already recorded"),
    )
    s = s.withColumn("reason", s_reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "check_id", F.col("review_check")
    ).checkpoint()
    ok_starts = s.where("accepted").select("seq", *pair, "check_id", "time_s")

    # Verdicts: as-of the latest accepted start call, else the latest stored start.
    mark = verdict_calls.select("seq", *pair, F.lit(None).cast("struct<check_id:bigint,time_s:int>").alias("_start"))
    opened = ok_starts.select("seq", *pair, F.struct("check_id", "time_s").alias("_start"))
    w = Window.partitionBy(*pair).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    asof = (
        mark.withColumn("_v", F.lit(True))
        .unionByName(opened.withColumn("_v", F.lit(False)))
        .withColumn("_prior", F.last("_start", ignorenulls=True).over(w))
        .where("_v")
        .select("seq", F.col("_prior.check_id").alias("_cmd_check"), F.col("_prior.time_s").alias("_cmd_time"),
                F.col("_prior").isNotNull().alias("_cmd_found"))
    )
    stored = latest_autotest_start(school.autotests, school.checks)
    v = verdict_calls.join(asof, "seq", "left").join(stored, pair, "left")
    v = v.withColumn("check_id", F.when(F.col("_cmd_found"), F.col("_cmd_check")).otherwise(F.col("found_check_id")))
    v = v.withColumn("start_time", F.when(F.col("_cmd_found"), F.col("_cmd_time")).otherwise(F.col("found_check_time")))
    v = v.withColumn("_found", F.col("_cmd_found") | F.col("found_check_id").isNotNull())
    v = v.join(passed, F.col("check_id") == F.col("_pc"), "left")
    stored_rows = school.autotests.select(
        F.col("check_id").alias("_ac"), F.col("state").alias("_as"), F.col("time_s").alias("_at"), F.lit(True).alias("_dup_stored")
    ).where(F.col("_ac").isNotNull() & F.col("_at").isNotNull()).distinct()
    v = v.join(
        stored_rows,
        (F.col("check_id") == F.col("_ac")) & (F.col("state") == F.col("_as")) & (F.col("time_s") == F.col("_at")),
        "left",
    ).drop("_ac", "_as", "_at")
    good_state = F.coalesce(F.col("state").isin(list(VERDICTS)), F.lit(False))
    timed = F.col("time_s").isNotNull() & F.col("start_time").isNotNull()
    later = F.col("time_s") > F.col("start_time")
    v = v.withColumn(
        "_row_ok",
        c_task & good_state & F.col("_found") & timed & later & F.col("_passed").isNotNull() & F.col("_dup_stored").isNull(),
    )
    v = _first_per_key(v, "_row_ok", ["check_id", "state", "time_s"], "_repeat")
    v_reason = _reason(
        (~c_task, "not a block C task"),
        (~good_state, "not a verdict state"),
        (~F.coalesce(F.col("_found"), F.lit(False)), "no start"),
        (~timed, "time is null"),
        (~later, "not after the start"),
        (F.col("_passed").isNull(), "review not passed"),
        (F.col("_dup_stored").isNotNull(), "autotest already recorded"),
        (F.col("_repeat"), "autotest already recorded"),
    )
    v = v.withColumn("reason", v_reason).withColumn("accepted", F.col("reason").isNull()).checkpoint()

    accepted_rows = ok_starts.select("seq").unionByName(v.where("accepted").select("seq"))
    new_ids = consecutive_ids(accepted_rows, ["seq"], last_id, "autotest_id")
    decided = s.select("seq", "accepted", "reason", "check_id", "time_s", F.lit("Start").alias("state")).unionByName(
        v.select("seq", "accepted", "reason", "check_id", "time_s", "state")
    )
    with_ids = decided.join(new_ids, "seq", "left")
    calls = with_ids.select(
        "seq",
        "accepted",
        F.when(F.col("accepted"), F.col("check_id")).alias("check_id"),
        F.when(F.col("accepted"), F.col("autotest_id")).alias("autotest_id"),
        "reason",
    )
    new_autotests = with_ids.where("accepted").select(
        F.col("autotest_id").alias("id"), "check_id", "state", "time_s"
    )
    return AutotestLogResult(calls=calls, new_autotests=new_autotests)


def start_autotests(commands: DataFrame, school: School) -> AutotestLogResult:
    """Start autotests from the Start calls of an autotest log."""
    return apply_autotest_log(commands, school, starts=True, verdicts=False)


def finish_autotests(commands: DataFrame, school: School) -> AutotestLogResult:
    """Record the verdict calls of an autotest log against the stored starts."""
    return apply_autotest_log(commands, school, starts=False, verdicts=True)


def record_autotest_commands(commands: DataFrame, school: School) -> AutotestLogResult:
    """Apply a whole autotest call log."""
    return apply_autotest_log(commands, school, starts=True, verdicts=True)


def _start_counts(checks: DataFrame, starts: DataFrame) -> DataFrame:
    chk = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")).dropDuplicates(["check_id"])
    return (
        starts.where(F.col("state") == "Start")
        .select("check_id", "checking_peer")
        .join(chk, "check_id", "inner")
        .groupBy("checking_peer", "checked_peer")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def accrue_points(ledger: DataFrame, checks: DataFrame, starts: DataFrame) -> DataFrame:
    """Add one point per new review Start to the reviewer's rows against the reviewed.

    ``starts`` are review rows; rows whose state is not exactly Start are
    ignored.  The reviewed learner is the peer of the start's check.  Starts
    are counted per pair first, so the ledger is joined once.  Every ledger
    row of a repeated pair gets the full count; NULL amounts stay NULL; pairs
    missing from the ledger are not created.
    Columns: id, checking_peer, checked_peer, points_amount.
    """
    counts = _start_counts(checks, starts)
    return ledger.join(counts, ["checking_peer", "checked_peer"], "left").select(
        "id", "checking_peer", "checked_peer", (F.col("points_amount") + F.coalesce(F.col("_n"), F.lit(0))).alias("points_amount")
    )


def accrued_rows(ledger: DataFrame, checks: DataFrame, starts: DataFrame) -> DataFrame:
    """Only the ledger rows that :func:`accrue_points` changes, with their new amounts.

    Writing these as upserts keyed by id updates a large ledger without
    rewriting it.  Columns: id, checking_peer, checked_peer, points_amount.
    """
    counts = _start_counts(checks, starts)
    return ledger.join(counts, ["checking_peer", "checked_peer"], "inner").select(
        "id", "checking_peer", "checked_peer", (F.col("points_amount") + F.col("_n")).alias("points_amount")
    )


def with_changes(stored: DataFrame, added: DataFrame | None = None, changed: DataFrame | None = None, key: str = "id") -> DataFrame:
    """A table as stored, with appended rows and with rows replaced by key.

    The write-path jobs store only what a log changes (appended rows, and
    replaced rows for the ledger); this reads the resulting table.
    """
    out = stored
    if changed is not None:
        out = out.join(changed.select(key), key, "left_anti").unionByName(changed)
    if added is not None:
        out = out.unionByName(added)
    return out


def _tiles(learners: DataFrame, tasks: int) -> DataFrame:
    """Numbered learners (name, at) in runs of up to TILE: the first number and the names in order."""
    runs = learners.groupBy((F.floor(F.col("at") / TILE) * TILE).alias("first")).agg(
        F.sort_array(F.collect_list(F.struct("at", "name"))).alias("names")
    )
    return runs.repartitionByRange(tasks, "first").select("first", F.col("names.name").alias("names"))


def pair_rows(new: DataFrame, known: DataFrame, base: int) -> DataFrame:
    """Ledger rows between ``new`` learners and ``known`` ones, and among the new, with ids.

    ``new`` and ``known`` have a ``nickname`` column and do not overlap.  Every
    ordered pair (a, b), a != b, with at least one new learner appears once,
    with points 0 and consecutive ids from base + 1.  There are about
    2 * new * known pairs by definition, so they are made where they are
    written, never shuffled or sorted, and in an order that Parquet stores in
    a small part of a byte per row: each new learner in turn meets the same
    short run of others.  The ids follow from the two learners' numbers.  The new
    learners are broadcast: as many rows as their square are written anyway.
    Columns: id, checking_peer, checked_peer, points_amount.
    """
    fresh = consecutive_ids(new.select("nickname"), ["nickname"], -1, "at").select(F.col("nickname").alias("name"), "at")
    others = consecutive_ids(known.select("nickname"), ["nickname"], -1, "at").select(F.col("nickname").alias("name"), "at")
    n, k = fresh.count(), others.count()
    each = F.broadcast(fresh.select(F.col("name").alias("a"), F.col("at").alias("i")))

    def met(learners: DataFrame, size: int) -> DataFrame:
        tasks = max(1, min(size // TILE, n * size // TASK_PAIRS) + 1)
        return _tiles(learners, tasks).crossJoin(each).select("first", "a", "i", F.posexplode("names").alias("pos", "b"))

    def rows(pairs: DataFrame, at: F.Column, start: int, checking: str, checked: str) -> DataFrame:
        return pairs.select(
            (F.lit(int(base) + 1 + start).cast("long") + at).alias("id"),
            F.col(checking).alias("checking_peer"),
            F.col(checked).alias("checked_peer"),
            F.lit(0).cast("long").alias("points_amount"),
        )

    i, other = F.col("i"), F.col("first") + F.col("pos")
    with_known, among = met(others, k), met(fresh, n).where(other != i)
    return (
        rows(with_known, i * k + other, 0, "a", "b")
        .unionByName(rows(with_known, i * k + other, n * k, "b", "a"))
        .unionByName(rows(among, i * (n - 1) + other - (other > i).cast("long"), 2 * n * k, "a", "b"))
    )


def seed_ledger(peers: DataFrame, ledger: DataFrame, new_peers: DataFrame) -> DataFrame:
    """Zero-point ledger rows to and from every learner for each new learner.

    ``peers`` are all registered learners, the new ones included.  The result
    is every ordered pair (a, b), a != b, with at least one new learner, once,
    with consecutive ids above the ledger's maximum (see :func:`pair_rows`).
    Columns: id, checking_peer, checked_peer, points_amount.
    """
    everyone = peers.select("nickname").where(F.col("nickname").isNotNull()).distinct()
    new = new_peers.select("nickname").where(F.col("nickname").isNotNull()).distinct()
    old = everyone.join(new, "nickname", "left_anti")
    return pair_rows(new, old, max_id(ledger))


def open_ledger_pairs(reviews: DataFrame, checks: DataFrame, peers: DataFrame, ledger: DataFrame) -> DataFrame:
    """A zero-point ledger row for each reviewer and learner who met in a review but have none.

    Points accrue only on a pair's existing row.  Pairs come from review
    Starts between two different registered learners, so the output grows with
    the reviews held, not with the square of the learners.  Ids go on from the
    ledger's maximum.  Columns: id, checking_peer, checked_peer, points_amount.
    """
    pair = ["checking_peer", "checked_peer"]
    learners = peers.select("nickname").distinct()
    reviewed = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")).distinct()
    met = (
        reviews.where(F.col("state") == "Start")
        .join(reviewed, "check_id")
        .where(F.col("checking_peer") != F.col("checked_peer"))
        .select(*pair)
        .distinct()
    )
    for side in pair:
        met = met.join(learners.withColumnRenamed("nickname", side), side, "left_semi")
    missing = met.join(ledger.select(*pair), pair, "left_anti")
    return consecutive_ids(missing, pair, max_id(ledger)).select("id", *pair, F.lit(0).cast("long").alias("points_amount"))


def append_with_ids(batch: DataFrame, table: DataFrame, order: str = "seq", id_col: str = "id") -> DataFrame:
    """Number a batch of appended rows after the table's current maximum id, in batch order.

    Ids are consecutive and all exceed the stored maximum (0 for an empty
    table).  Columns: the batch's, plus ``id_col``.
    """
    return consecutive_ids(batch, [order], max_id(table, id_col), id_col)


def delete_rows(df: DataFrame, lo: int | None = None, hi: int | None = None, ids: Iterable[int] = (), key: str = "id") -> DataFrame:
    """Rows whose key is neither between ``lo`` and ``hi`` (inclusive) nor in ``ids``.

    Repeated rows are kept; nothing else is touched (points are never refunded).
    """
    hit = F.lit(False)
    if lo is not None and hi is not None:
        hit = hit | F.col(key).between(int(lo), int(hi))
    ids = [int(i) for i in ids]
    if ids:
        hit = hit | F.col(key).isin(ids)
    return df.where(~F.coalesce(hit, F.lit(False)))


def cascade_delete(school: School, learners: DataFrame, tasks: DataFrame) -> tuple[School, DataFrame]:
    """Delete learners and tasks with every row that depends on them.

    ``learners`` has a ``nickname`` column, ``tasks`` a ``title`` column.  A
    learner takes their peers row, their checks, the reviews they gave, ledger,
    friend and recommendation rows naming them on either side, and their gate
    events; a task takes its checks; a removed check takes its reviews,
    autotests and awards.  Children of a deleted task keep their dangling
    parent, and awards of checks a deleted learner only reviewed stay.
    Returns the pruned tables and a summary (table, rows_removed, rows_left).
    """
    checkpoint_dir(school.peers.sparkSession)
    # The deleted keys are small sets; each is computed once and checkpointed,
    # so the ten pruned tables do not recompute them.
    gone_peer = learners.select(F.col("nickname").alias("_k")).where(F.col("_k").isNotNull()).distinct().checkpoint()
    gone_task = tasks.select(F.col("title").alias("_k")).where(F.col("_k").isNotNull()).distinct().checkpoint()

    def without(df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
        return df.join(keys, F.col(col) == F.col("_k"), "left_anti")

    def hit(col: str, keys: DataFrame) -> DataFrame:
        return school.checks.join(keys, F.col(col) == F.col("_k"), "left_semi").select(F.col("id").alias("_k"))

    checks = without(without(school.checks, "peer", gone_peer), "task", gone_task)
    gone_checks = hit("peer", gone_peer).unionByName(hit("task", gone_task)).where(F.col("_k").isNotNull()).distinct().checkpoint()
    pruned = School(
        peers=without(school.peers, "nickname", gone_peer),
        tasks=without(school.tasks, "title", gone_task),
        checks=checks,
        reviews=without(without(school.reviews, "checking_peer", gone_peer), "check_id", gone_checks),
        autotests=without(school.autotests, "check_id", gone_checks),
        ledger=without(without(school.ledger, "checking_peer", gone_peer), "checked_peer", gone_peer),
        friends=without(without(school.friends, "peer1", gone_peer), "peer2", gone_peer),
        recommendations=without(without(school.recommendations, "peer", gone_peer), "recommended_peer", gone_peer),
        xp=without(school.xp, "check_id", gone_checks),
        gate_events=without(school.gate_events, "peer", gone_peer),
    )
    parts = []
    for name, before in school.items():
        after = pruned.table(name)
        parts.append(
            before.agg(F.count(F.lit(1)).alias("_b"))
            .crossJoin(after.agg(F.count(F.lit(1)).alias("_a")))
            .select(F.lit(name).alias("table"), (F.col("_b") - F.col("_a")).alias("rows_removed"), F.col("_a").alias("rows_left"))
        )
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return pruned, summary


def record_award_commands(
    log: DataFrame, xp: DataFrame, checks: DataFrame, tasks: DataFrame, reviews: DataFrame, autotests: DataFrame
) -> DataFrame:
    """Judge a log of XP award calls as if each were inserted in turn, and number the accepted ones.

    A call is rejected by the award rules, or when the same amount was awarded
    to the check before, in the table or by an earlier call.  No award changes
    whether another passes the rules, so only the first of equal calls counts.
    Columns: seq, check_id, xp_amount, accepted, xp_id, reason.
    """
    checkpoint_dir(log.sparkSession)
    pair = ["check_id", "xp_amount"]
    calls = log.select(F.col("seq").alias("id"), *pair)
    named = calls.select("check_id").distinct()
    events = [maybe_in(table.select("check_id", "state"), named).join(named, "check_id", "left_semi") for table in (reviews, autotests)]
    judged = judge_awards(calls, award_eligible_checks(*events), checks, tasks)
    stored = maybe_in(xp, named).join(named, "check_id", "left_semi").select(*pair).distinct().withColumn("stored", F.lit(True))
    first = calls.groupBy(*pair).agg(F.min("id").alias("first"))
    known = judged.join(stored, pair, "left").join(first, pair, "left")
    repeated = F.coalesce("stored", F.lit(False)) | (F.col("id") > F.col("first"))
    reason = F.coalesce("reason", F.when(repeated, F.lit("already awarded")))
    verdicts = known.select(F.col("id").alias("seq"), *pair, reason.alias("reason")).checkpoint()
    numbered = consecutive_ids(verdicts.where("reason is null").select("seq"), ["seq"], max_id(xp, "id"), "xp_id")
    return verdicts.join(numbered, "seq", "left").select("seq", *pair, F.col("reason").isNull().alias("accepted"), "xp_id", "reason")
