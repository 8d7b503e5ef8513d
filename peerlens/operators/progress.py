"""Reports on learners' progress: checks, reviews, autotests and XP awards.

A check is one attempt of a learner at a task.  Its outcome is spread over the
review and autotest event logs and the XP table; most reports read "has an XP
row" as success.  Where the stored reports' SQL departs from what they were
meant to compute, both forms exist: ``name`` follows the SQL, and
``name_intended`` the stated purpose.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.exprs import block_of, hms, pct, state_rank
from peerlens.functions.frames import keep_max
from peerlens.operators.attendance import daily_visits
from peerlens.schema import STATES


def _learner_checks(peers: DataFrame, checks: DataFrame) -> DataFrame:
    """Checks whose peer is a registered learner (exact name)."""
    return checks.join(peers.select(F.col("nickname").alias("peer")), "peer", "left_semi")


def completed_tasks(peers: DataFrame, checks: DataFrame, tasks: DataFrame, xp: DataFrame) -> DataFrame:
    """Every XP award with the learner's name, the task title and the amount.

    Columns: peer, task, xp; sorted by peer, task.
    """
    awards = xp.select("check_id", F.col("xp_amount").alias("xp")).join(
        checks.select(F.col("id").alias("check_id"), "peer", "task"), "check_id", "inner"
    )
    return (
        awards.join(peers.select(F.col("nickname").alias("peer")), "peer", "inner")
        .join(tasks.select(F.col("title").alias("task")), "task", "inner")
        .select("peer", "task", "xp")
        .orderBy("peer", "task")
    )


def check_success_rate(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Percent of checks with an XP row, and percent without.

    Every row counts, repeats included.  Each percentage is rounded on its
    own.  Columns: successful_checks, unsuccessful_checks.
    """
    c = checks.agg(F.count(F.lit(1)).alias("c"))
    x = xp.agg(F.count(F.lit(1)).alias("x"))
    both = c.crossJoin(x)
    return both.select(
        pct("x", "c", "no checks to rate").alias("successful_checks"),
        pct(F.col("c") - F.col("x"), "c", "no checks to rate").alias("unsuccessful_checks"),
    )


def top_task_per_day(checks: DataFrame) -> DataFrame:
    """For every check date, the task or tasks checked most often, ties kept.

    The window runs over the (date, task) counts, not over the checks, so it
    holds at most one row per task and day.  Columns: date, task; newest first.
    """
    counts = checks.groupBy("date", "task").agg(F.count("task").alias("n"))
    w = Window.partitionBy("date")
    return (
        counts.withColumn("_top", F.max("n").over(w))
        .where(F.col("n") == F.col("_top"))
        .select("date", "task")
        .orderBy(F.col("date").desc_nulls_first(), "task")
    )


def last_review_duration(checks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Verdict time minus start time of the check owning the latest review event.

    Review events are ordered by their check's date, then their time, newest
    first with NULL first, then by review id.  The latest is found with one
    global ``max`` over a sort key rather than a sort.  The duration wraps at
    midnight and is written HH:mm:ss; it is NULL when that check has no
    verdict.  More than one Start or verdict row fails the job, as the stored
    report's scalar subquery does.  Column: delta_time.
    """
    pairs = reviews.select(F.col("id").alias("rid"), "check_id", "time_s").join(
        checks.select(F.col("id").alias("check_id"), "date"), "check_id", "inner"
    )
    key = F.struct(
        F.col("date").isNull().alias("a"),
        F.col("date").alias("b"),
        F.col("time_s").isNull().alias("c"),
        F.col("time_s").alias("d"),
        F.col("rid").alias("e"),
    )
    latest = pairs.agg(F.max_by("check_id", key).alias("_c"))
    own = reviews.join(F.broadcast(latest), F.col("check_id") == F.col("_c"), "inner")
    is_start = F.col("state") == "Start"
    is_verdict = F.col("state").isNotNull() & (F.col("state") != "Start")
    agg = own.agg(
        F.count_if(is_start).alias("n_start"),
        F.count_if(is_verdict).alias("n_verdict"),
        F.max(F.when(is_start, F.col("time_s"))).alias("s"),
        F.max(F.when(is_verdict, F.col("time_s"))).alias("v"),
    )
    text = hms(F.pmod(F.col("v") - F.col("s"), F.lit(86400)))
    return agg.select(
        F.when(
            (F.col("n_start") > 1) | (F.col("n_verdict") > 1),
            F.raise_error(F.lit("the latest check has more than one start or verdict")).cast("string"),
        )
        .when(F.col("s").isNull() | F.col("v").isNull(), F.lit(None).cast("string"))
        .otherwise(text)
        .alias("delta_time")
    )


def _awarded_pairs(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """(checks row, xp row) pairs of the same check id."""
    return xp.select("check_id", "xp_amount", F.col("id").alias("xp_id")).join(
        checks.select(F.col("id").alias("check_id"), "peer", "task", "date"), "check_id", "inner"
    )


def block_completers(checks: DataFrame, tasks: DataFrame, xp: DataFrame) -> DataFrame:
    """Stored-report form of "who completed a block".

    A learner qualifies when their award count in some block (repeat awards
    included) equals the task count of some block, any block; the date shown
    is the latest check date of all checks (a NULL date ranks first), with the
    learner's checks of that date.  Columns: peer, date.
    """
    task_counts = tasks.groupBy(block_of("title").alias("b")).agg(F.count(F.lit(1)).alias("size"))
    sizes = task_counts.select("size").distinct()  # at most one row per block, six in all
    awards = _awarded_pairs(checks, xp).groupBy("peer", block_of("task").alias("b")).agg(
        F.count(F.lit(1)).alias("n")
    )
    qualified = awards.join(F.broadcast(sizes), F.col("n") == F.col("size"), "left_semi").select("peer").distinct()
    top = checks.agg(F.max(F.struct(F.col("date").isNull().alias("nul"), F.col("date").alias("d"))).alias("_k"))
    top_rows = checks.join(
        F.broadcast(top),
        (F.col("date").isNull() & F.col("_k.nul")) | (F.col("date") == F.col("_k.d")),
        "inner",
    ).select("peer", "date")
    return top_rows.join(qualified, "peer", "left_semi").distinct()


def block_completers_intended(checks: DataFrame, tasks: DataFrame, xp: DataFrame, block: str) -> DataFrame:
    """Learners with an award for every task of ``block``, and when they finished it.

    The date is the latest, over the block's tasks, of the learner's first
    awarded date for that task; NULL if some task has only NULL-dated awards.
    Columns: peer, date.
    """
    titles = tasks.where(block_of("title") == F.lit(block)).select(F.col("title").alias("task")).distinct()
    size = titles.agg(F.count(F.lit(1)).alias("_size"))
    awarded = checks.join(xp.select(F.col("check_id").alias("id")), "id", "left_semi").where(
        F.col("peer").isNotNull()
    )
    per_task = (
        awarded.join(titles, "task", "left_semi")
        .groupBy("peer", "task")
        .agg(F.min("date").alias("first"))
    )
    per_peer = per_task.groupBy("peer").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("first").alias("last"),
        F.count_if(F.col("first").isNull()).alias("n_null"),
    )
    return per_peer.join(F.broadcast(size), F.col("n") == F.col("_size"), "inner").select(
        "peer", F.when(F.col("n_null") > 0, F.lit(None).cast("date")).otherwise(F.col("last")).alias("date")
    )


def _block_starters(checks: DataFrame, block_1: str, block_2: str) -> DataFrame:
    return (
        checks.select("peer", block_of("task").alias("b"))
        .where(F.col("b").isin(block_1, block_2))
        .distinct()
    )


def block_start_shares(peers: DataFrame, checks: DataFrame, block_1: str, block_2: str) -> DataFrame:
    """Stored-report form of the block start shares.

    Percent of learners with a check in block 1, in block 2, in either (the
    stored report labels the union "both"), and in neither.  As stored, there
    is no row at all when one of the blocks has no starter.  Columns:
    started_block1, started_block2, started_both_blocks, didnt_start_any_block.
    """
    pairs = _block_starters(checks, block_1, block_2)
    counts = pairs.agg(
        F.count_if(F.col("b") == block_1).alias("s1"),
        F.count_if(F.col("b") == block_2).alias("s2"),
        F.count_distinct("peer").alias("u"),
    )
    p = peers.agg(F.count(F.lit(1)).alias("p"))
    return (
        counts.crossJoin(p)
        .where((F.col("s1") > 0) & (F.col("s2") > 0))
        .select(
            pct("s1", "p").alias("started_block1"),
            pct("s2", "p").alias("started_block2"),
            pct("u", "p").alias("started_both_blocks"),
            pct(F.col("p") - F.col("u"), "p").alias("didnt_start_any_block"),
        )
    )


def block_start_shares_intended(peers: DataFrame, checks: DataFrame, block_1: str, block_2: str) -> DataFrame:
    """Percent of learners who started block 1, block 2, both, and neither. Always one row."""
    flags = (
        _block_starters(checks, block_1, block_2)
        .join(peers.select(F.col("nickname").alias("peer")), "peer", "left_semi")
        .groupBy("peer")
        .agg(F.max(F.col("b") == block_1).alias("f1"), F.max(F.col("b") == block_2).alias("f2"))
    )
    counts = flags.agg(
        F.count_if("f1").alias("a"),
        F.count_if("f2").alias("b"),
        F.count_if(F.col("f1") & F.col("f2")).alias("both"),
        F.count(F.lit(1)).alias("any"),
    )
    p = peers.agg(F.count(F.lit(1)).alias("p"))
    return counts.crossJoin(p).select(
        pct("a", "p").alias("started_block1"),
        pct("b", "p").alias("started_block2"),
        pct("both", "p").alias("started_both_blocks"),
        pct(F.col("p") - F.col("any"), "p").alias("didnt_start_any_block"),
    )


def _event_counts(reviews: DataFrame, autotests: DataFrame) -> tuple[DataFrame, DataFrame]:
    r = reviews.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("nr"),
        F.count_if(F.col("state") == "Success").alias("rs"),
        F.count_if(F.col("state") == "Failure").alias("rf"),
    )
    a = autotests.groupBy(F.col("check_id").alias("a_check")).agg(
        F.count(F.lit(1)).alias("na"),
        F.count_if(F.col("state") == "Success").alias("as_"),
        F.count_if(F.col("state") == "Failure").alias("af"),
    )
    return r, a


def _birthday_checks(peers: DataFrame, checks: DataFrame, null_matches: bool) -> DataFrame:
    p = peers.select(F.col("nickname").alias("peer"), "birthday")
    same_day = (F.month("birthday") == F.month("date")) & (F.dayofmonth("birthday") == F.dayofmonth("date"))
    cond = same_day | (F.col("birthday").isNull() & F.col("date").isNull()) if null_matches else same_day
    return checks.select("id", "peer", "date").join(p, "peer", "inner").where(cond)


def birthday_check_rates(peers: DataFrame, checks: DataFrame, reviews: DataFrame, autotests: DataFrame) -> DataFrame:
    """Stored-report form: success and failure event rows on birthday checks, as percent of learners.

    The stored report counts rows of reviews x autotests of each birthday
    check.  Here each check's reviews and autotests are first reduced to
    counts, and the number of matching row pairs is computed from them, so the
    product is never built.  Values may exceed 100.
    Columns: successful_checks, unsuccessful_checks.
    """
    r, a = _event_counts(reviews, autotests)
    rows = (
        _birthday_checks(peers, checks, null_matches=True)
        .join(r, F.col("id") == F.col("check_id"), "inner")
        .join(a, F.col("id") == F.col("a_check"), "left")
    )
    na = F.coalesce(F.col("na"), F.lit(0))
    with_a = na > 0
    succ = F.when(
        with_a, F.col("nr") * na - (F.col("nr") - F.col("rs")) * (na - F.col("as_"))
    ).otherwise(F.col("rs"))
    fail = F.when(
        with_a, F.col("nr") * na - (F.col("nr") - F.col("rf")) * (na - F.col("af"))
    ).otherwise(F.col("rf"))
    totals = rows.agg(
        F.coalesce(F.sum(succ), F.lit(0)).alias("s"), F.coalesce(F.sum(fail), F.lit(0)).alias("f")
    )
    p = peers.agg(F.count(F.lit(1)).alias("p"))
    return totals.crossJoin(p).select(
        pct("s", "p").alias("successful_checks"), pct("f", "p").alias("unsuccessful_checks")
    )


def birthday_check_rates_intended(
    peers: DataFrame, checks: DataFrame, reviews: DataFrame, autotests: DataFrame
) -> DataFrame:
    """Percent of learners who passed, and who failed, a check on their birthday.

    Passed: a Success review and no autotest verdict, or a Success autotest.
    Failed: a Failure review or autotest.  A learner counts once on each side.
    Columns: successful_checks, unsuccessful_checks.
    """
    r, a = _event_counts(reviews, autotests)
    rows = (
        _birthday_checks(peers, checks, null_matches=False)
        .join(r, F.col("id") == F.col("check_id"), "left")
        .join(a, F.col("id") == F.col("a_check"), "left")
    )
    rs = F.coalesce(F.col("rs"), F.lit(0))
    as_ = F.coalesce(F.col("as_"), F.lit(0))
    af = F.coalesce(F.col("af"), F.lit(0))
    rf = F.coalesce(F.col("rf"), F.lit(0))
    passed = (rs > 0) & ((as_ + af == 0) | (as_ > 0))
    failed = (rf > 0) | (af > 0)
    per_peer = rows.groupBy("peer").agg(F.max(passed).alias("ok"), F.max(failed).alias("bad"))
    totals = per_peer.agg(F.count_if("ok").alias("s"), F.count_if("bad").alias("f"))
    p = peers.agg(F.count(F.lit(1)).alias("p"))
    return totals.crossJoin(p).select(
        pct("s", "p").alias("successful_checks"), pct("f", "p").alias("unsuccessful_checks")
    )


def total_xp(peers: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """XP per learner counting the largest award of each task. Columns: peer, xp; ascending."""
    best = (
        _awarded_pairs(_learner_checks(peers, checks), xp)
        .groupBy("peer", "task")
        .agg(F.max("xp_amount").alias("best"))
    )
    return best.groupBy("peer").agg(F.sum("best").alias("xp")).orderBy(F.col("xp").asc_nulls_last(), "peer")


def passed_two_not_third(
    peers: DataFrame, checks: DataFrame, xp: DataFrame, task_1: str, task_2: str, task_3: str
) -> DataFrame:
    """Stored-report form: awards for tasks 1 and 2 and an unawarded attempt at task 3.

    One row per combination of an awarded check of task 1, one of task 2 and an
    unawarded check of task 3 of the same learner.  Combinations are counted
    per learner and expanded at the end, instead of joining the three sets.
    Column: peers.
    """
    own = _learner_checks(peers, checks).where(F.col("task").isin(task_1, task_2, task_3))
    awards = own.join(xp.select(F.col("check_id").alias("id")), "id", "inner")
    s = awards.groupBy("peer").agg(
        F.count_if(F.col("task") == task_1).alias("a"), F.count_if(F.col("task") == task_2).alias("b")
    )
    n = (
        own.where(F.col("task") == task_3)
        .join(xp.select(F.col("check_id").alias("id")), "id", "left_anti")
        .groupBy("peer")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    combos = s.join(n, "peer", "inner").select("peer", (F.col("a") * F.col("b") * F.col("c")).alias("k"))
    return combos.where(F.col("k") > 0).select(
        F.col("peer").alias("peers"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"))).alias("_i")
    ).select("peers")


def passed_two_not_third_intended(
    peers: DataFrame, checks: DataFrame, xp: DataFrame, task_1: str, task_2: str, task_3: str
) -> DataFrame:
    """Learners who passed tasks 1 and 2 and have not passed task 3. Column: peers."""
    passed = (
        _learner_checks(peers, checks)
        .where(F.col("task").isin(task_1, task_2, task_3))
        .join(xp.select(F.col("check_id").alias("id")), "id", "left_semi")
        .groupBy("peer")
        .agg(
            F.max(F.col("task") == task_1).alias("p1"),
            F.max(F.col("task") == task_2).alias("p2"),
            F.max(F.col("task") == task_3).alias("p3"),
        )
    )
    return passed.where(F.col("p1") & F.col("p2") & ~F.col("p3")).select(F.col("peer").alias("peers"))


def task_depth(tasks: DataFrame) -> DataFrame:
    """Number of ancestors of every task reachable from a root of the curriculum tree.

    Computed by pointer jumping: every task keeps a pointer to an ancestor and
    the distance to it, and each round replaces the pointer by the pointer's
    pointer, doubling the distance covered.  A tree of depth d needs about
    log2(d) rounds of one join each, instead of d rounds of a recursive query,
    and there is no depth limit.  Tasks under a missing parent, under a
    self-parent or in a cycle never reach a root and are left out.  Each round
    is checkpointed to the shared checkpoint folder, which keeps the plan
    small and survives lost executors.  Columns: title, prev_count.
    """
    from peerlens.session import checkpoint_dir

    spark = tasks.sparkSession
    checkpoint_dir(spark)
    nodes = tasks.select("title", "parent_task").where(F.col("title").isNotNull()).distinct()
    # status: 1 = reached a root (dist is the depth), 0 = still climbing, -1 = never reaches one
    state = nodes.select(
        "title",
        F.when(F.col("parent_task") == F.col("title"), F.lit(None)).otherwise(F.col("parent_task")).alias("ptr"),
        F.when(F.col("parent_task").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent_task").isNull(), F.lit(1))
        .when(F.col("parent_task") == F.col("title"), F.lit(-1))
        .otherwise(F.lit(0))
        .alias("status"),
    ).checkpoint()
    rounds = 0
    limit = None
    while True:
        climbing = state.where(F.col("status") == 0).count()
        if climbing == 0:
            break
        if limit is None:
            limit = max(1, state.count()).bit_length() + 1
        if rounds >= limit:
            # Whoever still climbs after log2(n) + 1 doublings is on a cycle.
            state = state.withColumn("status", F.when(F.col("status") == 0, F.lit(-1)).otherwise(F.col("status")))
            break
        up = state.select(
            F.col("title").alias("_t"),
            F.col("ptr").alias("_ptr"),
            F.col("dist").alias("_dist"),
            F.col("status").alias("_status"),
        )
        j = state.join(up, F.col("ptr") == F.col("_t"), "left")
        climbing_now = F.col("status") == 0
        state = j.select(
            "title",
            F.when(climbing_now & (F.col("_status") == 0), F.col("_ptr"))
            .when(climbing_now, F.lit(None))
            .otherwise(F.col("ptr"))
            .alias("ptr"),
            F.when(climbing_now & F.col("_status").isin(0, 1), F.col("dist") + F.col("_dist"))
            .otherwise(F.col("dist"))
            .alias("dist"),
            F.when(climbing_now & F.col("_t").isNull(), F.lit(-1))
            .when(climbing_now, F.col("_status"))
            .otherwise(F.col("status"))
            .alias("status"),
        ).checkpoint()
        rounds += 1
    return state.where(F.col("status") == 1).select("title", F.col("dist").cast("int").alias("prev_count")).distinct()


def _day_outcomes(checks: DataFrame, tasks: DataFrame, reviews: DataFrame, autotests: DataFrame, xp: DataFrame) -> DataFrame:
    """One row per (check, award) with the check's date, time and lucky-day value.

    Per check one event is kept: autotests before reviews, then Failure,
    Success, Start, then the earliest time.  The choice is an aggregate over a
    sort key, not a window.  The value is the event's state when the award is
    at least 80 % of the task's maximum (rounded, halves up), else Failure.
    """
    labels = list(STATES)
    chk = (
        checks.select("id", "date", "task")
        .dropDuplicates(["id"])
        .join(tasks.select(F.col("title").alias("task"), "max_xp"), "task", "inner")
    )
    ev = (
        reviews.where(F.col("state").isin(labels))
        .select("check_id", "time_s", "state", F.lit(1).alias("src"))
        .unionByName(
            autotests.where(F.col("state").isin(labels)).select("check_id", "time_s", "state", F.lit(0).alias("src"))
        )
    )
    # Failure first, then Success, then Start.
    pref = F.lit(len(labels) + 1) - state_rank("state")
    chosen = ev.groupBy("check_id").agg(
        F.min(
            F.struct(
                F.col("src").alias("src"),
                pref.alias("pref"),
                F.col("time_s").isNull().alias("tnull"),
                F.col("time_s").alias("time_s"),
                F.col("state").alias("state"),
            )
        ).alias("e")
    )
    rows = chk.join(chosen, F.col("id") == F.col("check_id"), "inner").join(
        xp.select(F.col("id").alias("xp_id"), F.col("check_id").alias("x_check"), "xp_amount"),
        F.col("id") == F.col("x_check"),
        "left",
    )
    max_xp = F.col("max_xp")
    share = F.when(
        F.col("xp_amount").isNull() | max_xp.isNull() | (max_xp == 0), F.lit(0)
    ).otherwise(pct(F.col("xp_amount"), max_xp))
    return rows.select(
        "date",
        F.col("id").alias("check_id"),
        "xp_id",
        F.col("e.time_s").alias("time_s"),
        F.when(share >= 80, F.col("e.state")).otherwise(F.lit("Failure")).alias("value"),
    )


def _day_order() -> list:
    return [F.col("time_s").asc_nulls_last(), F.col("check_id").asc(), F.col("xp_id").asc_nulls_last()]


def lucky_days(
    checks: DataFrame, tasks: DataFrame, reviews: DataFrame, autotests: DataFrame, xp: DataFrame, n: int
) -> DataFrame:
    """Stored-report form: days whose first ``n`` checks share one non-Failure value.

    The stored report compares two row numbers, which is equal only for a run
    that opens the day.  So only each day's first ``n`` rows are needed: the
    ``row_number() <= n`` filter becomes a per-day top-n that Spark applies
    before the shuffle.  Column: date.
    """
    rows = _day_outcomes(checks, tasks, reviews, autotests, xp)
    w = Window.partitionBy("date").orderBy(*_day_order())
    first = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(n))
    per_day = first.groupBy("date").agg(
        F.count(F.lit(1)).alias("k"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    return per_day.where(
        (F.col("k") == int(n)) & (F.col("lo") == F.col("hi")) & (F.col("lo") != "Failure")
    ).select("date")


RUN_BUCKET_SECONDS = 600


def lucky_days_intended(
    checks: DataFrame, tasks: DataFrame, reviews: DataFrame, autotests: DataFrame, xp: DataFrame, n: int
) -> DataFrame:
    """Days holding ``n`` or more consecutive successful checks in time order. Column: date.

    A busy day is not sorted in one task.  Its rows are split into buckets of
    ``RUN_BUCKET_SECONDS`` of the day (rows without a time last), which are
    contiguous in the day's order.  Each bucket is reduced, in its own
    window partition, to a summary of its Success runs: the run it starts
    with, the run it ends with, its longest run, and whether it is all
    Success.  A day's summaries (at most one per bucket) are then combined in
    order with ``aggregate``, which joins a bucket's leading run to the run
    left open by the buckets before it.  Inside a bucket a run is identified
    by the number of other rows before it, a running count that does not
    depend on how tied copies are ordered.
    """
    rows = _day_outcomes(checks, tasks, reviews, autotests, xp)
    bucket = F.when(F.col("time_s").isNull(), F.lit(1 << 30)).otherwise(F.floor(F.col("time_s") / RUN_BUCKET_SECONDS))
    is_succ = F.col("value") == "Success"
    w = (
        Window.partitionBy("date", "_bucket")
        .orderBy(*_day_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = rows.withColumn("_bucket", bucket.cast("long")).select(
        "date", "_bucket", is_succ.alias("_succ"), F.sum(F.when(is_succ, 0).otherwise(1)).over(w).alias("_run")
    )
    runs = ranked.groupBy("date", "_bucket", "_run").agg(
        F.count_if("_succ").alias("len"), F.count(F.lit(1)).alias("rows")
    )
    buckets = runs.groupBy("date", "_bucket").agg(
        F.max(F.when(F.col("_run") == 0, F.col("len"))).alias("lead"),
        F.max_by("len", "_run").alias("tail"),
        F.max("len").alias("best"),
        F.max("_run").alias("breaks"),
    )
    summary = F.struct(
        F.col("_bucket").alias("b"),
        F.coalesce(F.col("lead"), F.lit(0)).cast("long").alias("lead"),
        F.col("tail").cast("long").alias("tail"),
        F.col("best").cast("long").alias("best"),
        (F.col("breaks") == 0).alias("whole"),
    )
    days = buckets.groupBy("date").agg(F.array_sort(F.collect_list(summary)).alias("parts"))
    start = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("open"))

    def merge(acc, part):
        joined = acc["open"] + part["lead"]
        return F.struct(
            F.greatest(acc["best"], joined, part["best"]).alias("best"),
            F.when(part["whole"], acc["open"] + part["lead"]).otherwise(part["tail"]).alias("open"),
        )

    longest = F.aggregate("parts", start, merge, lambda acc: F.greatest(acc["best"], acc["open"]))
    return days.where(longest >= int(n)).select("date")


def _award_rows(peers: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    return _awarded_pairs(_learner_checks(peers, checks), xp)


def most_tasks_peer(peers: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Stored-report form: learners with the most XP rows, ties kept; ``xp`` is that count."""
    counts = (
        _award_rows(peers, checks, xp)
        .where(F.col("xp_amount").isNotNull())
        .groupBy("peer")
        .agg(F.count(F.lit(1)).alias("xp"))
    )
    return keep_max(counts, "xp")


def most_tasks_peer_intended(peers: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Learners who completed the most distinct tasks, ties kept; ``xp`` is that number."""
    counts = (
        _learner_checks(peers, checks)
        .join(xp.where(F.col("xp_amount").isNotNull()).select(F.col("check_id").alias("id")), "id", "left_semi")
        .groupBy("peer")
        .agg(F.count_distinct("task").alias("xp"))
    )
    return keep_max(counts, "xp")


def most_xp_peer(peers: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Learners with the largest sum of all their XP awards, ties kept."""
    sums = _award_rows(peers, checks, xp).groupBy("peer").agg(F.sum("xp_amount").alias("xp"))
    return keep_max(sums, "xp")


def check_outcomes(checks: DataFrame, reviews: DataFrame, autotests: DataFrame, xp: DataFrame) -> DataFrame:
    """Each check with its reviewer, review and autotest result, eligibility and XP.

    The reviewer and start time are those of the latest review Start.  A
    result is the last state reached in the order Start, Success, Failure.  A
    check may earn XP when a review succeeded and the autotest, if it got a
    result, did too.  Events are reduced to one row per check before they
    meet, so rows stored twice change nothing.
    """
    order = F.array(*[F.lit(s) for s in STATES])

    def last_state() -> F.Column:
        known = F.when(F.col("state").isin(list(STATES)), F.array_position(order, F.col("state")))
        return F.get(order, (F.max(known) - 1).cast("int"))

    def some(condition: F.Column) -> F.Column:
        return F.coalesce(F.bool_or(condition), F.lit(False))

    start = F.max_by(F.struct("checking_peer", "time_s"), F.when(F.col("state") == "Start", F.col("id")))
    reviewed = reviews.groupBy("check_id").agg(
        start.alias("start"), last_state().alias("review_state"), some(F.col("state") == "Success").alias("review_ok")
    )
    tested = autotests.groupBy("check_id").agg(
        last_state().alias("autotest_state"),
        (some(F.col("state") == "Success") | ~some(F.col("state") != "Start")).alias("autotest_ok"),
    )
    awards = xp.groupBy("check_id").agg(F.max("xp_amount").alias("xp_amount"))
    found = checks.select(F.col("id").alias("check_id"), "peer", "task", "date").dropDuplicates(["check_id"])
    for events in (reviewed, tested, awards):
        found = found.join(events, "check_id", "left")
    eligible = F.coalesce("review_ok", F.lit(False)) & F.coalesce("autotest_ok", F.lit(True))
    return found.select(
        F.col("check_id").alias("id"), "peer", "task", "date", "start.checking_peer", F.col("start.time_s").alias("start_time_s"),
        "review_state", "autotest_state", eligible.alias("award_eligible"), "xp_amount",
    )


def next_tasks(peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """Tasks open to each learner: not passed yet, with the task before them passed.

    Any award, of whatever amount, passes a task.  Roots of the curriculum are
    open to everybody until passed.  Learners meet only the roots and the
    children of what they passed, not the whole curriculum.
    Columns: peer, task.
    """
    learners = peers.select(F.col("nickname").alias("peer")).distinct()
    passed = (
        checks.join(xp.select(F.col("check_id").alias("id")), "id", "left_semi").select("peer", "task").distinct()
        .join(learners, "peer", "left_semi")
    )
    roots = tasks.where(F.col("parent_task").isNull()).select(F.col("title").alias("task")).distinct()
    children = tasks.select(F.col("title"), F.col("parent_task").alias("task"))
    following = passed.join(children, "task").select("peer", F.col("title").alias("task"))
    return learners.crossJoin(roots).unionByName(following).distinct().join(passed, ["peer", "task"], "left_anti")


def time_to_pass(checks: DataFrame, xp: DataFrame) -> DataFrame:
    """For each task, the share of learners who passed it by each day after their first attempt.

    Learners who haven't passed count as long as they were followed, up to the
    latest date of any check.  They are summed up per task and day first, so
    the running sums go over days, not learners.  Columns: task, day, at_risk,
    passed, share_passed; a row for each day on which somebody passed.
    """
    dated = checks.where(F.col("peer").isNotNull() & F.col("task").isNotNull() & F.col("date").isNotNull())
    awarded = xp.select(F.col("check_id").alias("id")).distinct().withColumn("awarded", F.lit(True))
    tries = dated.join(awarded, "id", "left").groupBy("peer", "task").agg(
        F.min("date").alias("start"), F.min(F.when(F.col("awarded"), F.col("date"))).alias("pass")
    )
    last = checks.agg(F.max("date").alias("last"))
    followed = tries.join(F.broadcast(last)).select(
        "task", F.datediff(F.coalesce("pass", "last"), "start").alias("day"), F.col("pass").isNotNull().alias("passed")
    )
    days = followed.groupBy("task", "day").agg(F.count("*").alias("gone"), F.count_if("passed").alias("passed"))
    at_risk = F.sum("gone").over(Window.partitionBy("task").orderBy(F.desc("day")))
    kept = F.product(1 - F.col("passed") / F.col("at_risk")).over(Window.partitionBy("task").orderBy("day"))
    return days.withColumn("at_risk", at_risk).where("passed > 0").select("task", "day", "at_risk", "passed", (1 - kept).alias("share_passed"))


def learner_months(peers: DataFrame, checks: DataFrame, reviews: DataFrame, xp: DataFrame, gate_events: DataFrame) -> DataFrame:
    """What each learner did in each month: checks, XP, reviews given and seconds on campus.

    A review counts for the reviewer who started it, in the month of its
    check.  Every source is summed per learner and month before the sources
    meet, so nobody's busy month is one task; rows stored twice count once.
    Columns: peer, month (its first day), checks, xp, reviews_given, campus_s,
    xp_so_far (this month's and all earlier XP); months without a check,
    review or time on campus have no row.
    """
    month = F.trunc("date", "month").cast("date").alias("month")
    dated = checks.where(F.col("date").isNotNull()).select("id", "peer", "date").dropDuplicates(["id"])
    awards = xp.dropDuplicates(["id"]).groupBy(F.col("check_id").alias("id")).agg(F.sum("xp_amount").alias("xp"))
    started = reviews.where(F.col("state") == "Start").select("id", "check_id", F.col("checking_peer").alias("peer")).dropDuplicates(["id"])
    sources = (
        dated.join(awards, "id", "left").groupBy("peer", month).agg(F.count("*").alias("checks"), F.sum("xp").alias("xp")),
        started.join(dated.select(F.col("id").alias("check_id"), "date"), "check_id").groupBy("peer", month).agg(F.count("*").alias("reviews_given")),
        daily_visits(gate_events).groupBy("peer", month).agg(F.sum(F.col("exit_s") - F.col("entry_s")).alias("campus_s")),
    )
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    figures = ("checks", "xp", "reviews_given", "campus_s")
    months = together.groupBy("peer", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in figures])
    learners = peers.select(F.col("nickname").alias("peer"))
    so_far = F.sum("xp").over(Window.partitionBy("peer").orderBy("month"))
    return months.join(learners, "peer", "left_semi").withColumn("xp_so_far", so_far)
