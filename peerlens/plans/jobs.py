"""Ready-made jobs: one function of (spark, root) per report, rule and command.

``root`` is a folder holding the school tables as ``<root>/<table>.parquet``.
Each job reads what it needs, runs on the whole tables and returns a
DataFrame.  Jobs that change data write their outputs under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back from storage.  Report parameters default to the values used by the
nightly runs and can be passed as keywords.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators import attendance, commands, gate_order, integrity, matching, points, progress, references, social
from peerlens.plans.storage import COMPACT, RISING_IDS, committed
from peerlens.schema import SCHEMAS
from peerlens.session import resumable_folder, run_folder
from peerlens.sources.tables import School, load_school, read_table

REPORT_DAY = dt.date(2026, 6, 16)
BLOCK_PAIR = ("A", "DO")
TASK_TRIPLE = ("C1_calc", "C1_ember_viewer", "C2_compass")


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- points


def net_transfers(spark: SparkSession, root: str) -> DataFrame:
    (ledger,) = _t(spark, root, "ledger")
    return points.net_transfers(ledger)


def points_change(spark: SparkSession, root: str) -> DataFrame:
    (ledger,) = _t(spark, root, "ledger")
    return points.points_change(ledger)


def points_change_from_net(spark: SparkSession, root: str) -> DataFrame:
    (ledger,) = _t(spark, root, "ledger")
    return points.points_change_from_net(ledger)


# ---------------------------------------------------------------- progress


def completed_tasks(spark: SparkSession, root: str) -> DataFrame:
    return progress.completed_tasks(*_t(spark, root, "peers", "checks", "tasks", "xp"))


def check_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return progress.check_success_rate(*_t(spark, root, "checks", "xp"))


def top_task_per_day(spark: SparkSession, root: str) -> DataFrame:
    return progress.top_task_per_day(*_t(spark, root, "checks"))


def last_review_duration(spark: SparkSession, root: str) -> DataFrame:
    return progress.last_review_duration(*_t(spark, root, "checks", "reviews"))


def block_completers(spark: SparkSession, root: str) -> DataFrame:
    return progress.block_completers(*_t(spark, root, "checks", "tasks", "xp"))


def block_completers_intended(spark: SparkSession, root: str, block: str = "C") -> DataFrame:
    return progress.block_completers_intended(*_t(spark, root, "checks", "tasks", "xp"), block)


def block_start_shares(spark: SparkSession, root: str, block_1: str = BLOCK_PAIR[0], block_2: str = BLOCK_PAIR[1]) -> DataFrame:
    return progress.block_start_shares(*_t(spark, root, "peers", "checks"), block_1, block_2)


def block_start_shares_intended(
    spark: SparkSession, root: str, block_1: str = BLOCK_PAIR[0], block_2: str = BLOCK_PAIR[1]
) -> DataFrame:
    return progress.block_start_shares_intended(*_t(spark, root, "peers", "checks"), block_1, block_2)


def birthday_check_rates(spark: SparkSession, root: str) -> DataFrame:
    return progress.birthday_check_rates(*_t(spark, root, "peers", "checks", "reviews", "autotests"))


def birthday_check_rates_intended(spark: SparkSession, root: str) -> DataFrame:
    return progress.birthday_check_rates_intended(*_t(spark, root, "peers", "checks", "reviews", "autotests"))


def total_xp(spark: SparkSession, root: str) -> DataFrame:
    return progress.total_xp(*_t(spark, root, "peers", "checks", "xp"))


def passed_two_not_third(spark: SparkSession, root: str, tasks: tuple[str, str, str] = TASK_TRIPLE) -> DataFrame:
    return progress.passed_two_not_third(*_t(spark, root, "peers", "checks", "xp"), *tasks)


def passed_two_not_third_intended(spark: SparkSession, root: str, tasks: tuple[str, str, str] = TASK_TRIPLE) -> DataFrame:
    return progress.passed_two_not_third_intended(*_t(spark, root, "peers", "checks", "xp"), *tasks)


def task_depth(spark: SparkSession, root: str) -> DataFrame:
    return progress.task_depth(*_t(spark, root, "tasks"))


def lucky_days(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return progress.lucky_days(*_t(spark, root, "checks", "tasks", "reviews", "autotests", "xp"), n)


def lucky_days_intended(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return progress.lucky_days_intended(*_t(spark, root, "checks", "tasks", "reviews", "autotests", "xp"), n)


def most_tasks_peer(spark: SparkSession, root: str) -> DataFrame:
    return progress.most_tasks_peer(*_t(spark, root, "peers", "checks", "xp"))


def most_tasks_peer_intended(spark: SparkSession, root: str) -> DataFrame:
    return progress.most_tasks_peer_intended(*_t(spark, root, "peers", "checks", "xp"))


def most_xp_peer(spark: SparkSession, root: str) -> DataFrame:
    return progress.most_xp_peer(*_t(spark, root, "peers", "checks", "xp"))


# ---------------------------------------------------------------- social


def recommended_reviewer(spark: SparkSession, root: str) -> DataFrame:
    return social.recommended_reviewer(*_t(spark, root, "peers", "friends", "recommendations"))


def most_friends(spark: SparkSession, root: str, limit_value: int = 10) -> DataFrame:
    return social.most_friends(*_t(spark, root, "peers", "friends"), limit_value)


# ---------------------------------------------------------------- attendance


def stayed_on_campus(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return attendance.stayed_on_campus(*_t(spark, root, "gate_events"), day)


def longest_on_campus(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return attendance.longest_on_campus(*_t(spark, root, "gate_events"), as_of)


def early_arrivals(spark: SparkSession, root: str, time_arrive: int = 12 * 3600, number: int = 20) -> DataFrame:
    return attendance.early_arrivals(*_t(spark, root, "gate_events"), time_arrive, number)


def frequent_leavers(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY, days: int = 3, number: int = 3
) -> DataFrame:
    return attendance.frequent_leavers(*_t(spark, root, "gate_events"), as_of, days, number)


def last_arrival(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return attendance.last_arrival(*_t(spark, root, "gate_events"), as_of)


def last_arrival_intended(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    return attendance.last_arrival_intended(*_t(spark, root, "gate_events"), as_of)


def long_absences(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY, time_absent: int = 20 * 60) -> DataFrame:
    return attendance.long_absences(*_t(spark, root, "gate_events"), as_of, time_absent)


# ---------------------------------------------------------------- integrity


def pk_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.pk_violations(load_school(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.unique_violations(load_school(spark, root))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.null_violations(load_school(spark, root))


def fk_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.fk_violations(load_school(spark, root))


def title_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.title_violations(*_t(spark, root, "tasks"))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.domain_violations(*_t(spark, root, "reviews", "autotests", "gate_events"))


def autotest_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return integrity.autotest_eligibility(*_t(spark, root, "autotests", "reviews"))


def xp_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return integrity.xp_eligibility(*_t(spark, root, "xp", "reviews", "autotests"))


def xp_cap(spark: SparkSession, root: str) -> DataFrame:
    return integrity.xp_cap(*_t(spark, root, "xp", "checks", "tasks"))


def _by_outcome(verdicts: DataFrame) -> DataFrame:
    """Add the folder name accepted and rejected rows are written under."""
    return verdicts.withColumn("outcome", F.when(F.col("accepted"), "accepted").otherwise("rejected"))


def admit_xp(spark: SparkSession, root: str) -> DataFrame:
    """Judge the stored awards as a batch; write accepted and rejected awards."""
    verdicts = integrity.admit_xp(*_t(spark, root, "xp", "checks", "tasks", "reviews", "autotests"))
    out = run_folder(spark, "admit_xp")
    judged = _by_outcome(verdicts)
    judged.write.partitionBy("outcome").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).select("id", "check_id", "xp_amount", "accepted", "reason")


def admit_gate_events(spark: SparkSession, root: str) -> DataFrame:
    """Judge the stored badge reads in id order; write accepted and rejected events."""
    (gate,) = _t(spark, root, "gate_events")
    out = run_folder(spark, "admit_gate_events")
    judged = _by_outcome(gate_order.admit_gate_events(gate))
    judged.write.partitionBy("outcome").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).select("id", "accepted")


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit every stored table; quarantine the violating rows; count them per rule."""
    school = load_school(spark, root)
    out = run_folder(spark, "integrity_audit")
    found = integrity.integrity_violations(school)
    found.write.partitionBy("table").parquet(f"{out}/quarantine")
    return integrity.audit_counts(spark, spark.read.schema(found.schema).parquet(f"{out}/quarantine"))


# ---------------------------------------------------------------- write path


def latest_review_start(spark: SparkSession, root: str) -> DataFrame:
    return commands.latest_review_start(*_t(spark, root, "reviews", "checks"))


def latest_autotest_start(spark: SparkSession, root: str) -> DataFrame:
    return commands.latest_autotest_start(*_t(spark, root, "autotests", "checks"))


def append_with_ids(spark: SparkSession, root: str) -> DataFrame:
    batch, reviews = _t(spark, root, "review_commands", "reviews")
    return commands.append_with_ids(batch.select("seq"), reviews, "seq", "id")


def _commit_tables(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> None:
    """Write each table to ``<out>/<name>`` unless an earlier run committed it."""
    for name, df in tables.items():
        if not committed(spark, f"{out}/{name}"):
            df.write.mode("overwrite").options(**COMPACT).parquet(f"{out}/{name}")


def _review_log_job(spark: SparkSession, root: str, job: str, run, tables: tuple[str, ...]) -> DataFrame:
    """Apply the review log; write the named tables as they are after it, and the rejected calls."""
    out = resumable_folder(spark, job, root)
    if not committed(spark, f"{out}/calls"):
        school = load_school(spark, root)
        (log,) = _t(spark, root, "review_commands")
        result = run(log, school)
        after = {
            "checks": school.checks.unionByName(result.new_checks),
            "reviews": school.reviews.unionByName(result.new_reviews),
            "ledger": result.ledger,
        }
        outputs = {name: after[name] for name in tables}
        _commit_tables(spark, out, {**outputs, "rejected_calls": result.rejected(log), "calls": result.calls})
    return spark.read.parquet(f"{out}/calls")


def start_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _review_log_job(spark, root, "start_reviews", commands.start_reviews, ("checks", "reviews"))


def finish_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _review_log_job(spark, root, "finish_reviews", commands.finish_reviews, ("reviews",))


def record_review_commands(spark: SparkSession, root: str) -> DataFrame:
    tables = ("checks", "reviews", "ledger")
    return _review_log_job(spark, root, "record_review_commands", commands.record_review_commands, tables)


def _autotest_log_job(spark: SparkSession, root: str, job: str, run) -> DataFrame:
    """Apply the autotest log; write the autotests table as it is after it, and the rejected calls."""
    out = resumable_folder(spark, job, root)
    if not committed(spark, f"{out}/calls"):
        school = load_school(spark, root)
        (log,) = _t(spark, root, "autotest_commands")
        result = run(log, school)
        autotests = school.autotests.unionByName(result.new_autotests)
        _commit_tables(
            spark, out, {"autotests": autotests, "rejected_calls": result.rejected(log), "calls": result.calls}
        )
    return spark.read.parquet(f"{out}/calls")


def start_autotests(spark: SparkSession, root: str) -> DataFrame:
    return _autotest_log_job(spark, root, "start_autotests", commands.start_autotests)


def finish_autotests(spark: SparkSession, root: str) -> DataFrame:
    return _autotest_log_job(spark, root, "finish_autotests", commands.finish_autotests)


def record_autotest_commands(spark: SparkSession, root: str) -> DataFrame:
    return _autotest_log_job(spark, root, "record_autotest_commands", commands.record_autotest_commands)


def record_award_commands(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log of XP award calls; write every call's verdict and the xp table with the new awards."""
    log, xp, *rules = _t(spark, root, "award_commands", "xp", "checks", "tasks", "reviews", "autotests")
    out = run_folder(spark, "record_award_commands")
    commands.record_award_commands(log, xp, *rules).write.parquet(f"{out}/calls")
    calls = spark.read.parquet(f"{out}/calls")
    new = calls.where("accepted").select(F.col("xp_id").alias("id"), "check_id", "xp_amount")
    xp.unionByName(new).write.parquet(f"{out}/xp")
    return calls.select("seq", "accepted", "xp_id", "reason")


def record_gate_commands(spark: SparkSession, root: str) -> DataFrame:
    """Apply the log of badge reads; write every call's verdict and gate_events with the accepted reads."""
    log, gate, peers = _t(spark, root, "gate_commands", "gate_events", "peers")
    out = run_folder(spark, "record_gate_commands")
    _commit_tables(spark, out, {"judged": gate_order.record_gate_commands(log, gate, peers)})
    judged = spark.read.parquet(f"{out}/judged")
    _commit_tables(spark, out, {"gate_events": _with_new_reads(gate, judged), "rejected_calls": judged.where("not accepted")})
    return judged.select("seq", "accepted", "gate_event_id", "reason")


def _with_new_reads(gate: DataFrame, judged: DataFrame) -> DataFrame:
    """The gate events followed by the accepted calls."""
    return gate.unionByName(judged.where("accepted").select(F.col("gate_event_id").alias("id"), "peer", "date", "time_s", "state"))


def apply_command_logs(spark: SparkSession, root: str) -> DataFrame:
    """Apply the review, autotest, award and badge logs in one run, each on what the logs before it left.

    Every log writes the tables it changes, its verdicts and its rejected
    calls as one step.  The next step reads them from there, so a run that is
    started again with the same run id goes on after the last table written
    and applies no call twice.  The new tables lie side by side in the run's
    folder.  Columns: log, seq, accepted, new_id, reason.
    """
    out = resumable_folder(spark, "apply_command_logs", root)
    school = load_school(spark, root)
    logs = dict(zip(("review", "autotest", "award", "gate"), _t(spark, root, "review_commands", "autotest_commands", "award_commands", "gate_commands")))

    def review(school: School) -> dict[str, DataFrame]:
        result = commands.record_review_commands(logs["review"], school)
        return {
            "checks": school.checks.unionByName(result.new_checks),
            "reviews": school.reviews.unionByName(result.new_reviews),
            "ledger": result.ledger,
            "calls": result.calls.withColumnRenamed("review_id", "new_id"),
        }

    def autotest(school: School) -> dict[str, DataFrame]:
        result = commands.record_autotest_commands(logs["autotest"], school)
        return {"autotests": school.autotests.unionByName(result.new_autotests), "calls": result.calls.withColumnRenamed("autotest_id", "new_id")}

    def award(school: School) -> dict[str, DataFrame]:
        calls = commands.record_award_commands(logs["award"], school.xp, school.checks, school.tasks, school.reviews, school.autotests)
        new = calls.where("accepted").select(F.col("xp_id").alias("id"), "check_id", "xp_amount")
        return {"xp": school.xp.unionByName(new), "calls": calls.withColumnRenamed("xp_id", "new_id")}

    def gate(school: School) -> dict[str, DataFrame]:
        judged = gate_order.record_gate_commands(logs["gate"], school.gate_events, school.peers)
        return {"gate_events": _with_new_reads(school.gate_events, judged), "calls": judged.withColumnRenamed("gate_event_id", "new_id")}

    calls = []
    for name, step, changed in (
        ("review", review, ("checks", "reviews", "ledger")), ("autotest", autotest, ("autotests",)), ("award", award, ("xp",)), ("gate", gate, ("gate_events",)),
    ):
        judged = f"{out}/calls_{name}"
        # The verdicts are written last, so they mark the step as done.
        if not committed(spark, judged):
            tables = step(school)
            verdicts = tables.pop("calls").select("seq", "accepted", "new_id", "reason")
            rejected = logs[name].join(verdicts.where("not accepted").select("seq", "reason"), "seq")
            _commit_tables(spark, out, {**tables, f"rejected_{name}": rejected, f"calls_{name}": verdicts})
        school = school.with_tables(**{t: spark.read.schema(SCHEMAS[t]).parquet(f"{out}/{t}") for t in changed})
        calls.append(spark.read.parquet(judged).select(F.lit(name).alias("log"), "seq", "accepted", "new_id", "reason"))
    return reduce(DataFrame.unionByName, calls)


def accrue_points(spark: SparkSession, root: str) -> DataFrame:
    """Accrue a point for every stored review Start onto the opening ledger; write the ledger."""
    ledger, checks, reviews = _t(spark, root, "ledger", "checks", "reviews")
    out = run_folder(spark, "accrue_points")
    commands.accrue_points(ledger, checks, reviews).write.parquet(out)
    return spark.read.parquet(out)


def seed_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows for the learners registered without a birthday, taken as one new batch."""
    peers, ledger = _t(spark, root, "peers", "ledger")
    new = peers.where(F.col("birthday").isNull())
    out = run_folder(spark, "seed_ledger")
    commands.seed_ledger(peers, ledger, new).write.options(**RISING_IDS).parquet(out)
    return spark.read.parquet(out)


def open_ledger_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Open ledger rows for the pairs who met in a review; write the ledger with them."""
    reviews, checks, peers, ledger = _t(spark, root, "reviews", "checks", "peers", "ledger")
    out = run_folder(spark, "open_ledger_pairs")
    opened = commands.open_ledger_pairs(reviews, checks, peers, ledger)
    opened.write.parquet(f"{out}/opened")
    opened = spark.read.schema(opened.schema).parquet(f"{out}/opened")
    ledger.unionByName(opened).write.parquet(f"{out}/ledger")
    return opened


def next_tasks(spark: SparkSession, root: str) -> DataFrame:
    return progress.next_tasks(*_t(spark, root, "peers", "tasks", "checks", "xp"))


def campus_peaks(spark: SparkSession, root: str) -> DataFrame:
    return attendance.campus_peaks(*_t(spark, root, "gate_events"))


def friends_on_campus(spark: SparkSession, root: str) -> DataFrame:
    return attendance.friends_on_campus(*_t(spark, root, "friends", "gate_events"))


def point_rings(spark: SparkSession, root: str, min_points: int = 1) -> DataFrame:
    return points.point_rings(*_t(spark, root, "ledger"), min_points)


def friend_triangles(spark: SparkSession, root: str) -> DataFrame:
    return social.friend_triangles(*_t(spark, root, "friends"))


def reviewer_standing(spark: SparkSession, root: str) -> DataFrame:
    return social.reviewer_standing(*_t(spark, root, "recommendations"))


def time_to_pass(spark: SparkSession, root: str) -> DataFrame:
    return progress.time_to_pass(*_t(spark, root, "checks", "xp"))


def learner_months(spark: SparkSession, root: str) -> DataFrame:
    return progress.learner_months(*_t(spark, root, "peers", "checks", "reviews", "xp", "gate_events"))


def match_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_reviewers(*_t(spark, root, "peers", "tasks", "checks", "xp"))


def campus_reach(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Write one summary for each day of gate events; return the rolling figures, made from the summaries alone."""
    out = run_folder(spark, "campus_reach")
    attendance.daily_reach(*_t(spark, root, "gate_events")).write.parquet(out)
    return attendance.rolling_reach(spark.read.parquet(out), days)


def repair_references(spark: SparkSession, root: str) -> DataFrame:
    """Write the names that aren't registered, and every table that uses names with those known mended."""
    school, out = load_school(spark, root), run_folder(spark, "repair_references")
    references.broken_names(school).write.parquet(f"{out}/broken_names")
    broken = spark.read.parquet(f"{out}/broken_names")
    for table in references.NAMING:
        references.with_registered_names(school.table(table), table, broken).write.parquet(f"{out}/{table}")
    return broken


NIGHTLY_REPORTS = (
    net_transfers, completed_tasks, stayed_on_campus, check_success_rate, points_change, points_change_from_net, top_task_per_day,
    last_review_duration, block_completers, recommended_reviewer, block_start_shares, most_friends, birthday_check_rates, total_xp,
    passed_two_not_third, task_depth, lucky_days, most_tasks_peer, most_xp_peer, longest_on_campus, early_arrivals, frequent_leavers,
    last_arrival, long_absences,
)


def publish_reports(spark: SparkSession, root: str, at_once: int = 4) -> DataFrame:
    """Run the nightly reports, some at once, and write each as a table named after it.

    A report that fails doesn't stop the others: its ``rows`` are NULL, and
    the table ``failures`` beside the reports says why.  Columns: report, rows.
    """
    out = run_folder(spark, "publish_reports")

    def publish(report) -> tuple[str, int | None, str | None]:
        name = report.__name__
        try:
            found = report(spark, root)
            found.write.parquet(f"{out}/{name}")
            return name, spark.read.schema(found.schema).parquet(f"{out}/{name}").count(), None
        except (PySparkException, Py4JJavaError) as error:
            return name, None, str(error)

    with ThreadPool(at_once) as pool:
        done = spark.createDataFrame(pool.map(publish, NIGHTLY_REPORTS, chunksize=1), "report string, rows long, failure string")
    done.where("failure is not null").select("report", "failure").write.parquet(f"{out}/failures")
    return done.select("report", "rows")


def check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return progress.check_outcomes(*_t(spark, root, "checks", "reviews", "autotests", "xp"))


def delete_rows(spark: SparkSession, root: str, lo: int = 1000, hi: int = 5000, ids: tuple[int, ...] = (7, 8, 9)) -> DataFrame:
    (gate,) = _t(spark, root, "gate_events")
    out = run_folder(spark, "delete_rows")
    commands.delete_rows(gate, lo, hi, ids).write.parquet(out)
    return spark.read.parquet(out)


def cascade_delete(spark: SparkSession, root: str, learner_suffix: str = "7", task_titles: tuple[str, ...] = ("C1_calc",)) -> DataFrame:
    """Delete the learners whose names end in ``learner_suffix`` and the given tasks, with cascades.

    Writes the ten pruned tables; the rows left are counted by the writes
    themselves, and the rows before by the scans' own counts.
    """
    from pyspark.sql import Observation

    school = load_school(spark, root)
    learners = school.peers.where(F.col("nickname").endswith(learner_suffix)).select("nickname")
    tasks = school.tasks.where(F.col("title").isin(list(task_titles))).select("title")
    pruned, _ = commands.cascade_delete(school, learners, tasks)
    out = run_folder(spark, "cascade_delete")
    counts = []
    for name, df in pruned.items():
        obs = Observation(f"left_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(f"{out}/{name}")
        before = school.table(name).count()
        left = int(obs.get["n"])
        counts.append((name, before - left, left))
    return spark.createDataFrame(counts, "table string, rows_removed long, rows_left long")


# ---------------------------------------------------------------- files


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the tasks table as one comma-separated file with a header; return its lines."""
    from peerlens.sources.delimited import csv_export as _export

    (tasks,) = _t(spark, root, "tasks")
    return _export(tasks, f"{run_folder(spark, 'csv_export')}/tasks", sep=",")


def dataset_export(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    from peerlens.plans.dataset import dataset_export as _dump

    return _dump(load_school(spark, root), run_folder(spark, "dataset_export"), sep=sep)


# ---------------------------------------------------------------- SQL


def sql_report_functions(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Register the SQL table functions and call stayed_on_campus by name."""
    from peerlens.functions.sql_functions import register_report_functions

    register_report_functions(spark, load_school(spark, root))
    return spark.sql(f"SELECT peer FROM stayed_on_campus(day => DATE'{day.isoformat()}')")


def sql_lookup_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL lookups and call them for every review and autotest command."""
    from peerlens.functions.sql_functions import LOOKUP_QUERY, register_report_functions

    register_report_functions(spark, load_school(spark, root))
    for name in ("review_commands", "autotest_commands"):
        _t(spark, root, name)[0].createOrReplaceTempView(name)
    return spark.sql(LOOKUP_QUERY)


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_folder(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def stream_points(spark: SparkSession, root: str) -> DataFrame:
    from peerlens.sources.tables import table_path
    from peerlens.streaming import stream_source
    from peerlens.streaming.points import current_balances, start_points_stream

    checks, ledger = _t(spark, root, "checks", "ledger")
    output, checkpoint = _stream_paths(spark, "stream_points")
    q = start_points_stream(stream_source(spark, table_path(root, "reviews"), "reviews"), checks, ledger, output, checkpoint)
    q.awaitTermination()
    return current_balances(spark, ledger, output)


def stream_gate_events(spark: SparkSession, root: str) -> DataFrame:
    from peerlens.sources.tables import table_path
    from peerlens.streaming import stream_source
    from peerlens.streaming.gate_events import start_gate_stream, streamed_verdicts

    output, checkpoint = _stream_paths(spark, "stream_gate_events")
    q = start_gate_stream(stream_source(spark, table_path(root, "gate_events"), "gate_events"), output, checkpoint)
    q.awaitTermination()
    return streamed_verdicts(spark, output)


def stream_xp(spark: SparkSession, root: str) -> DataFrame:
    from peerlens.sources.tables import table_path
    from peerlens.streaming import stream_source
    from peerlens.streaming.xp import start_xp_stream, streamed_awards

    checks, tasks, reviews, autotests = _t(spark, root, "checks", "tasks", "reviews", "autotests")
    output, checkpoint = _stream_paths(spark, "stream_xp")
    q = start_xp_stream(stream_source(spark, table_path(root, "xp"), "xp"), checks, tasks, reviews, autotests, output, checkpoint)
    q.awaitTermination()
    return streamed_awards(spark, output)


def stream_new_peers(spark: SparkSession, root: str) -> DataFrame:
    from peerlens.sources.tables import table_path
    from peerlens.streaming import stream_source
    from peerlens.streaming.new_peers import start_new_peer_stream, streamed_ledger_rows

    peers, ledger = _t(spark, root, "peers", "ledger")
    registered = peers.where(F.col("birthday").isNotNull())
    arrivals = stream_source(spark, table_path(root, "peers"), "peers").where(F.col("birthday").isNull())
    output, checkpoint = _stream_paths(spark, "stream_new_peers")
    q = start_new_peer_stream(arrivals, registered, ledger, output, checkpoint)
    q.awaitTermination()
    return streamed_ledger_rows(spark, output)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "dt", "F", "DataFrame", "SparkSession", "SCHEMAS")]
