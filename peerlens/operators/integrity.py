"""Integrity rules of the school schema as table-wide operators.

Each rule returns the rows (or groups) that break it, so the same rule can
audit stored tables or split an incoming batch into accepted and rejected
rows.  Rules are joins and aggregations, never per-row lookups.  A CHECK-style
rule that evaluates to NULL passes; the admission rules (award and gate
triggers) reject on NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.exprs import title_ok
from peerlens.functions.frames import spread_by, written
from peerlens.schema import (
    DEFAULTS,
    FOREIGN_KEYS,
    GATE_STATES,
    NOT_NULL,
    PRIMARY_KEY,
    SCHEMAS,
    STATES,
    TABLES,
    UNIQUE,
)
from peerlens.sources.tables import School


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def pk_violations(school: School) -> DataFrame:
    """Primary-key values that are NULL or held by more than one row, per table.

    Columns: table, key (as text), rows.
    """
    parts = []
    for t in TABLES:
        k = PRIMARY_KEY[t]
        keys = spread_by(school.table(t).select(F.col(k).alias("k")), "k")
        g = keys.groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            g.where(F.col("k").isNull() | (F.col("rows") > 1)).select(
                F.lit(t).alias("table"), F.col("k").cast("string").alias("key"), "rows"
            )
        )
    return _union(parts)


def unique_violations(school: School) -> DataFrame:
    """Groups of rows equal on a declared unique constraint, none of its columns NULL.

    Columns: table, key_values (the constraint values as text), rows, first_id.
    """
    parts = []
    for t, cols in UNIQUE.items():
        df = school.table(t).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        spread = spread_by(df.select("id", *cols), *cols)
        g = spread.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"))
        parts.append(
            g.where(F.col("rows") > 1).select(
                F.lit(t).alias("table"),
                F.array(*[F.col(c).cast("string") for c in cols]).alias("key_values"),
                "rows",
                "first_id",
            )
        )
    return _union(parts)


def null_violations(school: School) -> DataFrame:
    """NULL counts of every column declared NOT NULL, zero counts included.

    One scan and one aggregate per table.  Columns: table, column, rows.
    """
    parts = []
    for t, cols in NOT_NULL.items():
        agg = school.table(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            agg.select(F.lit(t).alias("table"), F.expr(f"stack({len(cols)}, {stacked}) as (`column`, rows)"))
        )
    return _union(parts)


def fk_violations(school: School) -> DataFrame:
    """Non-NULL references to learners, tasks or checks that do not exist.

    The keys of a parent table and all references to it are grouped by value
    together, so nothing is joined.  Columns: table, column, value, rows.
    """
    parts = []
    for parent in dict.fromkeys((fk[2], fk[3]) for fk in FOREIGN_KEYS):
        references = [(child, col) for child, col, *to in FOREIGN_KEYS if tuple(to) == parent]
        # Number 0 stands for the parent's own keys, the others for the references in turn.
        columns = [parent, *references]
        values = _union([school.table(t).select(F.col(c).alias("v"), F.lit(i).alias("at")) for i, (t, c) in enumerate(columns)])
        counts = [F.count_if(F.col("at") == i).alias(f"n{i}") for i in range(len(columns))]
        missing = spread_by(values.where(F.col("v").isNotNull()), "v").groupBy("v").agg(*counts).where("n0 = 0")
        found = F.array(*[
            F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"), F.col("v").cast("string").alias("value"), F.col(f"n{i}").alias("rows"))
            for i, (t, c) in enumerate(references, 1)
        ])
        parts.append(missing.select(F.inline(found)).where("rows > 0"))
    return _union(parts)


def title_violations(tasks: DataFrame) -> DataFrame:
    """Tasks whose title, or non-NULL parent, breaks the block naming pattern.

    Columns: title, bad_title, bad_parent.
    """
    bad_title = ~F.coalesce(title_ok("title"), F.lit(False))
    bad_parent = F.col("parent_task").isNotNull() & ~F.coalesce(title_ok("parent_task"), F.lit(False))
    return tasks.select("title", bad_title.alias("bad_title"), bad_parent.alias("bad_parent")).where(
        F.col("bad_title") | F.col("bad_parent")
    )


def domain_violations(reviews: DataFrame, autotests: DataFrame, gate_events: DataFrame) -> DataFrame:
    """States outside their labels (Start, Success, Failure) or gate codes (1, 2). NULL passes.

    Columns: table, value, rows.
    """
    labels = list(STATES)
    parts = [
        df.where(F.col("state").isNotNull() & ~F.col("state").isin(allowed))
        .groupBy(F.col("state").cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "value", "rows")
        for name, df, allowed in (
            ("reviews", reviews, labels),
            ("autotests", autotests, labels),
            ("gate_events", gate_events, list(GATE_STATES)),
        )
    ]
    return _union(parts)


def _success_reviewed(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("state") == "Success").select("check_id").distinct()


def autotest_eligibility(autotests: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each check with autotest rows: does it have a Success review? Columns: check_id, eligible."""
    ok = _success_reviewed(reviews).withColumn("_ok", F.lit(True))
    return (
        autotests.select("check_id")
        .distinct()
        .join(ok, "check_id", "left")
        .select("check_id", F.coalesce(F.col("_ok"), F.lit(False)).alias("eligible"))
    )


def award_eligible_checks(reviews: DataFrame, autotests: DataFrame) -> DataFrame:
    """Checks an award may be given for.

    A Success review, and either no autotest verdict (a row that only started
    counts as none) or some Success autotest; Success beside Failure passes.
    Column: check_id.
    """
    verdict = F.col("state").isNotNull() & (F.col("state") != "Start")
    blocked = (
        autotests.groupBy("check_id")
        .agg(F.max(verdict).alias("v"), F.max(F.col("state") == "Success").alias("s"))
        .where(F.col("v") & ~F.coalesce(F.col("s"), F.lit(False)))
        .select("check_id")
    )
    return _success_reviewed(reviews).join(blocked, "check_id", "left_anti")


def xp_eligibility(xp: DataFrame, reviews: DataFrame, autotests: DataFrame) -> DataFrame:
    """For each awarded check: may it hold an award? Columns: check_id, eligible."""
    ok = award_eligible_checks(reviews, autotests).withColumn("_ok", F.lit(True))
    return (
        xp.select("check_id")
        .distinct()
        .join(ok, "check_id", "left")
        .select("check_id", F.coalesce(F.col("_ok"), F.lit(False)).alias("eligible"))
    )


def _award_caps(xp: DataFrame, checks: DataFrame, tasks: DataFrame) -> DataFrame:
    """Distinct awards with their check's task cap (NULL when check or task is missing)."""
    chk = checks.select(F.col("id").alias("check_id"), "task").dropDuplicates(["check_id"])
    caps = tasks.select(F.col("title").alias("task"), F.col("max_xp").alias("cap"), F.lit(True).alias("_task_found"))
    return (
        xp.dropDuplicates(["id"])
        .join(chk.withColumn("_check_found", F.lit(True)), "check_id", "left")
        .join(caps, "task", "left")
    )


def xp_cap(xp: DataFrame, checks: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each award: is the amount within its task's maximum XP? Columns: id, check_id, within_cap.

    NULL when the amount or cap is NULL or the check or task is missing; there
    is no lower bound.
    """
    return _award_caps(xp, checks, tasks).select(
        "id", "check_id", (F.col("xp_amount") <= F.col("cap")).alias("within_cap")
    )


def judge_awards(awards: DataFrame, eligible: DataFrame, checks: DataFrame, tasks: DataFrame) -> DataFrame:
    """Award verdicts for a batch or stream of XP rows against static tables.

    ``eligible`` is :func:`award_eligible_checks`.  Accepted when the check is
    award-eligible and the amount is within the cap, both true; a NULL
    amount, NULL cap or missing check or task rejects.  The awards side is
    never aggregated, so a stream passes through a stateless stream-static
    join.  Columns: id, check_id, xp_amount, accepted, reason.
    """
    chk = checks.select(F.col("id").alias("check_id"), "task").dropDuplicates(["check_id"])
    caps = tasks.select(F.col("title").alias("task"), F.col("max_xp").alias("cap"), F.lit(True).alias("_task_found"))
    ok = eligible.select("check_id").withColumn("_eligible", F.lit(True))
    rows = (
        awards.select("id", "check_id", "xp_amount")
        .join(chk.withColumn("_check_found", F.lit(True)), "check_id", "left")
        .join(caps, "task", "left")
        .join(ok, "check_id", "left")
    )
    reason = (
        F.when(F.col("_check_found").isNull(), F.lit("unknown check"))
        .when(F.col("_eligible").isNull(), F.lit("check not passed"))
        .when(F.col("_task_found").isNull(), F.lit("unknown task"))
        .when(F.col("xp_amount").isNull(), F.lit("amount is null"))
        .when(F.col("cap").isNull(), F.lit("task has no cap"))
        .when(F.col("xp_amount") > F.col("cap"), F.lit("over the cap"))
    )
    return rows.select(
        "id", "check_id", "xp_amount", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def admit_xp(
    xp: DataFrame, checks: DataFrame, tasks: DataFrame, reviews: DataFrame, autotests: DataFrame
) -> DataFrame:
    """Judge a batch of awards as the award trigger does, one row per distinct award id.

    Columns: id, check_id, xp_amount, accepted, reason (NULL when accepted).
    """
    return judge_awards(xp.dropDuplicates(["id"]), award_eligible_checks(reviews, autotests), checks, tasks)


def apply_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Fill columns an incoming batch omits with the schema's defaults.

    Only absent columns take a default; a present column keeps its values, an
    explicit NULL included.  Columns come out in the table's declared order.
    """
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


# Rules the audit applies, per table, in report order.
AUDIT_RULES: dict[str, tuple[str, ...]] = {
    "peers": ("primary_key",),
    "tasks": ("primary_key", "title"),
    "checks": ("primary_key", "not_null", "unique", "foreign_key"),
    "reviews": ("primary_key", "not_null", "unique", "foreign_key", "state"),
    "autotests": ("primary_key", "not_null", "unique", "foreign_key", "state", "autotest"),
    "ledger": ("primary_key", "not_null", "foreign_key"),
    "friends": ("primary_key", "not_null", "foreign_key"),
    "recommendations": ("primary_key", "not_null", "foreign_key"),
    "xp": ("primary_key", "not_null", "unique", "foreign_key", "award"),
    "gate_events": ("primary_key", "not_null", "foreign_key", "state"),
}


def _rule_flags(school: School, table: str, broken: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with one boolean column per audit rule (True = broken).

    ``broken`` holds the repeated keys, repeated groups and missing references
    of all tables, few beside the rows, so that these need no shuffle to be
    marked.
    """
    df = school.table(table)
    key = PRIMARY_KEY[table]
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    flags: dict[str, F.Column] = {}
    rules = AUDIT_RULES[table]
    if "primary_key" in rules:
        repeated = broken["primary_key"].where((F.col("table") == table) & F.col("key").isNotNull())
        repeated = repeated.select(F.col("key").cast(types[key]).alias("_pk_k"), F.lit(True).alias("_pk_rep"))
        df = df.join(repeated, F.col(key) == F.col("_pk_k"), "left").drop("_pk_k")
        flags["primary_key"] = F.col(key).isNull() | F.col("_pk_rep").isNotNull()
    if "not_null" in rules:
        flags["not_null"] = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[table]])
    if "unique" in rules:
        cols = UNIQUE[table]
        values = [F.col("key_values")[i].cast(types[c]).alias(f"_uq_{c}") for i, c in enumerate(cols)]
        shared = broken["unique"].where(F.col("table") == table).select(*values, F.lit(True).alias("_uq_rep"))
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_uq_{c}") for c in cols])
        df = df.join(shared, cond, "left").drop(*[f"_uq_{c}" for c in cols])
        flags["unique"] = F.col("_uq_rep").isNotNull()
    if "foreign_key" in rules:
        missing = []
        for i, (_, col, _, _) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == table):
            lost = broken["foreign_key"].where((F.col("table") == table) & (F.col("column") == col))
            lost = lost.select(F.col("value").cast(types[col]).alias(f"_fk{i}_k"), F.lit(True).alias(f"_fk{i}"))
            df = df.join(lost, F.col(col) == F.col(f"_fk{i}_k"), "left").drop(f"_fk{i}_k")
            missing.append(F.col(f"_fk{i}").isNotNull())
        flags["foreign_key"] = reduce(lambda a, b: a | b, missing)
    if "title" in rules:
        flags["title"] = ~F.coalesce(title_ok("title"), F.lit(False)) | (
            F.col("parent_task").isNotNull() & ~F.coalesce(title_ok("parent_task"), F.lit(False))
        )
    if "state" in rules:
        allowed = list(GATE_STATES) if table == "gate_events" else list(STATES)
        flags["state"] = F.col("state").isNotNull() & ~F.col("state").isin(allowed)
    if "autotest" in rules:
        ok = _success_reviewed(school.reviews).select(F.col("check_id").alias("_ok_id"), F.lit(True).alias("_ok"))
        df = df.join(ok, F.col("check_id") == F.col("_ok_id"), "left")
        flags["autotest"] = F.col("_ok").isNull()
    if "award" in rules:
        ok = award_eligible_checks(school.reviews, school.autotests).select(
            F.col("check_id").alias("_el_id"), F.lit(True).alias("_el")
        )
        chk = school.checks.select(F.col("id").alias("_c_id"), F.col("task").alias("_c_task")).dropDuplicates(["_c_id"])
        caps = school.tasks.select(F.col("title").alias("_c_task"), F.col("max_xp").alias("_cap"))
        df = (
            df.join(ok, F.col("check_id") == F.col("_el_id"), "left")
            .join(chk, F.col("check_id") == F.col("_c_id"), "left")
            .join(caps, "_c_task", "left")
        )
        flags["award"] = F.col("_el").isNull() | F.coalesce(F.col("xp_amount") > F.col("_cap"), F.lit(False))
    return df.select(
        F.lit(table).alias("table"),
        F.col(key).cast("string").alias("id"),
        *[F.coalesce(c, F.lit(False)).alias(r) for r, c in flags.items()],
    )


def integrity_violations(school: School) -> DataFrame:
    """Every stored row that breaks an audit rule, once per rule it breaks.

    Columns: table, rule, id (the row's key as text).
    """
    found = {"primary_key": pk_violations(school), "unique": unique_violations(school), "foreign_key": fk_violations(school)}
    known = {rule: written(rows, f"broken_{rule}") for rule, rows in found.items()}
    parts = []
    for t in TABLES:
        rules = AUDIT_RULES[t]
        flagged = _rule_flags(school, t, known)
        broken = F.filter(
            F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull()
        )
        parts.append(flagged.select("table", "id", F.explode(broken).alias("rule")))
    return _union(parts).select("table", "rule", "id")


def audit_counts(spark, violations: DataFrame) -> DataFrame:
    """Count violations per (table, rule), with a zero row for every rule that applies.

    Columns: table, rule, rows.
    """
    applicable = spark.createDataFrame(
        [(t, r) for t in TABLES for r in AUDIT_RULES[t]], "table string, rule string"
    )
    counts = violations.groupBy("table", "rule").agg(F.count(F.lit(1)).alias("rows"))
    return applicable.join(counts, ["table", "rule"], "left").select(
        "table", "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
