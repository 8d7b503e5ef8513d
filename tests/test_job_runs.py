"""Written outputs of the command-log jobs, reruns after a change, and clean or empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerlens.operators import commands
from peerlens.plans import jobs
from peerlens.schema import SCHEMAS, TABLES
from peerlens.sources.tables import load_school, read_table

LOGS = ("review_commands", "autotest_commands")


@pytest.fixture(scope="module")
def school_folder(spark, sample_dirs, tmp_path_factory):
    """A copy of the smallest tables that a test may change."""
    folder = str(tmp_path_factory.mktemp("school"))
    for name in (*TABLES, *LOGS):
        read_table(spark, sample_dirs["sf0.001"], name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_log_job_writes_the_tables_it_changes(spark, school_folder):
    calls = jobs.record_review_commands(spark, school_folder)
    out = calls.inputFiles()[0].rsplit("/calls/", 1)[0]
    school, log = load_school(spark, school_folder), read_table(spark, school_folder, "review_commands")
    result = commands.record_review_commands(log, school)
    assert rows(spark.read.parquet(f"{out}/checks")) == rows(school.checks.unionByName(result.new_checks))
    assert rows(spark.read.parquet(f"{out}/reviews")) == rows(school.reviews.unionByName(result.new_reviews))
    assert rows(spark.read.parquet(f"{out}/ledger")) == rows(result.ledger)


def test_changed_log_is_applied_and_a_stopped_run_resumes(spark, school_folder, tmp_path):
    before = rows(jobs.start_reviews(spark, school_folder))
    log = read_table(spark, school_folder, "review_commands").withColumn("checked_peer", F.reverse("checked_peer")).toPandas()
    spark.conf.set("spark.peerlens.runId", tmp_path.name)
    try:
        first = jobs.start_reviews(spark, school_folder)
        again = jobs.start_reviews(spark, school_folder)
        assert first.inputFiles() == again.inputFiles()
        spark.createDataFrame(log, SCHEMAS["review_commands"]).coalesce(1).write.mode("overwrite").parquet(f"{school_folder}/review_commands.parquet")
        with pytest.raises(RuntimeError, match="other input files"):
            jobs.start_reviews(spark, school_folder)
    finally:
        spark.conf.unset("spark.peerlens.runId")
    after = jobs.start_reviews(spark, school_folder)
    assert rows(after) != before and after.where("accepted").count() == 0


def test_null_state_is_no_verdict(spark, sample_dirs):
    school = load_school(spark, sample_dirs["sf0.001"])
    for name, finish in (("review_commands", commands.finish_reviews), ("autotest_commands", commands.finish_autotests)):
        log = read_table(spark, sample_dirs["sf0.001"], name).withColumn("state", F.lit(None).cast("string"))
        assert finish(log, school).calls.where("accepted").count() == 0


def test_clean_school_and_empty_batches(spark, tmp_path):
    for name in TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    audit = jobs.integrity_audit(spark, str(tmp_path)).collect()
    assert len(audit) == 36 and all(r[-1] == 0 for r in audit)
    assert jobs.admit_xp(spark, str(tmp_path)).collect() == []
    assert jobs.admit_gate_events(spark, str(tmp_path)).collect() == []
    assert jobs.open_ledger_pairs(spark, str(tmp_path)).collect() == []
