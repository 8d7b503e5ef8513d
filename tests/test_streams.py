"""Streams give the batch operators' rows, whatever the micro-batch split, and restart cleanly."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peerlens.operators.commands import accrue_points, seed_ledger
from peerlens.operators.gate_order import admit_gate_events
from peerlens.operators.integrity import admit_xp
from peerlens.sources.tables import load_school
from peerlens.streaming import gate_events, stream_source
from peerlens.streaming.gate_events import start_gate_stream, streamed_verdicts
from peerlens.streaming.points import current_balances, start_points_stream
from peerlens.streaming.xp import start_xp_stream, streamed_awards


def _split(df, folder, parts, key="id"):
    """Write a small test table as ``parts`` files, each holding a higher range of ``key``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")
    return [f"{folder}/part{p:03d}" for p in range(1, parts + 1)]


_STAGED = [0]


def _stage(files, target):
    """Make the files visible to a stream folder, a copy per file.

    The file source takes new files in modification-time order, so each copy
    gets a strictly later time than the one before it: later files, holding
    higher ids, then arrive in later micro-batches.
    """
    import glob
    import os
    import shutil
    import time

    os.makedirs(target, exist_ok=True)
    for f in files:
        for part in sorted(glob.glob(f"{f}/*.parquet")):
            dest = f"{target}/{os.path.basename(f)}-{os.path.basename(part)}"
            shutil.copy(part, dest)
            _STAGED[0] += 1
            stamp = time.time() - 10_000 + _STAGED[0]
            os.utime(dest, (stamp, stamp))


@pytest.fixture(scope="module")
def school(spark, sample_dirs):
    return load_school(spark, sample_dirs["odd"])


def test_gate_stream_equals_batch_with_restart(spark, school, monkeypatch):
    monkeypatch.setattr(gate_events, "FULL_EVERY", 2)
    scratch = tempfile.mkdtemp(prefix="gate-stream-")
    files = _split(school.gate_events, f"{scratch}/split", 6)
    source, out, ck = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ck"
    _stage(files[:2], source)
    q = start_gate_stream(stream_source(spark, source, "gate_events", max_files_per_trigger=1), out, ck)
    q.awaitTermination()
    _stage(files[2:], source)  # more events arrive; the stream restarts from its checkpoint
    q = start_gate_stream(stream_source(spark, source, "gate_events", max_files_per_trigger=1), out, ck)
    q.awaitTermination()
    got = {r["id"]: r["accepted"] for r in streamed_verdicts(spark, out).collect()}
    expected = {r["id"]: r["accepted"] for r in admit_gate_events(school.gate_events).collect()}
    assert got == expected


def test_points_stream_equals_batch(spark, school):
    scratch = tempfile.mkdtemp(prefix="points-stream-")
    files = _split(school.reviews, f"{scratch}/split", 3)
    source, out, ck = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ck"
    _stage(files[:1], source)
    start_points_stream(stream_source(spark, source, "reviews", 1), school.checks, school.ledger, out, ck).awaitTermination()
    _stage(files[1:], source)
    start_points_stream(stream_source(spark, source, "reviews", 1), school.checks, school.ledger, out, ck).awaitTermination()
    got = sorted(tuple(r) for r in current_balances(spark, school.ledger, out).collect())
    expected = sorted(tuple(r) for r in accrue_points(school.ledger, school.checks, school.reviews).collect())
    assert got == expected


def test_xp_stream_equals_batch(spark, school):
    scratch = tempfile.mkdtemp(prefix="xp-stream-")
    files = _split(school.xp, f"{scratch}/split", 3)
    source, out, ck = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ck"
    _stage(files, source)
    start_xp_stream(
        stream_source(spark, source, "xp", 1), school.checks, school.tasks, school.reviews, school.autotests, out, ck
    ).awaitTermination()
    got = sorted(tuple(r) for r in streamed_awards(spark, out).collect())
    expected = sorted(
        tuple(r) for r in admit_xp(school.xp, school.checks, school.tasks, school.reviews, school.autotests).collect()
    )
    assert got == expected
