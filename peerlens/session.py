"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry; a cluster's own values win when set.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "peerlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their outputs and stream checkpoints there, so
    the folder must be visible to every executor.  On a local master an unset
    setting is filled with a fresh temporary folder; on a cluster it must be
    set by the deployment.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="peerlens-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _base(spark: SparkSession) -> str:
    # getCheckpointDir() returns <dir>/<uuid>; keep job outputs beside it.
    return checkpoint_dir(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{_base(spark)}/runs/{job}/{uuid.uuid4().hex}"


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """A digest of the path, size and time of every file under ``root``, on any file system Spark reaches."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, lines = fs.listFiles(path, True), []
    while found.hasNext():
        f = found.next()
        lines.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(lines)).encode()).hexdigest()


def resumable_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder of one run of a job that must not apply its input twice.

    Without ``spark.peerlens.runId`` every call is a run of its own, in a
    fresh folder.  A scheduler that sets the run id gets the same folder again
    when it restarts the run, and the job then keeps the outputs that were
    committed.  A restart fails if any input file has changed since.
    """
    run_id = spark.conf.get("spark.peerlens.runId", "")
    if not run_id:
        return run_folder(spark, job)
    parent = checkpoint_dir(spark).rsplit("/", 1)[0]
    folder = f"{parent}/peerlens-jobs/{job}/{run_id}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    mark = f"inputs-{input_fingerprint(spark, root)}"
    known = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    if any(name.startswith("inputs-") and name != mark for name in known):
        raise RuntimeError(f"run {run_id} of {job} was started on other input files; give the new input a new run id")
    if mark not in known:
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{mark}"), True).close()
    return folder


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers.

    Operators that run Python on the executors (the gate fold, file headers,
    stateful streams) need it there.  An installed package already is; a
    source checkout is zipped once per session and shipped with
    ``addPyFile``, as ``--py-files`` would.
    """
    import sys
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in here or "dist-packages" in here:
        _SHIPPED.add(id(sc))
        return
    folder = tempfile.mkdtemp(prefix="peerlens-pkg-")
    archive = os.path.join(folder, "peerlens.zip")
    root = os.path.dirname(here)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(here):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    if root not in sys.path:
        sys.path.append(root)
    _SHIPPED.add(id(sc))
