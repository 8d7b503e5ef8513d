"""Written tables, joins on hot keys and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.session import run_folder, ship_package

# A key is hot when it holds more than 1 / HOT_SHARE of the rows, so at most HOT_SHARE keys are.
HOT_SHARE = 200
# Joins against at most this many ids broadcast them (16 MB of ids at most).
BROADCAST_IDS = 1_000_000
# Python workers get about so many bytes of rows at once, unless the session sets its own limit.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def ready_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and keep their batches small.

    Spark's own limit counts rows, and 10,000 long texts take hundreds of
    megabytes in the executor and again in its workers.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared checkpoint folder and read it back.

    Cuts the lineage, and unlike a checkpoint keeps column pruning.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], rows: str, how: str = "inner") -> DataFrame:
    """Join many left rows to the one right row of their key without gathering a hot key in one task.

    ``right`` has one row per key and says in ``rows`` how many left rows the
    key has.  The few keys above ``1 / HOT_SHARE`` of all rows are broadcast;
    the rest is an ordinary join.  ``how`` is inner or left.
    """
    total, largest = right.agg(F.sum(rows), F.max(rows)).first()
    limit = max(250, (total or 0) // HOT_SHARE)
    if not largest or largest <= limit:
        return left.join(right.drop(rows), keys, how)
    hot = right.where(F.col(rows) > limit).drop(rows)
    cold = right.where(F.col(rows) <= limit).drop(rows)
    quick = left.join(F.broadcast(hot), keys, "inner")
    slow = left.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(cold, keys, how)
    return quick.unionByName(slow)


def with_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` joined to a table with one row per ``key``; broadcast up to ``BROADCAST_IDS`` rows."""
    small = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, key)


def without_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``ids``, null keys included; broadcast up to ``BROADCAST_IDS`` rows."""
    small = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, key, "left_anti")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, component), the smallest node naming each.

    ``edges`` has long columns ``a`` and ``b``; nodes without an edge to
    another node are left out.  Alternates large-star and small-star
    contraction, which turns every component into a star around its smallest
    node in a logarithmic number of steps in practice, each written out.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    seen = None
    while True:
        mark = tuple(current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if mark == seen or not mark[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = mark
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.count("*").alias("rows"))
        large = stored(
            spread_join(both, lowest, ["a"], "rows").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct(),
            "large_star",
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("rows"))
        small = spread_join(large, lowest, ["a"], "rows")
        current = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct(),
            "small_star",
        )
