"""DataFrame helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.session import checkpoint_dir, run_folder


# Rows that one task groups at a time, about.
TASK_ROWS = 1_000_000


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal keys together, in as many partitions as its rows need.

    For grouping by keys that hardly repeat: a group per row takes many times
    the memory of its stored form, by whose size partitions are cut otherwise.
    """
    return df.repartition(df.count() // TASK_ROWS + 1, *keys)


# Places that `maybe_in` gives to hashes at most: 64 to a row of what it broadcasts.
HASH_PLACES = 2**26


def maybe_in(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose values may be in ``keys``, by the columns of ``keys``.

    For joining a few keys with a large table: it drops nearly all other rows
    before they are moved, and no row of the keys.  Each key marks the place of
    its hash; a row stays if its own place is marked, so a join must follow.
    """
    places = min(16 * keys.count() + 64, HASH_PLACES)
    place = F.pmod(F.xxhash64(*keys.columns), F.lit(places).cast("long"))
    hashed = keys.select(place.alias("place"))
    marks = hashed.groupBy(F.shiftright("place", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("_marks"))
    marked = F.getbit("_marks", (place % 64).cast("int")) == 1
    return df.join(F.broadcast(marks), (F.shiftright(place, 6) == F.col("_word")) & marked, "left_semi")


def keep_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the column's largest value, ties kept.

    ``df`` is an aggregate (one row per key).  It is checkpointed once, so
    the join that produced it is not run a second time for the maximum; the
    maximum is a one-row aggregate joined back by broadcast, so no
    unpartitioned window gathers the rows on one task.
    """
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    top = stored.agg(F.max(value).alias("_top"))
    return stored.join(F.broadcast(top), F.col(value) == F.col("_top"), "inner").drop("_top")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder and read back.

    For loops: unlike a checkpoint it also leaves behind what Spark has
    inferred about the columns, which grows from round to round.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
