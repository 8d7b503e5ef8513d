"""Consecutive surrogate ids for appended rows.

``row_number()`` over an unpartitioned window would move every row to one
task.  Instead the rows are range-partitioned and sorted on the order
columns, checkpointed so the partitioning is fixed, and counted per partition;
each row's id is then the base, plus the rows of earlier partitions, plus its
index inside its partition.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.session import checkpoint_dir


def consecutive_ids(df: DataFrame, order: list[str | Column], base: int | Column, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... following ``order``.

    ``base`` is an integer or a column (for example a broadcast one-row
    maximum).  The order columns should identify rows uniquely for the
    numbering to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = ordered.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = dict((r["pid"], r["n"]) for r in counts)
    n_parts = ordered.rdd.getNumPartitions()
    starts = [0] + list(accumulate(sizes.get(p, 0) for p in range(n_parts)))[:-1] if n_parts else []
    offset = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), pid) if starts else F.lit(0).cast("long")
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    base_col = base if isinstance(base, Column) else F.lit(int(base)).cast("long")
    return ordered.withColumn(id_col, base_col + offset + index + F.lit(1))


def max_id(df: DataFrame, col: str = "id") -> int:
    """The table's largest id, or 0 when the table is empty (one scalar to the driver)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
