"""Exact top-k search by inner product over quantised vectors.

Every component is a whole number, and every vector also has an approximation
of one byte a component: the number of the cell that the component lies in.  A
search first scans the approximations alone, which bound each inner product
from below and above, and drops what the lower bounds of others beat for
certain.  It then reads exact vectors in the order of their upper bounds: the
first few, and after them only those whose bound still reaches the k-th exact
product.  The result is the same as that of comparing everything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from peerlens.llm.tables import spread_join, stored
from peerlens.session import run_folder, ship_package

# Cells a component, so that a cell's number fits a byte, and the rows that place their borders.
CELLS, SAMPLE_ROWS = 256, 4096
# Different query vectors that one scan holds, on average, and bounds that a task computes at once.
QUERIES_AT_ONCE, BOUNDS_AT_ONCE = 4096, 1 << 21


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _cell_borders(vectors: DataFrame, size: int) -> list[np.ndarray]:
    """The first value of each cell, and one past the largest value, for every component.

    Cells hold about equally many values of the sample; the outer ones reach
    to the least and the greatest value of all rows.
    """

    def extremes(batches):
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size, dtype=np.int32)), pa.array(rows.min(axis=0)), pa.array(rows.max(axis=0))],
                    ["place", "least", "greatest"],
                )

    found = vectors.select("vector").mapInArrow(extremes, "place int, least long, greatest long")
    ends = found.groupBy("place").agg(F.min("least"), F.max("greatest")).orderBy("place").collect()
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    sample = np.stack(drawn["vector"])
    borders = []
    for place, least, greatest in ends:
        inner = np.quantile(sample[:, place], np.linspace(0, 1, CELLS + 1)[1:-1], method="lower")
        borders.append(np.unique(np.concatenate([[least], inner, [greatest + 1]])).astype(np.int64))
    return borders


def bounds(cells: np.ndarray, borders: list[np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that vectors in these cells can have with each query."""
    low = np.stack([edge[cells[:, j]] for j, edge in enumerate(borders)], axis=1).astype(float)
    high = np.stack([edge[cells[:, j] + 1] - 1 for j, edge in enumerate(borders)], axis=1).astype(float)
    up, down = np.maximum(queries, 0).T.astype(float), np.minimum(queries, 0).T.astype(float)
    # Sums beyond 2 ** 53 are rounded, so the bounds give way by more than that.
    slack = 1e-13 * (np.maximum(np.abs(low), np.abs(high)).max(initial=0.0) * (up - down).sum(axis=0))
    return low @ up + high @ down - slack, high @ up + low @ down + slack


def _scan(borders: list[np.ndarray], ids: np.ndarray, queries: np.ndarray, k: int):
    """A task's candidates: rows whose upper bound reaches the k-th lower bound seen in the task."""
    at_once = max(1, BOUNDS_AT_ONCE // len(queries))

    def run(batches):
        best = np.full((k, len(queries)), -np.inf)
        for batch in batches:
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, len(borders)).astype(np.int64)
            names = batch.column("id").to_numpy()
            for start in range(0, len(names), at_once):
                low, high = bounds(cells[start : start + at_once], borders, queries)
                best = -np.partition(-np.concatenate([best, low]), k - 1, axis=0)[:k]
                row, query = np.nonzero(high >= best.min(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(names[start + row]), pa.array(low[row, query]), pa.array(high[row, query])],
                    ["asked", "id", "low", "high"],
                )

    return run


def _exact(pairs: DataFrame, asked: DataFrame, vectors: DataFrame) -> DataFrame:
    """The exact inner product of each pair, read from the vectors that pairs name; a vector many pairs name is spread."""
    for name, side in (("asked", asked), ("id", vectors)):
        wanted = pairs.groupBy(name).agg(F.count("*").alias("rows"))
        vector = side.select(F.col("id").alias(name), F.col("vector").alias(f"{name}_vector")).join(wanted, name)
        pairs = spread_join(pairs, vector, [name], "rows")
    product = F.aggregate(F.zip_with("asked_vector", "id_vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
    return pairs.select("asked", "id", product.alias("score"))


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each row of ``queries``, exactly.

    Both have ``vec_id`` and ``embedding``; a component x counts as the whole
    number floor(scale * x).  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    never finds its own id.  Vectors that are null, empty, of another length
    than most, or that hold null or non-finite numbers take no part.  Repeated
    rows count once; of different vectors under one id the least in array
    order counts.  Other columns are ignored; without vectors the result is
    empty.  Scores are exact while they fit a long.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return df.where(sound).select(F.col("vec_id").cast("long"), numbers.alias("vector"))

    common = whole(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = common["size"]

    def rows(df: DataFrame) -> DataFrame:
        return whole(df).where(F.size("vector") == size).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    # Equal vectors are compared once. A query can find k + 1 of them, itself included.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    different = stored(
        rows(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("copies")),
        "vectors",
    )
    members = stored(rows(queries), "queries")
    asked = stored(members.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("rows")), "asked")

    borders = _cell_borders(different, size)

    def quantise(batches):
        for batch in batches:
            numbers = _matrix(batch.column("vector"), size)
            cells = np.stack([np.searchsorted(edge, numbers[:, j], "right") - 1 for j, edge in enumerate(borders)], axis=1)
            packed = cells.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([packed[i : i + size] for i in range(0, len(packed), size)], pa.binary())], ["id", "cells"]
            )

    cells = stored(different.select("id", "vector").mapInArrow(quantise, "id long, cells binary"), "cells")
    path, parts = run_folder(spark, "candidates"), -(-asked.count() // QUERIES_AT_ONCE)
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "vector").toPandas()
        if len(block):
            scan = _scan(borders, block["id"].to_numpy(), np.stack(block["vector"]), k + 1)
            cells.mapInArrow(scan, "asked long, id long, low double, high double").write.mode("append").parquet(path)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def kth(column: str) -> F.Column:
        """The k-th greatest value of each query, the query itself not counted."""
        whole_group = Window.partitionBy("asked").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.coalesce(F.nth_value(column, k + 1).over(whole_group), F.lit(float("-inf")))

    possible = spark.read.parquet(path).withColumn("limit", kth("low")).where("high >= limit")
    turn = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("high"), "id"))
    ordered = stored(possible.withColumn("turn", turn).select("asked", "id", "high", "turn"), "possible")
    first = stored(_exact(ordered.where(F.col("turn") <= k + 1), asked, different), "first_read")
    limits = first.groupBy("asked").agg(F.when(F.count("*") > k, F.min("score")).alias("limit"))
    later = stored(ordered.where(F.col("turn") > k + 1).join(limits, "asked").where("high >= limit"), "still_possible")
    scores = first.unionByName(_exact(later, asked, different))

    found = scores.join(different.select("id", "copies"), "id").select("asked", "score", F.explode("copies").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    answers = stored(
        found.withColumn("place", best).where(F.col("place") <= k + 1)
        .groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("answers"))
        .join(asked.select(F.col("id").alias("asked"), "vector", "rows"), "asked").drop("asked"),
        "answers",
    )
    others = F.slice(F.filter("answers", lambda a: a["vec_id"] != F.col("query_id")), 1, k)
    return (
        spread_join(members.withColumnRenamed("vec_id", "query_id"), answers, ["vector"], "rows")
        .select("query_id", F.posexplode(others).alias("place", "answer"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "answer.vec_id", "answer.score")
    )
