"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are turned by a random rotation and dealt to lists around centres.  A
query looks at the nearest lists, and there reads the turned vectors a block of
columns at a time: the distance over the columns read so far, scaled up,
estimates the whole one, and a hypothesis test drops candidates that are too
far with high confidence.  What remains is measured exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from peerlens.llm.tables import stored
from peerlens.session import ship_package

# Rows that rotation and centres are fitted on, at most; every row is indexed.
SAMPLE_ROWS = 20_000
MAX_LISTS, ROWS_PER_LIST = 256, 200
# Queries look at as many lists as hold this share of the neighbours in the sample.
LIST_RECALL = 0.97
# Candidates and queries that one task compares, on average at most.
BLOCK_ROWS, BLOCK_QUERIES = 4000, 1000
COLUMNS_AT_ONCE, CONFIDENCE = 16, 2.1


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=1))


def _centres(sample: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """A few rounds of k-means."""
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = _ranked(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        count = np.bincount(nearest, minlength=lists)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def _ranked(rows: np.ndarray, centres: np.ndarray, most: int) -> np.ndarray:
    """The nearest ``most`` centres of each row."""
    far = (centres**2).sum(axis=1) - 2 * rows @ centres.T
    return np.argpartition(far, most - 1, axis=1)[:, :most] if most < len(centres) else np.tile(np.arange(len(centres)), (len(rows), 1))


def _lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int, rng: np.random.Generator) -> int:
    """How many lists to look at, from the exact neighbours of some rows of the sample."""
    home = _ranked(sample, centres, 1)[:, 0]
    places = []
    for at in rng.choice(len(sample), min(200, len(sample)), replace=False):
        order = np.argsort(_distances(sample, sample[at]), kind="stable")[1 : k + 1]
        rank = np.argsort(np.argsort(_distances(centres, sample[at])))
        places.extend(rank[home[order]])
    return int(np.quantile(places, LIST_RECALL)) + 1 if places else 1


def probed_lists(rows: np.ndarray, centres: np.ndarray, held: np.ndarray, probes: int, k: int) -> list[np.ndarray]:
    """The nearest lists of each row: ``probes`` of them, or more until they hold ``k`` vectors besides its own."""
    order = np.argsort((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1, kind="stable")
    enough = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
    return [own[: max(probes, n)] for own, n in zip(order, enough)]


def scan(ids: np.ndarray, rows: np.ndarray, turned: np.ndarray, query_id: int, query: np.ndarray, rotation: np.ndarray, k: int):
    """The nearest ``k`` rows but the query's own: ids and exact distances, ties by id."""
    left = np.flatnonzero(ids != query_id)
    first = left[: 4 * k]
    if not len(first):
        return ids[:0], np.zeros(0)
    limit = np.sort(_distances(rows[first], query))[min(k, len(first)) - 1]
    point, size = query @ rotation, rows.shape[1]
    partial = np.zeros(len(left))
    for start in range(0, size, COLUMNS_AT_ONCE):
        end = min(start + COLUMNS_AT_ONCE, size)
        partial += ((turned[left, start:end] - point[start:end]) ** 2).sum(axis=1)
        slack = CONFIDENCE / np.sqrt(end) if end < size else 1e-5
        near = partial * (size / end) <= (limit * (1 + slack)) ** 2 + 1e-12
        left, partial = left[near], partial[near]
    exact = _distances(rows[left], query)
    best = np.lexsort((ids[left], exact))[:k]
    return ids[left][best], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the distance in double precision);
    ties go to the smaller ``vec_id``, and a query never finds its own id.
    Vectors that are null, zero, of another length than most, or that hold
    null or non-finite numbers take no part.  Repeated rows count once; other
    columns are ignored; without vectors the result is empty.
    """
    ship_package(vectors.sparkSession)
    sound = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"

    def usable(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null").where(sound).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    sizes = usable(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    dimensions, total = sizes["size"], sizes["count"]
    right_size = F.size("embedding") == dimensions
    # TakeOrdered keeps SAMPLE_ROWS rows of each partition at most.
    drawn = usable(vectors).where(right_size).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE_ROWS).toPandas()
    sample, rng = np.stack(drawn["embedding"]), np.random.default_rng(seed)
    lists = int(np.clip(total // ROWS_PER_LIST, 1, min(MAX_LISTS, len(sample))))
    centres = _centres(sample, lists, rng)
    probes = _lists_to_probe(sample, centres, k, rng)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]

    def to_nearest(frames):
        for frame in frames:
            if len(frame):
                yield frame.assign(list=_ranked(np.stack(frame["embedding"]), centres, 1)[:, 0].astype(np.int32))

    schema = "vec_id long, embedding array<double>, list int"
    placed = stored(usable(vectors).where(right_size).mapInPandas(to_nearest, schema), "placed")
    held = np.zeros(lists, np.int64)
    for row in placed.groupBy("list").agg(F.count_distinct("vec_id").alias("n")).collect():  # a row for each list
        held[row["list"]] = row["n"]

    def to_many(frames):
        for frame in frames:
            if len(frame):
                near = probed_lists(np.stack(frame["embedding"]), centres, held, probes, k)
                counts = [len(own) for own in near]
                yield frame.loc[frame.index.repeat(counts)].assign(list=np.concatenate(near).astype(np.int32))

    asked = stored(usable(queries).where(right_size).mapInPandas(to_many, schema), "asked")
    parts = (  # one row for each list
        placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_parts")), "list")
    )

    def blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(F.broadcast(parts), "list").select(
            "vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        )

    def compare(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(found):
            found = found.drop_duplicates("vec_id")
            ids, rows = found["vec_id"].to_numpy(), np.stack(found["embedding"])
            turned = rows @ rotation
            for query_id, query in zip(wanted["vec_id"], wanted["embedding"]):
                near, far = scan(ids, rows, turned, query_id, np.asarray(query), rotation, k)
                results.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": far}))
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "parts", "query_parts"]
    found = (
        blocks(placed, "parts", "query_parts").groupBy(*keys)
        .cogroup(blocks(asked, "query_parts", "parts").groupBy(*keys))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
