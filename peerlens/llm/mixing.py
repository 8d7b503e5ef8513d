"""Mixing sources, languages and topics to target weights.

Documents are counted in cells of equal source, language and topic.
Iterative proportional fitting rakes the cells' token weights until every
source, language and topic has its target share; each document is then kept
with its cell's probability.  The sample has a stated size, and cells wanted
more than they hold are kept whole, so a tiny cell doesn't thin out the others.
Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import spread_join, stored

DIMENSIONS = ("source", "lang", "topic")
# A target is the natural share to this power: under 1, small groups gain weight.
POWER = 0.9
ROUNDS = 15
# The share of all tokens that the corpus sample holds.
SAMPLE_SHARE = 0.7
# Without a stated size, cells kept whole may lack this share of the sample's tokens.
LACKING = 0.0005
# Up to this many cells are raked in one task and broadcast.
FEW_CELLS = 50_000
# Topics by what a text holds; the first that fits counts.
TOPICS = {"licence": "[Ll]icen[cs]e", "table": r" \| "}
_NONE, _STEPS = "(none)", 1 << 52


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern the text holds, else ``other``."""
    found = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items()]
    return F.coalesce(*found, F.lit("other"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _described(documents: DataFrame, *carried: Column) -> DataFrame:
    return documents.select(
        "doc_id",
        *carried,
        F.coalesce(F.col("source").cast("string"), F.lit(_NONE)).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit(_NONE)).alias("lang"),
        topic_of(F.col("text")).alias("topic"),
        word_count(F.col("text")).alias("tokens"),
    )


def _target(cells: DataFrame, name: str, weights: dict[str, float], power: float) -> DataFrame:
    """Each value's target share: its given weight, or its natural share to ``power``; shares add up to 1."""
    sizes = cells.groupBy(name).agg(F.sum("tokens").alias("size"))
    total = sizes.agg(F.sum("size").alias("all"))
    given = [F.when(F.col(name) == value, F.lit(float(w))) for value, w in weights.items()]
    wanted = sizes.crossJoin(F.broadcast(total)).select(name, F.coalesce(*given, F.pow(F.col("size") / F.col("all"), power)).alias("wanted"))
    sums = wanted.agg(F.sum("wanted").alias("sum"))
    return wanted.crossJoin(F.broadcast(sums)).select(name, (F.col("wanted") / F.col("sum")).alias(f"{name}_target"))


def _scale(raked: DataFrame, share: float | None) -> float:
    """The factor that turns the cells' ratios into probabilities, those above 1 counting as 1.

    Newton's method on a piecewise linear function of the factor: each step
    solves for the cells that the last one kept whole, until these stay the same.
    """
    tokens, weight = raked.agg(F.sum("tokens"), F.sum(F.col("ratio") * F.col("tokens"))).first()
    if not tokens:
        return 1.0
    factor, before = (1 + LACKING if share is None else share) * tokens / weight, None
    while True:
        whole = raked.where(F.col("ratio") * factor >= 1)
        cells, held, wanted = whole.agg(F.count("*"), F.sum("tokens"), F.sum(F.col("ratio") * F.col("tokens"))).first()
        if not cells or cells == before:
            return factor
        if share is None:
            factor = (1 + LACKING) * held / (wanted - LACKING * (weight - wanted))
        elif held < share * tokens:
            factor = (share * tokens - held) / (weight - wanted)
        else:
            return factor
        before = cells


def rake(
    cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = POWER, share: float | None = None
) -> DataFrame:
    """Add each cell's ``probability`` of keeping a document.

    ``cells`` has the three dimensions, ``tokens`` and ``rows``.  Cells
    without tokens get probability 1.  The others are kept in proportion to
    how much they are wanted, and whole where that would pass 1; ``share`` is
    the part of all tokens to keep, as in ``mix_to_targets``.
    """
    if share is not None and not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    full = cells.where("tokens > 0")
    for name in DIMENSIONS:
        full = full.join(_target(cells.where("tokens > 0"), name, (targets or {}).get(name, {}), power), name)
    full = stored(full.withColumn("weight", F.col("tokens").cast("double")), "cells")
    few = full.count() <= FEW_CELLS
    raked = full.coalesce(1) if few else full
    for _ in range(ROUNDS):
        for name in DIMENSIONS:
            total = F.sum("weight").over(Window.partitionBy(name))
            raked = raked.withColumn("weight", F.col("weight") * F.col(f"{name}_target") / total)
    raked = stored(raked.select(*DIMENSIONS, "rows", "tokens", (F.col("weight") / F.col("tokens")).alias("ratio")), "raked")
    chance = F.least(F.lit(1.0), F.col("ratio") * _scale(raked, share))
    scaled = raked.select(*DIMENSIONS, "rows", chance.alias("probability"))
    return scaled.unionByName(cells.where("tokens = 0").select(*DIMENSIONS, "rows", F.lit(1.0).alias("probability")))


def mix_to_targets(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    power: float = POWER,
    seed: int = 0,
    share: float | None = None,
) -> DataFrame:
    """The keeping probability of every document and whether it is in the sample.

    ``targets`` may name weights for some values of ``source``, ``lang`` and
    ``topic``; the other values weigh their natural share to ``power``.
    ``share`` is the part of all tokens that the sample is to hold; the larger
    it is, the more cells are kept whole and fall short of their target.
    Without it the sample is as large as it can be while these cells lack at
    most ``LACKING`` of its tokens.
    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens`` (words),
    ``probability`` and ``kept``.  The draw depends on ``doc_id`` and ``seed``
    alone, so a rerun keeps the same documents and repeated rows share their
    fate.  A null source or language forms a group of its own; null and empty
    texts have no tokens, don't move any share and are kept.
    """
    return _drawn(documents, targets, power, seed, share).select("doc_id", *DIMENSIONS, "tokens", "probability", "kept")


def sample_to_targets(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    power: float = POWER,
    seed: int = 0,
    share: float | None = None,
) -> DataFrame:
    """The documents that ``mix_to_targets`` keeps, with all their columns."""
    return _drawn(documents, targets, power, seed, share, F.struct("*").alias("document")).where("kept").select("document.*")


def _drawn(documents: DataFrame, targets, power: float, seed: int, share: float | None, *carried: Column) -> DataFrame:
    """Every document's cell, probability and draw, and the ``carried`` columns."""
    described = _described(documents, *carried)
    cells = stored(described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "cell_counts")
    chances = stored(rake(cells, targets, power, share), "chances")
    keys = list(DIMENSIONS)
    if cells.count() <= FEW_CELLS:
        joined = described.join(F.broadcast(chances.drop("rows")), keys)
    else:
        joined = spread_join(described, chances, keys, "rows")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_STEPS)) / F.lit(float(_STEPS))
    chance = F.when(F.col("tokens") == 0, 1.0).otherwise(F.col("probability"))
    return joined.withColumn("probability", chance).withColumn("kept", draw < F.col("probability"))
