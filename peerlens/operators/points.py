"""Reports over the review-points ledger.

The ledger holds, per row, the points a reviewer (``checking_peer``) has earned
from the learner they reviewed (``checked_peer``).  Pairs may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.graphs import strong_components


def net_transfers(ledger: DataFrame) -> DataFrame:
    """Net points per ordered pair: one direction minus the reverse.

    Every ledger row x is matched with every row y stored in the reverse
    direction, so a pair stored m times one way and n times the other gives
    m * n rows each way, and a pair without a reverse row gives nothing.
    Columns: peer1, peer2, points_amount; sorted by peer1, peer2.
    """
    x = ledger.select(
        F.col("checking_peer").alias("peer1"),
        F.col("checked_peer").alias("peer2"),
        F.col("points_amount").alias("_x"),
    )
    y = ledger.select(
        F.col("checking_peer").alias("_y1"),
        F.col("checked_peer").alias("_y2"),
        F.col("points_amount").alias("_y"),
    )
    joined = x.join(y, (x.peer1 == y._y2) & (x.peer2 == y._y1), "inner")
    return joined.select("peer1", "peer2", (F.col("_x") - F.col("_y")).alias("points_amount")).orderBy(
        "peer1", "peer2"
    )


def points_change(ledger: DataFrame) -> DataFrame:
    """Points earned as reviewer minus points paid as the reviewed, per learner.

    Each ledger row is split into an earning row for its reviewer and a paying
    row for the reviewed, so one aggregation (with map-side partial sums)
    yields both sides.  Only names seen in both roles are kept.  Sums skip
    NULLs; a side with only NULLs makes the change NULL.
    Columns: peer, points_change; sorted by points_change descending.
    """
    sides = ledger.select(
        F.explode(
            F.array(
                F.struct(F.col("checking_peer").alias("peer"), F.col("points_amount").alias("p"), F.lit(1).alias("role")),
                F.struct(F.col("checked_peer").alias("peer"), F.col("points_amount").alias("p"), F.lit(2).alias("role")),
            )
        ).alias("s")
    ).select("s.*")
    agg = sides.groupBy("peer").agg(
        F.sum(F.when(F.col("role") == 1, F.col("p"))).alias("earned"),
        F.sum(F.when(F.col("role") == 2, F.col("p"))).alias("paid"),
        F.count_if(F.col("role") == 1).alias("n_earned"),
        F.count_if(F.col("role") == 2).alias("n_paid"),
    )
    return (
        agg.where((F.col("n_earned") > 0) & (F.col("n_paid") > 0))
        .select("peer", (F.col("earned") - F.col("paid")).alias("points_change"))
        .orderBy(F.col("points_change").desc_nulls_first(), "peer")
    )


def points_change_from_net(ledger: DataFrame) -> DataFrame:
    """The net pair amounts of :func:`net_transfers`, summed per first peer.

    The m * n row product is never built: each direction of a pair is first
    reduced to (rows with a value, sum of values), and the sum over all pairs
    of rows, sum(x - y), equals n_yx * S_xy - n_xy * S_yx.  A pair whose rows
    are all NULL on one side contributes NULL, which the final sum skips.
    Columns: peer1, sum; sorted by sum descending.
    """
    pair = ledger.groupBy("checking_peer", "checked_peer").agg(
        F.count("points_amount").alias("n"), F.sum("points_amount").alias("s")
    )
    a = pair.select(
        F.col("checking_peer").alias("peer1"),
        F.col("checked_peer").alias("_b"),
        F.col("n").alias("n_ab"),
        F.col("s").alias("s_ab"),
    )
    b = pair.select(
        F.col("checking_peer").alias("_b2"),
        F.col("checked_peer").alias("_a2"),
        F.col("n").alias("n_ba"),
        F.col("s").alias("s_ba"),
    )
    j = a.join(b, (a.peer1 == b._a2) & (a._b == b._b2), "inner")
    contribution = F.when(
        (F.col("n_ab") > 0) & (F.col("n_ba") > 0),
        F.col("n_ba") * F.col("s_ab") - F.col("n_ab") * F.col("s_ba"),
    )
    return (
        j.groupBy("peer1")
        .agg(F.sum(contribution).alias("sum"))
        .orderBy(F.col("sum").desc_nulls_first(), "peer1")
    )


def point_rings(ledger: DataFrame, min_points: int = 1) -> DataFrame:
    """Groups of learners among whom review points can travel in a circle.

    A learner pays another one if their ledger rows sum up to ``min_points``
    or more.  Columns: peer, ring (its smallest name), ring_size.
    """
    paid = ledger.groupBy(F.col("checked_peer").alias("a"), F.col("checking_peer").alias("b")).agg(F.sum("points_amount").alias("points"))
    rings = strong_components(paid.where(F.col("points") >= min_points))
    sizes = rings.groupBy("component").agg(F.count("*").alias("ring_size"))
    return rings.join(sizes, "component").select(F.col("node").alias("peer"), F.col("component").alias("ring"), "ring_size")
