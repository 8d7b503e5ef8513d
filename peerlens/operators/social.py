"""Reports over the friend and recommendation graphs.

Both graphs are directed edge lists that may hold repeated edges; repeats
count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.frames import written
from peerlens.functions.graphs import undirected


def recommended_reviewer(peers: DataFrame, friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per learner, the other learner their friends recommend most.

    votes(n, r) counts the (friend edge n -> m, recommendation m -> r) pairs.
    Both edge lists are first reduced to weighted distinct edges, so a popular
    middle learner m costs one row per distinct neighbour rather than the
    product of repeated edges.  Ties go to the smallest name.
    Columns: nickname, recommended_peer.
    """
    learners = peers.select(F.col("nickname").alias("peer1")).where(F.col("peer1").isNotNull())
    f = (
        friends.select("peer1", "peer2")
        .join(learners, "peer1", "left_semi")
        .groupBy("peer1", "peer2")
        .agg(F.count(F.lit(1)).alias("w1"))
    )
    c = recommendations.groupBy(F.col("peer").alias("_m"), F.col("recommended_peer").alias("r")).agg(
        F.count(F.lit(1)).alias("w2")
    )
    votes = (
        f.join(c, f.peer2 == c._m, "inner")
        .where(F.col("peer1") != F.col("r"))
        .groupBy("peer1", "r")
        .agg(F.sum(F.col("w1") * F.col("w2")).alias("votes"))
    )
    best = votes.groupBy("peer1").agg(F.min(F.struct((-F.col("votes")).alias("nv"), F.col("r"))).alias("b"))
    return best.select(F.col("peer1").alias("nickname"), F.col("b.r").alias("recommended_peer"))


def most_friends(peers: DataFrame, friends: DataFrame, limit_value: int | None) -> DataFrame:
    """The learners with the most outgoing friend edges, at most ``limit_value``.

    Repeated and self edges count.  Ties at the limit go to the smallest name;
    ``None`` keeps everyone.  Columns: peer, friends_count.
    """
    counts = (
        friends.groupBy(F.col("peer1").alias("peer"))
        .agg(F.count(F.lit(1)).alias("friends_count"))
        .join(peers.select(F.col("nickname").alias("peer")), "peer", "left_semi")
        .orderBy(F.col("friends_count").desc(), F.col("peer").asc())
    )
    return counts if limit_value is None else counts.limit(int(limit_value))


def friend_triangles(friends: DataFrame) -> DataFrame:
    """How closely each learner's friends are linked among themselves.

    Every friendship is pointed at the one of the two with more friends.  So
    few lead away from anybody, however popular, and each triangle is found
    once, from its least popular corner.  Columns: peer, friends,
    linked_pairs, closeness (linked_pairs among all pairs of friends; NULL for
    a single friend).
    """
    pairs = undirected(friends, "peer1", "peer2")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("peer")).groupBy("peer").agg(F.count("*").alias("friends"))
    ends = [degrees.select(F.col("peer").alias(end), F.struct("friends", "peer").alias(f"rank_{end}")) for end in ("a", "b")]
    upward = F.col("rank_a") < F.col("rank_b")
    low, high = F.when(upward, F.col("a")).otherwise(F.col("b")), F.when(upward, F.col("b")).otherwise(F.col("a"))
    ranked = written(pairs.join(ends[0], "a").join(ends[1], "b").select(low.alias("low"), high.alias("high")), "friendships")
    corners = (
        ranked.join(ranked.select(F.col("low").alias("high"), F.col("high").alias("top")), "high")
        .join(ranked.select("low", F.col("high").alias("top")), ["low", "top"])
        .select(F.explode(F.array("low", "high", "top")).alias("peer"))
    )
    linked = corners.groupBy("peer").agg(F.count("*").alias("linked_pairs"))
    count = F.coalesce("linked_pairs", F.lit(0)).cast("long")
    all_pairs = F.col("friends") * (F.col("friends") - 1) / 2
    return degrees.join(linked, "peer", "left").select(
        "peer", "friends", count.alias("linked_pairs"), F.when(F.col("friends") > 1, count / all_pairs).alias("closeness")
    )


def reviewer_standing(recommendations: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Each learner's standing by recommendations, where those of learners with high standing count for more.

    A learner passes ``damping`` of their standing on, in equal parts to each
    of their recommendations, or to everybody if they have none; the rest is
    shared equally.  Standings add up to 1.  Rounds stop when every standing
    is within ``tolerance``, as a share of it, of the solution.
    Columns: peer, standing.
    """
    edges = recommendations.where("peer <> recommended_peer").groupBy("peer", "recommended_peer").agg(F.count("*").alias("n"))
    given = edges.groupBy("peer").agg(F.sum("n").alias("given"))
    parts = written(edges.join(given, "peer").select("peer", "recommended_peer", (F.col("n") / F.col("given")).alias("part")), "parts")
    names = parts.select(F.explode(F.array("peer", "recommended_peer")).alias("peer")).distinct()
    people = written(names.join(given.select("peer", F.lit(True).alias("gives")), "peer", "left"), "people")
    total = people.count()
    now = people.withColumn("standing", F.lit(1.0 / max(total, 1)))
    while total:
        idle = now.where("gives is null").agg(F.coalesce(F.sum("standing"), F.lit(0.0))).first()[0]
        shared = (1 - damping + damping * idle) / total
        passed = now.join(parts, "peer").groupBy(F.col("recommended_peer").alias("peer")).agg(F.sum(F.col("standing") * F.col("part")).alias("got"))
        standing = F.lit(shared) + damping * F.coalesce("got", F.lit(0.0))
        change = F.abs(1 - standing / F.col("standing"))
        now = written(now.join(passed, "peer", "left").select("peer", "gives", standing.alias("standing"), change.alias("change")), "standings")
        # What is still to come is at most damping + damping ** 2 + ... times the last change.
        if now.agg(F.max("change")).first()[0] * damping / (1 - damping) < tolerance / 2:
            break
        now = now.drop("change")
    return now.select("peer", "standing")
