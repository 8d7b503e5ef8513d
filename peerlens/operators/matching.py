"""Planning reviews: who reviews whom next, and on which task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.frames import written
from peerlens.operators.progress import next_tasks

# People of one task are paired in groups of about this many.
GROUP_PEOPLE = 10_000


def match_reviewers(peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """A plan of reviews to which no review can be added.

    Everybody is reviewed at most once and reviews at most once.  A learner is
    reviewed on a task open to them, by somebody who has passed it.  In each
    round the learners still free ask for one of their tasks, the reviewers
    still free offer one of the tasks asked for, and the two sides of a task
    are paired in order.  At least one pair comes of every round in which a
    pair is possible, and most people are paired in the first few.  People
    are never listed against each other.  Columns: peer, task, checking_peer.
    """
    learners = peers.select(F.col("nickname").alias("peer"))
    passed = checks.join(xp.select(F.col("check_id").alias("id")), "id", "left_semi").select("peer", "task").distinct()
    wanted = written(next_tasks(peers, tasks, checks, xp), "wanted_reviews")
    able = written(passed.where(F.col("task").isNotNull()).join(learners, "peer", "left_semi"), "able_reviewers")
    rounds = []
    while True:
        turn = F.lit(len(rounds))

        def one_task(people: DataFrame, among: DataFrame) -> DataFrame:
            """One task for each person, of those that ``among`` has too; another one each round."""
            there = people.join(among.select("task").distinct(), "task", "left_semi")
            return there.groupBy("peer").agg(F.min_by("task", F.xxhash64("peer", "task", turn)).alias("task"))

        asked = written(one_task(wanted, able), "asked_reviews")
        both = asked.withColumn("reviews", F.lit(False)).unionByName(one_task(able, asked).withColumn("reviews", F.lit(True)))
        groups = both.groupBy("task").agg(F.ceil(F.count("*") / GROUP_PEOPLE).alias("groups"))
        grouped = both.join(groups, "task").withColumn("group", F.pmod(F.xxhash64("peer", turn), "groups"))
        place = F.row_number().over(Window.partitionBy("task", "group", "reviews").orderBy("peer"))
        pairs = (
            grouped.withColumn("place", place).groupBy("task", "group", "place")
            .agg(F.max(F.when(~F.col("reviews"), F.col("peer"))).alias("peer"), F.max(F.when(F.col("reviews"), F.col("peer"))).alias("checking_peer"))
            .where(F.col("peer").isNotNull() & F.col("checking_peer").isNotNull())
        )
        rounds.append(written(pairs.select("peer", "task", "checking_peer"), "paired_reviews"))
        if rounds[-1].isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        wanted = written(wanted.join(rounds[-1].select("peer"), "peer", "left_anti"), "wanted_reviews")
        able = written(able.join(rounds[-1].select(F.col("checking_peer").alias("peer")), "peer", "left_anti"), "able_reviewers")
