"""Campus attendance reports over gate events.

A gate event is a badge read: state 1 is an entry and 2 an exit, ``time_s`` is
seconds since midnight.  Days are passed explicitly (``day`` / ``as_of``)
rather than read from the clock, so a report is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.functions.frames import keep_max, written
from peerlens.functions.graphs import undirected
from peerlens.schema import ENTRY, EXIT


def _date(value: dt.date | str) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def stayed_on_campus(gate_events: DataFrame, day: dt.date | str) -> DataFrame:
    """Learners with exactly two gate events with a state on ``day``.

    Two events are read as one entry and one exit, that is, the learner did
    not leave campus in between.  Repeated rows count.  Column: peer.
    """
    return (
        gate_events.where(F.col("date") == _date(day))
        .groupBy("peer")
        .agg(F.count("state").alias("n"))
        .where(F.col("n") == 2)
        .select("peer")
    )


def visits(gate_events: DataFrame, day: dt.date | str) -> DataFrame:
    """Closed visits on ``day``: an entry whose next event that day is an exit.

    Each learner's events of the day are ordered by time, then id.  An entry
    followed by an entry, or an exit without an entry, closes nothing.  Only
    one day is read, and the window is partitioned by learner, so a learner
    who badges all day costs one sorted partition of one day.
    Columns: peer, entry_s, exit_s.
    """
    day_rows = gate_events.where(
        (F.col("date") == _date(day)) & F.col("state").isin(ENTRY, EXIT) & F.col("time_s").isNotNull()
    ).select("peer", "id", "time_s", "state")
    w = Window.partitionBy("peer").orderBy("time_s", "id")
    nxt = day_rows.select(
        "peer",
        "time_s",
        "state",
        F.lead("state").over(w).alias("next_state"),
        F.lead("time_s").over(w).alias("next_time"),
    )
    return nxt.where((F.col("state") == ENTRY) & (F.col("next_state") == EXIT)).select(
        "peer", F.col("time_s").alias("entry_s"), F.col("next_time").alias("exit_s")
    )


def longest_on_campus(gate_events: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Learners with the largest total visit time on ``as_of``, ties kept. Column: peer."""
    totals = (
        visits(gate_events, as_of)
        .groupBy("peer")
        .agg(F.sum(F.col("exit_s") - F.col("entry_s")).alias("total_s"))
    )
    return keep_max(totals, "total_s").select("peer")


def early_arrivals(gate_events: DataFrame, time_arrive: int, number: int) -> DataFrame:
    """Learners with at least ``number`` entries strictly before ``time_arrive``.

    Entries of every date count, re-entries included.  Column: peer, sorted.
    """
    return (
        gate_events.where((F.col("state") == ENTRY) & (F.col("time_s") < F.lit(int(time_arrive))))
        .groupBy("peer")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(int(number)))
        .select("peer")
        .orderBy("peer")
    )


def frequent_leavers(gate_events: DataFrame, as_of: dt.date | str, days: int, number: int) -> DataFrame:
    """Learners with more than ``number`` exits dated on or after ``as_of - days``.

    The window has no upper bound.  Column: peer, sorted.
    """
    return (
        gate_events.where((F.col("state") == EXIT) & (F.col("date") >= F.date_sub(_date(as_of), int(days))))
        .groupBy("peer")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(int(number)))
        .select("peer")
        .orderBy("peer")
    )


def _latest_entry_time(gate_events: DataFrame, as_of: dt.date | str) -> DataFrame:
    return gate_events.where((F.col("state") == ENTRY) & (F.col("date") == _date(as_of))).agg(
        F.max("time_s").alias("_t")
    )


def last_arrival(gate_events: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Entry rows of any date whose time equals the latest entry time of ``as_of``.

    This keeps the stored report's behaviour: the outer match has no date
    filter, so an entry at that time of day on another date also matches, and
    re-entries repeat.  Column: peer.
    """
    t = _latest_entry_time(gate_events, as_of)
    return (
        gate_events.where(F.col("state") == ENTRY)
        .join(F.broadcast(t), F.col("time_s") == F.col("_t"), "inner")
        .select("peer")
    )


def last_arrival_intended(gate_events: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Learners who entered last on ``as_of``: entry time equal to that day's latest. Column: peer."""
    t = _latest_entry_time(gate_events, as_of)
    return (
        gate_events.where((F.col("state") == ENTRY) & (F.col("date") == _date(as_of)))
        .join(F.broadcast(t), F.col("time_s") == F.col("_t"), "inner")
        .select("peer")
        .distinct()
    )


def long_absences(gate_events: DataFrame, as_of: dt.date | str, time_absent: int | dt.timedelta) -> DataFrame:
    """Learners whose breaks on the day before ``as_of`` add up to more than ``time_absent``.

    Breaks total the span from the first entry to the last exit of the day's
    visits minus the time inside; the comparison is strict.  Column: peers.
    """
    limit = int(time_absent.total_seconds()) if isinstance(time_absent, dt.timedelta) else int(time_absent)
    day = (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)) - dt.timedelta(days=1)
    per_peer = (
        visits(gate_events, day)
        .groupBy("peer")
        .agg(
            F.min("entry_s").alias("first_in"),
            F.max("exit_s").alias("last_out"),
            F.sum(F.col("exit_s") - F.col("entry_s")).alias("inside"),
        )
    )
    return per_peer.where(F.col("last_out") - F.col("first_in") - F.col("inside") > F.lit(limit)).select(
        F.col("peer").alias("peers")
    )


def daily_visits(gate_events: DataFrame, shortest_s: int = 1) -> DataFrame:
    """All closed visits of all days that last ``shortest_s`` seconds or more; rows stored twice count once.

    Columns: peer, date, entry_s, exit_s.
    """
    events = gate_events.where(
        F.col("date").isNotNull() & F.col("time_s").isNotNull() & F.col("state").isin(ENTRY, EXIT)
    ).select("id", "peer", "date", "time_s", "state")
    # Placed by learner and day first, the rows are moved once for both steps.
    events = events.repartition("peer", "date").distinct()
    w = Window.partitionBy("peer", "date").orderBy("time_s", "id")
    following = events.select("peer", "date", "time_s", "state", F.lead("state").over(w).alias("next_state"), F.lead("time_s").over(w).alias("exit_s"))
    return following.where((F.col("state") == ENTRY) & (F.col("next_state") == EXIT) & (F.col("exit_s") - F.col("time_s") >= shortest_s)).select(
        "peer", "date", F.col("time_s").alias("entry_s"), "exit_s"
    )


def friends_on_campus(friends: DataFrame, gate_events: DataFrame) -> DataFrame:
    """Seconds that two friends spent on campus together, over all days.

    A pair is compared only on the days when both came.  Visits are cut at
    full hours, so a badge that comes and goes all day meets a friend only
    within the same hours.  Columns: peer1, peer2, seconds_together; peer1 is
    the smaller name.
    """
    pairs = undirected(friends, "peer1", "peer2")
    named = pairs.select(F.explode(F.array("a", "b")).alias("peer")).distinct()
    closed = written(daily_visits(gate_events).join(named, "peer", "left_semi"), "friends_visits")
    came = closed.groupBy("peer").agg(F.collect_set("date").alias("dates"))
    both = pairs
    for end in ("a", "b"):
        both = both.join(came.withColumnsRenamed({"peer": end, "dates": f"dates_{end}"}), end)
    both = both.select("a", "b", F.explode(F.array_intersect("dates_a", "dates_b")).alias("date"))
    hour, start = F.col("hour"), F.col("hour") * 3600
    hours = (
        closed.withColumn("hour", F.explode(F.sequence(F.floor(F.col("entry_s") / 3600), F.floor((F.col("exit_s") - 1) / 3600))))
        .select("peer", "date", hour, F.greatest("entry_s", start).alias("since"), F.least("exit_s", start + 3600).alias("until"))
    )
    one = hours.withColumnsRenamed({"peer": "a", "since": "since_a", "until": "until_a"})
    other = hours.withColumnsRenamed({"peer": "b", "since": "since_b", "until": "until_b"})
    common = F.least("until_a", "until_b") - F.greatest("since_a", "since_b")
    met = both.join(one, ["a", "date"]).join(other, ["b", "date", "hour"]).where(common > 0)
    return met.groupBy(F.col("a").alias("peer1"), F.col("b").alias("peer2")).agg(F.sum(common).alias("seconds_together"))


def campus_peaks(gate_events: DataFrame) -> DataFrame:
    """For each day, the most people on campus at once and the first second with that many.

    A visit is an entry whose learner's next event that day is an exit; it
    covers the seconds from the entry up to the exit.  Entries and exits are
    summed per second first, so a day is at most 86,400 rows however many
    people come.  Columns: date, peak, peak_time_s.
    """
    closed = daily_visits(gate_events).select("date", F.col("entry_s").alias("time_s"), F.col("exit_s").alias("next_time"))
    steps = (
        closed.select("date", F.explode(F.array(F.struct("time_s", F.lit(1).alias("step")), F.struct(F.col("next_time").alias("time_s"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("date", "s.time_s")
        .agg(F.sum("s.step").alias("step"))
    )
    present = F.sum("step").over(Window.partitionBy("date").orderBy("time_s"))
    return (
        steps.select("date", "time_s", present.alias("present"))
        .groupBy("date")
        .agg(F.max(F.struct("present", (-F.col("time_s")).alias("before"))).alias("top"))
        .select("date", F.col("top.present").alias("peak"), (-F.col("top.before")).cast("int").alias("peak_time_s"))
    )


def daily_reach(gate_events: DataFrame) -> DataFrame:
    """One summary a day, from which ``reach_between`` and ``rolling_reach`` answer any range of days.

    Columns: date, visits, visitors (a sketch of the distinct badges, 16 KB at
    most, with a standard error under 1 %) and lengths (how many visits had
    each length in seconds).  A day has at most 86,400 lengths, however many
    people come.
    """
    closed = daily_visits(gate_events, shortest_s=0).select("peer", "date", (F.col("exit_s") - F.col("entry_s")).alias("length_s"))
    lengths = closed.groupBy("date", "length_s").agg(F.count("*").alias("n"))
    days = lengths.groupBy("date").agg(F.sum("n").alias("visits"), F.collect_list(F.struct("length_s", "n")).alias("lengths"))
    badges = closed.groupBy("date").agg(F.hll_sketch_agg("peer", 14).alias("visitors"))
    return days.join(badges, "date").select("date", "visits", "visitors", "lengths")


def _reach(summaries: DataFrame) -> DataFrame:
    """Merge the summaries that carry the same date."""
    totals = summaries.groupBy("date").agg(
        F.sum("visits").alias("visits"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors")
    )
    lengths = summaries.select("date", F.inline("lengths")).groupBy("date", "length_s").agg(F.sum("n").alias("n"))
    up_to = lengths.withColumn("up_to", F.sum("n").over(Window.partitionBy("date").orderBy("length_s")))

    def length_at(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("visits"), F.col("length_s"))).cast("long")

    return (
        up_to.join(totals, "date").groupBy("date", "visits", "visitors")
        .agg(length_at(50).alias("median_s"), length_at(90).alias("p90_s"))
    )


def rolling_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Visits, distinct visitors and visit lengths of the ``days`` days that end on each day with a visit.

    Half of the visits are at most ``median_s`` long and nine in ten at most
    ``p90_s``.  Columns: date, visits, visitors, median_s, p90_s.
    """
    later = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    return _reach(summaries.withColumn("date", later).join(summaries.select("date"), "date", "left_semi"))


def reach_between(summaries: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The figures of ``rolling_reach`` for the days from ``first`` to ``last``; no row if nobody came."""
    return _reach(summaries.where(F.col("date").between(_date(first), _date(last))).withColumn("date", _date(last)))
