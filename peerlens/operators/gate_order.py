"""The campus gate order rule: entries and exits must alternate in time.

Badge reads of one learner and date are judged one at a time in ascending id
order.  With n the number of rows accepted so far, and last_entry / last_exit
the greatest accepted times (a NULL time counting as greatest, which reads as
NULL):

* an entry (state 1) is accepted when n is even and last_exit is NULL or
  earlier than it;
* any other row takes the exit branch: accepted when n is odd and last_entry
  is earlier than it (states other than 1, 2 and NULL are always rejected).

A rejected row changes nothing, which is why the rule cannot be written with
``lag``: whether a row counts depends on earlier verdicts.  It is a left fold.

The fold runs on the executors.  Rows are hash-partitioned by (peer, date)
and sorted by (peer, date, id) inside each partition; ``mapInPandas`` then
walks each partition's Arrow batches in order and carries the fold state from
one batch to the next.  A busy (peer, date) group is therefore streamed, never
held whole in memory, and only one row of state is kept per group at a time.
Rows without a date match no other row, so they are judged on their own
without any shuffle.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from peerlens.functions.frames import maybe_in
from peerlens.functions.ids import consecutive_ids, max_id
from peerlens.schema import ENTRY, EXIT, GATE_STATES
from peerlens.session import checkpoint_dir, ship_package


# Stands for a NULL time, which counts as greater than any other.
NO_TIME = 2**31 - 1
DAY = ["peer", "date"]


class GateFold:
    """State of the gate rule for one (peer, date), carried across rows.

    ``n`` counts the rows accepted so far; ``entry`` and ``exit`` are their
    greatest times, None if there is none and NO_TIME if one is NULL.
    """

    __slots__ = ("n", "entry", "exit", "last_id", "accepted_ids")

    def __init__(self, n: int = 0, entry: int | None = None, exit: int | None = None, last_id: int | None = None, track_ids: bool = False):
        self.n, self.entry, self.exit, self.last_id = n, entry, exit, last_id
        # In id order copies of a row are adjacent and last_id suffices; in any
        # other order the accepted ids of the group are remembered.
        self.accepted_ids = set() if track_ids else None

    def judge(self, row_id, time_s, state) -> bool | None:
        """Judge one row, update the state when it is accepted, return the verdict.

        In id order a repeated id returns None: the row is a copy of the one
        before it.  With ``track_ids`` every row gets a verdict, and a row
        whose id was already accepted is rejected.
        """
        if self.accepted_ids is not None:
            if row_id in self.accepted_ids:
                return False
            ok = self._judge(time_s, state)
            if ok:
                self.accepted_ids.add(row_id)
            return ok
        if self.last_id is not None and row_id == self.last_id:
            # The same id again: a copy of the row just judged, which keeps the
            # first occurrence's verdict and gets no row of its own.
            return None
        self.last_id = row_id
        return self._judge(time_s, state)

    def _judge(self, time_s, state) -> bool:
        if state == ENTRY:
            ok = self.n % 2 == 0 and (self.exit in (None, NO_TIME) or (time_s is not None and time_s > self.exit))
            if ok:
                time = NO_TIME if time_s is None else time_s
                self.n, self.entry = self.n + 1, time if self.entry is None else max(self.entry, time)
            return ok
        if state is not None and state != EXIT:
            return False
        ok = self.n % 2 == 1 and time_s is not None and self.entry not in (None, NO_TIME) and time_s > self.entry
        if ok:
            self.n += 1
            if state == EXIT:
                self.exit = time_s if self.exit is None else max(self.exit, time_s)
        return ok


def day_summaries(rows: DataFrame) -> DataFrame:
    """What the rule needs to know of the rows accepted on each learner's day.

    Columns: peer, date, n, entry, exit (see :class:`GateFold`) and last_id.
    Summaries of different rows add up, see :func:`merge_summaries`.
    """
    time = F.coalesce("time_s", F.lit(NO_TIME))
    return rows.where(F.col("date").isNotNull()).groupBy(*DAY).agg(
        F.count("*").alias("n"),
        F.max(F.when(F.col("state") == ENTRY, time)).alias("entry"),
        F.max(F.when(F.col("state") == EXIT, time)).alias("exit"),
        F.max("id").alias("last_id"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary for each learner's day from several."""
    return summaries.groupBy(*DAY).agg(
        F.sum("n").alias("n"), F.max("entry").alias("entry"), F.max("exit").alias("exit"), F.max("last_id").alias("last_id")
    )


def _values(column: pd.Series) -> list:
    """The values of a column, None for null."""
    return column.astype(object).where(column.notna(), None).tolist()


def _fold_partitions(batches: Iterator[pd.DataFrame], track_ids: bool = False) -> Iterator[pd.DataFrame]:
    key = fold = None
    for pdf in batches:
        verdicts = []
        starts = zip(*(_values(pdf[c]) for c in ("n", "entry", "exit", "last_id")))
        rows = zip(pdf["peer"].tolist(), pdf["date"].tolist(), *(_values(pdf[c]) for c in ("id", "time_s", "state")))
        for (peer, date, row_id, time_s, state), (n, *rest) in zip(rows, starts):
            if (peer, date) != key:
                key, fold = (peer, date), GateFold(n or 0, *rest, track_ids=track_ids)
            verdicts.append(fold.judge(row_id, time_s, state))
        out = pdf.drop(columns=["n", "entry", "exit", "last_id"])
        out["accepted"] = verdicts
        yield out[out["accepted"].notna()].astype({"accepted": bool})


def admit_gate_events(
    gate_events: DataFrame, order: str | list[str] = "id", partitions: int | None = None, earlier: DataFrame | None = None
) -> DataFrame:
    """Accept or reject every badge read by the gate order rule.

    Rows are judged in ascending ``order`` (the id by default; a loader passes
    the file name and position).  In id order the result has one row per
    distinct id, with the verdict of its first occurrence; in any other order
    every row is judged and a later row with an already accepted id is
    rejected.  ``earlier`` sums up rows accepted before these, in the form of
    :func:`day_summaries`.  Columns: the input's columns plus accepted.
    """
    ship_package(gate_events.sparkSession)
    order_cols = [order] if isinstance(order, str) else list(order)
    by_id = order_cols == ["id"]
    dated = gate_events.where(F.col("date").isNotNull())
    out_schema = StructType(dated.schema.fields + [StructField("accepted", BooleanType(), True)])
    if earlier is None:
        started = dated.selectExpr("*", "0L as n", "int(null) as entry", "int(null) as exit", "bigint(null) as last_id")
    else:
        started = dated.join(earlier, DAY, "left").select(*dated.columns, "n", "entry", "exit", "last_id")
    spread = started.repartition(partitions, *DAY) if partitions else started.repartition(*DAY)
    judged = spread.sortWithinPartitions(*DAY, *order_cols).mapInPandas(
        lambda it: _fold_partitions(it, track_ids=not by_id), out_schema
    )
    # A row without a date matches no stored row, so n = 0: only an entry passes.
    undated = gate_events.where(F.col("date").isNull())
    if by_id:
        undated = undated.dropDuplicates(["id"])
    undated = undated.withColumn("accepted", F.coalesce(F.col("state") == ENTRY, F.lit(False)))
    return judged.unionByName(undated)


def record_gate_commands(log: DataFrame, gate_events: DataFrame, peers: DataFrame) -> DataFrame:
    """Judge a log of badge reads as if each were recorded in turn, and number the accepted ones.

    A read goes on from the stored rows of its learner and day, whether these
    kept the rule or not, and from the reads accepted before it.  Only the
    stored rows of days in the log are summed up.  Names that no learner has
    are rejected.  New ids follow the largest stored one in ``seq`` order.
    Columns: seq, peer, date, time_s, state, accepted, gate_event_id, reason.
    """
    checkpoint_dir(log.sparkSession)
    calls = log.select(F.col("seq").alias("id"), *DAY, "time_s", "state")
    known = calls.join(peers.select(F.col("nickname").alias("peer")).distinct(), "peer", "left_semi")
    days = known.select(*DAY).distinct()
    stored = maybe_in(gate_events, days).join(days, DAY, "left_semi").dropDuplicates(["id"])
    # Calls have ids of their own, so none is a copy of a stored row.
    earlier = day_summaries(stored).withColumn("last_id", F.lit(None).cast("long"))
    judged = admit_gate_events(known, earlier=earlier).select("id", "accepted")
    reason = (
        F.when(F.col("accepted").isNull(), F.lit("unknown learner"))
        .when(~F.col("accepted") & ~F.coalesce(F.col("state").isin(list(GATE_STATES)), F.lit(True)), F.lit("unknown state"))
        .when(~F.col("accepted"), F.lit("out of order"))
    )
    verdicts = calls.join(judged, "id", "left").select(F.col("id").alias("seq"), *DAY, "time_s", "state", reason.alias("reason")).checkpoint()
    numbered = consecutive_ids(verdicts.where("reason is null").select("seq"), ["seq"], max_id(gate_events), "gate_event_id")
    return verdicts.join(numbered, "seq", "left").select(
        "seq", *DAY, "time_s", "state", F.col("reason").isNull().alias("accepted"), "gate_event_id", "reason"
    )
