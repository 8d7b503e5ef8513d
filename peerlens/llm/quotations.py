"""Conversations rebuilt from the quotations in their messages.

Lines that start with ``>`` quote an earlier message, ``>>`` one that it
quoted in turn.  The hashes of quoted lines are joined to the lines that
messages wrote themselves, which tells what each message replies to.  Only
DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.tables import spread_join, stored

_KEY = ["conv_id", "turn"]


def _lines(messages: DataFrame) -> DataFrame:
    """Every line with a word: its quote level and the hash of its text, lower-cased, in single spaces."""
    line = messages.select(*_KEY, F.explode(F.split("text", "\n")).alias("line"))
    marks = F.regexp_extract("line", r"^((?:\s*>)*)", 1)
    words = F.trim(F.regexp_replace(F.lower(F.substring("line", F.length(marks) + 1, F.length("line"))), r"\s+", " "))
    return line.select(*_KEY, F.length(F.regexp_replace(marks, r"\s", "")).alias("level"), words.alias("words")).where(
        "words <> ''"
    ).select(*_KEY, "level", F.xxhash64("words").alias("line"))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Each message without its quotations, and its place among the replies.

    Returns ``conv_id``, ``turn``, ``role``, ``reply_to`` (the turn it quotes;
    null if it quotes none), ``thread`` (the turn that its chain of replies
    started with) and ``text`` (its own lines).  Ordered by ``conv_id``,
    ``thread`` and ``turn``, every reply follows what it answers.

    A message replies to the earlier one with most of its lines quoted at the
    first level, the later one on a tie; a line that several messages wrote
    counts for the first.  Quotations of lines nobody wrote link nothing.  A
    null text stays null; of rows that repeat a conversation and turn one
    stays; rows with a null there are left out; other columns are ignored.
    """
    own = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~x.rlike(r"^\s*>")), "\n")
    single = messages.where("conv_id is not null and turn is not null").groupBy(*_KEY).agg(
        F.min(F.struct("role", "text")).alias("message")
    )
    single = stored(single.select(*_KEY, "message.role", "message.text"), "messages")
    lines = stored(_lines(single), "lines")
    quoted = lines.where("level = 1").select("conv_id", F.col("turn").alias("reply"), "line")
    asked = quoted.groupBy("conv_id", "line").agg(F.count("*").alias("rows"))
    written = lines.where("level = 0").groupBy("conv_id", "line").agg(F.min("turn").alias("turn")).join(asked, ["conv_id", "line"])
    links = (
        spread_join(quoted, written, ["conv_id", "line"], "rows")
        .where("turn < reply")
        .groupBy("conv_id", "reply", "turn")
        .agg(F.count("*").alias("lines"))
        .groupBy("conv_id", "reply")
        .agg(F.max(F.struct("lines", "turn")).alias("best"))
        .select("conv_id", F.col("reply").alias("turn"), F.col("best.turn").alias("reply_to"))
    )
    links = stored(links, "replies")
    roots = links.withColumnRenamed("reply_to", "thread")
    while True:  # each round doubles how far a reply looks back
        asked = roots.groupBy("conv_id", F.col("thread")).agg(F.count("*").alias("rows"))
        above = roots.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above")).join(asked, ["conv_id", "thread"])
        if above.isEmpty():
            break
        roots = stored(
            spread_join(roots, above, ["conv_id", "thread"], "rows", "left").select(
                *_KEY, F.coalesce("above", "thread").alias("thread")
            ),
            "threads",
        )
    return (
        single.join(links, _KEY, "left")
        .join(roots, _KEY, "left")
        .select(*_KEY, "role", "reply_to", F.coalesce("thread", "turn").alias("thread"), own.alias("text"))
    )
