"""Declared schemas of the school tables and the rules the schema states.

Rules are kept as data so that the audit, the loader and the single-rule
operators all read one definition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "peers": _schema(("nickname", StringType()), ("birthday", DateType())),
    "tasks": _schema(("title", StringType()), ("parent_task", StringType()), ("max_xp", LongType())),
    "checks": _schema(("id", LongType()), ("peer", StringType()), ("task", StringType()), ("date", DateType())),
    "reviews": _schema(
        ("id", LongType()),
        ("check_id", LongType()),
        ("checking_peer", StringType()),
        ("state", StringType()),
        ("time_s", IntegerType()),
    ),
    "autotests": _schema(
        ("id", LongType()), ("check_id", LongType()), ("state", StringType()), ("time_s", IntegerType())
    ),
    "ledger": _schema(
        ("id", LongType()),
        ("checking_peer", StringType()),
        ("checked_peer", StringType()),
        ("points_amount", LongType()),
    ),
    "friends": _schema(("id", LongType()), ("peer1", StringType()), ("peer2", StringType())),
    "recommendations": _schema(("id", LongType()), ("peer", StringType()), ("recommended_peer", StringType())),
    "xp": _schema(("id", LongType()), ("check_id", LongType()), ("xp_amount", LongType())),
    "gate_events": _schema(
        ("id", LongType()),
        ("peer", StringType()),
        ("date", DateType()),
        ("time_s", IntegerType()),
        ("state", IntegerType()),
    ),
    "award_commands": _schema(("seq", LongType()), ("call_date", DateType()), ("check_id", LongType()), ("xp_amount", LongType())),
    "gate_commands": _schema(
        ("seq", LongType()), ("peer", StringType()), ("date", DateType()), ("time_s", IntegerType()), ("state", IntegerType())
    ),
    "review_commands": _schema(
        ("seq", LongType()),
        ("call_date", DateType()),
        ("checked_peer", StringType()),
        ("checking_peer", StringType()),
        ("task", StringType()),
        ("state", StringType()),
        ("time_s", IntegerType()),
    ),
    "autotest_commands": _schema(
        ("seq", LongType()),
        ("call_date", DateType()),
        ("checked_peer", StringType()),
        ("task", StringType()),
        ("state", StringType()),
        ("time_s", IntegerType()),
    ),
}

# The ten stored tables, parents before children: the order a full load uses.
TABLES: tuple[str, ...] = (
    "peers",
    "tasks",
    "checks",
    "reviews",
    "autotests",
    "ledger",
    "friends",
    "recommendations",
    "xp",
    "gate_events",
)

# Primary key: the first column of every table.
PRIMARY_KEY: dict[str, str] = {t: SCHEMAS[t].fieldNames()[0] for t in TABLES}

# Columns declared NOT NULL, besides the primary keys.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "checks": ("peer", "task"),
    "reviews": ("check_id", "checking_peer"),
    "autotests": ("check_id",),
    "ledger": ("checking_peer", "checked_peer"),
    "friends": ("peer1", "peer2"),
    "recommendations": ("peer", "recommended_peer"),
    "xp": ("check_id", "xp_amount"),
    "gate_events": ("peer",),
}

# Declared unique constraints. A group holding a NULL never collides.
UNIQUE: dict[str, tuple[str, ...]] = {
    "checks": ("peer", "task", "date"),
    "reviews": ("check_id", "checking_peer", "state", "time_s"),
    "autotests": ("check_id", "state", "time_s"),
    "xp": ("check_id", "xp_amount"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("checks", "peer", "peers", "nickname"),
    ("checks", "task", "tasks", "title"),
    ("reviews", "check_id", "checks", "id"),
    ("reviews", "checking_peer", "peers", "nickname"),
    ("autotests", "check_id", "checks", "id"),
    ("ledger", "checking_peer", "peers", "nickname"),
    ("ledger", "checked_peer", "peers", "nickname"),
    ("friends", "peer1", "peers", "nickname"),
    ("friends", "peer2", "peers", "nickname"),
    ("recommendations", "peer", "peers", "nickname"),
    ("recommendations", "recommended_peer", "peers", "nickname"),
    ("xp", "check_id", "checks", "id"),
    ("gate_events", "peer", "peers", "nickname"),
)

# Column defaults used when an incoming batch omits a column.
DEFAULTS: dict[str, dict[str, object]] = {
    "ledger": {"points_amount": 0},
    "tasks": {"parent_task": None, "max_xp": None},
}

# Review and autotest states, in their declared order (Start < Success < Failure).
STATES: tuple[str, ...] = ("Start", "Success", "Failure")
VERDICTS: tuple[str, ...] = ("Success", "Failure")

# Gate event codes.
ENTRY, EXIT = 1, 2
GATE_STATES: tuple[int, ...] = (ENTRY, EXIT)

# Curriculum blocks, in the order a title's prefix is tried.
BLOCKS: tuple[str, ...] = ("CPP", "C", "DO", "A", "SQL")
