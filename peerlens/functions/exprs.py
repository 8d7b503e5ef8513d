"""Column expressions used across the reports and rules.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlens.schema import BLOCKS, STATES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column | str, b: Column | str) -> Column:
    """Floor division of non-negative integers, exact below 2**53."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def pct(num: Column | str, den: Column | str, message: str = "percentage of an empty total") -> Column:
    """round(100 * num / den) in exact integer arithmetic, halves away from zero.

    Spark's ``/`` on integers yields a double, and 29 / 200 * 100 rounds to 14
    there while the exact value 14.5 rounds to 15.  This computes
    sign * ((200 * |num| + |den|) div (2 * |den|)) in integers instead.  A zero
    denominator fails the job, as a division by zero would.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = floor_div(F.lit(200) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, F.raise_error(F.lit(message)).cast("long")).otherwise(signed)


def block_of(title: Column | str) -> Column:
    """Curriculum block of a title: CPP, C, DO, A or SQL, tried in that order.

    A title belongs to a block when it starts with the block's name followed by
    exactly one character of any kind and an underscore; otherwise NULL.
    """
    t = _col(title)
    expr = None
    for b in BLOCKS:
        cond = t.rlike("(?s)^" + b + "._")
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr


def title_ok(title: Column | str) -> Column:
    """True when a title follows the block naming pattern (NULL for NULL)."""
    t = _col(title)
    return t.rlike("(?s)^(" + "|".join(BLOCKS) + ")._")


def state_rank(state: Column | str) -> Column:
    """Ordinal of a review or autotest state in declared order (Start=1 ...)."""
    return F.array_position(F.array(*[F.lit(s) for s in STATES]), _col(state))


def hms(seconds: Column | str) -> Column:
    """Seconds since midnight written as HH:mm:ss (NULL stays NULL).

    Built from integer arithmetic and string concatenation, which code
    generation compiles inline, rather than a per-row format call.
    """
    s = _col(seconds).cast("long")

    def two(x: Column) -> Column:
        return F.when(x < 10, F.concat(F.lit("0"), x.cast("string"))).otherwise(x.cast("string"))

    h = F.floor(s / 3600).cast("long")
    m = F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long")
    sec = F.pmod(s, F.lit(60))
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(two(h), F.lit(":"), two(m), F.lit(":"), two(sec))
    )


TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def parse_time(text: Column | str, what: str = "time") -> Column:
    """Parse HH:mm or HH:mm:ss into seconds since midnight.

    NULL stays NULL; any other text that is not a time fails the job, so one
    malformed field fails the whole file being read.
    """
    t = _col(text)
    h = F.regexp_extract(t, TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, TIME_PATTERN, 2).cast("int")
    sec = F.when(F.regexp_extract(t, TIME_PATTERN, 4) == "", F.lit(0)).otherwise(
        F.regexp_extract(t, TIME_PATTERN, 4).cast("int")
    )
    ok = t.rlike(TIME_PATTERN) & (h < 24) & (m < 60) & (sec < 60)
    return (
        F.when(t.isNull(), F.lit(None).cast("int"))
        .when(ok, (h * 3600 + m * 60 + sec).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), t)).cast("int"))
    )
