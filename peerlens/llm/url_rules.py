"""Allow and block rules for URLs, looked up by hash.

Each URL is expanded into host suffixes and path prefixes, as lists of unsafe
sites are looked up.  Expressions meet the rules in an equi-join on a short
hash prefix, the full digest confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict): a rule covers the host, its subdomains and all paths that start with the path.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Up to this many rules are broadcast.
FEW_RULES = 100_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def hashed_rules(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules given as (host, path, verdict), with their digest and its first 32 bits."""
    table = spark.createDataFrame([(h + p, v) for h, p, v in rules], "rule string, verdict string")
    return table.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for every page's ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``: the longest fitting rule's, ``default`` without one, and
    ``block`` if equal rules disagree.  A null URL, or one without ``://``,
    has an empty host and path and meets no rule.  Rows are judged one by
    one, so repeated rows each get a row; other columns are ignored.

    Paths are cut at the lengths that rule paths have, so a URL gives as many
    expressions as its host has labels, times the number of those lengths.
    """
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    lengths = rules.agg(F.collect_set(F.length(F.regexp_extract("rule", "(/.*)$", 1))).alias("lengths"))
    expressions = F.expr(
        "flatten(transform(filter(lengths, n -> n <= char_length(path)), n -> "
        "transform(sequence(1, size(labels)), k -> concat(array_join(slice(labels, k, size(labels)), '.'), substring(path, 1, n)))))"
    )
    expanded = (
        parted.withColumn("row", F.monotonically_increasing_id())
        .crossJoin(F.broadcast(lengths))
        .withColumn("labels", F.split("host", r"\."))
        .select("row", "page_id", "host", "path", F.explode_outer(expressions).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("short", F.substring("full", 1, 8))
    )
    known = rules.select("short", "digest", "rule", "verdict")
    if known.count() <= FEW_RULES:
        known = F.broadcast(known)
    met = expanded.join(known, "short", "left")
    fits = F.when(F.col("digest") == F.col("full"), F.struct(F.length("rule").alias("length"), "verdict", "rule"))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
