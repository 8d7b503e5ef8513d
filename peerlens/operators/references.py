"""Mending references that miss a registered name only by case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.schema import FOREIGN_KEYS
from peerlens.sources.tables import School

# Columns that name a learner or a task: table -> {column: table of the registered names}.
NAMING: dict[str, dict[str, str]] = {}
for _table, _column, _parent, _ in FOREIGN_KEYS:
    if _parent in ("peers", "tasks"):
        NAMING.setdefault(_table, {})[_column] = _parent


def _plain(name: str) -> F.Column:
    """The name in lower case and without white space at both ends."""
    return F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", "")


def broken_names(school: School) -> DataFrame:
    """Every stored name of a learner or task that isn't registered, and the registered one it stands for.

    Columns: table, column, value, registered, rows.  ``registered`` is NULL
    when no name, or more than one, is alike.  Values are counted first, so
    the joins see each value once, however many rows hold it.
    """
    counted = []
    for table, columns in NAMING.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(p).alias("parent"), F.col(c).alias("value")) for c, p in columns.items()])
        counted.append(
            school.table(table).select(F.inline(cells)).where(F.col("value").isNotNull())
            .groupBy(F.lit(table).alias("table"), "column", "parent", "value").agg(F.count("*").alias("rows"))
        )
    values = reduce(DataFrame.unionByName, counted)
    names = school.peers.select(F.lit("peers").alias("parent"), F.col("nickname").alias("value")).unionByName(
        school.tasks.select(F.lit("tasks").alias("parent"), F.col("title").alias("value"))
    ).where(F.col("value").isNotNull()).distinct()
    alike = names.groupBy("parent", _plain("value").alias("plain")).agg(F.min("value").alias("registered"), F.count("*").alias("names"))
    return (
        values.join(names, ["parent", "value"], "left_anti").withColumn("plain", _plain("value"))
        .join(alike.where("names = 1"), ["parent", "plain"], "left")
        .select("table", "column", "value", "registered", "rows")
    )


def with_registered_names(df: DataFrame, table: str, broken: DataFrame) -> DataFrame:
    """The rows of a table with each broken name replaced by its registered one, if it has one.

    ``broken`` is the result of ``broken_names``, best read back from storage:
    its size then tells Spark how to join it.
    """
    order = df.columns
    for column in NAMING[table]:
        known = broken.where((F.col("table") == table) & (F.col("column") == column) & F.col("registered").isNotNull())
        df = df.join(known.select(F.col("value").alias(column), "registered"), column, "left")
        df = df.withColumn(column, F.coalesce("registered", column)).drop("registered")
    return df.select(*order)
