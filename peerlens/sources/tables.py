"""Typed scans of the school tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from peerlens.schema import SCHEMAS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table stored as ``<root>/<name>.parquet`` with its declared schema.

    The declared schema is passed to the reader, so nothing is inferred and
    column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class School:
    """The ten stored tables of one school, as lazy DataFrames."""

    peers: DataFrame
    tasks: DataFrame
    checks: DataFrame
    reviews: DataFrame
    autotests: DataFrame
    ledger: DataFrame
    friends: DataFrame
    recommendations: DataFrame
    xp: DataFrame
    gate_events: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_tables(self, **changed: DataFrame) -> "School":
        return replace(self, **changed)


def load_school(spark: SparkSession, root: str) -> School:
    """Scan the ten school tables under ``root``."""
    return School(**{name: read_table(spark, root, name) for name in TABLES})
