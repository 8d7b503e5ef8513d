"""Structured Streaming forms of the incremental rules.

Each stream gives the same final rows as its batch operator, whatever the
micro-batch split, and restarts from its checkpoint without counting an
event twice.  Sinks write one folder per micro-batch id, overwritten on
replay, so a replayed batch never adds rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from peerlens.schema import SCHEMAS


def stream_source(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files holding one table, with its declared schema.

    ``path`` may be a folder that receives new files, or a single file (it is
    then matched through a one-name glob, since a file source watches folders).
    """
    is_file = os.path.isfile(path) if "://" not in path or path.startswith("file:") else False
    if is_file:
        folder, name = os.path.split(path.rstrip("/"))
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch={int(batch_id)}"
