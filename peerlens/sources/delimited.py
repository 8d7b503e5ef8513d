"""Delimited text files with a header: typed import and faithful export.

Export formats every row into one line with Spark SQL expressions, so the
quoting rules are exact and stay on the JVM:

* NULL is an empty, unquoted field; an empty string is ``""``;
* a value holding the separator, a double quote, a line break, or a leading or
  trailing space is enclosed in double quotes, inner quotes doubled;
* dates are ``yyyy-MM-dd``, integers decimal, ``time_s`` is ``HH:mm:ss``.

Import reads with the declared schema (never inferred), binds columns by
position, keeps quoted separators, quotes, line breaks and outer spaces, and
fails the whole file on the first malformed line or value.  Reading with
``multiline=True`` (the default) is needed for quoted line breaks; it reads
each file in one task, so large loads should be split into several files, or
read with ``multiline=False`` when values hold no line breaks.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from peerlens.functions.exprs import hms, parse_time
from peerlens.schema import SCHEMAS
from peerlens.session import run_folder, ship_package

TIME_COLUMNS = ("time_s",)


def _needs_quotes_pattern(sep: str) -> str:
    """Regex for values that must be quoted: empty, outer spaces, or a separator, quote or line break."""
    special = re.escape(sep) + '"\\r\\n'
    return f"^$|^ | $|[{special}]"


def _quoted(text: Column, sep: str) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(_needs_quotes_pattern(sep)), quoted).otherwise(text)


def format_lines(df: DataFrame, sep: str = ",", time_columns: tuple[str, ...] = TIME_COLUMNS) -> DataFrame:
    """One text line per row (column ``value``), fields quoted as described above.

    Each field's text is computed once in a first projection and quoted in a
    second, so the quoting tests do not re-evaluate it.
    """
    texts = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        texts.append((hms(c) if f.name in time_columns else c.cast("string")).alias(f"_f{i}"))
    as_text = df.select(*texts)
    return as_text.select(F.concat_ws(sep, *[_quoted(F.col(f"_f{i}"), sep) for i in range(len(texts))]).alias("value"))


def header_line(df: DataFrame, sep: str = ",") -> str:
    return sep.join(df.columns)


def _with_header(header: str, file_rows: int | None = None):
    def prepend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        schema = first.schema if first is not None else pa.schema([pa.field("value", pa.string())])
        line = pa.RecordBatch.from_arrays([pa.array([header], type=schema.field(0).type)], schema=schema)
        yield line
        room = file_rows
        for batch in chain([first] if first is not None else [], batches):
            while file_rows and batch.num_rows > room:
                yield batch.slice(0, room)
                yield line
                batch, room = batch.slice(room), file_rows
            yield batch
            room = file_rows and room - batch.num_rows

    return prepend


def write_lines(
    lines: DataFrame, header: str, path: str, single_file: bool = False, mode: str = "errorifexists",
    file_rows: int | None = None, compression: str = "none",
) -> None:
    """Write text lines with ``header`` as the first line of every file.

    Each output file starts with the header, so a folder of parts reads back
    like one file.  ``single_file`` writes one file through one task; keep it
    for small tables.  ``file_rows`` starts a new file after so many lines;
    the files' names still follow the order of the rows.
    """
    ship_package(lines.sparkSession)
    if single_file:
        lines = lines.coalesce(1)
    with_header = lines.mapInArrow(_with_header(header, file_rows), "value string")
    writer = with_header.write.mode(mode).option("lineSep", "\n").option("compression", compression)
    writer.option("maxRecordsPerFile", file_rows + 1 if file_rows else 0).text(path)


def export_table(
    df: DataFrame, path: str, sep: str = ",", single_file: bool = False, mode: str = "errorifexists",
    file_rows: int | None = None, compression: str = "none",
) -> None:
    """Write a whole table as delimited text with a header line (see :func:`write_lines`)."""
    write_lines(format_lines(df, sep), header_line(df, sep), path, single_file, mode, file_rows, compression)


def _file_schema(table: str) -> StructType:
    """The table's schema as it appears in a file: times are text."""
    return StructType(
        [
            StructField(f.name, StringType(), True) if f.name in TIME_COLUMNS else f
            for f in SCHEMAS[table].fields
        ]
    )


def read_table_file(
    spark: SparkSession,
    path: str,
    table: str,
    sep: str = ",",
    multiline: bool = True,
    with_position: bool = False,
) -> DataFrame:
    """Read one delimited file (or folder of files) with a header into the table's schema.

    Columns bind by position; the header's names are not used.  An empty
    unquoted field is NULL and a quoted empty field an empty string.  Times
    ``HH:mm`` or ``HH:mm:ss`` become seconds since midnight.  A line with the
    wrong number of fields, or a value that does not parse, fails the job.
    With ``with_position`` a ``_file`` and ``_pos`` pair gives the file order:
    the place of the file among the sorted names, and of the row in its file.
    """
    raw = spark.read.schema(_file_schema(table)).csv(
        path,
        header=True,
        sep=sep,
        quote='"',
        escape='"',
        nullValue="\u0000",
        emptyValue="",
        mode="FAILFAST",
        multiLine=multiline,
        enforceSchema=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        dateFormat="yyyy-MM-dd",
    )
    cols = [
        parse_time(F.col(f.name), f"{table}.{f.name}").cast(IntegerType()).alias(f.name)
        if f.name in TIME_COLUMNS
        else F.col(f.name)
        for f in SCHEMAS[table].fields
    ]
    if with_position:
        # Numbers, since every step that moves rows moves their position too.
        names = spark.createDataFrame(list(enumerate(sorted(raw.inputFiles()))), "_file int, _name string")
        placed = raw.select(*cols, F.input_file_name().alias("_name"), F.monotonically_increasing_id().alias("_pos"))
        return placed.join(F.broadcast(names), "_name", "left").select(*SCHEMAS[table].fieldNames(), "_file", "_pos")
    return raw.select(*cols)


def csv_import(
    spark: SparkSession, path: str, target: DataFrame | str, table: str, sep: str = ",", multiline: bool = True
) -> DataFrame:
    """Append a delimited file, or a folder of them, to a stored table; return the table's rows, then the new ones.

    ``target`` is the folder of a Parquet table; a DataFrame is first stored
    in a fresh folder.  One write parses every column, and a line or value
    that does not parse fails it before anything is appended.
    """
    schema = SCHEMAS[table]
    folder = target
    if isinstance(target, DataFrame):
        folder = run_folder(spark, "imported_table")
        target.select(*schema.fieldNames()).write.parquet(folder)
    before = [f.rsplit("/", 1)[-1] for f in spark.read.schema(schema).parquet(folder).inputFiles()]
    incoming = read_table_file(spark, path, table, sep=sep, multiline=multiline)
    # This committer moves files into the table only after all tasks have succeeded.
    incoming.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "1").parquet(folder)
    written = spark.read.schema(schema).parquet(folder)
    old = F.col("_metadata.file_name").isin(before)
    return written.where(old).unionByName(written.where(~old))


def csv_export(df: DataFrame, path: str, sep: str = ",", single_file: bool = True) -> DataFrame:
    """Write a whole table as one delimited text file with a header; return its lines.

    The returned DataFrame reads the written file back as text, one row per
    line without its line end (column ``line``).
    """
    export_table(df, path, sep=sep, single_file=single_file)
    return df.sparkSession.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
