"""Delimited files: exact export lines, faithful round trips, typed import, and the loader's rules."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from peerlens.sources.delimited import csv_export, csv_import, export_table, read_table_file

from .test_reports_small import GATE, TASKS, rows

D = dt.date(2026, 3, 10)

# Made-up task rows with awkward text: NULL, empty, quotes, separators, line
# breaks, outer spaces and non-ASCII letters.
AWKWARD_TASKS = [
    ("C1_plain", None, 100),
    ("C2_empty", "", 0),
    ('C3_"quoted"', "C1_plain", None),
    ("C4_a,b;c", " lead", 5),
    ("C5_trail ", "multi\nline", 6),
    ("C6_ünï+.", "C5_trail ", -1),
]


def test_csv_export_lines_are_exact(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    tasks = spark.createDataFrame(AWKWARD_TASKS, TASKS)
    lines = [r["line"] for r in csv_export(tasks, f"{folder}/tasks", sep=",").collect()]
    assert lines[0] == "title,parent_task,max_xp"
    assert sorted(lines[1:]) == sorted(
        [
            "C1_plain,,100",
            'C2_empty,"",0',
            '"C3_""quoted""",C1_plain,',
            '"C4_a,b;c"," lead",5',
            '"C5_trail ","multi',
            'line",6',
            'C6_ünï+.,"C5_trail ",-1',
        ]
    )


@pytest.mark.parametrize("sep", [",", ";"])
def test_round_trip_is_identity(spark, sep):
    folder = tempfile.mkdtemp(prefix="roundtrip-")
    tasks = spark.createDataFrame(AWKWARD_TASKS, TASKS)
    export_table(tasks.repartition(3), f"{folder}/tasks", sep=sep)
    back = read_table_file(spark, f"{folder}/tasks", "tasks", sep=sep)
    assert sorted(rows(back), key=str) == sorted(AWKWARD_TASKS, key=str)


def test_import_binds_by_position_and_parses_times(spark):
    folder = tempfile.mkdtemp(prefix="import-")
    path = os.path.join(folder, "gate.csv")
    with open(path, "w") as f:
        f.write("a;b;c;d;e\n1;p;2026-03-10;09:30;1\n2;\"q;r\";2026-03-10;18:05:07;2\n3;;;;\n")
    target = spark.createDataFrame([(0, "z", D, 1, 1)], GATE)
    got = rows(csv_import(spark, path, target, "gate_events", sep=";"))
    assert got == [(0, "z", D, 1, 1), (1, "p", D, 9 * 3600 + 1800, 1), (2, "q;r", D, 18 * 3600 + 307, 2), (3, None, None, None, None)]


@pytest.mark.parametrize(
    "body",
    [
        "a;b;c;d;e\n1;p;2026-03-10;09:30\n",
        "a;b;c;d;e\n1;p;2026-03-10;09:30;1;9\n",
        "a;b;c;d;e\nx;p;2026-03-10;09:30;1\n",
        "a;b;c;d;e\n1;p;2026-03-10;9h30;1\n",
    ],
)
def test_one_bad_line_fails_the_file(spark, body):
    folder = tempfile.mkdtemp(prefix="import-bad-")
    path = os.path.join(folder, "gate.csv")
    with open(path, "w") as f:
        f.write("a;b;c;d;e\n1;p;2026-03-10;09:00;1\n" + body.split("\n", 1)[1])
    target = spark.createDataFrame([], GATE)
    with pytest.raises(Exception):
        csv_import(spark, path, target, "gate_events", sep=";").collect()


def test_import_appends_to_the_stored_table_or_not_at_all(spark):
    folder = tempfile.mkdtemp(prefix="import-append-")
    spark.createDataFrame([(0, "z", D, 1, 1)], GATE).write.parquet(f"{folder}/table")
    export_table(spark.createDataFrame([(i, "p", D, i, 1) for i in range(1, 9)], GATE).repartition(3), f"{folder}/good", sep=";")
    for name, time in (("good", None), ("bad", "9h30")):
        if time:
            os.mkdir(f"{folder}/{name}")
            with open(f"{folder}/{name}/gate.csv", "w") as f:
                f.write(f"a;b;c;d;e\n20;p;2026-03-10;09:00;1\n21;p;2026-03-10;{time};1\n")
            with pytest.raises(Exception):
                csv_import(spark, f"{folder}/{name}", f"{folder}/table", "gate_events", sep=";")
        else:
            assert csv_import(spark, f"{folder}/{name}", f"{folder}/table", "gate_events", sep=";").count() == 9
        assert sorted(r["id"] for r in spark.read.parquet(f"{folder}/table").collect()) == list(range(9))


def test_files_of_bounded_size_keep_the_order(spark):
    folder = tempfile.mkdtemp(prefix="file-rows-")
    export_table(spark.range(1, 12).selectExpr("'p' || id", "date(null)").coalesce(1), f"{folder}/peers", file_rows=4, compression="gzip")
    files = sorted(f for f in os.listdir(f"{folder}/peers") if f.endswith(".gz"))
    assert [spark.read.text(f"{folder}/peers/{f}").count() for f in files] == [5, 5, 4]
    back = read_table_file(spark, f"{folder}/peers", "peers", with_position=True).orderBy("_file", "_pos")
    assert [(r["nickname"], r["_file"]) for r in back.collect()] == [(f"p{i}", (i - 1) // 4) for i in range(1, 12)]
