"""peerlens: analytics for a peer-review school, built on Spark DataFrames.

The school keeps learners, a curriculum tree of tasks, checks (attempts) with
review and autotest event logs, XP awards, a review-points ledger, friend and
recommendation graphs and campus gate events.  This package offers

* reports over those tables (``peerlens.operators``),
* table-wide integrity rules and admission rules (``peerlens.operators.integrity``),
* a rule-checked write path that applies logs of commands as set operations
  (``peerlens.operators.commands``),
* typed delimited-file import and export (``peerlens.sources``),
* Structured Streaming forms of the incremental rules (``peerlens.streaming``),
* SQL table functions (``peerlens.functions.sql_functions``),
* ready-made jobs that read a folder of Parquet tables (``peerlens.plans.jobs``).

Every operator takes and returns DataFrames and never collects data rows.
"""

__version__ = "0.1.0"
