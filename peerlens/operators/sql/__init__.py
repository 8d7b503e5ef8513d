"""Reference SQL for the reports and rules, one file per query.

Each ``<query>.sql`` states in plain SQL (DuckDB dialect, over views named as
the tables) what the query of the same name returns.  Tests run both and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
