"""Every job with reference SQL returns the same multiset of rows as the SQL.

Runs on two samples: a regular one and the odd one with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from peerlens.operators.sql import reference_sql
from peerlens.plans import jobs

from .oracle import diff, multiset, run_sql

# Jobs whose input is made outside the library are checked elsewhere.
SKIP = {"csv_import", "apply_defaults"}
CASES = sorted(k for k in reference_sql() if k not in SKIP)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sample_dirs, name, sample):
    folder = sample_dirs[sample]
    job = getattr(jobs, name)
    df = job(spark, folder)
    actual = df.collect()
    cols, expected = run_sql(folder, reference_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    e, a = multiset(expected), multiset(actual)
    assert e == a, f"{name} on {sample}: {len(expected)} expected rows, {len(actual)} actual; {diff(e, a)}"
