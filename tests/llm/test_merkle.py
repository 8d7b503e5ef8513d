"""The hash tree over documents against a plain one built level by level."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def with_proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """The root, and for each leaf what stands beside its path, with its side."""
    level, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(at):
            beside = level[place ^ 1] if place ^ 1 < len(level) else ""
            paths[i].append((beside, place % 2 == 1))
            at[i] = place // 2
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows: list[tuple], copies: dict[int, str]) -> list[tuple]:
    order = lambda v: (v is not None, (v or "").encode())
    langs = sorted({r[2] for r in rows}, key=order)
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [with_proofs([leaf_of(r) for r in group]) for group in groups]
    root, upper = with_proofs([t[0] for t in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            folded = copies.get(row[0], leaf_of(row))
            for beside, left in path + above:
                folded = digest(beside, folded) if left else digest(folded, beside)
            proof = digest(*(beside for beside, _ in path + above))
            out.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [0, 1, 2, 3, 5, 8])
def test_every_node_has_a_place_of_its_own(levels):
    places = [int(p) for d in range(levels + 1) for p in merkle.place(d, np.arange(1 << d), levels + 1)]
    assert sorted(places) == list(range((2 << levels) - 1))


def test_halves_lie_together():
    # Four levels: the upper two first, then four subtrees of three nodes each.
    assert merkle.place(2, np.arange(4), 4).tolist() == [3, 6, 9, 12]
    assert merkle.place(3, np.arange(8), 4).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("levels", [1, 10])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    # Subtrees of one level give many tiers on few rows.
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 5, "en": 21, "\u00e9": 3}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 32, None if i % 5 == 0 else "web", lang, None if i % 3 == 0 else i, "\u00fc" * i or None, "clash") for i, lang in enumerate(langs)]
    rows[4] = (*rows[4][:4], "long text " * 50_000, "clash")
    docs = spark.createDataFrame(rows, SCHEMA)
    # Copies altered on purpose, which the check must find.
    changed = F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", merkle.document_digest().alias("leaf"), merkle.document_digest(n_chars=changed).alias("copy"))
    copies = {r[0]: leaf_of((*r[:3], r[3] + 1, r[4])) for r in rows if r[0] % 4 == 0 and r[3] is not None}
    found = sorted(map(tuple, merkle.prove(leaves).collect()))
    assert found == expected(rows, copies)
    assert 0 < sum(not r[-1] for r in found) == len(copies)


def test_repeated_rows_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "en", "a" * 64, "a" * 64)] * 3 + [(None, None, "b" * 64, "c" * 64)], "doc_id long, lang string, leaf string, copy string")
    found = merkle.prove(leaves).collect()
    assert sorted(r["verified"] for r in found) == [False, True, True, True]
    assert merkle.prove(leaves.where("false")).collect() == []
