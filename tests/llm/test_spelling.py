"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from peerlens.llm.spelling import group_spellings, words_of


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1 :])


def brute_force(words: list[str]) -> list[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    rows = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def test_equals_comparing_every_pair(spark):
    rng = random.Random(4)
    # Invented words of few letters, so that many are close and letters repeat.
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(900)]
    many = [w for i, w in enumerate(words) for _ in range(2 * 10 ** (i % 40 == 0) * 10 ** (i % 200 == 0))]
    many += ["x" * 5000, "x" * 5000, "x" * 5001, "x" * 5001, "y" * 7]
    many += ["spellin"] * 2 + ["spelling"] * 20 + ["spellings"] * 200
    rows = spark.createDataFrame([(w, 1) for w in many] + [(None, 1)], "word string, n int")
    found = sorted(map(tuple, group_spellings(rows).collect()))
    assert found == brute_force(many)
    assert ("spellin", "spelling", "spellings", 2, 1, 20) in found
    assert group_spellings(rows.where("false")).collect() == []


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Straßenbahn, ÉCOLES2Schools short"), (2, None), (3, ""), (4, "a" * 200_000 + "-" + "word " * 100_000 + "Lastword")], "doc_id long, text string"
    )
    found = sorted(map(tuple, words_of(docs).collect()))
    assert found == [(1, "schools"), (1, "straßenbahn"), (4, "a" * 200_000), (4, "lastword")]
