"""Near-duplicate groups against a comparison of every two texts."""

from __future__ import annotations

import random
import re

import numpy as np

from peerlens.llm import near_dedup
from peerlens.llm.near_dedup import distinct_documents, near_duplicates, shared_counts


def brute_force(rows: list[tuple], size: int, percent: int) -> dict[int, tuple]:
    """Group documents by comparing all pairs, with plain sets of word tuples."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


def corpus() -> list[tuple]:
    """Invented texts: copies, edited copies in chains, texts that share a passage, odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "é è", "É è"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice((8, 40, 200)))
        texts += [" ".join(words)] * rng.choice((1, 3))
        for _ in range(rng.choice((0, 3, 12))):
            words = list(words)
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
        texts.append(" ".join(words[:20] + passage))
    texts.append(" ".join(rng.choices(vocabulary, k=30_000)))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 3, texts[k]) for i, k in enumerate(order)]


def grouped(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = corpus()
    # 'sketch' and 'cluster' are also names the operator uses itself.
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, sketch string, cluster string")
    assert grouped(near_duplicates(docs, 3, 85)) == brute_force(rows, 3, 85)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 3)  # clusters then span several blocks
    assert grouped(near_duplicates(docs, 5, 80)) == brute_force(rows, 5, 80)


def test_copies_among_texts_that_share_passages(spark):
    # Invented texts: each holds 60 % of the same 200 words, and each pair is alike.
    rng = random.Random(3)
    pool, rows = [f"w{i}" for i in range(200)], []
    for k in range(1500):
        words = rng.sample(pool, 132)
        rows += [(2 * k, " ".join(words[:120])), (2 * k + 1, " ".join(words[12:]))]
    found = grouped(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80))
    assert {d: c for d, (_, c, _) in found.items()} == {d: d - d % 2 for d, _ in rows}


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "A b"), (None, "a b")], schema)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_one_document_of_each_group_stays(spark):
    rows = [
        (1, "a b", "k"), (1, "a b", "k"), (2, "A b", "k"), (3, "c d", None), (4, None, "k"), (5, " ", "k"), (None, "a b", "k"),
        (1, "e f", "k"), (2, "g h", "k"), (6, "g h", "k"), (6, None, "k"),
    ]
    kept = distinct_documents(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, (rows[i] for i in (0, 3, 4, 5, 6, 7, 8, 10))))


def test_common_items_span_column_blocks():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 30_000, 9_000)).astype(np.uint64) for _ in range(4)]
    common = shared_counts(sets)
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(4) for j in range(4))
