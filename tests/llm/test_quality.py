"""Quality counts against a plain reading, and held-out accuracy of the classifier."""

from __future__ import annotations

import random
import re
from collections import Counter

from peerlens.llm.quality import good_documents, quality_rules

SCHEMA = "doc_id long, text string, kept string"


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_and_held_out_accuracy(spark):
    rng = random.Random(4)
    plain = ["the", "river", "runs", "under", "old", "bridge", "and", "people", "walk", "home", "in", "evening", "light", "slowly"]
    texts, good = [], []
    for i in range(400):
        words = rng.choices(plain, k=rng.choice((12, 60)))
        good.append(i % 4 != 0)
        texts.append(" ".join(words) if good[-1] else " ".join(w.upper() + "!!" for w in words))
    odd = [None, "", "\n\n", "a b c d e f g h i j", "a b c d e a b c d e", "x\ny\nx\n \n \nx", "é # | *", "w " * 50, "a b c\x0bd", "k" * 50_000]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts + odd)], SCHEMA)
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in enumerate(good[:300])] + [(1, None, None), (9999, 1, 0)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r for r in quality_rules(docs, labels).collect()}
    assert {i: tuple(r)[1:7] for i, r in found.items()} == {i: counts(t) for i, t in enumerate(texts + odd)}
    judged = [i for i in range(300, 400) if not found[i]["base_failed"]]
    assert sum(found[i]["kept"] == good[i] for i in judged) >= 0.97 * len(judged) > 40
    assert not any(r["kept"] for r in found.values() if r["base_failed"])
    assert quality_rules(docs.where("false"), labels).collect() == []
    filtered = good_documents(docs, labels)
    assert filtered.columns == docs.columns
    assert sorted(map(tuple, filtered.collect())) == sorted(tuple(r) for r in docs.collect() if found[r["doc_id"]]["kept"])
    unlabelled = quality_rules(docs, labels.where("false")).collect()
    assert all(r["kept"] != r["base_failed"] for r in unlabelled)
