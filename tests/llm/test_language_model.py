"""Lattice sums against all spellings, and document scores against plain counts."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from peerlens.llm import language_model
from peerlens.llm.language_model import Lattice, score_documents

PIECES = [b"\xff", b"\xffa", b"a", b"b", b"ab", b"ba", b"aba", b"\xffab"]
WEIGHTS = np.log(np.array([0.1, 0.2, 0.15, 0.15, 0.1, 0.1, 0.1, 0.1]))


def spellings(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [[i, *rest] for i, p in enumerate(PIECES) if word.startswith(p) for rest in spellings(word[len(p) :])]


def test_lattice_sums_all_spellings():
    lattice = Lattice(PIECES, WEIGHTS)
    words = [b"a", b"ab", b"abab", b"babaab", b"aba", b"bbbbb"]
    every = [spellings(b"\xff" + w) for w in words]
    chances = [[math.exp(WEIGHTS[s].sum()) for s in of] for of in every]
    assert np.allclose(lattice.score(words), [math.log(sum(c)) for c in chances])
    used = np.zeros(len(PIECES))
    for of, chance in zip(every, chances):
        for s, c in zip(of, chance):
            np.add.at(used, s, 3 * c / sum(chance))
    assert np.allclose(lattice.expected(words, np.full(len(words), 3)), used)


def plain_model(path: str, count: Counter):
    """Fit the pieces by listing the spellings of every word; gives the chance of a word, or of the end if None."""
    pieces = language_model.vocabulary_pieces(path)
    place = {p: i for i, p in enumerate(pieces)}

    def listed(word: bytes) -> list[list[int]]:
        cuts = [[place[word[:n]], *rest] for n in range(1, len(word) + 1) if word[:n] in place for rest in listed(word[n:])]
        return cuts if word else [[]]

    weight = 1 / (np.arange(len(pieces) + 1) + 3.0)
    weight /= weight.sum()
    short = {w: listed(b"\xff" + w) for w in set(count) if w is not None and len(w) < 20}
    for _ in range(2):
        used = np.full(len(weight), 0.01)
        used[-1] += count[None]
        for word, spelt in short.items():
            chances = np.array([weight[s].prod() for s in spelt])
            for s, c in zip(spelt, chances / chances.sum()):
                np.add.at(used, s, c * count[word])
        weight = used / used.sum()
    return lambda word: weight[-1] if word is None else sum(weight[s].prod() for s in short.get(word) or listed(b"\xff" + word))


def test_long_words_are_scored_in_windows(monkeypatch):
    rng = random.Random(3)
    words, counts = ["".join(rng.choices("ab", k=n)).encode() for n in (1, 40, 41, 200)], np.arange(1, 5)
    whole = Lattice(PIECES, WEIGHTS)
    score, used = whole.score(words), whole.expected(words, counts)
    monkeypatch.setattr(language_model, "WINDOW", 7)
    assert np.allclose(whole.score(words), score) and np.allclose(whole.expected(words, counts), used)


def test_scores_equal_plain_counts(spark, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "The", "of", "été", "ÉTÉ", *(f"x{i}" for i in range(300))], k=rng.choice((3, 90)))) for _ in range(60)]
    texts += [None, "", " \t", "a b\x0bc"]
    # The very long word is held out, so that its pieces need no listing.
    long_id = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2)
    rows = [*((i, t, "clash") for i, t in enumerate(texts)), (long_id, "z" * 600_000 + " the", "clash")]
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)  # most words then take the join
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = "doc_id long, text string, score string"
    found = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(rows, schema), path).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, _ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(count.values())
    for i, own in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(own), total)
        assert row["n_known"] == sum(count[w] > 0 for w in own)
        assert abs(row["base_score"] - sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)) < 1e-6
    chance = plain_model(path, count)
    assert all(abs(found[i]["score"] - sum(math.log10(chance(w)) for w in own)) < 1e-6 for i, own in tokens.items() if i != long_id)
    assert found[long_id]["score"] < -100_000
    assert score_documents(spark.createDataFrame([], schema), path).collect() == []
