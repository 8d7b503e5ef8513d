"""Packing: exact round trips through a public vocabulary, and full sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from peerlens.llm import packing
from peerlens.llm.packing import non_negative_least_squares, pack, plan

SCHEMA = "doc_id long, text string, length string"


def test_pieces_are_whole_and_sequences_full(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["Word", "l'été", "it's", "don't!!", "12.5", "a b", "ﬁ", "Σας"], k=rng.choice((5, 300, 3000)))) for _ in range(80)]
    texts += [None, "", " \n", "x" * 20_000, "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    found = pack(spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], SCHEMA), path).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = found[found.doc_id == i].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 4096)) and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + 4096].tobytes()) for s in own.start]
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 4096 + 1
    assert pack(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_forgotten_words_are_encoded_again(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(2)
    plain = Tokenizer.from_file(path)
    tokenizer = packing.WordTokenizer(open(path, encoding="utf-8").read())
    for _ in range(40):
        texts = [" ".join(f"w{rng.randint(0, 200)}é" for _ in range(rng.choice((0, 1, 12)))) for _ in range(4)]
        found = tokenizer.ids(texts)
        assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(np.minimum(rng.lognormal(6, 1 + seed / 4, 30_000).astype(int) + 1, 4096), minlength=4097)
    rows = plan(counts)
    placed, filled = np.zeros(4097, int), {}
    by_length: dict[int, list] = {}
    for row in sorted(rows.tolist()):
        by_length.setdefault(row[0], []).append(row)
    for length, own in by_length.items():
        for (_, first, copies, sequence, offset), after in zip(own, [*own[1:], [0, counts[length]]]):
            for n in range(first, after[1]):
                at = sequence + (n - first) // copies
                filled.setdefault(at, []).append((offset + (n - first) % copies * length, length))
                placed[length] += 1
    assert (placed[1:] == counts[1:]).all()
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 4096
    assert len(filled) <= 1.01 * (counts * np.arange(4097)).sum() / 4096 + 1


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(0)
    a, b = rng.random((12, 40)), rng.random(12) * 10
    x = non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and np.abs(slope[x > 0]).max() < 1e-6
