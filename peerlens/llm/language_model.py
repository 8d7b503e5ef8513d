"""Document likelihood under a subword lattice.

The pieces of an existing vocabulary can spell a word in many ways.  Its
probability is the sum over all of them, found by a forward recursion in log
space.  Piece weights start from the order of the vocabulary and are fitted to
the training words by expectation-maximisation.  The end of a text is a piece
too.

Words are counted once for the corpus, and each distinct word is scored once.
Documents look up the frequent words in a table of bounded size that every
task has, and meet the scores of all others in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.tables import stored
from peerlens.llm.text import mix, word_hashes
from peerlens.session import ship_package

# The most frequent words, at most, that every task keeps in memory.
COMMON_WORDS = 200_000
FITTING_ROUNDS = 2
# Letters of a word whose pieces are looked up at once.
WINDOW = 20_000
# Stands before each word, as the vocabulary marks a word's first piece.
_START = b"\xff"
_FLUSH, _SLOTS = 300_000, 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """The words as UTF-8, A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def vocabulary_pieces(path: str) -> list[bytes]:
    """The pieces of a sentencepiece file from most to least important, with single bytes added."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    named = (model.id_to_piece(i).encode() for i in sorted(plain, key=lambda i: -model.get_score(i)))
    mark = "▁".encode()
    pieces = (_START + p[len(mark) :] if p.startswith(mark) else p for p in named)
    single = [_START, *(bytes([b]) for b in range(256))]
    return list(dict.fromkeys([*(p for p in pieces if mark not in p), *single]))


class Lattice:
    """Sums over all ways to spell a word with weighted pieces."""

    def __init__(self, pieces: list[bytes], log_weights: np.ndarray):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = word_hashes(data, ends - np.array([len(p) for p in pieces]), ends)
        order = np.argsort(hashes)
        self._hashes, self._ids = hashes[order], order
        # Where each range of hashes starts, so that a lookup reads few places.
        self._starts = np.searchsorted(self._hashes, np.arange(_SLOTS, dtype=np.uint64) << np.uint64(44))
        self._deepest = int(np.diff(self._starts, append=len(order)).max())
        self._weights = np.append(log_weights, -np.inf)
        self._longest = max(map(len, pieces))

    def _pieces(self, words: np.ndarray) -> np.ndarray:
        """For words of equal length: the piece id at [length - 1, start, word], or -1."""
        count, size = words.shape
        longest = min(size, self._longest)
        found = np.full((longest, size, count), -1, np.int64)
        for length in range(1, longest + 1):
            starts = (np.arange(count) * size + np.arange(size - length + 1)[:, None]).ravel()
            wanted = word_hashes(words.ravel(), starts, starts + length)
            at = self._starts[(wanted >> np.uint64(44)).astype(np.int64)]
            ids = np.full(len(wanted), -1, np.int64)
            for step in range(self._deepest):
                place = np.minimum(at + step, len(self._ids) - 1)
                ids = np.where(self._hashes[place] == wanted, self._ids[place], ids)
            found[length - 1, : size - length + 1] = ids.reshape(-1, count)
        return found

    def _windows(self, words: np.ndarray):
        """A function that goes through the pieces by where they start: (first start, found), some letters at a time."""
        size = words.shape[1]

        def found(low: int) -> tuple[int, np.ndarray]:
            return low, self._pieces(words[:, low : low + WINDOW + self._longest - 1])[:, :WINDOW]

        whole = [found(0)] if size <= WINDOW else None
        return lambda back=False: whole or map(found, sorted(range(0, size, WINDOW), reverse=back))

    def _before(self, windows, size: int, count: int) -> np.ndarray:
        """Log-sums over all spellings up to each place."""
        sums = np.full((size + 1, count), -np.inf)
        sums[0] = 0
        for low, found in windows():
            for start in range(low, low + found.shape[1]):
                ends = sums[start + 1 : start + 1 + len(found)]
                np.logaddexp(ends, sums[start] + self._weights[found[: len(ends), start - low]], out=ends)
        return sums

    def _after(self, windows, size: int, count: int) -> np.ndarray:
        """Log-sums over all spellings from each place to the end."""
        sums = np.full((size + 1, count), -np.inf)
        sums[size] = 0
        for low, found in windows(back=True):
            for start in range(low + found.shape[1] - 1, low - 1, -1):
                ends = sums[start + 1 : start + 1 + len(found)]
                sums[start] = np.logaddexp.reduce(ends + self._weights[found[: len(ends), start - low]], axis=0)
        return sums

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal length together, about half a million characters at a time."""
        sizes = np.array([len(w) + 1 for w in words])
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            for part in np.array_split(alike, min(len(alike), -(-len(alike) * int(size) // 500_000))):
                yield part, np.frombuffer(b"".join(_START + words[i] for i in part), np.uint8).reshape(len(part), size)

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        scores = np.zeros(len(words))
        for at, letters in self._groups(words):
            scores[at] = self._before(self._windows(letters), *letters.shape[::-1])[-1]
        return scores

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all spellings by their probability."""
        used = np.zeros(len(self._weights))
        for at, letters in self._groups(words):
            windows, shape = self._windows(letters), letters.shape[::-1]
            before, after = self._before(windows, *shape), self._after(windows, *shape)
            for low, found in windows():
                for length in range(1, len(found) + 1):
                    ends = after[low + length : low + length + found.shape[1]]
                    ids = found[length - 1, : len(ends)]
                    share = np.exp(before[low : low + len(ends)] + self._weights[ids] + ends - before[-1]) * counts[at]
                    used += np.bincount(ids.ravel() % len(used), share.ravel(), len(used))
        return used[:-1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in training texts, and in all."""
    learnt: Counter[bytes] = Counter()
    seen: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        words = list(seen)
        columns = [pa.array(words, pa.binary()), pa.array([learnt[w] for w in words], pa.int64()), pa.array(seen.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n", "everywhere"])

    for batch in batches:
        for text, learn in zip(batch.column("text"), batch.column("learn").to_pylist()):
            words = words_of(text.as_py())
            seen.update(words)
            if learn:
                learnt.update(words)
            if len(seen) > _FLUSH:
                yield flushed()
                seen.clear()
                learnt.clear()
    yield flushed()


def _fit(words: DataFrame, pieces: list[bytes], ends: int) -> np.ndarray:
    """Log-weights of the pieces and of the end: by rank at first, then by expected use in the training texts."""
    weights = -np.log(np.arange(len(pieces) + 1) + 3.0)
    weights -= np.logaddexp.reduce(weights)
    for _ in range(FITTING_ROUNDS):
        lattice = Lattice(pieces, weights[:-1])

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(pieces))
            for batch in batches:
                if batch.num_rows:
                    used += lattice.expected(batch.column("word").to_pylist(), batch.column("n").to_numpy())
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["piece", "used"])

        total = np.full(len(pieces) + 1, 0.01)
        total[-1] += ends
        learnt = words.where("n > 0").select("word", "n").mapInArrow(expect, "piece long, used double")
        for row in learnt.groupBy("piece").agg(F.sum("used").alias("used")).collect():  # one row for each piece at most
            total[row["piece"]] += row["used"]
        weights = np.log(total / total.sum())
    return weights


def _look_up(words: pa.Table):
    """Sum the scores of each text's common words; list the others with their counts."""
    base, score, known = (np.append(words[c].to_numpy(), 0.0) for c in ("base", "score", "known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(words["word"].to_pylist())}
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, rare, times = [], [], []
            for text in batch.column("text"):
                own = words_of(text.as_py())
                at = np.fromiter((place.get(w, -1) for w in own), np.int64, len(own))
                sums.append((len(own), known[at].sum(), base[at].sum(), score[at].sum()))
                others = Counter(own[i] for i in np.flatnonzero(at < 0))
                rare.append(list(others))
                times.append(list(others.values()))
            n, k, b, s = zip(*sums) if sums else [()] * 4
            columns = {
                "row": pa.array(range(row, row + len(sums)), pa.int64()),
                "doc_id": batch.column("doc_id"),
                "learn": batch.column("learn"),
                "n_words": pa.array(n, pa.int64()),
                "known": pa.array(k, pa.float64()),
                "base": pa.array(b, pa.float64()),
                "score": pa.array(s, pa.float64()),
                "rare": pa.array(rare, pa.list_(pa.binary())),
                "times": pa.array(times, pa.list_(pa.int64())),
            }
            row += len(sums)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def score_documents(documents: DataFrame, vocabulary_path: str, folds: int = 7, held_fold: int = 2) -> DataFrame:
    """Log-probability of every document, learning from all folds but one.

    A document's fold is ``crc32(doc_id as text) mod folds``.  Its tokens are
    its words and one end.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (add-one word probabilities) and ``score`` (the lattice),
    both as log10 of the whole text's probability.  A null or empty text is its
    end alone; repeated rows count as often as they occur; other columns are
    ignored; an empty table gives an empty result; if nothing is left to learn
    from, pieces keep the weights of their rank.
    """
    ship_package(documents.sparkSession)
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) != held_fold
    texts = documents.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    words = stored(
        texts.select("text", "learn").mapInArrow(_count, "word binary, n long, everywhere long")
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")),
        "word_counts",
    )
    tokens, distinct = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    ends = texts.where("learn").count()
    tokens, distinct = (tokens or 0) + ends, distinct + (ends > 0)
    pieces = vocabulary_pieces(vocabulary_path)
    weights = _fit(words, pieces, ends)
    lattice = Lattice(pieces, weights[:-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            spelt = lattice.score(batch.column("word").to_pylist())
            columns = [
                batch.column("word"), batch.column("everywhere"), pa.array((n > 0).astype(float)),
                pa.array(np.log10((n + 1) / (tokens + distinct + 1))), pa.array(spelt / np.log(10)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["word", "everywhere", "known", "base", "score"])

    scored = stored(words.mapInArrow(score, "word binary, everywhere long, known double, base double, score double"), "word_scores")
    # Frequencies in steps of a tenth of an octave: a few hundred rows.
    step = F.floor(10 * F.log2("everywhere")).cast("int")
    sizes = sorted(scored.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"])
    least, room = 10_000, COMMON_WORDS
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    common = scored.where(step >= least).select("word", "known", "base", "score").toArrow()
    rows = stored(
        texts.mapInArrow(
            _look_up(common),
            f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, learn boolean, n_words long, known double, "
            "base double, score double, rare array<binary>, times array<long>",
        ),
        "document_words",
    )
    rare = (
        rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), "w.times")
        .join(scored.where(step < least), "word")
        .groupBy("row")
        .agg(*(F.sum(F.col(c) * F.col("times")).alias(f"rare_{c}") for c in ("known", "base", "score")))
    )
    end_base = float(np.log10((ends + 1) / (tokens + distinct + 1)))
    end_score = float(weights[-1] / np.log(10))

    def whole(name: str, end: float):
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) + F.lit(end)

    return rows.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        (F.col("n_words") + 1).alias("n_tokens"),
        whole("known", float(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        whole("base", end_base).alias("base_score"),
        whole("score", end_score).alias("score"),
    )
