"""Packing tokenised documents into sequences of fixed length.

Only the histogram of piece lengths is planned on the driver: patterns of few
documents that fill a sequence are enumerated, non-negative least squares
finds how often to repeat each so that together they use up the histogram, and
what is left after rounding is packed best fit.  The plan maps the n-th piece
of each length to a place, and Spark numbers the pieces and looks places up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import ready_workers, stored
from peerlens.llm.text import code_points, word_bounds, word_hashes

SEQUENCE_TOKENS, END_ID = 4096, 1
# Patterns hold at most so many documents, with lengths in steps of 1 / UNITS of a sequence.
PATTERN_DOCS, UNITS = 5, 64
# Words that a worker remembers, and characters that it tokenises at once.
KNOWN_WORDS, CHARS_AT_ONCE = 1_000_000, 500_000


class WordTokenizer:
    """Token ids of texts, with the words met lately remembered.

    The vocabulary never joins characters across white space, so a text's ids
    are those of its words in turn.  Remembered words lie in arrays sorted by a
    64-bit hash, about 40 bytes each, at most ``KNOWN_WORDS`` and those of one
    call to :meth:`ids`.  Among as many words and a billion looked up, one in
    10,000 runs takes a word for another.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special}
        # For each word its hash, where its ids start, their number, and the last call that met it.
        self._words = np.zeros(0, [("hash", "u8"), ("start", "i8"), ("size", "i4"), ("met", "i4")])
        self._ids, self._calls = np.zeros(0, "<u4"), 0

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        joined = "\n".join(texts)
        points = code_points(joined)
        starts, ends = word_bounds(points)
        different, first, which = np.unique(word_hashes(points, starts, ends), return_index=True, return_inverse=True)
        self._calls += 1
        place = np.searchsorted(self._words["hash"], different)
        new = np.append(self._words["hash"], np.uint64(0))[place] != different
        new |= place == len(self._words)
        if new.any():
            words = [joined[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            self._remember(different[new], place[new], words)
            place = np.searchsorted(self._words["hash"], different)
        self._words["met"][place] = self._calls
        start, size = self._words["start"][place][which], self._words["size"][place][which]
        after = np.cumsum(size, dtype=np.int64)
        found = self._ids[np.repeat(start - after + size, size) + np.arange(size.sum())]
        borders = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts[:-1]], dtype=np.int64))
        self._forget()
        return np.split(found, np.append(0, after)[borders])

    def _remember(self, hashes: np.ndarray, places: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._encode(words)
        rows = np.zeros(len(words), self._words.dtype)
        rows["hash"], rows["size"], rows["start"] = hashes, sizes, len(self._ids) + np.cumsum(sizes) - sizes
        self._words, self._ids = np.insert(self._words, places, rows), np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        """Keep the half of the words that was met last, once there are too many."""
        if len(self._words) > KNOWN_WORDS:
            kept = self._words[self._words["met"] > np.median(self._words["met"])]
            size = kept["size"].astype(np.int64)
            start = np.cumsum(size) - size
            self._ids = self._ids[np.repeat(kept["start"] - start, size) + np.arange(size.sum())]
            kept["start"] = start
            self._words = kept

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.  One call with a special token between words is much faster than many."""
        if not self._special or any(name in " ".join(words) for name in self._special.values()):  # names of special tokens in a text are ordinary text
            self._tokenizer.encode_special_tokens = True
            found = [f.ids for f in self._tokenizer.encode_batch(words, add_special_tokens=False)]
            self._tokenizer.encode_special_tokens = False
            return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found])
        mark, name = next(iter(self._special.items()))
        ids = np.array(self._tokenizer.encode_batch_fast([name.join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == mark)
        return np.delete(ids, cuts), np.diff(cuts, prepend=-1, append=len(ids)) - 1


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return WordTokenizer(vocabulary)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``CHARS_AT_ONCE`` characters of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64) // CHARS_AT_ONCE
    cuts = np.flatnonzero(np.diff(ends, prepend=0, append=-1))
    for start, end in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
        if end > start:
            yield batch.slice(start, end - start)


def _pieces(vocabulary: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(vocabulary), np.array([END_ID], "<u4").tobytes()
        for batch in (part for whole in batches for part in _parts(whole)):
            rows = []
            found = tokenizer.ids([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, text_ids in zip(batch.column("doc_id").to_pylist(), found):
                ids = text_ids.tobytes() + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def patterns(units: int = UNITS, most: int = PATTERN_DOCS) -> np.ndarray:
    """All ways to fill ``units`` with at most ``most`` parts: how often each part size occurs, a row each."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < most:
            for size in range(min(left, parts[-1] if parts else left), 0, -1):
                if size * (most - len(parts)) >= left:
                    extend([*parts, size], left - size)

    extend([], units)
    rows = np.zeros((len(found), units + 1))
    for row, parts in zip(rows, found):
        np.add.at(row, parts, 1)
    return rows[:, 1:]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest ``|a @ x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(10 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            free = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (free > 1e-12).all():
                x[:] = 0
                x[at] = free
                break
            low = free <= 1e-12
            step = (x[at][low] / np.maximum(x[at][low] - free[low], 1e-300)).min()
            x[at] += step * (free - x[at])
            used[at[(x[at] <= 1e-12) & low]] = False
            x[~used] = 0
    return x


def plan(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces go, given how many there are of each length (index 0 is unused).

    Returns rows (length, first, copies, sequence, offset): of the pieces of a
    length, those from number ``first`` on go to this sequence and the next,
    ``copies`` in each, the first of them at ``offset``.  The number of rows
    depends on the number of lengths, not on that of pieces.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(size + 1, np.int64)
    rows, sequence = [], 0

    def largest(most: int) -> int:
        there = np.flatnonzero(left[: most + 1])
        return int(there[-1]) if len(there) else 0

    def place(chosen: dict[int, int], times: int) -> None:
        nonlocal sequence
        gap = size - sum(length * n for length, n in chosen.items())
        rest = left.copy()  # what stays if each chosen length is set aside once
        for length, n in chosen.items():
            rest[length] -= n
        while there := np.flatnonzero(rest[: gap + 1] > 0).tolist():
            length = there[-1]
            n = int(min(gap // length, rest[length]))
            chosen[length] = chosen.get(length, 0) + n
            rest[length] -= n
            gap -= n * length
        times = min([times, *(int(left[length]) // n for length, n in chosen.items())])
        offset = 0
        for length, n in chosen.items():
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times

    unit = -(-size // UNITS)
    steps = np.bincount(-(-np.arange(1, size + 1) // unit), counts[1:], UNITS + 1)[1:]
    shapes = patterns()
    times = np.floor(non_negative_least_squares(shapes.T, steps)).astype(np.int64)
    for shape, wanted in sorted(zip(shapes[times > 0].tolist(), times[times > 0].tolist()), key=lambda x: x[0][::-1], reverse=True):
        sizes = [k + 1 for k in range(UNITS - 1, -1, -1) for _ in range(int(shape[k]))]
        end = sequence + wanted
        while sequence < end:
            chosen: dict[int, int] = {}
            for k in sizes[:-1] or sizes:  # the last place goes to the piece that fits best
                there = [n for n in range(min(k * unit, size), (k - 1) * unit, -1) if left[n] > chosen.get(n, 0)]
                if not there:
                    break
                chosen[there[0]] = chosen.get(there[0], 0) + 1
            else:
                place(chosen, end - sequence)
                continue
            break
    while longest := largest(size):
        place({longest: 1}, int(left[longest]))
    return np.array(rows, np.int64).reshape(-1, 5)


def _places(rows: np.ndarray):
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    keys = (rows[:, 0] << 48) + rows[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, copies, sequence, offset = rows[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            sequence = sequence + (number - first) // copies
            offset = offset + (number - first) % copies * length
            kept = batch.drop_columns(["number"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack(documents: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces of at most ``size`` tokens and pack these into few sequences.

    A document's tokens are its text's ids and one end id.  Returns a row for
    each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; a sequence has no gaps.  A null or empty
    text is its end id alone; repeated rows are packed as often as they occur;
    other columns are ignored; an empty table gives an empty result.

    ``vocabulary_path`` is a tokenizers file whose tokens don't span white
    space; it is read here and sent to the tasks.
    """
    ready_workers(documents.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    pieces = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _pieces(vocabulary, size), "doc_id long, piece int, start long, length long, ids_crc32 long"
        ),
        "pieces",
    )
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in histogram.collect():  # one row for each length at most
        counts[row["length"]] = row["n"]
    # Pieces are numbered in groups of about this many, so that a common length isn't one group.
    group = int(min(100_000, max(50, counts.sum() // 2000)))
    grouped = pieces.join(F.broadcast(histogram), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece"), F.ceil(F.col("n") / group)).cast("long")
    ).drop("n")
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = grouped.withColumn("own", own).join(sizes.select("length", "group", before.alias("before")), ["length", "group"])
    return numbered.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("number")
    ).mapInArrow(
        _places(plan(counts, size)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
