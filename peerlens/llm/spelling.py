"""Spelling variants: words that differ by one letter, grouped under the form used most.

Think of a trie over all words.  A word stands unedited at every node along
its own path, and there it may take its one edit: leave a letter out, or pass
any letter at all.  After that its rest is fixed.  So each word gives one state
for each position and edit, (node, edit, rest), and two words are neighbours if
they meet in a state.  Node and rest are known by a hash of their letters, which
finds all meetings of all levels in one shuffle, where a walk letter by letter
would follow every branch of the trie and shuffle once a level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from peerlens.functions.ids import consecutive_ids
from peerlens.llm.tables import stored
from peerlens.llm.text import code_points, mix
from peerlens.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Kinds of states: the whole word, a letter left out, any letter passed.
WHOLE, LEFT_OUT, ANY = 0, 1, 2
_BASE = 0x2545F4914F6CDD1D
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
# Letters whose states make one batch, but for a single longer word.
LETTERS_AT_ONCE = 100_000


def words_of(docs: DataFrame, least: int = 7) -> DataFrame:
    """One row (doc_id, word) for each run of at least ``least`` letters in ``text``, A to Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}+"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    return found.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("word"))


def edit_states(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The states of some words: the hash of each, its kind, and its word's place in the list."""
    points, lengths = code_points("".join(words)), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    word, at = np.repeat(np.arange(len(words)), lengths), np.arange(len(points)) - np.repeat(ends - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(initial=0) + 1, _BASE, np.uint64), dtype=np.uint64)
    terms = mix(points + np.uint64(1)) * powers[at]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    total = sums[ends] - sums[ends - lengths]
    node = sums[:-1] - sums[ends - lengths][word]
    rest = total[word] - node - terms
    # Of equal letters in a row the first stands for all, since leaving out any gives the same word.
    first = (at == 0) | (points != np.roll(points, 1))
    states = [mix(total), mix(node + rest * _INVERSE)[first], mix(mix(node + rest) + at.astype(np.uint64) + np.uint64(1))]
    owners = [np.arange(len(words)), word[first], word]
    kinds = np.repeat(np.array([WHOLE, LEFT_OUT, ANY], np.int8), [len(s) for s in states])
    return np.concatenate(states).view(np.int64), kinds, np.concatenate(owners)


def _all_states(batches):
    for batch in batches:
        ranks, words = batch.column("rank").to_numpy(), batch.column("word").to_pylist()
        letters = np.cumsum([len(w) for w in words]) // LETTERS_AT_ONCE
        for part in np.unique(letters):
            start, end = np.searchsorted(letters, [part, part + 1])
            states, kinds, owners = edit_states(words[start:end])
            yield pa.RecordBatch.from_arrays([pa.array(states), pa.array(kinds), pa.array(ranks[start:end][owners])], ["state", "kind", "rank"])


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow (rank, form) to the last form of each word, doubling the steps each time."""
    while True:
        onward = links.select(F.col("rank").alias("form"), F.col("form").alias("next"))
        links = stored(links.join(onward, "form", "left").select("rank", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "forms")
        if not links.where("moved").limit(1).count():
            return links.select("rank", F.col("form").alias("root"))


def group_spellings(words: DataFrame, least: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words that differ by one inserted, deleted or replaced letter.

    ``words`` has a row for each occurrence in ``word``.  Words of fewer than
    ``least`` letters or ``occurrences`` are left out, null ones too.  A word's
    form is its neighbour that occurs most (ties: the first in code-point
    order), if that occurs at least ``ratio`` times as often as the word.
    Returns ``word``, ``form``, ``root`` (where following the forms ends, the
    word itself if it has none), ``n`` (its occurrences), ``n_near`` (its
    neighbours) and ``form_n``.  Words may be of any length, their work grows
    in proportion to it; other columns are ignored, and no words give no rows.

    States are told apart by 64-bit hashes: among a billion of them, 3 in 100
    runs mistake one pair.
    """
    ship_package(words.sparkSession)
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") >= occurrences) & (F.char_length("word") >= least))
    # The smallest rank is the word that occurs most.
    ranked = stored(consecutive_ids(stored(counted, "words"), [F.desc("n"), "word"], 0, "rank"), "ranked")

    together = Window.partitionBy("state")
    kind, rank = F.col("kind"), F.col("rank")
    met = ranked.select("rank", "word").mapInArrow(_all_states, "state long, kind byte, rank long").select(
        "kind", "rank",
        (F.count("*").over(together) - 1).alias("others"),
        F.min(F.when(kind == WHOLE, rank)).over(together).alias("whole"),
        F.min(F.when(kind != WHOLE, rank)).over(together).alias("edited"),
    ).where("others > 0")
    # A word with a letter left out meets only the word that is so written; others in its state are two edits away.
    lone = kind == LEFT_OUT
    near = met.where(~lone | F.col("whole").isNotNull()).groupBy("rank").agg(
        F.sum(F.when(lone, 1).otherwise(F.col("others"))).alias("n_near"), F.min(F.when(lone, F.col("whole")).otherwise(F.col("edited"))).alias("best")
    )
    near = stored(near, "near")

    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    forms = stored(
        near.where("best < rank").join(ranked.select("rank", "n"), "rank").join(best, "best")
        .where(F.col("form_n") >= ratio * F.col("n")).select("rank", "best", "form", "form_n"),
        "with_form",
    )
    roots = _last_forms(forms.select("rank", F.col("best").alias("form")))
    roots = roots.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word")), "root")
    return (
        ranked.join(near.select("rank", "n_near"), "rank", "left").join(forms, "rank", "left").join(roots, "rank", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
