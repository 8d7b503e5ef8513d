"""Near-duplicate documents: similarity sketches, banding and exact verification.

Every document becomes its set of word shingles.  Documents with equal sets
collapse to one.  Each remaining set gets a fast similarity sketch: rounds of
hashed bin placement, random at first and then one bin per round, so that each
bin is sure to be filled and the sketch estimates the similarity with
concentration bounds.  Bands of bins find documents that may be alike.  The
sketches of all documents of a band are compared with each other, and those
that agree roughly gather in clusters.  Inside a cluster all sets are compared
in full.  Both comparisons run in blocks of bounded size, and only spanning
links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.ids import consecutive_ids
from peerlens.llm.tables import components, ready_workers, spread_join, stored, with_ids, without_ids
from peerlens.llm.text import PLACES, mix, shingles

BANDS, BAND_ROWS = 30, 5
BINS = BANDS * BAND_ROWS
# Sketches that agree less than this don't put two documents in one cluster.
ROUGH_SHARE = 0.6
# Documents of one block of a band or cluster, and shingles of one of a cluster, on average at most.
BLOCK_DOCS, BLOCK_SHINGLES = 400, 2_000_000
_COLUMNS = 4096
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))


def sketch(items: np.ndarray) -> np.ndarray:
    """The smallest (round, hash) that falls into each of BINS bins; ``items`` isn't empty."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, 2000 // len(items))
    for first in range(0, 2 * BINS, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * BINS), dtype=np.uint64)[:, None]
        h = mix(items[None, :] ^ _SEEDS[rounds.astype(np.int64)])
        drawn = ((h >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
        places = np.where(rounds < BINS, drawn, rounds - np.uint64(BINS) * (rounds >= BINS))
        np.minimum.at(bins, places.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))).ravel())
        if bins.max() != np.iinfo(np.uint64).max:
            break
    return bins


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                items = shingles(text.as_py(), size)
                counts.append(len(items))
                if not len(items):
                    digests.append(0)
                    bands.append(None)
                    sketches.append(None)
                    continue
                digests.append(int(mix(items).sum(dtype=np.uint64).astype(np.int64)))
                bins = mix(sketch(items))
                keys = (bins.reshape(BANDS, BAND_ROWS) * PLACES[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)
                bands.append(mix(keys + np.arange(BANDS, dtype=np.uint64)).astype(np.int64))
                sketches.append(bins.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links between the documents of each block whose sketches agree in at least ROUGH_SHARE of the bins."""
    for batch in batches:
        ones, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for members in batch.column("members"):
            ids = members.values.field("doc_id").to_numpy()
            bins = np.frombuffer(b"".join(members.values.field("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            left = np.arange(len(ids))
            while len(left) > 1:
                first, left = left[0], left[1:]
                reached = [first]
                # A document that is reached once isn't compared again, so a group of copies takes one pass.
                while reached and len(left):
                    near = (bins[left] == bins[reached.pop()]).mean(axis=1) >= ROUGH_SHARE
                    found = left[near]
                    reached.extend(found)
                    ones.append(ids[found])
                    others.append(np.full(len(found), ids[first]))
                    left = left[~near]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ones)), pa.array(np.concatenate(others))], ["a", "b"])


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(text.as_py(), size).tobytes() for text in batch.column("text")]
            kept = batch.select(["doc_id", "cluster", "part", "parts"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(items, pa.binary())], [*kept.schema.names, "items"])

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common items of every two sets, by products of narrow 0/1 matrices."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    common = np.diag([len(s) for s in sets]).astype(np.int64)
    off = ~np.eye(n, dtype=bool)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, (first, first + _COLUMNS))
        part = np.zeros((n, _COLUMNS), np.float32)
        part[owner[lo:hi], column[lo:hi] - first] = 1
        common += (part @ part.T).astype(np.int64) * off
    return common


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["items"]]
        sizes = np.array([len(s) for s in sets])
        common = shared_counts(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        label = np.arange(len(sets))
        while True:
            lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        ids = group["doc_id"].to_numpy()
        other = label != np.arange(len(sets))
        return pa.table({"a": ids[other], "b": ids[label][other]})

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when 100 * common shingles >= ``percent`` * all
    their shingles.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (``doc_id`` is that
    smallest one).  A null, empty or blank text has no shingles and is linked
    with nothing; equal texts are always linked.  Rows that repeat a
    ``doc_id`` each get a row.  Other columns are ignored; an empty table
    gives an empty result.  Documents with a null ``doc_id`` are left out.

    Within one band or cluster of different texts the work grows with the square
    of their number, in block products of some hundred documents; the rows
    written do not.  A link at the threshold is missed with a
    chance under 1 in 100,000, as every band of the two sketches must differ.
    """
    ready_workers(documents.sparkSession)
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    signatures = stored(
        texts.mapInArrow(
            _signatures(shingle_words), "doc_id long, n_shingles long, digest long, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    same = stored(
        signatures.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")),
        "equal_sets",
    )
    single = signatures.join(same.select("doc_id"), "doc_id", "left_semi")
    banded = stored(single.select("doc_id", F.explode("bands").alias("band")), "bands")
    # Near-copies share many bands; bands with the same documents are compared once.
    shared = (
        banded.groupBy("band")
        .agg(F.count("*").alias("rows"), F.expr("bit_xor(xxhash64(doc_id))").alias("one"), F.expr("bit_xor(xxhash64(doc_id, 1))").alias("two"))
        .where("rows > 1")
        .groupBy("rows", "one", "two")
        .agg(F.min("band").alias("band"))
        .select("band", "rows", F.ceil(F.col("rows") / BLOCK_DOCS).cast("int").alias("parts"))
    )
    chosen = stored(spread_join(banded, stored(shared, "shared_bands"), ["band"], "rows"), "band_members")
    alike = (
        chosen.join(single.select("doc_id", "sketch"), "doc_id")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .groupBy("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
        .select("members")
        .mapInArrow(_alike, "a long, b long")
    )
    clusters = components(alike).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    weighed = stored(clusters.join(single.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    parts = weighed.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"),
        F.count("*").alias("rows"),
    )
    members = stored(
        spread_join(weighed.drop("n_shingles"), parts, ["cluster"], "rows").withColumn(
            "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
        ),
        "members",
    )
    blocks = (
        with_ids(texts, members, "doc_id")
        .select("doc_id", "text", "cluster", "part", "parts")
        .mapInArrow(_sets(shingle_words), "doc_id long, cluster long, part int, parts int, items binary")
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .groupBy("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    found = components(blocks.applyInArrow(_links(percent), "a long, b long"))
    named = same.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "n_shingles", "digest", F.coalesce("component", "doc_id").alias("component_id"), "rows"
    )
    empty = signatures.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        spread_join(signatures.where("n_shingles > 0").select("doc_id", "n_shingles", "digest"), named, ["n_shingles", "digest"], "rows")
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(empty)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def distinct_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows that repeat both ``doc_id`` and text count once; of different texts
    under one ``doc_id`` each is judged by itself.  Documents without shingles
    or without a ``doc_id`` are copies of nothing and stay.
    """
    named = documents.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").limit(1).count():
        # Such rows get numbers of their own, in the order of doc_id.
        rows = named.select(F.struct("*").alias("row"), "doc_id", "text").dropDuplicates(["doc_id", "text"])
        numbered = consecutive_ids(rows, ["doc_id", F.xxhash64("text")], 0, "number")
        apart = distinct_documents(numbered.select("row", "text", F.col("number").alias("doc_id")), shingle_words, percent)
        return apart.select("row.*").unionByName(documents.where("doc_id is null"))
    copies = stored(near_duplicates(documents, shingle_words, percent).where("not kept").select("doc_id"), "copies")
    return without_ids(documents, copies, "doc_id").select(*documents.columns)
