"""A Merkle tree over documents, stored in van Emde Boas order.

Each language has a binary hash tree over its documents, and the roots of the
languages have one above them.  A tree is cut into aligned subtrees of
``LEVELS`` levels above their leaves.  Spark builds all subtrees of a tier at
once, then those over their roots, until one root is left; so no task holds
more than one subtree.  Inside a subtree the nodes lie in van Emde Boas order:
the upper half of its levels first, then each lower subtree, every part laid
out alike.  A path from leaf to root thus stays within few pages, whatever
their size, and a node's place follows from its level and number alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlens.functions.ids import consecutive_ids
from peerlens.llm.tables import spread_join, stored
from peerlens.session import ship_package

# Levels above the leaves of a stored subtree: 1,024 leaves, 128 KB of digests.
LEVELS = 10
DIGEST = 64

SUBTREES = "tree string, block long, nodes binary, levels int, root string"
PARTS = ["doc_id", "source", "lang", "n_chars", "text"]


def place(depth: int, number: np.ndarray | int, height: int) -> np.ndarray | int:
    """Where a complete tree of ``height`` levels keeps the nodes with these numbers at a depth, the root's being 0."""
    start = number * 0
    while height > 1:
        upper = height // 2
        if depth < upper:
            height = upper
            continue
        height, depth = height - upper, depth - upper
        start = start + (1 << upper) - 1 + (number >> depth) * ((1 << height) - 1)
        number = number & ((1 << depth) - 1)
    return start


def build(leaves: list[bytes], levels: int) -> np.ndarray:
    """The nodes over some leaves in van Emde Boas order; places without a node stay empty."""
    nodes = np.zeros((2 << levels) - 1, f"S{DIGEST}")
    below = leaves
    for depth in range(levels, -1, -1):
        nodes[place(depth, np.arange(len(below)), levels + 1)] = below
        below = [sha256(b"".join(below[i : i + 2])).hexdigest().encode() for i in range(0, len(below), 2)]
    return nodes


def siblings(nodes: np.ndarray, levels: int, numbers: np.ndarray) -> list[np.ndarray]:
    """The digests beside the paths from some leaves up to the subtree's root, a level at a time, lowest first.

    They are empty where a node is alone.
    """
    return [nodes[place(depth, (numbers >> (levels - depth)) ^ 1, levels + 1)] for depth in range(levels, 0, -1)]


def fold(digest: bytes, number: int, path: list[bytes]) -> bytes:
    """The root that a leaf and the digests beside its path lead to; the bits of ``number`` say on which side it is."""
    for beside in path:
        digest = sha256(beside + digest if number & 1 else digest + beside).hexdigest().encode()
        number >>= 1
    return digest


def document_digest(**changed: F.Column) -> F.Column:
    """The digest of a document's columns, each written as its length in bytes, a colon and its value, or as a dash if null.

    Named arguments take the place of columns.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in PARTS]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _levels_above(count: F.Column) -> F.Column:
    """Levels of a binary tree above this many leaves."""
    return F.when(count <= 1, 0).otherwise(F.length(F.bin(count - 1))).cast("int")


def _build_tier(leaves: DataFrame) -> DataFrame:
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        digests, levels = group.sort_by("number")["digest"].to_pylist(), group["levels"][0].as_py()
        nodes = build([d.encode() for d in digests], levels)
        values = [key[0].as_py(), key[1].as_py(), nodes.tobytes(), levels, nodes[0].decode()]
        types = [pa.string(), pa.int64(), pa.binary(), pa.int32(), pa.string()]
        return pa.table([pa.array([v], t) for v, t in zip(values, types)], ["tree", "block", "nodes", "levels", "root"])

    levels = F.least(_levels_above(F.col("count")), F.lit(LEVELS)).alias("levels")
    cut = leaves.select("tree", F.shiftright("number", LEVELS).alias("block"), "number", "digest", levels)
    return cut.groupBy("tree", "block").applyInArrow(run, SUBTREES)


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The stored subtrees of every tree, lowest tier first; the last tier has one for each tree, with its root.

    ``leaves`` has ``tree``, ``number`` (from 0 without gaps), ``digest`` and
    ``count``, the tree's number of leaves.
    """
    tiers, most = [], leaves.agg(F.max("count")).first()[0] or 0
    while True:
        tiers.append(stored(_build_tier(leaves), f"merkle_tier_{len(tiers)}"))
        if most <= 1 << LEVELS:
            return tiers
        most = (most - 1 >> LEVELS) + 1
        counts = tiers[-1].groupBy("tree").agg(F.count("*").alias("count"), F.count("*").alias("rows"))
        roots = tiers[-1].select("tree", F.col("block").alias("number"), F.col("root").alias("digest"))
        leaves = spread_join(roots, counts, ["tree"], "rows")


def _descend(rows: DataFrame, tier: DataFrame, above: DataFrame, finish, schema: str) -> DataFrame:
    """Complete the paths of (tree, number, ...) by the digests in their subtree of the tier.

    ``above`` has the digests beside the path from each subtree's root on, and
    ``finish`` turns a subtree's rows, their paths and its tree's root into
    the result.
    """

    def run(group: pa.Table, subtree: pa.Table) -> pa.Table:
        if not group.num_rows:
            return pa.Table.from_pylist([], empty)
        levels, upper = subtree["levels"][0].as_py(), [p.encode() for p in subtree["path"][0].as_py()]
        nodes = np.frombuffer(subtree["nodes"][0].as_py(), f"S{DIGEST}")
        beside = siblings(nodes, levels, group["number"].to_numpy() & ((1 << LEVELS) - 1))
        paths = zip(*(level.tolist() for level in beside)) if levels else [()] * group.num_rows
        return finish(group, [[*path, *upper] for path in paths], subtree["tree_root"][0].as_py())

    empty = to_arrow_schema(StructType.fromDDL(schema))
    keys = ["tree", "block"]
    left = rows.withColumn("block", F.shiftright("number", LEVELS)).groupBy(*keys)
    return left.cogroup(tier.join(above, keys).groupBy(*keys)).applyInArrow(run, schema)


def _paths(rows: DataFrame, tiers: list[DataFrame], above: DataFrame, finish, schema: str) -> DataFrame:
    """As :func:`_descend`, from the trees' roots down through all tiers."""

    def to_subtree(group: pa.Table, paths: list[list[bytes]], root: str) -> pa.Table:
        texts = pa.array([[p.decode() for p in path] for path in paths], pa.list_(pa.string()))
        return pa.table([group["tree"], group["number"], texts, pa.array([root] * len(paths))], ["tree", "block", "path", "tree_root"])

    for upper, lower in zip(tiers[:0:-1], tiers[-2::-1]):
        subtrees = lower.select("tree", F.col("block").alias("number"))
        above = _descend(subtrees, upper, above, to_subtree, "tree string, block long, path array<string>, tree_root string")
    return _descend(rows, tiers[0], above, finish, schema)


def prove(leaves: DataFrame) -> DataFrame:
    """Build the tree over documents and check a copy of each one against it.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (the document's digest, see
    :func:`document_digest`) and ``copy`` (its copy's digest).  Documents of a
    language stand in the order of ``doc_id``, languages in the order of their
    names, nulls first.  Returns ``doc_id``, ``leaf``, ``subroot`` (the
    language's root), ``root``, ``proof_sha256`` (the digest of all digests
    beside the path to the root), ``folded_root`` (the root that the copy
    leads to) and ``verified``.  Repeated ids and rows are documents of their
    own, other columns are ignored, and without rows the result is empty.
    """
    ship_package(leaves.sparkSession)
    named = leaves.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("leaf").alias("digest"), "copy")
    # Written first, since sorting by range reads its input twice.
    numbered = consecutive_ids(stored(named, "leaves"), ["tree", "doc_id", "digest", "copy"], -1, "at")
    trees = numbered.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("count"), F.count("*").alias("rows"))
    trees = consecutive_ids(trees, ["tree"], -1, "tree_number")
    placed = stored(
        spread_join(numbered, trees, ["tree"], "rows").select(
            "doc_id", "tree", "digest", "copy", "count", (F.col("at") - F.col("first")).alias("number"),
            # The sides of the path to the language's root, then those to the root above.
            (F.col("at") - F.col("first") + F.call_function("shiftleft", "tree_number", _levels_above(F.col("count")))).alias("sides"),
        ),
        "placed",
    )
    tiers = build_trees(placed)

    one = F.lit("").alias("tree")
    heads = tiers[-1].join(trees.select("tree", "tree_number"), "tree").select(
        one, F.col("tree_number").alias("number"), F.col("root").alias("digest"), F.lit(trees.count()).alias("count"), F.col("tree").alias("name")
    )
    top = build_trees(heads)
    crown = top[-1].select("tree", "block", F.array().cast("array<string>").alias("path"), F.col("root").alias("tree_root"))

    def to_tree(group: pa.Table, paths: list[list[bytes]], root: str) -> pa.Table:
        texts = pa.array([[p.decode() for p in path] for path in paths], pa.list_(pa.string()))
        zeros, roots = pa.array([0] * len(paths), pa.int64()), pa.array([root] * len(paths))
        return pa.table([group["name"], zeros, texts, group["digest"], roots], ["tree", "block", "path", "tree_root", "root"])

    above = stored(_paths(heads, top, crown, to_tree, "tree string, block long, path array<string>, tree_root string, root string"), "above")

    def to_proof(group: pa.Table, paths: list[list[bytes]], subroot: str) -> pa.Table:
        proofs = [sha256(b"".join(path)).hexdigest() for path in paths]
        folded = [fold(c.encode(), n, path).decode() for c, n, path in zip(group["copy"].to_pylist(), group["sides"].to_pylist(), paths)]
        subroots = pa.array([subroot] * len(paths))
        return pa.table(
            [group["doc_id"], group["digest"], subroots, pa.array(proofs), pa.array(folded)], ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]
        )

    root = above.agg(F.max("root")).first()[0]
    schema = f"doc_id {placed.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string"
    proved = _paths(placed, tiers, above.drop("root"), to_proof, schema)
    root = F.lit(root)
    return proved.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
