"""A Merkle manifest of a dataset, and versions of it that share all nodes but one path.

Rows are the leaves of one tree per source; the roots of these trees are the
leaves of the last one. Sixteen nodes have one parent. Tasks build aligned blocks
of 4,096 leaves, and the blocks' roots are the leaves of the next round, so no
task holds more than a block whatever the size of a source. Paths come back down
the same way. A row that differs makes a version of its block which copies only
the nodes above it, and continues along the path above the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.workspace import materialize

FAN_OUT, BLOCK_LEVELS = 16, 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
DIGEST = 64

NODES = "tree string, position long, node string, size long"
PATHS = "tree string, position long, left array<string>, right array<string>, subroot string, root string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or a hyphen if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Tree:
    """The levels of a tree over some leaves; every node but the leaves is the digest of up to 16 joined below it."""

    def __init__(self, leaves: Sequence[str], levels: int | None = None):
        """Build so many levels above the leaves, or as many as lead to a single node."""
        self.runs: list[list[str]] = []
        nodes = list(leaves)
        while len(nodes) > 1 if levels is None else len(self.runs) < levels:
            self.runs.append(["".join(nodes[i:i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)])
            nodes = [digest(run) for run in self.runs[-1]]
        self.root = nodes[0]

    def siblings(self, leaf: int) -> tuple[list[str], list[str]]:
        """What stands left and right of the leaf, and of each node above it, among the children of one parent."""
        left, right = [], []
        for runs in self.runs:
            run, at = runs[leaf // FAN_OUT], leaf % FAN_OUT * DIGEST
            left.append(run[:at])
            right.append(run[at + DIGEST:])
            leaf //= FAN_OUT
        return left, right

    def version(self, leaf: int, value: str) -> list[str]:
        """The nodes that a version with another leaf has of its own, from that leaf up; it shares all others."""
        return folded(value, *self.siblings(leaf))


def folded(node: str, left: Sequence[str], right: Sequence[str]) -> list[str]:
    """``node`` and every node above it along a path."""
    path = [node]
    for a, b in zip(left, right):
        path.append(digest(a + path[-1] + b))
    return path


def _block(table: pa.Table) -> tuple[pa.Table, Tree]:
    table = table.sort_by("position")
    # a tree of several blocks gets all levels in each of them, also in a short last one
    return table, Tree(table["node"].to_pylist(), BLOCK_LEVELS if table["size"][0].as_py() > BLOCK else None)


def _parents(table: pa.Table) -> pa.Table:
    table, tree = _block(table)
    return pa.table({"tree": table["tree"][:1], "position": [table["position"][0].as_py() // BLOCK], "node": [tree.root],
                     "size": [-(-table["size"][0].as_py() // BLOCK)]})


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, tree = _block(nodes)
    up = above.to_pylist()[0]
    paths = [tree.siblings(i) for i in range(nodes.num_rows)]
    string = pa.list_(pa.string())
    return pa.table({"tree": nodes["tree"], "position": nodes["position"],
                     "left": pa.array([left + up["left"] for left, _ in paths], string),
                     "right": pa.array([right + up["right"] for _, right in paths], string),
                     "subroot": [up["subroot"]] * len(paths), "root": [up["root"]] * len(paths)})


def _proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves, tree = _block(leaves)
    up = above.to_pylist()[0]
    upper_siblings = "".join(a + b for a, b in zip(up["left"], up["right"]))
    roots: dict[str, str] = {}  # by block root: most versions of a block have its own
    proofs, found_roots = [], []
    for i, (leaf, found) in enumerate(zip(leaves["node"].to_pylist(), leaves["found"].to_pylist())):
        left, right = tree.siblings(i)
        proofs.append(digest("".join(a + b for a, b in zip(left, right)) + upper_siblings))
        top = tree.version(i, found or leaf)[-1]
        if top not in roots:
            roots[top] = folded(top, up["left"], up["right"])[-1]
        found_roots.append(roots[top])
    n = leaves.num_rows
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["node"], "subroot": [up["subroot"]] * n,
                     "root": [up["root"]] * n, "proof_sha256": proofs, "folded_root": found_roots,
                     "verified": [r == up["root"] for r in found_roots]})


def _blocks(nodes: DataFrame, by: str):
    return nodes.withColumn("block", F.expr(by)).groupBy("tree", "block")


def _numbered(rows: DataFrame, tree: Column, order: Sequence[str]) -> DataFrame:
    """Add ``tree``, each row's ``position`` in it by ``order``, which has to start with the tree, and its ``size``.

    Rows are sorted in ranges and stored; only the counts of each tree in each range are summed up.
    """
    ranges = materialize(rows.withColumn("tree", tree).repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    counts = ranges.groupBy(F.col("tree").alias("_tree"), F.col("range").alias("_range")).agg(
        F.min("row").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("_tree")
    starts = counts.select("_tree", "_range", "first", F.sum("n").over(own).alias("size"), F.coalesce(
        F.sum("n").over(own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (ranges.join(starts, (F.col("range") == F.col("_range")) & F.col("tree").eqNullSafe(F.col("_tree")))
            .withColumn("position", F.col("before") + F.col("row") - F.col("first"))
            .drop("_tree", "_range", "range", "row", "first", "before"))


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of every round, from the leaves (tree, position, node, size) to one node per tree."""
    rounds = [leaves]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = rounds[-1].select("tree", "position", "node", "size")
        rounds.append(materialize(_blocks(nodes, f"position div {BLOCK}").applyInArrow(_parents, NODES)))
    return rounds


def _descend(rounds: Sequence[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the first of ``rounds``, from those of the last one."""
    for nodes in reversed(rounds[:-1]):
        below = _blocks(nodes.select("tree", "position", "node", "size"), f"position div {BLOCK}")
        paths = materialize(below.cogroup(_blocks(paths, "position")).applyInArrow(_node_paths, PATHS))
    return paths


def manifest(rows: DataFrame) -> DataFrame:
    """Proofs of rows (doc_id, source, leaf) in the manifest of all of them, and what rows found later lead to.

    ``leaf`` is a row's digest and ``found``, a further column, the digest of the
    same row as it was found later, null if it wasn't read again. Returns doc_id,
    leaf, subroot (of its source), root, proof_sha256 (over all siblings on the
    way up), folded_root (the root of the version with the found row in place of
    its own) and verified (whether that is still the root), one row per input row.

    Leaves go by doc_id, nulls first, then by digest, so repeated rows stand side
    by side. A null source is a source of its own. Other columns are ignored.
    """
    named = rows.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("leaf").alias("node"), "found")
    leaves = materialize(_numbered(named, F.col("source"), ["tree", "doc_id", "node"]))
    trees = _rounds(leaves)
    subroots = materialize(_numbered(trees[-1].select(F.col("tree").alias("source"), "node"), F.lit(""),
                                     ["tree", "source"]))
    top = _rounds(subroots)
    empty = F.array().cast("array<string>")
    apex = top[-1].select("tree", "position", empty.alias("left"), empty.alias("right"),
                          F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _descend(top, apex).select("position", "left", "right", "root")
    paths = subroots.join(above, "position").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "left", "right",
        F.col("node").alias("subroot"), "root")
    if len(trees) > 1:
        paths = _descend(trees[1:], paths)
    own = _blocks(leaves.select("tree", "position", "node", "size", "doc_id", "found"), f"position div {BLOCK}")
    return own.cogroup(_blocks(paths, "position")).applyInArrow(_proofs, PROOFS)
