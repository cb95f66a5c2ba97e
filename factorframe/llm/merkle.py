"""Merkle trees over a dataset, and what single changed rows make of them.

Every group of rows (a language, say) has a tree of SHA-256 digests over its rows
in key order, and the groups' roots have a tree above them.  Trees grow in aligned
blocks: one task hashes a block of neighbouring nodes up to one node, which is a
leaf of the blocks above.  No task sees more than one block.

A tree is persistent.  A changed leaf makes a new version that copies only the
leaf's ancestors and shares every other node with the original.  A version begins
in its own block and goes on along the path from there to the root, which the
block is given, so versions never gather in the blocks above.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorframe.llm.batches import prepare_session
from factorframe.session import cut_lineage

LEVELS = 12  # of a block, which has up to 4096 leaves


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value in decimal or UTF-8 behind its byte count and a
    colon, a null as ``-``.  No two different rows have the same text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Block:
    """The nodes above some neighbouring leaves, level by level.  A node without a
    neighbour is hashed alone."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest(*below[at:at + 2]) for at in range(0, len(below), 2)])

    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> Iterator[tuple[str, str]]:
        """What is hashed on the left and on the right of each of the leaf's
        ancestors and itself; at least one of the two is empty."""
        for nodes in self.levels[:-1]:
            yield (nodes[leaf - 1], "") if leaf % 2 else ("", "".join(nodes[leaf + 1:leaf + 2]))
            leaf //= 2

    def version(self, leaf: int, changed: str) -> list[str]:
        """The nodes that a version with another leaf has of its own: the leaf and its
        ancestors.  It shares all others with this block."""
        own = [changed]
        for left, right in self.siblings(leaf):
            own.append(digest(left, own[-1], right))
        return own


def _levels(size: int, most: int) -> int:
    """Levels of a block in a tree of ``size`` nodes."""
    return min(most, (size - 1).bit_length())


def _planted(rows: DataFrame) -> DataFrame:
    """Give rows with ``group``, ``key`` and ``leaf`` their ``tree`` (a number per group, in
    the groups' order), their ``place`` in it and its ``size``.

    Rows are sorted in ranges, so a group may have any size.  Only the counts of
    each range and group are put together to number the rows.
    """
    order = ["group", "key", "leaf"]
    at = F.monotonically_increasing_id()  # the range, and the row's place in the range
    ranges = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("*", F.shiftright(at, 33).alias("range"),
                                 at.bitwiseAND((1 << 33) - 1).alias("at")), "ordered")
    pieces = cut_lineage(ranges.groupBy("group", "range").agg(
        F.count(F.lit(1)).alias("rows"), F.min("at").alias("first")), "pieces")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("range").agg(F.sum("rows").alias("in_range")).select(
        "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("start"))
    pieces = pieces.join(starts, "range")
    trees = pieces.groupBy(F.col("group").alias("of")).agg(
        F.min(F.col("start") + F.col("first")).alias("tree"), F.sum("rows").alias("size"))
    spots = cut_lineage(pieces.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "of", F.col("range").alias("of_range"), "start", "tree", "size"), "spots")
    return cut_lineage(
        ranges.join(spots, F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
        .withColumn("place", F.col("start") + F.col("at") - F.col("tree"))
        .withColumn("block", F.shiftright("place", LEVELS))
        .drop("range", "at", "of", "of_range", "start"), "leaves")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Nodes in storeys: the leaves, the nodes that their blocks end in, and so on up
    to one node per tree."""
    def close(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        size, block = nodes["size"][0].as_py(), nodes["block"][0].as_py()
        top = Block(nodes["leaf"].to_pylist(), _levels(size, LEVELS)).levels[-1]
        return pa.table({"tree": nodes["tree"][:1], "place": [block], "block": [block >> LEVELS],
                         "size": [-(-size >> LEVELS)], "leaf": top})

    storeys = [leaves.select("tree", "place", "block", "size", "leaf")]
    while (storeys[-1].agg(F.max("size")).first()[0] or 0) > 1:
        storeys.append(cut_lineage(storeys[-1].groupBy("tree", "block").applyInArrow(
            close, "tree long, place long, block long, size long, leaf string"), "storey"))
    return storeys


def _trace(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Continue the paths above blocks to each of the blocks' nodes."""
    def trace(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        block = Block(nodes["leaf"].to_pylist(), _levels(nodes["size"][0].as_py(), LEVELS))
        path = above["path"][0].as_py()
        own = [[side for pair in block.siblings(at) for side in pair] for at in range(len(nodes))]
        return pa.table({"tree": nodes["tree"], "block": nodes["place"],
                         "path": pa.array([sides + path for sides in own], pa.list_(pa.string())),
                         "subroot": [above["subroot"][0].as_py()] * len(nodes),
                         "root": [above["root"][0].as_py()] * len(nodes)})

    return cut_lineage(nodes.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        trace, "tree long, block long, path array<string>, subroot string, root string"), "paths")


def _paths(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """What lies beside the way from each block of leaves to the very top.  ``above`` has
    that for every tree's root."""
    paths = above.withColumn("block", F.lit(0).cast("long"))
    for storey in storeys[-2:0:-1]:
        paths = _trace(storey, paths)
    return paths


def _fold(leaves: DataFrame, paths: DataFrame) -> DataFrame:
    """Every leaf's proof, and the root of the version that has its present digest."""
    def fold(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        block = Block(nodes["leaf"].to_pylist(), _levels(nodes["size"][0].as_py(), LEVELS))
        path = above["path"][0].as_py()
        beyond, upper = "".join(path), list(zip(path[::2], path[1::2]))
        proofs, roots = [], []
        for at, present in enumerate(nodes["present"].to_pylist()):
            proofs.append(digest(*[side for pair in block.siblings(at) for side in pair], beyond))
            node = block.version(at, present)[-1]
            for left, right in upper:
                node = digest(left, node, right)
            roots.append(node)
        same = {name: [above[name][0].as_py()] * len(nodes) for name in ("subroot", "root")}
        return pa.table({"key": nodes["key"], "group": nodes["group"], "leaf": nodes["leaf"], **same,
                         "proof_sha256": proofs, "folded_root": roots})

    texts = [T.StructField(name, T.StringType()) for name in (
        "leaf", "subroot", "root", "proof_sha256", "folded_root")]
    return leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        fold, T.StructType([leaves.schema["key"], leaves.schema["group"], *texts]))


def check_rows(rows: DataFrame, *, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Build the trees of a dataset and check every row's present digest against them.

    ``rows`` has a key, a group, ``leaf`` (the digest that the trees record) and
    ``present`` (that of the row as it is now).  Returns key, group, ``leaf``,
    ``subroot`` (the group's root), ``root``, ``proof_sha256`` (over all siblings on
    the way up), ``folded_root`` (the root of the version with the present digest) and
    ``verified`` (whether that is ``root``).

    Keys and groups are in ascending order, nulls first and texts by their bytes.
    Null is a group like any other.  Rows that share a key are leaves of their own,
    ordered by digest.  A group of one row has that row's digest as its root.  An
    empty table gives no rows.
    """
    prepare_session(rows.sparkSession)
    leaves = _planted(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", "present"))
    storeys = _grow(leaves)
    groups = _planted(storeys[-1].select(F.lit(0).alias("group"), F.col("tree").alias("key"), "leaf"))
    upper = _grow(groups)
    top = upper[-1].select("tree", F.array().cast("array<string>").alias("path"),
                           F.col("leaf").alias("subroot"), F.col("leaf").alias("root"))
    above = _trace(upper[0], _paths(upper, top)).join(
        groups.select(F.col("place").alias("block"), "key", "leaf"), "block")
    paths = _paths(storeys, above.select(F.col("key").alias("tree"), "path", F.col("leaf").alias("subroot"), "root"))
    return (_fold(leaves, paths).withColumn("verified", F.col("folded_root") == F.col("root"))
            .withColumnsRenamed({"key": key, "group": group}))
