"""Links within groups and across them: splitting large groups, linking the
members of a block, and connected components of all links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.session import cut_lineage


def split_groups(members: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deal the members of every group into blocks, and meet every two blocks.

    Groups of one member go, as they have no pair.  The others get ``part``, a
    group of at most about two blocks' members whose pairs are to be compared:
    within a part with ``inner``, only members of different ``side`` otherwise.
    Every pair of a group meets in exactly one part.  Group keys that hold very
    many rows are only counted, never gathered.
    """
    sizes = cut_lineage(
        members.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        .select(group, F.ceil(F.col("members") / block).cast("int").alias("blocks")), "sizes")
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("side")))
    return (members.join(sizes, group).withColumn("met", F.explode(meetings))
            .withColumn("part", F.xxhash64(group, "met.low", "met.high"))
            .withColumn("inner", F.col("met.low") == F.col("met.high"))
            .withColumn("side", F.col("met.side")).drop("met", "blocks"))


def compare_part(count: int, inner: bool, side: np.ndarray,
                 linked: Callable[[int, int], np.ndarray], rows: int = 256
                 ) -> Iterator[tuple[int, np.ndarray]]:
    """Compare the members of one part, some rows at a time.

    ``linked(start, end)`` tells which of all members these link with.  Yields
    ``start`` and that matrix, without members themselves and without pairs that
    another part compares.
    """
    for start in range(0, count, rows):
        end = min(count, start + rows)
        found = linked(start, end)
        if not inner:
            found &= side[start:end, None] != side[None, :]
        found[np.arange(end - start), np.arange(start, end)] = False
        yield start, found


class Forest:
    """Which members are connected, each pointing towards the lowest of them."""

    def __init__(self, count: int):
        self.root = np.arange(count)

    def top(self, member: int) -> int:
        while self.root[member] != member:
            self.root[member] = member = self.root[self.root[member]]
        return member

    def join(self, start: int, found: np.ndarray) -> None:
        """Connect members from ``start`` on with those marked in their row."""
        for at in np.flatnonzero(found.any(axis=1)):
            near = np.flatnonzero(found[at])
            tops = {self.top(int(x)) for x in np.unique(self.root[near])} | {self.top(start + int(at))}
            self.root[list(tops)] = self.root[near] = min(tops)

    def roots(self) -> np.ndarray:
        return np.array([self.top(member) for member in range(len(self.root))], np.int64)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node of the links.

    Each round first hangs every node's larger neighbours on its smallest one,
    then every node and its smaller neighbours on the smallest of them.  That
    shortens all paths until only stars are left, in a number of rounds that
    grows with the logarithm of the longest path.  Every round is written to the
    shared checkpoint folder; neighbours are never gathered.
    """
    def edges(a: Column, b: Column) -> list[Column]:
        return [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]

    found = cut_lineage(links.select(*edges(F.col(left), F.col(right))).where("low < high")
                        .distinct(), "links")
    state = None
    while True:
        both = found.unionByName(found.select(F.col("high").alias("low"), F.col("low").alias("high")))
        # Written tables let Spark split a node with very many neighbours in the joins.
        least = cut_lineage(both.groupBy("low").agg(F.min("high").alias("least")), "least")
        large = (both.where("high > low").join(least, "low")
                 .select(*edges(F.col("high"), F.least("low", "least"))).distinct())
        large = cut_lineage(large, "links")
        least = cut_lineage(large.groupBy("high").agg(F.min("low").alias("least")), "least")
        small = (large.join(least, "high").where("low > least")
                 .select(*edges(F.col("low"), F.col("least")))
                 .unionByName(least.select(F.col("least").alias("low"), "high")).distinct())
        found = cut_lineage(small, "links")
        now = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))
                        ).first()
        if now == state:
            break
        state = now
    return found.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        found.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
