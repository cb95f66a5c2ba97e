"""A uniform shuffle into shards of exact size, without a global sort.

Rows lie in random blocks.  A communication matrix says how many rows of each
block go to each shard.  It is drawn exactly as a shuffle of the whole table would
have it: for one part of the blocks after the other, how many of a shard's places
it fills is a hypergeometric number.  Then every block is permuted by itself and
cut up by its row of the matrix, the pieces are exchanged, and every shard is
permuted again, in sections.  No task holds more than a block or a section.

Everything is a DataFrame expression; no Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.session import cut_lineage

ROWS_PER_BLOCK = 10_000
PARTS = 32  # parts that one step of the draw divides its blocks into
DEVIATIONS = 12  # the chance of a number farther from the mean is below 1e-25


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many marked rows are among ``taken`` of ``total`` rows: the number up to
    which the distribution adds up to ``chance``.  All arguments are doubles."""
    mean = taken * marked / F.greatest(total, F.lit(1.0))
    spread = F.sqrt(F.abs(mean * (1 - marked / F.greatest(total, F.lit(1.0)))))
    reach = DEVIATIONS * (spread + 1)
    low = F.greatest(F.lit(0.0), taken + marked - total, F.floor(mean - reach))
    high = F.least(taken, marked, F.ceil(mean + reach))

    def following(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (taken - k) / ((k + 1) * (total - marked - taken + k + 1))

    def pick(numbers: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(numbers, start, lambda s, k: F.struct(
            following(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
            lambda s: s["sum"])
        return _bound(whole * chance, lambda left: F.aggregate(
            numbers,
            F.struct(F.lit(1.0).alias("weight"), left.alias("left"), numbers[0].alias("found")),
            lambda s, k: F.struct(
                following(s["weight"], k).alias("weight"), (s["left"] - s["weight"]).alias("left"),
                F.when(s["left"] > 0, k).otherwise(s["found"]).alias("found")),
            lambda s: s["found"]))

    return _bound(F.transform(F.sequence(low.cast("long"), high.cast("long")),
                              lambda k: k.cast("double")), pick)


def _fill(places: Column, rows: Column, part: Column, seed: int) -> Column:
    """How many of the ``places`` left in each shard ``rows`` random rows take."""
    start = F.struct(F.aggregate(places, F.lit(0.0), lambda a, b: a + b).alias("total"),
                     rows.alias("rows"), F.array().cast("array<double>").alias("taken"))

    def step(state: Column, marked: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(part, F.size(state["taken"]), F.lit(seed)), 11)
                  / F.lit(float(1 << 53)))
        found = hypergeometric(state["total"], marked, state["rows"], chance)
        return _bound(found, lambda x: F.struct(
            (state["total"] - marked).alias("total"), (state["rows"] - x).alias("rows"),
            F.concat(state["taken"], F.array(x)).alias("taken")))

    return F.aggregate(places, start, step, lambda state: state["taken"])


def communication_matrix(blocks: DataFrame, shard_sizes: list[int], seed: int = 0) -> DataFrame:
    """``block`` and ``taken``, how many of its rows go to each shard, for a table of
    ``block`` (numbers from 0) and ``rows`` whose sum is that of ``shard_sizes``.

    All blocks' places are divided among a few parts, those of every part among
    its own parts, and so on, so that millions of blocks take a few steps.
    """
    last = blocks.agg(F.max("block")).first()[0] or 0
    width = 1
    while width <= last:
        width *= PARTS
    places = F.array(*[F.lit(float(size)) for size in shard_sizes])
    found = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("part"),
                                                places.alias("taken"))
    while width > 1:
        smaller = width // PARTS
        inside = (blocks.groupBy(F.floor(F.col("block") / smaller).alias("inner"))
                  .agg(F.sum("rows").cast("double").alias("rows"))
                  .groupBy(F.floor(F.col("inner") / PARTS).alias("part"))
                  .agg(F.array_sort(F.collect_list(F.struct("inner", "rows"))).alias("inside")))

        step_seed = seed + width

        def divide(state: Column, inner: Column) -> Column:
            taken = _fill(state["left"], inner["rows"], inner["inner"], step_seed)
            return _bound(taken, lambda x: F.struct(
                F.zip_with(state["left"], x, lambda a, b: a - b).alias("left"),
                F.concat(state["found"], F.array(F.struct(
                    inner["inner"].alias("part"), x.alias("taken")))).alias("found")))

        nothing = F.array().cast("array<struct<part:bigint,taken:array<double>>>")
        divided = F.aggregate("inside", F.struct(F.col("taken").alias("left"),
                                                 nothing.alias("found")),
                              divide, lambda state: state["found"])
        found = cut_lineage(found.join(inside, "part").select(F.inline(divided)), "matrix")
        width = smaller
    return found.select(F.col("part").alias("block"), F.col("taken").cast("array<long>"))


def assign_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the place in it, to every row.

    Every arrangement is equally likely.  Shard sizes differ by one row at most,
    and slots have no gaps.  Columns are never looked at, so nulls, repeated rows and
    frequent values make no difference; a ``shard`` or ``slot`` of the input is
    replaced.  An empty table stays empty, and with fewer rows than shards some
    shards do.
    """
    kept = rows.drop("shard", "slot")
    drawn = cut_lineage(kept.select(F.struct("*").alias("row"), *[
        F.rand(seed + n).alias(name) for n, name in enumerate(["home", "first", "second"])]), "drawn")
    count = drawn.count()
    blocks, sections = (max(1, -(-count // (ROWS_PER_BLOCK * n))) for n in (1, shards))
    dealt = drawn.withColumn("block", F.floor(F.col("home") * blocks))
    sizes = [count // shards + (shard < count % shards) for shard in range(shards)]
    matrix = communication_matrix(
        cut_lineage(dealt.groupBy("block").agg(F.count(F.lit(1)).alias("rows")), "blocks"), sizes, seed)

    def ends(taken: Column) -> Column:
        return F.transform(taken, lambda _, at: F.aggregate(
            F.slice(taken, 1, at + 1), F.lit(0).cast("long"), lambda a, b: a + b))

    permuted = dealt.withColumn("place", F.row_number().over(
        Window.partitionBy("block").orderBy("first")))
    exchanged = cut_lineage(
        permuted.join(matrix.select("block", ends(F.col("taken")).alias("ends")), "block")
        .select("row", "second", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
                F.floor(F.col("second") * sections).alias("section")), "exchanged")
    before = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = exchanged.groupBy("shard", "section").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "section", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "section").orderBy("second")
    return (exchanged.withColumn("at", F.row_number().over(within)).join(starts, ["shard", "section"])
            .select("row.*", "shard", (F.col("start") + F.col("at") - 1).alias("slot")))


def write_shards(rows: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write rows in their shuffled order as Parquet, one folder per shard.  A shard's
    files, taken by name, hold its slots in order.  ``path`` must not exist."""
    (assign_shards(rows, shards, seed).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
