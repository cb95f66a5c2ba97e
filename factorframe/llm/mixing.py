"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size.  Those expectations are
summed along the source, one random offset is added, and a document is emitted
once for every integer boundary that its stretch of the sum crosses.  Along the
source, documents are ordered by size, so that what is taken differs from the
target by one large document at most.  Of several random offsets, the one that
comes nearest to the target is used.

The sum needs no task that holds a whole source: sources are dealt into blocks
of bounded size, and each block starts where the blocks before it end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BLOCK = 10_000
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Targets for a table of ``source`` and ``source_size``, one row each.

    Sources in order of their code points (null last) take the ``weights`` in
    turn and divide ``share`` times the total size by them.  No target exceeds
    ``most`` times its source's size; what is cut off is divided among the
    others by weight again, until none is above.  A source without words has
    target 0.  ``share`` above ``most`` leaves every source at its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = (sources
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (turn + 1).cast("int")))
               .withColumn("limit", F.lit(most) * F.col("source_size"))
               .withColumn("total", F.sum("source_size").over(everything)))
    # The sources that reach their limit are those with the least limit per unit of weight.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = filled.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.lit(share) * F.col("total") - F.sum("limit").over(so_far) + F.col("limit"))
             / F.sum("weight").over(onwards))
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"),
                                              F.col("level"))).over(everything))
            .select("source", "source_size", F.coalesce(
                F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target")))


def plan_copies(rows: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often each row enters the mix.

    ``rows`` has ``key`` (any value that tells rows apart), ``source``, ``size``
    and whatever else it should carry.  Adds ``source_size``, ``target`` and
    ``copies``.  Null is a source like any other.  Rows of a source without any
    word get no copies.  Rows that repeat a key count each on its own.  The same
    rows and seed always give the same copies.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("source_rows"))
    sources = cut_lineage(sources, "sources")
    block_count = F.ceil(F.col("source_rows") / ROWS_PER_BLOCK)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    facts = (source_targets(sources.select("source", "source_size"), weights, share, most)
             .withColumnRenamed("source", "of")
             .join(sources.select("source", "source_rows"), F.col("source").eqNullSafe(F.col("of")))
             .select("of", "source_size", "target", rate.alias("rate"),
                     block_count.alias("blocks")))
    facts = cut_lineage(facts, "targets")

    def dealt(frame: DataFrame) -> DataFrame:
        return (frame.join(facts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks"))))

    starts = (dealt(rows.select("key", "source")).groupBy("source", "block")
              .agg(F.count(F.lit(1)).alias("block_rows")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = cut_lineage(starts.select(
        F.col("source").alias("of"), F.col("block").alias("of_block"),
        F.coalesce(F.sum("block_rows").over(before), F.lit(0)).alias("start")), "blocks")

    along = Window.partitionBy("source", "block").orderBy("size", F.xxhash64("key"), "key")
    placed = cut_lineage(
        dealt(rows).withColumn("place", F.row_number().over(along))
        .join(starts, F.col("source").eqNullSafe(F.col("of"))
              & (F.col("block") == F.col("of_block")))
        .withColumn("place", F.col("start") + F.col("place"))
        .drop("of", "of_block", "start", "blocks", "block"), "places")

    def copies(offset: Column) -> Column:
        crossed = (F.floor(F.col("place") * F.col("rate") + offset)
                   - F.floor((F.col("place") - 1) * F.col("rate") + offset))
        return F.least(crossed, F.ceil("rate")).cast("long")

    def drawn(number: Column | int) -> Column:
        first = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
        return (first + F.lit(number) / F.lit(float(OFFSETS))) % 1.0

    tried = placed.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(copies(drawn(n)) * F.col("size")).alias(f"taken_{n}") for n in range(OFFSETS)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{n}") - F.col("target")), drawn(n).alias("offset"))
        for n in range(OFFSETS)]))["offset"]
    offsets = cut_lineage(tried.select(F.col("source").alias("of"), nearest.alias("offset")),
                          "offsets")
    return (placed.join(offsets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", copies(F.col("offset"))).drop("of", "offset", "place", "rate"))


def mix_documents(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", **options) -> DataFrame:
    """The mix itself: the given documents, unchanged, each as often as planned.
    Options are those of :func:`plan_copies`.

    Only keys, sources and sizes are planned with; the texts are moved once, to
    their numbers of copies.  Rows that share a key and a source are taken equally
    often.  Null keys, sources and texts are allowed.
    """
    sizes = documents.groupBy(F.col(id_column).alias("key"), F.col(source_column).alias("source")).agg(
        F.sum(word_count(F.col(text_column))).alias("size"))
    plan = cut_lineage(plan_copies(cut_lineage(sizes, "sizes"), **options).where("copies > 0").select(
        F.col("key").alias("of_key"), F.col("source").alias("of_source"),
        F.sequence(F.lit(1), F.col("copies")).alias("copies")), "plan")
    found = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("key"),
                             F.col(source_column).alias("source")).join(
        plan.hint("shuffle_hash"), F.col("key").eqNullSafe(F.col("of_key"))
        & F.col("source").eqNullSafe(F.col("of_source")))
    return found.select("row", F.explode("copies").alias("copy")).select("row.*")
