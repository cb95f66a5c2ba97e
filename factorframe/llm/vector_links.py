"""Near-duplicate vectors by random hyperplanes.

The signs of a vector's products with some random hyperplanes are its bucket in
a table; vectors at a small angle agree in all of them with a known chance.
Enough tables are used to find a pair at the threshold with the wanted
probability.  Members of a bucket are compared by exact cosine, and connected
components join what is linked.  Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.groups import Forest, compare_part, connected_components, split_groups
from factorframe.session import cut_lineage

BUCKET_ROWS = 512
BLOCK_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def table_shape(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per table, so that a bucket of unrelated vectors has about
    ``BUCKET_ROWS``, and tables, so that a pair at the threshold is found with
    probability ``recall``."""
    bits = max(1, round(math.log2(max(2.0, rows / BUCKET_ROWS))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log1p(-together)))


def vector_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column whose arrays are equally long."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _bucketed(classes: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for vector in batch["vector"]:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                size = len(values)
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(
                        size=(size, bits * tables))
                signs = (values @ planes[size] > 0).reshape(tables, bits)
                codes.append(signs @ (1 << np.arange(bits)))
            yield batch.append_column("codes", pa.array(codes, pa.list_(pa.int64())))

    return classes.mapInArrow(run, classes.withColumn("codes", F.array(F.lit(0).cast("long"))).schema)


def link_vectors(vectors: DataFrame, *, threshold: float = 0.9, recall: float = 0.998,
                 seed: int = 0) -> DataFrame:
    """Links between rows of ``vec_id`` and ``vector`` with a cosine of at least
    ``threshold``.

    Adds ``n_links``, the number of other rows linked directly, ``component_id``,
    the smallest ``vec_id`` that links lead to, and ``kept``, whether that is the
    row's own.  Only true links count; one exactly at the threshold is found with
    probability ``recall``, closer ones more surely.  Null and zero vectors, those
    with a null or non-finite component, and vectors of different length link
    with nothing.  Every repeated row counts as a vector of its own.
    """
    vectors = vectors.select("vec_id", "vector")
    sound = vectors.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    classes = cut_lineage(sound.groupBy("vector").agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    bits, tables = table_shape(classes.count(), threshold, recall)
    coded = cut_lineage(_bucketed(classes, bits, tables, seed), "coded")
    members = (coded.select("*", F.posexplode("codes").alias("table", "code"))
               .withColumn("bucket", F.xxhash64("table", "code", F.size("vector"))).drop("code"))

    def compare(part: pa.Table) -> pa.Table:
        matrix = vector_matrix(part["vector"])
        # Powers of two scale exactly and keep squares of any float in range.
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
        norms = np.sqrt((matrix * matrix).sum(axis=1))
        codes = vector_matrix(part["codes"])
        table = part["table"][0].as_py()
        copies, ids = part["copies"].to_numpy(), part["class_id"].to_numpy()
        links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))

        def linked(start: int, end: int) -> np.ndarray:
            products = matrix[start:end] @ matrix.T
            return products >= threshold * norms[start:end, None] * norms[None, :]

        for start, found in compare_part(len(ids), part["inner"][0].as_py(),
                                         part["side"].to_numpy(), linked):
            forest.join(start, found)
            left, right = np.nonzero(found)
            before = (codes[start + left, :table] == codes[right, :table]).any(axis=1)
            links[start:start + len(found)] += np.bincount(
                left[~before], weights=copies[right[~before]], minlength=len(found)).astype(np.int64)
        return pa.table({"class_id": ids, "links": links, "root": ids[forest.roots()]})

    compared = cut_lineage(
        split_groups(members, "bucket", "class_id", BLOCK_ROWS)
        .select("part", "inner", "side", "table", "class_id", "copies", "vector", "codes")
        .groupBy("part").applyInArrow(compare, "class_id long, links long, root long")
        .where("links > 0 or root != class_id"), "compared")
    counted = compared.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(compared, "class_id", "root")
    found = (classes.where("copies > 1").select("vector", "class_id", "copies"))
    return (vectors.join(found, "vector", "left")
            .withColumn("class_id", F.coalesce("class_id", "vec_id"))
            .join(counted, "class_id", "left")
            .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
                    .alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
