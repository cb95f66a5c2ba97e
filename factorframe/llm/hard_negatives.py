"""Hard negatives: rows of another label that score high, but not too high.

Vectors are turned by a random rotation and stored as one bit per component, with
the vector's alignment with that code.  What the code leaves is coded after
another rotation, a few times over, and the length of the last remainder is stored.  For an
anchor, bit counts over the planes of its quantized components give the codes'
share of an inner product.  The remainder's share is bounded by the Cauchy-Schwarz
inequality, and quantization by its known error.  So each score has an interval
that certainly holds it.  Only rows whose interval can matter are scored, in whole
numbers.

Rows are searched in shards, with the anchors in batches; nothing larger than a
shard and a batch is in memory at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.llm.batches import prepare_session
from factorframe.llm.vector_links import vector_matrix
from factorframe.session import cut_lineage

SHARD_ROWS = 8192
ANCHORS_AT_ONCE = 2048
ROUNDS = 6  # codes of a vector, each of what the codes before it leave
PLANES = 12  # bits of an anchor's quantized component
SLACK = 1e-9  # relative, above the rounding errors of double precision


@lru_cache(maxsize=ROUNDS)
def rotation(size: int, turn: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng([turn, size]).normal(size=(size, size)))[0]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(np.uint64)


class Codes:
    """Stored codes of a shard's vectors: ``words`` (by vector and round), ``aligned``
    (the same) and ``beside``."""

    def __init__(self, words: np.ndarray, aligned: np.ndarray, beside: np.ndarray, size: int):
        self.words, self.aligned, self.beside, self.size = words, aligned, beside, size
        self.ones = np.bitwise_count(words).sum(axis=2, dtype=np.int64)

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        left, size, words, aligned = vectors, vectors.shape[1], [], []
        for turn in range(ROUNDS):
            left = left @ rotation(size, turn)
            words.append(pack_bits(left > 0))
            aligned.append(np.abs(left).mean(axis=1))
            left = left - np.where(left > 0, 1, -1) * aligned[-1][:, None]
        return cls(np.stack(words, axis=1), np.stack(aligned, axis=1),
                   np.sqrt((left ** 2).sum(axis=1)), size)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of every vector with an anchor."""
        length = np.sqrt(anchor @ anchor)
        middle = np.zeros(len(self.words))
        reach = self.beside * length + SLACK * (1 + length * (
            self.beside + self.aligned.sum(axis=1) * np.sqrt(self.size)))
        for turn in range(ROUNDS):
            anchor = anchor @ rotation(self.size, turn)
            least, step = anchor.min(), np.ptp(anchor) / ((1 << PLANES) - 1) or 1.0
            levels = np.rint((anchor - least) / step).astype(np.int64)
            planes = pack_bits((levels[None, :] >> np.arange(PLANES)[:, None] & 1).astype(bool))
            marked = np.zeros(len(self.words), np.int64)
            for place, plane in enumerate(planes):
                marked += np.bitwise_count(self.words[:, turn] & plane).sum(axis=1, dtype=np.int64) << place
            along = least * (2 * self.ones[:, turn] - self.size) + step * (2 * marked - levels.sum())
            middle += self.aligned[:, turn] * along
            reach += self.aligned[:, turn] * np.abs(anchor - least - step * levels).sum()
        return middle - reach, middle + reach


def encode(rows: DataFrame) -> DataFrame:
    """Store the code of every ``vector``: ``code``, ``aligned`` and ``beside``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(vector) for vector in batch["vector"]], np.int64)
            for length in np.unique(lengths):
                part = pa.Table.from_batches([batch.filter(pa.array(lengths == length))])
                codes = Codes.of(vector_matrix(part["vector"]))
                for name, values in (("code", [row.tobytes() for row in codes.words]),
                                     ("aligned", list(codes.aligned)), ("beside", codes.beside)):
                    part = part.append_column(name, pa.array(values))
                yield from part.combine_chunks().to_batches()

    empty = rows.withColumns({"code": F.lit(b""), "aligned": F.array(F.lit(0.0)), "beside": F.lit(0.0)})
    return rows.mapInArrow(run, empty.schema)


def first_by_score(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; ties go to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def largest(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value; with fewer values, nothing is too small."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


class Shard:
    """Rows of a shard, seen from one anchor at a time."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = vector_matrix(rows["vector"]).astype(np.int64)
        size = self.vectors.shape[1]
        words = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), ROUNDS, -1)
        self.codes = Codes(words, vector_matrix(rows["aligned"]), rows["beside"].to_numpy(), size)

    def look_from(self, anchor: dict) -> None:
        self.anchor = np.array(anchor["vector"], np.int64)
        self.low, self.high = self.codes.bounds(self.anchor)

    def scores(self, at: np.ndarray) -> np.ndarray:
        return self.vectors[at] @ self.anchor


def _positives(shard: Shard, anchor: dict, k: int):
    alike = np.flatnonzero((shard.labels == anchor["label"]) & (shard.ids != anchor["id"]))
    at = alike[shard.high[alike] >= largest(shard.low[alike], k)]
    scores = shard.scores(at)
    first = first_by_score(scores, shard.ids[at], k)
    yield None, shard.ids[at][first], scores[first]


def _negatives(shard: Shard, anchor: dict, k: int, least: int, most: int):
    """``least`` and ``most`` are percentages of the positive's score."""
    other = np.flatnonzero(shard.labels != anchor["label"])
    low, high = 100 * shard.low[other], 100 * shard.high[other]
    wanted = []
    for positive in anchor["positives"]:
        floor, ceiling = least * positive["score"], most * positive["score"]
        sure = low[(low >= floor) & (high <= ceiling)]
        wanted.append((high >= max(floor, largest(sure, k))) & (low <= ceiling))
    at = other[np.any(wanted, axis=0)] if wanted else other[:0]
    scores = shard.scores(at)
    for positive in anchor["positives"]:
        fits = np.flatnonzero((100 * scores >= least * positive["score"])
                              & (100 * scores <= most * positive["score"]))
        first = fits[first_by_score(scores[fits], shard.ids[at][fits], k)]
        yield positive["id"], shard.ids[at][first], scores[first]


def _search(coded: DataFrame, anchors: DataFrame, shards: int, batches: int,
            find: Callable) -> DataFrame:
    """Show every anchor to every shard; ``find`` yields what it needs from there."""
    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "positive_id": [], "vec_id": [], "score": []}
        if len(rows) and len(asked):
            shard = Shard(rows)
            for anchor in asked.to_pylist():
                shard.look_from(anchor)
                for positive, ids, scores in find(shard, anchor):
                    for name, values in zip(out, ([anchor["id"]] * len(ids), [positive] * len(ids), ids, scores)):
                        out[name].extend(values)
        return pa.table(out, schema=pa.schema({name: pa.int64() for name in out}))

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    place = ["length", "shard", "batch"]
    rows = coded.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn(
        "batch", numbers(batches))
    asked = anchors.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")).withColumn(
        "shard", numbers(shards))
    return rows.groupBy(*place).cogroup(asked.groupBy(*place)).applyInArrow(
        search, "anchor_id long, positive_id long, vec_id long, score long")


def mine_negatives(rows: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for each of an anchor's positives.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers;
    ``anchors`` are some of these rows.  An anchor's positives are the first other
    rows of its label, by inner product with it.  For each of them the first rows of
    other labels are returned whose score is from ``least`` to ``most`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.  Equal scores are ordered by ``vec_id``.

    Rows with a null label, vector or component take no part, and vectors only meet
    others of their length.  A positive with a negative score has no negatives.  Rows
    with an anchor's ``vec_id`` are never its positives.  Scores must stay below 2**53.
    """
    prepare_session(rows.sparkSession)

    def sound(table: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
        return table.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & whole).select(
            F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
            F.col("vector").cast("array<long>").alias("vector"), F.size("vector").alias("length"))

    coded = cut_lineage(encode(sound(rows)), "codes")
    anchors = cut_lineage(sound(anchors), "anchors")
    shards = max(1, -(-coded.count() // SHARD_ROWS))
    batches = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))

    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "vec_id")
    found = cut_lineage(
        _search(coded, anchors, shards, batches, lambda s, a: _positives(s, a, positives))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives), "positives")
    known = found.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("id"), "score")).alias("positives"))
    anchors = cut_lineage(anchors.join(known, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    mined = (_search(coded, anchors, shards, batches, lambda s, a: _negatives(s, a, negatives, least, most))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives))
    scores = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
