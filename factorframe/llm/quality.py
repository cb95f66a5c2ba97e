"""Quality scores from document statistics by approximate kernel regression.

Each text is reduced to a few statistics.  Random Fourier features turn them
into a space where a linear model approximates a Gaussian kernel; the normal
equations of a ridge regression on the quality labels are summed over the
partitions and solved once.  Scores of labelled texts come from models that have
not seen them, and an isotonic fit to the labels turns scores into chances.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import keep_rows, values

FOLDS = 5
SCORE_STEPS = 1000  # labelled scores are summed in steps of 1/1000 before the isotonic fit


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


BYTE_CLASSES = np.array([
    _bytes_of(string.ascii_lowercase), _bytes_of(string.ascii_uppercase), _bytes_of(string.digits),
    _bytes_of(" "), _bytes_of("\n"), _bytes_of(".,"), _bytes_of("!?;:'\"()-"),
    _bytes_of("#$%&*+/<=>@[\\]^_`{|}~"), np.arange(256) >= 128], float)


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of the whole text; null counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    size, count = max(1, len(data)), max(1, len(words))
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = histogram[histogram > 0] / size
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    common = Counter(words).most_common(1)[0][1] if words else 0
    ends = np.bincount(np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8), minlength=256)
    return np.concatenate([
        np.sqrt(BYTE_CLASSES @ histogram / size),
        BYTE_CLASSES[[0, 1, 2, 5, 6, 7, 8]] @ ends / count,
        [np.log1p(len(words)), np.log1p(len(lines)), -(shares * np.log(shares)).sum(),
         lengths.mean(), lengths.std(), np.log(len(set(words)) + 1) / np.log(count + 1),
         common / count, len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))]])


STATISTICS = len(text_statistics(""))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``statistics`` of each row's ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text) for text in values(batch.column(1))]
            flat = pa.array(np.concatenate(rows) if rows else np.zeros(0))
            at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(at, flat)],
                                             names=["doc_id", "statistics"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, statistics array<double>"))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column of statistics."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


@dataclass
class FourierFeatures:
    """Random cosine features of standardised statistics."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, center: np.ndarray, scale: np.ndarray, count: int, width: float,
             seed: int) -> FourierFeatures:
        random = np.random.default_rng(seed)
        return cls(center, scale, random.normal(size=(len(center), count)) / width,
                   random.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.center) / self.scale, -5, 5)
        waves = np.cos(standard @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray, rows: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of mean ``labels`` (each of so many ``rows``) to
    ascending ``scores``: the mean score and the value of every level."""
    levels: list[list[float]] = []
    for score, label, weight in zip(scores, labels, rows):
        levels.append([score * weight, label * weight, weight])
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            last = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], last)]
    found = np.array(levels).reshape(-1, 3)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


@dataclass
class QualityModel:
    """Ridge weights on Fourier features and the calibration of their scores."""

    features: FourierFeatures | None
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        if self.features is None:
            return np.ones(len(statistics))
        raw = self.features(statistics) @ self.weights
        return np.clip(np.interp(raw, self.steps, self.chances), 0.0, 1.0)


def fit_quality_model(measured: DataFrame, labels: DataFrame, *, count: int = 256,
                      width: float = 6.0, penalty: float = 1.0, seed: int = 0) -> QualityModel:
    """Fit to ``measured`` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in
    ``labels``.

    All labelled rows take part; null labels do not.  What reaches the driver is
    sums whose size depends on ``count``, the number of Fourier features, and on
    the steps of the calibration.  Without labelled rows every text scores 1, so
    that a filter which has learned nothing keeps everything.
    """
    labelled = (labels.where("quality is not null and doc_id is not null")
                .select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("quality"))
                .join(measured.select("doc_id", "statistics"), "doc_id")
                .select("statistics", "quality",
                        F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")))
    summary = labelled.agg(F.count(F.lit(1)).alias("n"), *[
        f(F.element_at("statistics", i + 1)).alias(f"{f.__name__}{i}")
        for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
    if not summary.n:
        return QualityModel(None, *[np.zeros(0)] * 3)
    center = np.array([summary[f"avg{i}"] for i in range(STATISTICS)])
    scale = np.array([summary[f"stddev_pop{i}"] for i in range(STATISTICS)])
    features = FourierFeatures.draw(center, np.where(scale > 1e-9, scale, 1.0), count, width, seed)
    size = count + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            x, y = features(as_matrix(batch.column(0))), batch.column(1).to_numpy()
            fold = batch.column(2).to_numpy()
            for k in range(FOLDS):
                rows = x[fold == k]
                total[k] += rows.T @ np.column_stack([rows, y[fold == k]])
        yield packed(total)

    def packed(total: np.ndarray) -> pa.RecordBatch:
        used = [k for k in range(FOLDS) if total[k].any()]
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([total[k].tobytes() for k in used], pa.binary())],
            names=["fold", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            for fold, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[fold] += np.frombuffer(part.as_buffer()).reshape(size, size + 1)
        yield packed(total)

    summed = (labelled.mapInArrow(sums, "fold int, sums binary").repartition(FOLDS, "fold")
              .mapInArrow(merge, "fold int, sums binary"))
    totals = np.zeros((FOLDS, size, size + 1))
    for row in summed.collect():
        totals[row.fold] += np.frombuffer(row.sums).reshape(size, size + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        ridge = penalty * np.eye(size)
        ridge[-1, -1] = 1e-6  # the constant is not held back
        return np.linalg.solve(total[:, :-1] + ridge, total[:, -1])

    everything = totals.sum(axis=0)
    unseen = np.array([solve(everything - total) for total in totals])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = features(as_matrix(batch.column(0))), batch.column(2).to_numpy()
            step = np.rint(np.clip((x * unseen[fold]).sum(axis=1), -1, 2) * SCORE_STEPS)
            yield pa.RecordBatch.from_arrays([pa.array(step.astype(np.int32)), batch.column(1)],
                                             names=["step", "quality"])

    steps = (labelled.mapInArrow(score, "step int, quality double").groupBy("step")
             .agg(F.avg("quality").alias("quality"), F.count(F.lit(1)).alias("rows"))
             .orderBy("step").collect())
    fitted = isotonic(np.array([r.step for r in steps]) / SCORE_STEPS,
                      np.array([r.quality for r in steps]), np.array([r.rows for r in steps], float))
    return QualityModel(features, solve(everything), *fitted)


def score_quality(measured: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value(as_matrix(batch.column(1))))],
                names=["doc_id", "score"])

    return (measured.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """The documents whose ``text`` scores ``threshold`` or more, unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return keep_rows(documents, lambda text: bool(
        shared.value(text_statistics(text)[None, :])[0] >= threshold))
