"""A quality score by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed document statistics. Its
covariance is shrunk towards the pooled one and towards a diagonal, so that a
small class cannot make it singular. The score compares the two log densities,
from Mahalanobis distances through Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.doc_stats import SHARES, STATISTICS, labelled_statistics, text_statistics
from strata.llm.tables import documents

# Labelled documents used for fitting at most.
TRAINING_ROWS = 20_000
_FEATURES = [STATISTICS.index(name) for name in SHARES]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means and inverse Cholesky factors over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, with the classes' log shares."""
        rows = (features - self.centre) / self.scale
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.whitening, self.offsets)]
        return density[1] - density[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of class 1, from the calibrated margin."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -500, 500)))


def transformed(statistics: np.ndarray) -> np.ndarray:
    """Shares are skewed towards 0; their square roots are closer to normal."""
    return np.sqrt(np.maximum(statistics[:, _FEATURES], 0))


def fit_discriminant(features: np.ndarray, labels: np.ndarray, pooled: float = 0.1, diagonal: float = 0.05) -> QuadraticDiscriminant:
    """Fit on 0/1 labels; ``pooled`` and ``diagonal`` are the weights of the shrinkage targets."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    rows = (features - centre) / scale
    classes = [rows[labels == label] for label in (0, 1)]
    means = np.stack([own.mean(axis=0) for own in classes])
    spreads = [np.cov(own.T, bias=True) if len(own) > 1 else np.eye(rows.shape[1]) for own in classes]
    shared = sum(len(own) * spread for own, spread in zip(classes, spreads)) / len(rows)
    whitening, offsets = [], []
    for own, spread in zip(classes, spreads):
        spread = (1 - pooled) * spread + pooled * shared
        spread = (1 - diagonal) * spread + diagonal * np.eye(len(spread)) * np.trace(spread) / len(spread)
        lower = np.linalg.cholesky(spread)
        whitening.append(np.linalg.inv(lower))
        offsets.append(np.log(len(own) / len(rows)) - np.log(np.diag(lower)).sum())
    plain = QuadraticDiscriminant(centre, scale, means, np.stack(whitening), np.array(offsets), 1.0, 0.0)
    slope, shift = calibrate(plain.margin(features), labels)
    return QuadraticDiscriminant(centre, scale, means, plain.whitening, plain.offsets, slope, shift)


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that make margins log-odds, by Newton's method on smoothed labels.

    Densities of many correlated statistics overstate their certainty.
    """
    spread = margins.std() + 1e-9
    inputs = np.stack([margins / spread, np.ones(len(margins))], axis=1)
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    weights = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        change = np.linalg.solve(curve, inputs.T @ (target - chance) - 1e-3 * weights)
        weights += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return float(max(weights[0], 0.0) / spread), float(weights[1])


def score_quality(docs: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the document is good.

    NULL and empty texts are scored as texts without words. Without a model, as when
    the labels show only one kind, every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = text_statistics(batch.column("text"))
            scores = model.score(transformed(statistics)) if model else np.full(len(statistics), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    statistics, good = labelled_statistics(docs, labels, "quality", TRAINING_ROWS)
    model = fit_discriminant(transformed(statistics), good) if len(set(good.tolist())) == 2 else None
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
