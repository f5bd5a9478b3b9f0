"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class has a normal density whose covariance is shrunk towards the pooled one and the diagonal.
A document's score is the calibrated difference of the two log densities, each a Mahalanobis
distance computed with the cached Cholesky factor of the class covariance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import id_fold, kept_where, labelled_sample, measured, table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
#: A document is of good quality from this score on.
THRESHOLD = 0.7
#: Weights of the pooled covariance and of its diagonal in a class covariance.
POOLED, DIAGONAL = 0.1, 0.05

STATISTICS = (
    "words", "word length", "upper-case letters", "symbols", "separators", "digits", "exclamation marks",
    "sentence ends", "distinct words", "repeats of the word before", "words a line", "non-letters",
)


def statistics(texts: list[str]) -> np.ndarray:
    """A row of transformed statistics for each text: counts as logarithms, shares as square roots."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(rows, texts, strict=True):
        words = text.split()
        n, chars = len(words), len(text)
        if not n:
            continue
        raw = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        ascii_counts = np.bincount(raw[raw < 128], minlength=128)
        count = lambda symbols: int(ascii_counts[[ord(s) for s in symbols]].sum())
        letters = chars - int(ascii_counts[:65].sum()) - count("[\\]^_`{|}~")
        upper = int(ascii_counts[65:91].sum()) + int(((raw >= 192) & (raw < 223)).sum())
        row[:] = (
            np.log1p(n), np.log1p(letters / n), np.sqrt(upper / max(letters, 1)), np.sqrt(count("#*$%&<>=~^_{}\\@+") / chars),
            np.sqrt(text.count("|") / n), np.sqrt(int(ascii_counts[48:58].sum()) / chars), np.sqrt(count("!?") / n),
            np.sqrt(count(".") / n), np.log(len(set(words)) / n) / np.log(n + 1.0),
            np.sqrt(sum(map(str.__eq__, words, words[1:])) / n), np.log1p(n / (text.count("\n") + 1)),
            np.sqrt(1 - min(letters, chars) / chars),
        )
    return rows


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of both classes, and the calibration."""

    means: np.ndarray
    whiten: np.ndarray
    log_scale: np.ndarray
    slope: float
    offset: float

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log density under label 1 less that under label 0, per statistic."""
        density = [
            -0.5 * (((rows - mean) @ whiten.T) ** 2).sum(axis=1) - log_scale
            for mean, whiten, log_scale in zip(self.means, self.whiten, self.log_scale, strict=True)
        ]
        return (density[1] - density[0]) / rows.shape[1]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(statistics(texts)) + self.offset, -40, 40)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Discriminant:
    """The discriminant of labelled statistics. Where a label has under two rows, all texts score the
    share of label 1, or 1 if nothing is labelled."""
    size = rows.shape[1]
    if min((labels == 0).sum(), (labels == 1).sum()) < 2:
        share = np.clip(labels.mean() if len(labels) else 1.0, 1e-6, 1 - 1e-6)
        still = np.zeros((2, size, size))
        return Discriminant(np.zeros((2, size)), still, np.zeros(2), 0.0, float(np.log(share / (1 - share))))
    groups = [rows[labels == k] for k in (0, 1)]
    covariances = [np.cov(g.T) for g in groups]
    pooled = sum(c * len(g) for c, g in zip(covariances, groups, strict=True)) / len(rows)
    floor = np.diag(np.diag(pooled)) + 1e-4 * np.eye(size)
    factors = [np.linalg.cholesky((1 - POOLED - DIAGONAL) * c + POOLED * pooled + DIAGONAL * floor + 1e-6 * np.eye(size)) for c in covariances]
    model = Discriminant(
        np.array([g.mean(axis=0) for g in groups]), np.array([np.linalg.inv(f) for f in factors]),
        np.array([np.log(np.diag(f)).sum() for f in factors]), 1.0, 0.0,
    )
    slope, offset = calibrate(np.clip(model.difference(rows), -50, 50), labels)
    return Discriminant(model.means, model.whiten, model.log_scale, slope, offset)


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from values to labels, by penalised Newton steps."""
    x, beta = np.column_stack([values, np.ones(len(values))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (labels - p) - 1e-2 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def train(documents: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""
    sample = labelled_sample(documents, labels, "quality", SAMPLE_ROWS, FOLDS, HELD_OUT)
    found = measured(sample, lambda texts: {"row": list(statistics(texts))}, "row array<double>").orderBy("doc_id").collect()
    return fit(np.array([r["row"] for r in found]).reshape(-1, len(STATISTICS)), np.array([r["label"] for r in found]))


def score_documents(documents: DataFrame, model: Discriminant) -> DataFrame:
    """``documents`` with ``score`` in place of ``text``; a null text counts as empty."""
    return measured(documents, lambda texts: {"score": model.score(texts)}, "score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, with the label it predicts."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(documents, train(documents, table(spark, folder, "labels"))).select(
        "doc_id", (id_fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score below the threshold."""
    model = train(documents, labels)
    return kept_where(documents, lambda texts: model.score(texts) >= THRESHOLD)
