"""Document quality by a regularised quadratic discriminant over text statistics.

Each class is a normal distribution of the transformed statistics with a covariance of its own,
shrunk towards the classes' mean variances. A document's score comes from the difference of the two
log-densities, whose Mahalanobis distances use the classes' stored Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir, ship_package
from tillroll.sources.tables import read_table

CAPITALS, LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ENDS, SYMBOLS = b".?!", b"!#$%&*+/<=>@[\\]^_`{|}~"
#: What ``measure`` returns, in order.
STATISTICS = ("capitals per letter", "symbols per word", "sentence ends per word", "words equal to the one before")


def measure(text: str | None) -> np.ndarray:
    """The square roots of the shares in ``STATISTICS``. Null counts as empty; shares of nothing are 0."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    of = lambda group: int(counts[list(group)].sum())
    words = raw.split()
    n = max(len(words), 1)
    return np.sqrt([of(CAPITALS) / max(of(LETTERS), 1), of(SYMBOLS) / n, of(ENDS) / n,
                    sum(map(eq, words, words[1:])) / n])


def text_statistics(text_column: str) -> Column:
    """The statistics of a text column, as an array."""
    return F.pandas_udf(lambda texts: pd.Series([measure(t) for t in texts]), "array<double>")(text_column)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        with np.errstate(invalid="ignore"):
            log = [w - ((rows - m) @ f.T * ((rows - m) @ f.T)).sum(axis=1) / 2
                   for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))

    def score(self, statistics: str) -> Column:
        """The probability of class 1 from a column of ``text_statistics``."""
        score = F.pandas_udf(lambda s: pd.Series(self.probability(np.stack(s.to_numpy()))), "double")
        return score(statistics)


def fit(rows: DataFrame, statistics: str, label: str, shrinkage: float = 0.05, floor: float = 1e-4) -> Discriminant:
    """Fit the classes to all ``rows`` by one aggregation of sums and products.

    ``label`` is 0 or 1; rows with any other label or none are ignored. Each covariance is mixed with
    the classes' mean variances (``shrinkage`` of them) and gets ``floor`` added to its variances. A class
    without rows is never likelier than the other; without any rows every score is 0.5.
    """
    size = len(STATISTICS)
    x = [F.col(statistics)[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = {r[0]: r[1:] for r in rows.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()}
    counts, means, covariances = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for k, (n, *values) in sums.items():
        counts[k], means[k] = n, np.array(values[:size]) / n
        for (i, j), total in zip(pairs, values[size:]):
            covariances[k, i, j] = covariances[k, j, i] = total / n - means[k, i] * means[k, j]
    common = np.diag(np.einsum("kii->i", covariances) / 2)
    shrunk = (1 - shrinkage) * covariances + shrinkage * common + floor * np.eye(size)
    factors = np.linalg.inv(np.linalg.cholesky(shrunk))
    with np.errstate(divide="ignore"):
        weights = np.log(counts if counts.any() else np.ones(2)) + np.log(np.einsum("kii->ki", factors)).sum(axis=1)
    return Discriminant(means, factors, weights)


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether the checksum of an id falls into the part that is kept from learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def fit_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit ``quality`` of ``labels`` to (doc_id, statistics) rows, leaving out the held-out third."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return fit(measured.filter(~held_out("doc_id", 3, 1)).join(known, "doc_id"), "statistics", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every whole text of ``documents``, learnt from ``labels``.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on). Only the text counts.
    """
    shared_dir(spark)
    ship_package(spark)
    measured = read_table(spark, data_dir, "documents").select(
        "doc_id", text_statistics("text").alias("statistics")).checkpoint()
    model = fit_quality(measured, read_table(spark, data_dir, "labels"))
    return measured.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), model.score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
