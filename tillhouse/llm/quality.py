"""Document quality classification by regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over text features. Spark aggregates the means and covariances
of all labelled rows. The covariances are shrunk towards their pooled estimate and the diagonal
(Friedman, 1989) and factorised once, so scoring costs two small matrix products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.columns import column, to_valid_text
from tillhouse.llm.text_statistics import FEATURE_NAMES, statistics_of
from tillhouse.operators.joins import fits_broadcast

QUALITY_THRESHOLD = 0.5

# Keeps the covariance matrix invertible when a feature is constant across the labelled rows.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class ClassMoments:
    rows: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant that depends only on the number of features."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good document, plus class densities if both classes had training data."""

    prior_log_odds: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    @classmethod
    def of(
        cls,
        poor: ClassMoments | None,
        good: ClassMoments | None,
        pooling: float,
        shrinkage: float,
    ) -> QualityModel:
        class_counts = [moments.rows if moments else 0 for moments in (poor, good)]
        prior = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        if not (poor and good):
            return cls(prior)
        pooled_cov = np.average(
            [poor.covariance, good.covariance], axis=0, weights=class_counts
        )

        def fit_gaussian(moments: ClassMoments) -> Gaussian:
            blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
            diagonal = np.diag(shrinkage * np.diag(blended_cov) + _VARIANCE_FLOOR)
            return Gaussian.of(moments.mean, (1 - shrinkage) * blended_cov + diagonal)

        return cls(prior, fit_gaussian(poor), fit_gaussian(good))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each feature vector."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.poor and self.good:
            log_odds += self.good.log_density(features) - self.poor.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the classifier on all documents labelled 1 (good) or 0 (poor) in ``labels``.

    Other labels, null ids and ids with conflicting labels are ignored. If either class is empty,
    the model scores every text with the smoothed prior, which is 0.5 when there are no labels.
    """
    raw_labels = labels.select(
        column(id_column), column(label_column).cast("int")
    ).toDF("id", "label")
    valid_labels = (
        raw_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    texts = docs.select(column(id_column), to_valid_text(text_column)).toDF(
        "id", "text"
    )
    features_udf = make_batch_udf(docs.sparkSession, statistics_of, "array<double>")
    feature_vector = features_udf(F.col("text")).alias("point")
    # Neither branch shuffles text. The broadcast join also skips feature extraction for
    # unlabelled documents.
    if fits_broadcast(raw_labels):
        training_df = texts.join(F.broadcast(valid_labels), "id").select(
            "label", feature_vector
        )
    else:
        training_df = texts.select("id", feature_vector).join(valid_labels, "id")

    features = [F.col("point")[i] for i in range(len(FEATURE_NAMES))]
    upper_indices = np.triu_indices(len(features))
    class_stats = training_df.groupBy("label").agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(
            *(F.covar_pop(features[i], features[j]) for i, j in zip(*upper_indices))
        ),
    )
    moments = {}
    for label, num_rows, mean, covariances in class_stats.collect():
        covariance = np.zeros((len(features), len(features)))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        moments[label] = ClassMoments(num_rows, np.array(mean), covariance)
    return QualityModel.of(moments.get(0), moments.get(1), pooling, shrinkage)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a ``score`` from 0 to 1. Null text is scored as empty."""
    keep_columns = [column(name) for name in keep if name.lower() != "score"]
    return docs.select(
        *keep_columns, _score(docs.sparkSession, model, text_column).alias("score")
    )


def drop_low_quality_documents(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged and without a shuffle."""
    return docs.where(_score(docs.sparkSession, model, text_column) >= threshold)


def _score(spark: SparkSession, model: QualityModel, text_column: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        features = (
            statistics_of(texts).flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
        )
        return pa.array(model.probability(features))

    return make_batch_udf(spark, score_batch, "double")(to_valid_text(text_column))
