"""Multinomial logistic regression, fitted with Spark ML and stored as NumPy arrays."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from threading import Thread
from typing import Self

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.errors import InvalidInputError
from newsloom.functions.literals import literal, lookup
from newsloom.functions.scores import argmax
from newsloom.models.features import TermMatrix
from newsloom.models.storage import FittedModel
from newsloom.plans.sizing import collect_small, create_local_frame
from newsloom.plans.staging import cached

logger = logging.getLogger(__name__)

# Every solver iteration is a Spark job. Below this range of rows per task, scheduling overhead dominates;
# above it, a task's cached block gets too large.
_MIN_TASK_EXAMPLES = 8_000
_MAX_TASK_EXAMPLES = 200_000
# Minimum feature variance, as a multiple of the penalty: roughly the inverse of the loss's curvature.
_CONDITIONING_PER_PENALTY = 30
_CONDITIONING_WEIGHT = 1e-12
# Convergence tolerance on the gradient, relative to the loss. Further iterations barely change the probabilities.
_TOLERANCE = 1e-6


def preload_solver(spark: SparkSession) -> None:
    """Load the solver's Breeze classes in the background; loading on demand idles the cluster for over a second."""
    Thread(
        target=spark._jvm.java.lang.Class.forName, args=["breeze.linalg.DenseVector$"]
    ).start()


def class_sizes(examples: DataFrame) -> dict[int, int]:
    """Count the examples per `label`, in label order. Raises `InvalidInputError` if there are none."""
    class_counts = dict(
        sorted(collect_small(examples.groupBy("label").count(), "classes"))
    )
    if not class_counts:
        raise InvalidInputError("There are no labelled examples to train on")
    return class_counts


def class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights: every class has the same total weight, and the mean per example is 1."""
    total = sum(class_counts.values())
    return {
        label: total / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def softmax_rows(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each row of logits."""
    exponentials = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exponentials / exponentials.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SoftmaxWeights(FittedModel):
    """A row of coefficients and an intercept for each label seen in training."""

    labels: Sequence[int]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, features: TermMatrix) -> np.ndarray:
        """Return each document's class probabilities, in the order of `labels`."""
        return softmax_rows(features.times(self.coefficients) + self.intercepts)

    def likeliest(self, probabilities: Column) -> Column:
        """Return the label with the highest probability, breaking ties by the lowest label."""
        return F.get(literal(list(self.labels), "array<int>"), argmax(probabilities))

    def decode(self, frame: DataFrame, probabilities: Column) -> DataFrame:
        """Add `probs` in the order of `labels`, the most probable label as `prediction`, and its `confidence`."""
        probs = F.col("probs")
        return frame.withColumn("probs", probabilities).withColumns(
            {"prediction": self.likeliest(probs), "confidence": F.array_max(probs)}
        )


def fit_softmax(
    examples: DataFrame,
    features: Column,
    n_features: int,
    class_counts: Mapping[int, int],
    *,
    penalty: float,
    balanced: bool,
    standardize: bool,
    max_iter: int,
) -> SoftmaxWeights:
    """Minimise the mean log loss plus `penalty` times half the sum of squared coefficients (L2 regularisation)."""
    labels = list(class_counts)
    if len(labels) == 1 or n_features == 0:
        priors = (
            np.ones(len(labels)) if balanced else np.array(list(class_counts.values()))
        )
        return SoftmaxWeights(
            labels, np.zeros((len(labels), n_features)), np.log(priors)
        )
    instances = examples.select(
        lookup(
            "label", {label: index for index, label in enumerate(labels)}, "double"
        ).alias("label"),
        (
            lookup("label", class_weights(class_counts), "double")
            if balanced
            else F.lit(1.0)
        ).alias("weight"),
        features.alias("features", metadata={"ml_attr": {"num_attrs": n_features}}),
    )
    solver = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=penalty,
        standardization=standardize,
    )
    solver.setMaxIter(max_iter).setTol(_TOLERANCE)
    n_examples = sum(class_counts.values())
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, n_examples / _MIN_TASK_EXAMPLES), n_examples / _MAX_TASK_EXAMPLES
    )

    def fit_weights(frame: DataFrame) -> SoftmaxWeights:
        model = solver.fit(frame.coalesce(math.ceil(n_tasks)))
        return SoftmaxWeights(
            labels, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )

    # The features are read up to three times. Cache them on disk to leave memory for the solver's own blocks.
    with cached(
        instances.repartition(math.ceil(n_tasks)), StorageLevel.DISK_ONLY
    ) as repartitioned:
        if standardize:
            return fit_weights(repartitioned)
        conditioning = _ConditioningExample.for_instances(repartitioned)
        weights = fit_weights(
            repartitioned.union(
                conditioning.row(examples.sparkSession, penalty * n_examples)
            )
        )
        if conditioning.is_idle(weights):
            return weights
        logger.warning(
            "The classes are too alike for the quick fit to be exact; fitting again without it"
        )
        return fit_weights(repartitioned)


@dataclass(frozen=True)
class _ConditioningExample:
    """A synthetic example that makes the solver converge several times faster without changing the optimum.

    Spark ML always divides features by their standard deviation internally, which makes an unstandardised
    penalty on rare features extremely steep. A row with very large values and near-zero weight puts a lower
    bound on every standard deviation. Its signs are aligned with one class, so the model classifies it
    correctly with full confidence and it contributes nothing to the loss or the gradient.
    """

    label: int
    signs: np.ndarray

    @classmethod
    def for_instances(cls, instances: DataFrame) -> Self:
        by_class = instances.groupBy("label").agg(Summarizer.mean(F.col("features")))
        means = np.array(
            [mean.toArray() for _, mean in sorted(collect_small(by_class, "classes"))]
        )
        contrasts = means - means.mean(axis=0)
        label = int(np.abs(contrasts).sum(axis=1).argmax())
        return cls(label, np.where(contrasts[label] > 0, 1, -1))

    def row(self, spark: SparkSession, total_penalty: float) -> DataFrame:
        magnitude = math.sqrt(
            _CONDITIONING_PER_PENALTY * total_penalty / _CONDITIONING_WEIGHT
        )
        rows = [
            (float(self.label), _CONDITIONING_WEIGHT, (magnitude * self.signs).tolist())
        ]
        frame = create_local_frame(
            spark, rows, "label double, weight double, features array<double>"
        )
        return frame.withColumn("features", array_to_vector(F.col("features")))

    def is_idle(self, weights: SoftmaxWeights) -> bool:
        """Return whether the example is classified correctly by a clear margin, and so did not affect the fit."""
        scores = weights.coefficients @ self.signs
        margin = scores[self.label] - np.delete(scores, self.label).max()
        return margin > 0.01 * np.abs(weights.coefficients[self.label]).sum()
