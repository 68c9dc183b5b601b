"""A linear topic classifier on stored embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrow import lists_to_matrix, matrix_to_lists
from newsloom.models.linear import (
    SoftmaxWeights,
    class_sizes,
    fit_softmax,
    softmax_rows,
)
from newsloom.models.storage import FittedModel
from newsloom.operators.evaluation import weighted_metrics
from newsloom.plans.staging import run_fits

EMBEDDING_SIZE = 32
PENALTIES = (0.1, 0.01, 0.001)


@dataclass(frozen=True)
class EmbeddingHead(FittedModel):
    """A softmax classification head for embeddings."""

    weights: SoftmaxWeights
    penalty: float

    def predict(self, frame: DataFrame) -> DataFrame:
        """Add `probs`, `prediction` and `confidence` to rows with a complete `embedding`."""
        coefficients = self.weights.coefficients
        intercepts = self.weights.intercepts

        @F.arrow_udf("array<double>")
        def class_probabilities(embeddings: pa.Array) -> pa.Array:
            matrix = lists_to_matrix(embeddings, coefficients.shape[1])
            return matrix_to_lists(softmax_rows(matrix @ coefficients.T + intercepts))

        return self.weights.decode(frame, class_probabilities("embedding"))


def train_head(
    train: DataFrame,
    validation: DataFrame,
    embedding_size: int = EMBEDDING_SIZE,
    penalties: Sequence[float] = PENALTIES,
) -> EmbeddingHead:
    """Fit one head per penalty and return the one with the best validation weighted F1, the first on a tie."""
    class_counts = class_sizes(train)

    def fit_and_evaluate(penalty: float) -> tuple[float, EmbeddingHead]:
        features = array_to_vector(F.col("embedding"))
        weights = fit_softmax(
            train,
            features,
            embedding_size,
            class_counts,
            penalty=penalty,
            balanced=False,
            standardize=True,
            max_iter=100,
        )
        head = EmbeddingHead(weights, penalty)
        metrics = weighted_metrics(head.predict(validation)).first()
        return (metrics.f1_weighted if metrics else 0.0), head

    candidates = run_fits(
        train, [partial(fit_and_evaluate, penalty) for penalty in penalties]
    )
    return max(candidates, key=lambda candidate: candidate[0])[1]
