"""Binary classifiers with a common interface, selected by name.

Rows have a unique string ``id``, an MLlib vector ``features`` and, for training, a 0/1 ``label`` and
optionally a ``weight``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.operators.joins import lookup_join
from starlode.operators.matrices import (
    as_matrix,
    as_vectors,
    sample_matrix,
    squared_distances,
)
from starlode.operators.neighbours import approximate_neighbours
from starlode.operators.network import fit_network
from starlode.operators.sampling import SEED, stratified_split
from starlode.operators.training import (
    CHEAP_MIN_ROWS_PER_TASK,
    EXPENSIVE_MIN_ROWS_PER_TASK,
    training_layout,
)
from starlode.session import materialize

LOGISTIC_ITERATIONS = 1_000
SVM_ITERATIONS = 1_000

_VALIDATION_FRACTION = 0.1
_ROW_OVERHEAD = 64
# Assumed memory footprint of a sparse vector, in doubles.
_SPARSE_WIDTH = 128


@dataclass(frozen=True)
class Hyperparameters:
    """Model hyperparameters. Each tree level and each network epoch scans all training rows once.

    The network stops before ``network_passes`` epochs if its validation loss has not improved for ``patience`` epochs.
    """

    trees: int = 100
    forest_depth: int = 10
    boosting_depth: int = 6
    kernel_landmarks: int = 400
    voters: int = 5
    hidden_layers: Sequence[int] = (128, 64, 32)
    network_passes: int = 1_024
    patience: int = 60


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, their counts per label, and the seed for all random operations."""

    rows: DataFrame
    sizes: dict[int, int]
    seed: int = SEED
    tuning: Hyperparameters = Hyperparameters()

    @property
    def count(self) -> int:
        return sum(self.sizes.values())

    @property
    def weighting(self) -> dict[str, str]:
        return {"weightCol": "weight"} if "weight" in self.rows.columns else {}

    @property
    def unit_penalty(self) -> dict[str, object]:
        """L2 params for an objective of summed loss plus half the squared weights, scaled as MLlib averages the loss."""
        return {"regParam": 1 / self.count, "standardization": False}

    def _row_bytes(self, trees: int, features: Column) -> int:
        """Estimate MLlib's memory use per row.

        Tree models add a bin index per feature, including zeros, and a sample count and node id per tree.
        """
        vector = self.rows.select("features").limit(1).select(features).first()[0]
        num_stored = (
            min(vector.size, _SPARSE_WIDTH)
            if isinstance(vector, SparseVector)
            else vector.size
        )
        return (
            _ROW_OVERHEAD
            + 8 * num_stored
            + (4 * vector.size + 12 * trees if trees else 0)
        )

    def laid_out(
        self,
        min_rows_per_task: int = EXPENSIVE_MIN_ROWS_PER_TASK,
        trees: int = 0,
        mapped: Column | None = None,
    ) -> DataFrame:
        """Return the rows in partitions of bounded size, for an estimator that trains ``trees`` trees at once.

        ``mapped`` features replace the original ones. They may be much wider, so they are computed after the shuffle.
        """
        projected = self.rows.select(
            "id", "features", "label", *self.weighting.values()
        )
        row_bytes = self._row_bytes(
            trees, F.col("features") if mapped is None else mapped
        )
        rows = training_layout(
            projected, "id", self.count, min_rows_per_task, row_bytes
        )
        return (
            rows if mapped is None else materialize(rows.withColumn("features", mapped))
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier whose ``score`` function adds the ``probability`` of label 1.

    ``losses`` holds the training loss per epoch, if any. ``model`` is the underlying MLlib model, if there is one
    that outputs the probability directly.
    """

    score: Callable[[DataFrame], DataFrame]
    losses: list[float] = field(default_factory=list)
    model: Model | None = None


def with_probability(model: Model, rows: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 predicted by a fitted MLlib model."""
    return model.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def _from_mllib(model: Model, losses: list[float] | None = None) -> Classifier:
    return Classifier(lambda rows: with_probability(model, rows), losses or [], model)


def _to_dense(rows: DataFrame) -> DataFrame:
    return rows.select("id", vector_to_array("features").alias("vector"))


def fit_logistic_model(training: TrainingSet) -> Model:
    estimator = LogisticRegression(
        maxIter=LOGISTIC_ITERATIONS, **training.unit_penalty, **training.weighting
    )
    return estimator.fit(training.laid_out(CHEAP_MIN_ROWS_PER_TASK))


def _fit_logistic(training: TrainingSet) -> Classifier:
    return _from_mllib(fit_logistic_model(training))


def _fit_forest(training: TrainingSet) -> Classifier:
    forest = RandomForestClassifier(
        cacheNodeIds=True, seed=training.seed, **training.weighting
    )
    forest.setParams(
        numTrees=training.tuning.trees, maxDepth=training.tuning.forest_depth
    )
    return _from_mllib(forest.fit(training.laid_out(trees=training.tuning.trees)))


def _fit_boosted_trees(training: TrainingSet) -> Classifier:
    gbt = GBTClassifier(seed=training.seed, **training.weighting)
    gbt.setParams(
        maxIter=training.tuning.trees, maxDepth=training.tuning.boosting_depth
    )
    return _from_mllib(gbt.fit(training.laid_out(trees=1)))


def _fit_mlp(training: TrainingSet) -> Classifier:
    """Fit an MLP with early stopping on a 10% validation split, keeping the weights with the lowest validation loss.

    Training loss is not a usable stopping criterion: without regularization it falls to zero as the network overfits.
    """
    params = training.tuning
    split = stratified_split(
        training.rows, "id", _VALIDATION_FRACTION, training.seed + 1
    )
    flagged = split.rows.selectExpr(
        "id", "features", "label", "split = 'test' AS held_back"
    )
    rows = training_layout(flagged, "id", training.count, CHEAP_MIN_ROWS_PER_TASK)
    return _from_mllib(
        *fit_network(
            rows,
            params.hidden_layers,
            params.network_passes,
            params.patience,
            training.seed,
        )
    )


def _fit_linear_svm(training: TrainingSet, mapped: Column | None = None) -> Classifier:
    """Fit a linear SVM and calibrate its margins to probabilities with Platt scaling (Platt, 1999)."""
    train_df = training.laid_out(CHEAP_MIN_ROWS_PER_TASK, mapped=mapped)
    svm = LinearSVC(
        maxIter=SVM_ITERATIONS, **training.unit_penalty, **training.weighting
    ).fit(train_df)
    margin = vector_to_array("rawPrediction")[1]
    margins = svm.transform(train_df).select(
        "label",
        array_to_vector(F.array(margin)).alias("features"),
        *training.weighting.values(),
    )
    calibrator = LogisticRegression(**training.unit_penalty, **training.weighting).fit(
        margins
    )
    slope = float(calibrator.coefficients[0])
    intercept = calibrator.intercept
    logit = margin * slope + intercept if slope > 0 else margin
    probability = (1 / (1 + F.exp(-logit))).alias("probability")
    return Classifier(
        lambda rows: svm.transform(rows).select(*rows.columns, probability)
    )


def _kernel_features(training: TrainingSet) -> Column:
    """Build Nystroem features for an RBF kernel (Williams and Seeger, 2001).

    Their dot products approximate ``exp(-squared distance / number of input features)``.
    """
    num_landmarks = training.tuning.kernel_landmarks
    landmarks = sample_matrix(
        _to_dense(training.rows), training.count, num_landmarks, training.seed
    )

    def rbf_kernel(points: np.ndarray) -> np.ndarray:
        return np.exp(-squared_distances(points, landmarks) / landmarks.shape[1])

    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks))
    is_stable = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    @F.arrow_udf("array<double>")
    def map_features(vectors: pa.Array) -> pa.Array:
        return as_vectors(rbf_kernel(as_matrix(vectors)) @ whitening)

    return array_to_vector(map_features(vector_to_array("features")))


def _fit_kernel_svm(training: TrainingSet) -> Classifier:
    features = _kernel_features(training)
    linear_svm = _fit_linear_svm(training, features)
    return Classifier(
        lambda rows: linear_svm.score(rows.withColumn("features", features))
    )


def _fit_knn(training: TrainingSet) -> Classifier:
    labels = training.rows.selectExpr("id AS neighbour_id", "label AS vote")

    def score(rows: DataFrame) -> DataFrame:
        neighbours = approximate_neighbours(
            _to_dense(rows),
            _to_dense(training.rows),
            training.tuning.voters,
            seed=training.seed,
        )
        votes = (
            lookup_join(neighbours, labels, "neighbour_id")
            .groupBy("id")
            .agg(F.avg("vote").alias("probability"))
        )
        return rows.join(votes, "id")

    return Classifier(score)


MODELS: dict[str, Callable[[TrainingSet], Classifier]] = {
    "logistic": _fit_logistic,
    "forest": _fit_forest,
    "boosted_trees": _fit_boosted_trees,
    "linear_svm": _fit_linear_svm,
    "kernel_svm": _fit_kernel_svm,
    "knn": _fit_knn,
    "mlp": _fit_mlp,
}
_UNWEIGHTED_MODELS = ("knn", "mlp")


def check_model_name(name: str, also: tuple[str, ...] = ()) -> None:
    """Raise ``ValueError`` for an unknown model name, before any data is read."""
    if name not in (*MODELS, *also):
        raise ValueError(
            f"Unknown model {name!r}. Choose from {', '.join((*MODELS, *also))}."
        )


def fit_classifier(name: str, training: TrainingSet) -> Classifier:
    """Fit the named model. If either class has no rows, the classifier predicts the prior probability of label 1."""
    check_model_name(name)
    if training.weighting and name in _UNWEIGHTED_MODELS:
        raise ValueError(f"The model {name!r} cannot use row weights.")
    if not all(training.sizes.values()):
        prior = training.sizes[1] / training.count if training.count else 0.5
        return Classifier(lambda rows: rows.withColumn("probability", F.lit(prior)))
    return MODELS[name](training)
