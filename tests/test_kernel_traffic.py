"""The kernel SVM's wide feature vectors must be computed in the tasks that use them, not shuffled."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from starlode.operators.classifiers import TrainingSet, Hyperparameters, fit_classifier
from tests.builders import make_points_df
from tests.support import measure_shuffle_bytes


def test_kernel_features_are_not_shuffled(spark):
    matrix = np.random.default_rng(0).normal(size=(2_000, 8))
    hyperparams = Hyperparameters(kernel_landmarks=100)
    features = array_to_vector(F.col("vector")).alias("features")
    label = F.expr("int(vector[0] > 0) AS label")
    train_df = make_points_df(spark, matrix).select("id", features, label)
    training_set = TrainingSet(
        train_df,
        dict(enumerate(np.bincount(matrix[:, 0] > 0).tolist())),
        tuning=hyperparams,
    )
    kernel_feature_bytes = 8 * hyperparams.kernel_landmarks * len(matrix)
    assert (
        measure_shuffle_bytes(spark, lambda: fit_classifier("kernel_svm", training_set))
        < kernel_feature_bytes / 3
    )
