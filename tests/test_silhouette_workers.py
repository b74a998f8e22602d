"""Each Python UDF step in a task uses its own worker process, so silhouette scoring must not evaluate one twice."""

import numpy as np
from pyspark.sql import functions as F

from starlode.operators import matrices, silhouette
from tests.builders import make_points_df


def test_sampling_probability_is_computed_once_per_point(spark, monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(200, 3))
    points_processed = spark.sparkContext.accumulator(0)

    def squared_distances_spy(points, centroids):
        points_processed.add(len(points))
        return matrices.squared_distances(points, centroids)

    monkeypatch.setattr(silhouette, "squared_distances", squared_distances_spy)
    points_df = make_points_df(spark, matrix).withColumn(
        "side", F.expr("int(vector[0] > 0)")
    )
    assert sum(
        row.points for row in silhouette.silhouettes(points_df, ["side"]).collect()
    ) == len(matrix)
    assert points_processed.value == len(matrix)
