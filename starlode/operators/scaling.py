"""Normalisation, standardisation and PCA projection for a ``vector`` column of doubles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions import vectors
from starlode.functions.labels import LABEL_NAMES


class Moments(NamedTuple):
    """Row count with the per-dimension mean and population standard deviation."""

    rows: int
    mean: np.ndarray
    deviation: np.ndarray

    def centred(self) -> Column:
        return F.zip_with(
            "vector", vectors.constant(self.mean), lambda value, mean: value - mean
        )

    def standardized(self) -> Column:
        """Scale the vector to zero mean and unit variance. Constant dimensions are only centred."""
        scale = vectors.constant(np.where(self.deviation > 0, self.deviation, 1.0))
        return F.zip_with(self.centred(), scale, lambda value, stddev: value / stddev)

    def z_scores(self) -> Column:
        """Return z-scores like ``standardized``, but with 0 for nulls and constant dimensions."""
        scores = F.zip_with(
            self.centred(), vectors.constant(self.deviation), F.try_divide
        )
        return F.transform(scores, lambda score: F.coalesce(score, F.lit(0.0)))

    def as_json(self) -> dict:
        return {
            "rows": self.rows,
            "mean": self.mean.tolist(),
            "deviation": self.deviation.tolist(),
        }

    @classmethod
    def from_json(cls, payload: dict) -> Moments:
        return cls(
            payload["rows"], np.array(payload["mean"]), np.array(payload["deviation"])
        )

    @classmethod
    def of_nothing(cls, dimensions: int) -> Moments:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions))


def moments_by(df: DataFrame, group_col: Column) -> dict[object, Moments]:
    """Compute moments per group and collect them to the driver. Intended for low-cardinality keys."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(F.col("vector"))
    )
    return {
        key: Moments(
            count, mean.toArray(), np.sqrt(variance.toArray() * (count - 1) / count)
        )
        for key, (count, mean, variance) in df.groupBy(group_col.alias("group"))
        .agg(summary)
        .collect()
    }


def moments(df: DataFrame) -> Moments | None:
    """Return the moments over all rows, or None if the DataFrame is empty."""
    return moments_by(df, F.lit(True)).get(True)


def standardize(df: DataFrame, train_df: DataFrame | None = None) -> DataFrame:
    """Standardise ``vector`` using the moments of ``train_df``, which defaults to ``df``."""
    stats = moments(df if train_df is None else train_df)
    return df.withColumn("vector", stats.standardized()) if stats else df


def normalize(df: DataFrame) -> DataFrame:
    """L2-normalise ``vector`` and add its original norm as ``norm``."""
    return df.withColumn("norm", vectors.norm("vector")).withColumn(
        "vector", vectors.divided("vector", "norm")
    )


def concatenate(df: DataFrame, *input_cols: str) -> DataFrame:
    """Concatenate MLlib vector columns into ``features``, using sparse storage where it is smaller."""
    if df.isEmpty():
        # VectorAssembler infers the input vector sizes from the first row.
        return df.withColumn("features", F.col(input_cols[0]))
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        df
    )


def centroid_cosines(train_df: DataFrame) -> dict[str, Column]:
    """Return the cosine similarity of a normalised vector to each label's centroid.

    The columns are keyed ``sim_helpful`` and ``sim_unhelpful``.
    """
    label_stats = moments_by(train_df.filter("label IS NOT NULL"), F.col("label"))

    def cosine_similarity(label: int) -> Column:
        norm = np.linalg.norm(label_stats[label].mean) if label in label_stats else 0.0
        return (
            vectors.dot("vector", vectors.constant(label_stats[label].mean / norm))
            if norm
            else F.lit(0.0)
        )

    return {
        f"sim_{name}": cosine_similarity(label) for label, name in LABEL_NAMES.items()
    }


def principal_coordinates(df: DataFrame, num_components: int) -> dict[str, Column]:
    """Return columns ``pc1``, ``pc2``, ... projecting the centred vector onto the top principal components.

    Each component's sign is chosen so that its largest loading is positive, which makes reruns comparable.
    """
    names = [f"pc{i}" for i in range(1, num_components + 1)]
    stats = moments(df)
    if stats is None or not stats.deviation.any():
        return dict.fromkeys(names, F.lit(0.0))
    centred = stats.centred()
    model = PCA(k=num_components, inputCol="centred").fit(
        df.select(array_to_vector(centred).alias("centred"))
    )
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in model.pc.toArray().T
    ]
    return {
        name: vectors.dot(centred, vectors.constant(axis))
        for name, axis in zip(names, axes)
    }
