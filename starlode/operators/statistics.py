"""Descriptive statistics. Each handles many features in one pass and pre-aggregates before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import (
    exact_ratio,
    quoted,
    sql_double,
    string_array_literal,
)

OUTLIER_Z = 3.0

# Epsilon added to each probability inside the logarithm when computing entropy.
ENTROPY_SMOOTHING = 1e-9


def unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = (),
    dtype: str = "double",
) -> DataFrame:
    """Unpivot to long format, with one (feature, value) row per input row and feature."""
    cast_df = df.selectExpr(
        *map(quoted, id_cols),
        *(f"CAST({quoted(f)} AS {dtype}) AS {quoted(f)}" for f in features),
    )
    return cast_df.unpivot(list(id_cols), None, "feature", "value")


def label_shares(df: DataFrame) -> DataFrame:
    """Return the count, proportion and balanced class weight of labels 0 and 1, always as two rows."""
    return (
        df.selectExpr("count_if(label = 0) AS zeros", "count_if(label = 1) AS ones")
        .selectExpr(
            "zeros + ones AS total", "stack(2, 0, zeros, 1, ones) AS (label, rows)"
        )
        .selectExpr(
            "label",
            "rows",
            "try_divide(rows, total) AS share",
            "try_divide(total, 2 * rows) AS class_weight",
        )
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's null count, with the total row count and the number of rows containing any null."""
    null_checks = [f"{quoted(name)} IS NULL" for name in df.columns]
    counts = df.selectExpr(
        "count(*) AS total_rows",
        f"array({', '.join(f'count_if({check})' for check in null_checks)}) AS missing",
        f"count_if({' OR '.join(null_checks)}) AS incomplete_rows",
    )
    return (
        counts.withColumn("column_name", string_array_literal(df.columns))
        .selectExpr(
            "total_rows", "incomplete_rows", "inline(arrays_zip(column_name, missing))"
        )
        .select("column_name", "total_rows", "missing", "incomplete_rows")
    )


def add_outlier_scores(
    df: DataFrame, columns: Sequence[str], threshold: float = OUTLIER_Z
) -> DataFrame:
    """Flag outliers by z-score, adding ``max_abs_z``, ``outlier_columns`` and ``is_outlier``.

    ``outlier_columns`` is the sorted list of columns whose absolute z-score is at least ``threshold``.
    Scores use the sample standard deviation. Nulls and constant columns are not scored.
    """
    names = sorted(columns)
    moments = {
        row.feature: row
        for row in group_moments(unpivot_features(df, names))
        .filter("variance > 0")
        .collect()
    }
    scores_sql = ", ".join(
        (
            f"abs({quoted(name)} - {sql_double(moments[name].mean)}) / sqrt({sql_double(moments[name].variance)})"
            if name in moments
            else "double(NULL)"
        )
        for name in names
    )
    abs_z = F.expr(f"array({scores_sql})")
    outlier_cols = F.zip_with(
        string_array_literal(names),
        abs_z,
        lambda name, score: F.when(score >= threshold, name),
    )
    return df.withColumns(
        {
            "max_abs_z": F.array_max(abs_z),
            "outlier_columns": F.array_compact(outlier_cols),
            "is_outlier": F.coalesce(F.array_max(abs_z) >= threshold, F.lit(False)),
        }
    )


def required_sample_size(standard_error: float) -> int:
    """Return the sample size needed to estimate any proportion with at most the given standard error."""
    return math.ceil(1 / (4 * exact_ratio(standard_error) ** 2))


def class_counts(
    df: DataFrame, features: Sequence[str], target_col: str, num_classes: int
) -> DataFrame:
    """Build each feature's contingency table against a target with values from 0 to ``num_classes - 1``.

    The output has one row per feature and value, with per-class ``counts`` and their ``total``.
    """
    counts_sql = ", ".join(
        f"count_if({quoted(target_col)} = {label})" for label in range(num_classes)
    )
    return (
        unpivot_features(df, features, [target_col], "string")
        .groupBy("feature", "value")
        .agg(F.expr(f"array({counts_sql}) AS counts"), F.expr("count(*) AS total"))
    )


def gain_ratios(contingency: DataFrame, num_classes: int) -> DataFrame:
    """Compute each feature's mutual information (nats), entropy (bits) and their ratio from ``class_counts``."""
    class_totals_sql = ", ".join(
        f"sum(counts[{label}])" for label in range(num_classes)
    )
    marginals = contingency.groupBy("feature").agg(
        F.expr(f"array({class_totals_sql}) AS class_totals"), F.expr("sum(total) AS n")
    )
    mutual_info_sql = " + ".join(
        f"IF(counts[{c}] > 0, counts[{c}] / n * ln(counts[{c}] / total / (class_totals[{c}] / n)), 0)"
        for c in range(num_classes)
    )
    entropy_sql = f"-sum(total / n * log2(total / n + {sql_double(ENTROPY_SMOOTHING)}))"
    return (
        # The marginals have one row per feature, so they are safe to broadcast.
        contingency.join(F.broadcast(marginals), "feature")
        .groupBy("feature")
        .agg(
            F.expr(f"greatest(sum({mutual_info_sql}), 0D) AS mutual_information"),
            F.expr(f"IF(count(*) > 1, {entropy_sql}, 0D) AS entropy"),
        )
        .selectExpr(
            "*", "coalesce(try_divide(mutual_information, entropy), 0D) AS gain_ratio"
        )
    )


def group_moments(long_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count, mean and sample variance of non-null values per feature and group.

    Expects the output of ``unpivot_features``. Summing identical values introduces rounding error, so
    constant groups are detected by ``min = max`` and assigned their exact moments.
    """
    return (
        long_df.filter("value IS NOT NULL")
        .groupBy("feature", *group_cols)
        .agg(
            F.expr("count(*) AS size"),
            F.expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr(
                "IF(min(value) = max(value) AND count(*) > 1, 0D, var_samp(value)) AS variance"
            ),
        )
    )


def f_scores(moments: DataFrame) -> DataFrame:
    """Compute each feature's ratio of between-group to within-group variance from ``group_moments``.

    Unlike in ANOVA, the within-group variance is an unweighted average, so small and large groups
    contribute equally to it.
    """
    overall_mean_sql = "IF(min(mean) = max(mean), min(mean), sum(size * mean) / sum(size)) AS overall_mean"
    overall_means = moments.groupBy("feature").agg(F.expr(overall_mean_sql))
    return (
        # The overall means have one row per feature, so they are safe to broadcast.
        moments.join(F.broadcast(overall_means), "feature")
        .groupBy("feature", "overall_mean")
        .agg(
            F.expr("int(count(*)) AS group_count"),
            F.expr(
                "try_divide(sum(size * pow(mean - overall_mean, 2)), count(*) - 1) AS between_variance"
            ),
            F.expr("avg(variance) AS within_variance"),
        )
        .selectExpr("*", "try_divide(between_variance, within_variance) AS f_score")
    )
