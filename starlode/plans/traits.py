"""Derive traits: user or review features that meet a percentile threshold (the 80th by default)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starlode.operators.quantiles import (
    flag_distribution,
    columns_meeting_threshold,
    percentile_thresholds,
)
from starlode.plans.features import features_except, build_user_features
from starlode.session import materialize
from starlode.sources.dataset import Dataset
from starlode.sources.schemas import COMPLIMENTS
from starlode.sources.sinks import write_report

TRAIT_PERCENTILE = 0.8

# The label is derived from ``useful``, so that column is never used as a trait.
USER_TRAITS = features_except(
    "useful", "elite_years", "days_since_first", "days_since_start", "checkin_count"
)
# Class contrasts also exclude proxies for the helpfulness label.
CONTRAST_TRAITS = features_except("useful", "useful_user", *COMPLIMENTS)

# Mathematically equal means can differ by floating-point error; keep them on the same side of a threshold.
_TOLERANCE = 1e-9


def compute_trait_thresholds(
    df: DataFrame, columns: Sequence[str], percentile: float
) -> dict[str, float | None]:
    """Return the minimum value at which each column counts as a trait. A ``percentile`` of 0.5 is the median."""
    exact_thresholds = percentile_thresholds(df, columns, percentile)
    return {
        column: None if threshold is None else threshold - _TOLERANCE
        for column, threshold in exact_thresholds.items()
    }


def trait_baskets(
    data: Dataset,
    traits: Sequence[str],
    min_mean_useful: float,
    percentile: float,
    folder: str,
) -> DataFrame:
    """Return a basket of traits and a ``label`` for each user. Reports the 0/1 distribution of each trait."""
    users = materialize(
        build_user_features(data, min_mean_useful).selectExpr("label", *traits)
    )
    thresholds = compute_trait_thresholds(users, traits, percentile)
    write_report(flag_distribution(users, thresholds), folder, "user_traits")
    return users.select("label", columns_meeting_threshold(thresholds).alias("items"))
