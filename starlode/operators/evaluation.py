"""Binary classification metrics, computed from rows with a ``label`` and a ``prediction`` or a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.operators.ranking import running_total


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_scores(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _ratio_sql(tp, f"{tp} + {fp}"),
        "recall": _ratio_sql(tp, f"{tp} + {fn}"),
        "f1": _ratio_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


_TOTAL_SQL = "tp + fp + fn + tn"
_ACCURACY_SQL = f"{_ratio_sql('tp + tn', _TOTAL_SQL)} AS accuracy"


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix as ``tp``, ``fp``, ``fn`` and ``tn``, with label 1 as the positive class."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return predictions.groupBy(*group_cols).agg(
        *(
            F.expr(f"count_if(label = {a} AND prediction = {p}) AS {name}")
            for name, (a, p) in outcomes.items()
        )
    )


def positive_class_scores(confusion: DataFrame) -> DataFrame:
    """Add accuracy, the precision, recall and F1 of label 1, and coverage (the fraction predicted as 1)."""
    metric_exprs = (
        f"{sql} AS {name}" for name, sql in _class_scores("tp", "fp", "fn").items()
    )
    return confusion.selectExpr(
        "*",
        _ACCURACY_SQL,
        *metric_exprs,
        f"{_ratio_sql('tp + fp', _TOTAL_SQL)} AS coverage",
    )


def classification_report(
    confusion: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts, precision, recall and F1 for the scopes '0', '1', 'macro' and 'weighted'."""
    neg_metrics = _class_scores("tn", "fn", "fp").values()
    pos_metrics = _class_scores("tp", "fp", "fn").values()
    totals = [_TOTAL_SQL, "tn + fn", "tp + fp"]
    scopes = [
        ["'0'", "tn + fp", "tn", "fp", *neg_metrics],
        ["'1'", "tp + fn", "fn", "tp", *pos_metrics],
        [
            "'macro'",
            *totals,
            *(f"({a} + {b}) / 2" for a, b in zip(neg_metrics, pos_metrics)),
        ],
        [
            "'weighted'",
            *totals,
            *(
                _ratio_sql(f"{a} * (tn + fp) + {b} * (tp + fn)", _TOTAL_SQL)
                for a, b in zip(neg_metrics, pos_metrics)
            ),
        ],
    ]
    stack_args = ", ".join(expr for scope in scopes for expr in scope)
    output_cols = "scope, actual, predicted_0, predicted_1, precision, recall, f1"
    return confusion.selectExpr(
        *group_cols,
        f"stack({len(scopes)}, {stack_args}) AS ({output_cols})",
        _ACCURACY_SQL,
    )


def roc_auc(
    predictions: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve as ``auc``, with the counts of ``positives`` and ``negatives``.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting as half, and is
    computed from counts per distinct score. Null scores are skipped; the AUC is null if either class is missing.
    """
    counts_by_score = (
        predictions.dropna(subset=[score_col])
        .groupBy(*group_cols, score_col)
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
    )
    return (
        running_total(counts_by_score, group_cols, [score_col], "zeros", "zeros_so_far")
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(ones), 0) AS positives"),
            F.expr("coalesce(sum(zeros), 0) AS negatives"),
            F.expr(
                "try_divide(sum(ones * (zeros_so_far - zeros / 2)), double(sum(ones)) * sum(zeros)) AS auc"
            ),
        )
    )
