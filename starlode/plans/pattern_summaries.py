"""Category pattern summary tables for Sankey diagrams, heatmaps and network graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlode.functions.labels import MIN_USEFUL
from starlode.operators.itemsets import co_occurrence_edges, select_diverse_itemsets
from starlode.operators.ranking import top_per_group
from starlode.operators.rules import MEASURES
from starlode.plans.categories import BASKET_CATEGORIES, category_baskets
from starlode.plans.patterns import (
    CATEGORY_SUPPORT,
    MIN_SIZE,
    RARE_SUPPORT,
    mine_itemsets_by_label,
    mine_rules_by_label,
    format_itemsets,
)
from starlode.sources.dataset import Dataset


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_baskets(Dataset(spark, data_dir), BASKET_CATEGORIES, MIN_USEFUL)


def _strongest_rules(
    baskets: DataFrame, min_support: float, measure: str, count: int
) -> DataFrame:
    rules = format_itemsets(mine_rules_by_label(baskets, min_support, MIN_SIZE))
    sort_cols = [F.round(measure, 9).desc(), "antecedent", "consequent"]
    top_rules = top_per_group(rules, ["label"], sort_cols, count)
    return top_rules.select("label", "rank", "antecedent", "consequent", measure)


def rule_flow_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    min_support: float = CATEGORY_SUPPORT,
) -> DataFrame:
    """Return each label's top category rules by lift as edges between indexed nodes."""
    endpoints = F.collect_list(F.array("antecedent", "consequent")).over(
        Window.partitionBy("label")
    )
    edges = _strongest_rules(_baskets(spark, data_dir), min_support, "lift", count)
    return edges.withColumn(
        "nodes", F.sort_array(F.array_distinct(F.flatten(endpoints)))
    ).selectExpr(
        *edges.columns,
        "size(nodes) AS node_count",
        "int(array_position(nodes, antecedent) - 1) AS source_node",
        "int(array_position(nodes, consequent) - 1) AS target_node",
    )


def rule_lift_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    measure: str = "lift",
    min_support: float = CATEGORY_SUPPORT,
) -> DataFrame:
    """Return the antecedent-by-consequent matrix of each label's top rules, filling the remaining cells with 0."""
    if measure not in MEASURES:
        raise ValueError(
            f"Unknown measure {measure!r}. Choose from {', '.join(MEASURES)}."
        )
    return (
        _strongest_rules(_baskets(spark, data_dir), min_support, measure, count)
        .groupBy("label")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(((antecedent, consequent), {measure}))) AS cells"
            )
        )
        .selectExpr(
            "*", "explode(array_distinct(map_keys(cells).antecedent)) AS antecedent"
        )
        .selectExpr(
            "*", "explode(array_distinct(map_keys(cells).consequent)) AS consequent"
        )
        .selectExpr(
            "* EXCEPT (cells)",
            f"coalesce(cells[(antecedent, consequent)], 0D) AS {measure}",
        )
    )


def rule_kulczynski_matrix(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the rule matrix for the Kulczynski measure, which unlike lift ignores baskets with neither itemset."""
    return rule_lift_matrix(spark, data_dir, count=count, measure="kulczynski")


def category_network(
    spark: SparkSession, data_dir: str, *, min_support: float = RARE_SUPPORT
) -> DataFrame:
    """Return category co-occurrence edges, weighted by the total support of frequent itemsets containing the pair."""
    edges = co_occurrence_edges(
        mine_itemsets_by_label(_baskets(spark, data_dir), min_support, 2), ["label"]
    )
    return edges.withColumnsRenamed({"item_a": "category_a", "item_b": "category_b"})


def diverse_category_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    min_support: float = RARE_SUPPORT,
    min_size: int = MIN_SIZE,
) -> DataFrame:
    """Select up to ``count`` frequent category itemsets per label with minimal overlap."""
    return select_diverse_itemsets(
        mine_itemsets_by_label(_baskets(spark, data_dir), min_support, min_size), count
    )
