"""Generate association rules with consequents of any size, and match baskets against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import ratio_excess, string_array_literal, widen_count
from starlode.functions.sets import contains_all, filter_by_mask, subset_masks
from starlode.operators.joins import lookup_join

MIN_LIFT = 1.2

# Interest measures computed from the supports of the rule (s), its antecedent (a) and its consequent (c).
MEASURES = {
    "antecedent_support": "a",
    "consequent_support": "c",
    "support": "s",
    "confidence": "s / a",
    "lift": "s / a / c",
    "representativity": "1D",
    "leverage": "s - a * c",
    "conviction": "IF(s < a, (1 - c) / (1 - s / a), double('infinity'))",
    "zhang": "coalesce(try_divide(s - a * c, greatest(s * (1 - a), a * (c - s))), 0D)",
    "jaccard": "s / (a + c - s)",
    "certainty": "coalesce(try_divide(s / a - c, 1 - c), 0D)",
    "kulczynski": "(s / a + s / c) / 2",
}


def association_rules(
    itemsets: DataFrame,
    groups: Sequence[str] = (),
    *,
    min_antecedent: int = 1,
    min_lift: float = MIN_LIFT,
    kulczynski_above: float = 0.0,
) -> DataFrame:
    """Generate all rules from the frequent itemsets and return those that pass the thresholds, with their measures.

    ``itemsets`` is a materialized result of ``frequent_itemsets`` with all sizes from 1. Thresholds are
    compared using integer counts, so floating-point error cannot affect a rule exactly on a threshold.
    """
    # Prune early: a rule's lift cannot exceed the inverse of its itemset's support.
    candidates_df = itemsets.filter(ratio_excess("total", "baskets", min_lift) >= 0)
    rules_df = (
        candidates_df.filter(f"size(items) > {min_antecedent:d}")
        .withColumn("mask", F.explode(subset_masks("items")))
        .filter(f"bit_count(mask) BETWEEN {min_antecedent:d} AND size(items) - 1")
        .withColumns(
            {
                "antecedent": filter_by_mask("items", "mask"),
                "consequent": filter_by_mask("items", "mask", keep=False),
            }
        )
    )
    for side in ("antecedent", "consequent"):
        counts_df = itemsets.selectExpr(
            *groups, f"items AS {side}", f"baskets AS {side}_baskets"
        )
        rules_df = lookup_join(rules_df, counts_df, [*groups, side])

    joint = widen_count("baskets")
    antecedent = widen_count("antecedent_baskets")
    consequent = widen_count("consequent_baskets")
    passes_lift = (
        ratio_excess(joint * widen_count("total"), antecedent * consequent, min_lift)
        >= 0
    )
    passes_kulczynski = (
        ratio_excess(
            joint * (antecedent + consequent),
            antecedent * consequent * 2,
            kulczynski_above,
        )
        > 0
    )
    return (
        rules_df.filter(passes_lift & passes_kulczynski)
        .selectExpr(
            "*",
            "baskets / total AS s",
            "antecedent_baskets / total AS a",
            "consequent_baskets / total AS c",
        )
        .selectExpr(
            *groups,
            "antecedent",
            "consequent",
            *(f"{sql} AS {name}" for name, sql in MEASURES.items()),
        )
    )


def _key_by_prefix(
    baskets: DataFrame, antecedents: DataFrame, items_by_rarity: Sequence[str] | None
) -> list[DataFrame]:
    """Add the join key ``opening``: each item and item pair for baskets, and the first two items for antecedents."""

    def order_items(column: str) -> Column:
        return (
            F.col(column)
            if items_by_rarity is None
            else F.array_intersect(string_array_literal(items_by_rarity), column)
        )

    later_items_sql = "slice(_ordered, position + 2, size(_ordered))"
    prefixes_sql = f"""flatten(transform(_ordered, (item, position) ->
        array_append(transform({later_items_sql}, later -> array(item, later)), array(item))))"""
    probe_df = baskets.withColumn("_ordered", order_items("items")).selectExpr(
        "*", f"explode({prefixes_sql}) AS opening"
    )
    return [
        probe_df.drop("_ordered"),
        antecedents.withColumn("opening", F.slice(order_items("antecedent"), 1, 2)),
    ]


def join_matching_antecedents(
    baskets: DataFrame,
    antecedents: DataFrame,
    items_by_rarity: Sequence[str] | None = None,
) -> DataFrame:
    """Join each basket (``items``) to every ``antecedent`` that it contains. Both must be sorted sets.

    Antecedents are keyed by their first two items, and each basket probes only its own items and item pairs,
    so this is an equi-join and neither side has to be small. If ``items_by_rarity`` lists the antecedents'
    items, rarest first, antecedents are keyed by their two rarest items, which makes the join more selective.
    """
    probe_df, index_df = _key_by_prefix(baskets, antecedents, items_by_rarity)
    return (
        lookup_join(probe_df, index_df, "opening")
        .filter(contains_all("items", "antecedent"))
        .drop("opening")
    )


def find_matched_baskets(
    baskets: DataFrame,
    antecedents: DataFrame,
    items_by_rarity: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct ``items`` that contain any ``antecedent``.

    Only minimal antecedents (those that contain no other antecedent) are checked.
    """
    antecedents = antecedents.select("antecedent").distinct()
    probe_df, index_df = _key_by_prefix(
        antecedents.toDF("items"), antecedents, items_by_rarity
    )
    index_df = index_df.withColumnRenamed("opening", "filed")
    is_match = (F.col("opening") == F.col("filed")) & contains_all(
        "items", "antecedent"
    )
    redundant_df = probe_df.join(
        index_df, is_match & F.expr("size(items) > size(antecedent)"), "semi"
    )
    minimal_df = index_df.join(
        redundant_df.selectExpr("items AS antecedent"), "antecedent", "anti"
    )
    return (
        _key_by_prefix(baskets, antecedents, items_by_rarity)[0]
        .join(minimal_df, is_match, "semi")
        .select("items")
        .distinct()
    )
