"""Frequent itemset mining for many groups at once, and summaries of the results.

MLlib's FP-growth handles one group per run and supports neither basket weights nor a size limit. This
module grows patterns with ordinary aggregations instead. Its state has one row per group, ``prefix`` (the
current pattern) and ``suffix`` (the later items of a basket that contains the prefix). Duplicate rows are
merged by summing their weights, so a basket that makes up a third of the data costs no more than any other.
Each pass extends the patterns by one item and prunes the infrequent ones, until the suffixes are short
enough that enumerating all their subsets is cheaper than further passes.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.columns import ratio_excess, string_array_literal
from starlode.functions.lists import joined
from starlode.functions.sets import jaccard_distance, filter_by_mask, subset_masks
from starlode.operators.joins import lookup_join
from starlode.session import materialize, create_small_dataframe, task_count

# Enumerate the remaining subsets in one pass if all suffixes are short and the count fits the per-row or total budget.
_MAX_LISTED_SUFFIX = 16
_SUBSET_BUDGET_PER_ROW = 24
_MIN_SUBSET_BUDGET = 1_000_000

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 5_000_000


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    groups: Sequence[str] = (),
    *,
    min_size: int = 1,
    max_size: int | None = None,
    containing_any: Sequence[str] | None = None,
) -> DataFrame:
    """Return the itemsets whose support within a group is at least ``min_support``, using an exact comparison.

    ``baskets`` has the group columns (not null), ``items`` (sorted and distinct) and optionally a
    ``weight`` that counts identical baskets. The result has the group columns, ``items``, ``baskets`` (the
    number that contain the itemset) and ``total`` (the group's basket count, including empty baskets).
    If ``containing_any`` is given, only itemsets with at least one of those items are mined.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"The minimum support must be above 0 and at most 1, not {min_support}."
        )
    if containing_any is not None:
        has_keyword = F.arrays_overlap("items", string_array_literal(containing_any))
        masked_baskets = baskets.withColumn(
            "items", F.when(has_keyword, F.col("items")).otherwise(F.array())
        )
        itemsets = frequent_itemsets(
            masked_baskets, min_support, groups, min_size=min_size, max_size=max_size
        )
        return itemsets.filter(has_keyword)

    keys = [*groups, "total"]
    is_frequent = ratio_excess("baskets", "total", min_support) >= 0
    state = _initial_state(baskets, groups)
    results = []
    for size in itertools.count():
        max_added = math.inf if max_size is None else max_size - size
        state = materialize(state.filter(f"size(suffix) >= {max(min_size - size, 1)}"))
        length_counts = dict(state.groupBy(F.size("suffix")).count().collect())
        num_subsets = sum(count * 2**length for length, count in length_counts.items())
        if _can_enumerate(
            num_subsets, sum(length_counts.values()), max(length_counts, default=0)
        ):
            extensions = _count_all_extensions(
                _repartition_for_output(state, num_subsets),
                keys,
                min_size - size,
                max_added,
            )
            results.append(extensions.filter(is_frequent))
            break
        state = _repartition_for_output(
            state, sum(count * length for length, count in length_counts.items())
        )
        next_items = materialize(
            _count_single_extensions(state, keys).filter(is_frequent)
        )
        if size + 1 >= min_size:
            results.append(
                next_items.selectExpr(
                    *keys, "array_append(prefix, item) AS items", "baskets"
                )
            )
        if max_added == 1:
            break
        state = _extend_prefixes(state, next_items, keys)
    return reduce(DataFrame.unionByName, results).select(
        *groups, "items", "baskets", "total"
    )


def _can_enumerate(num_subsets: int, rows: int, max_length: int) -> bool:
    return max_length <= _MAX_LISTED_SUFFIX and num_subsets <= max(
        _SUBSET_BUDGET_PER_ROW * rows, _MIN_SUBSET_BUDGET
    )


def _initial_state(baskets: DataFrame, groups: Sequence[str]) -> DataFrame:
    weight = F.sum("weight") if "weight" in baskets.columns else F.count("*")
    merged = baskets.groupBy(*groups, "items").agg(weight.alias("weight"))
    totals = baskets.groupBy(*groups).agg(weight.alias("total"))
    with_totals = (
        lookup_join(merged, totals, groups)
        if groups
        else merged.withColumn("total", F.lit(totals.first()[0]))
    )
    return with_totals.selectExpr(
        *groups,
        "bigint(total) AS total",
        "slice(items, 1, 0) AS prefix",
        "items AS suffix",
        "weight",
    )


def _repartition_for_output(state: DataFrame, num_output_rows: int) -> DataFrame:
    """Repartition for the next step's output row count, which Spark cannot infer from the input size."""
    num_tasks = task_count(
        state.sparkSession, num_output_rows, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    return (
        state.repartition(num_tasks)
        if num_tasks > 1 and num_tasks > state.rdd.getNumPartitions()
        else state
    )


def _count_all_extensions(
    state: DataFrame, keys: Sequence[str], min_added: int, max_added: float
) -> DataFrame:
    return (
        state.withColumn("mask", F.explode(subset_masks("suffix")))
        .filter(
            f"bit_count(mask) BETWEEN {min_added} AND {min(max_added, _MAX_LISTED_SUFFIX)}"
        )
        .groupBy(
            *keys, F.concat("prefix", filter_by_mask("suffix", "mask")).alias("items")
        )
        .agg(F.expr("sum(weight) AS baskets"))
    )


def _count_single_extensions(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        state.selectExpr(*keys, "prefix", "explode(suffix) AS item", "weight")
        .groupBy(*keys, "prefix", "item")
        .agg(F.expr("sum(weight) AS baskets"))
    )


def _extend_prefixes(
    state: DataFrame, next_items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extend each prefix with each frequent item in its suffix.

    Items that are infrequent for a prefix are pruned, as they cannot be frequent for any extension of it.
    """
    # A prefix has at most (maximum basket size / minimum support) frequent items, which bounds the collected list.
    frequent_items = next_items.groupBy(*keys, "prefix").agg(
        F.expr("collect_list(item) AS viable")
    )
    return (
        lookup_join(state, frequent_items, [*keys, "prefix"])
        .selectExpr(
            *keys, "prefix", "array_intersect(suffix, viable) AS suffix", "weight"
        )
        .selectExpr("*", "posexplode(suffix) AS (position, item)")
        .selectExpr(
            *keys,
            "array_append(prefix, item) AS prefix",
            "slice(suffix, position + 2, size(suffix)) AS suffix",
            "weight",
        )
        .groupBy(*keys, "prefix", "suffix")
        .agg(F.expr("sum(weight) AS weight"))
    )


def with_support(itemsets: DataFrame) -> DataFrame:
    """Return the group columns followed by ``itemset``, ``size``, ``baskets`` and ``support``."""
    groups = [
        name for name in itemsets.columns if name not in ("items", "baskets", "total")
    ]
    return itemsets.selectExpr(
        *groups,
        "items AS itemset",
        "size(items) AS size",
        "baskets",
        "baskets / total AS support",
    )


def support_difference(itemsets: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return each itemset's support for labels 1 and 0, and the difference. Support is 0 where it is infrequent."""
    return (
        itemsets.groupBy(*groups, F.col("items").alias("itemset"))
        .agg(
            F.expr("max(IF(label = 1, baskets / total, 0D)) AS support_helpful"),
            F.expr("max(IF(label = 0, baskets / total, 0D)) AS support_unhelpful"),
        )
        .selectExpr("*", "support_helpful - support_unhelpful AS support_diff")
    )


def co_occurrence_edges(itemsets: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """For each pair of items, count the frequent itemsets that contain both and sum their supports."""
    return (
        itemsets.selectExpr("*", "posexplode(items) AS (position, item_a)")
        .selectExpr("*", "explode(slice(items, position + 2, size(items))) AS item_b")
        .groupBy(*groups, "item_a", "item_b")
        .agg(
            F.expr("count(*) AS itemsets"),
            F.expr("sum(baskets) / max(total) AS weight"),
        )
    )


def select_diverse_itemsets(itemsets: DataFrame, count: int) -> DataFrame:
    """For each label, greedily select the itemsets farthest from those already selected, by Jaccard distance.

    The most frequent itemset is selected first. Each iteration runs one aggregation over the candidates
    and collects a single row per label.
    """
    candidates = materialize(itemsets.withColumn("itemset", joined("items")))
    selected: dict[int, list[list[str]]] = {}
    rows = []
    for rank in range(1, count + 1):
        selected_map = F.from_json(
            F.lit(json.dumps(selected)), "map<string,array<array<string>>>"
        )
        distances = F.transform(
            selected_map[F.expr("string(label)")],
            lambda x: jaccard_distance(x, "items"),
        )
        best_per_label = (
            candidates.withColumn("distance", F.array_min(distances))
            .filter("distance IS NULL OR distance > 0")
            .groupBy("label")
            .agg(
                F.expr(
                    "min_by(struct(items, itemset, baskets / total, distance), (-distance, -baskets, itemset))"
                )
            )
            .collect()
        )
        if not best_per_label:
            break
        for label, (items, *output_fields) in best_per_label:
            selected.setdefault(label, []).append(items)
            rows.append((label, rank, *output_fields))
    schema = "label int, rank int, itemset string, support double, distance double"
    return create_small_dataframe(itemsets.sparkSession, rows, schema)
