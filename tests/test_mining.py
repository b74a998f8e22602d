"""Tests for itemset, association rule and sequence mining against brute-force enumeration."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest

from starlode.operators import itemsets
from starlode.operators.itemsets import select_diverse_itemsets, frequent_itemsets
from starlode.operators.rules import association_rules, join_matching_antecedents
from starlode.operators.sequences import frequent_subsequences
from starlode.session import materialize, create_small_dataframe
from tests import brute_force

ITEMS = ["", "a", "a, b", "B", "c", "d", "e", "é", "f", "🙂"]
BASKET_SCHEMA = "label int, items array<string>, weight bigint"


def _make_random_baskets():
    rng = random.Random(1)
    rows = [
        (i % 2, sorted(rng.sample(ITEMS, rng.randint(0, 8))), rng.randint(1, 3))
        for i in range(120)
    ]
    return [*rows, (0, ["a", "c", "e"], 60), (2, [], 4)]


def _expected_itemsets(rows, min_support, max_size):
    return {
        (label, items): count
        for label in {row[0] for row in rows}
        for items, count in brute_force.itemsets(
            [r[1:] for r in rows if r[0] == label], min_support, max_size
        ).items()
    }


def _counts(itemsets_df):
    rows = itemsets_df.collect()
    counts = {(row.label, tuple(row["items"])): row.baskets for row in rows}
    assert len(counts) == len(rows)
    return counts


@pytest.mark.parametrize("listed_suffix", [16, 4], ids=["listed", "grown"])
@pytest.mark.parametrize(("min_size", "max_size"), [(1, None), (2, 3)])
def test_itemsets_match_brute_force(
    spark, monkeypatch, listed_suffix, min_size, max_size
):
    monkeypatch.setattr(itemsets, "_MAX_LISTED_SUFFIX", listed_suffix)
    rows = _make_random_baskets()
    itemsets_df = frequent_itemsets(
        create_small_dataframe(spark, rows, BASKET_SCHEMA),
        0.05,
        ["label"],
        min_size=min_size,
        max_size=max_size,
    )
    expected = _expected_itemsets(rows, 0.05, max_size or len(ITEMS))
    assert _counts(itemsets_df) == {
        key: count for key, count in expected.items() if len(key[1]) >= min_size
    }


def test_containing_any_filters_itemsets_without_changing_support(spark):
    rows = _make_random_baskets()
    itemsets_df = frequent_itemsets(
        create_small_dataframe(spark, rows, BASKET_SCHEMA),
        0.1,
        ["label"],
        containing_any=["B", "é"],
    )
    expected = _expected_itemsets(rows, 0.1, len(ITEMS))
    assert _counts(itemsets_df) == {
        key: count for key, count in expected.items() if {"B", "é"} & set(key[1])
    }


def test_infrequent_items_in_large_basket_are_pruned_before_enumeration(spark):
    large_basket = sorted(["a", "b", *map(str, range(200))])
    baskets_df = create_small_dataframe(
        spark, [(0, large_basket, 1), (0, ["a", "b"], 6), (0, [], 93)], BASKET_SCHEMA
    )
    assert _counts(frequent_itemsets(baskets_df, 0.07, ["label"])) == {
        (0, ("a",)): 7,
        (0, ("b",)): 7,
        (0, ("a", "b")): 7,
    }


def _mine_rules(spark, rows, min_support, **thresholds):
    itemsets_df = materialize(
        frequent_itemsets(
            create_small_dataframe(spark, rows, BASKET_SCHEMA), min_support, ["label"]
        )
    )
    rules = association_rules(itemsets_df, ["label"], **thresholds).collect()
    return {
        (rule.label, tuple(rule.antecedent), tuple(rule.consequent)): rule
        for rule in rules
    }


def test_rules_include_multi_item_consequents(spark):
    rows = _make_random_baskets()
    counts = _expected_itemsets(rows, 0.1, len(ITEMS))
    expected = {}
    for (label, items), count in counts.items():
        total = sum(weight for group, _, weight in rows if group == label)
        for antecedent in (
            subset
            for size in range(2, len(items))
            for subset in combinations(items, size)
        ):
            consequent = tuple(item for item in items if item not in antecedent)
            lift = Fraction(
                count * total, counts[label, antecedent] * counts[label, consequent]
            )
            if lift >= Fraction(6, 5):
                expected[label, antecedent, consequent] = pytest.approx(float(lift))
    assert any(len(consequent) > 1 for *_, consequent in expected)
    assert {
        key: rule.lift
        for key, rule in _mine_rules(spark, rows, 0.1, min_antecedent=2).items()
    } == expected


def test_lift_threshold_is_inclusive_and_kulczynski_threshold_is_exclusive(spark):
    scale = 10**11
    rows = [(0, ["a", "b"], 5 * scale), (0, ["b"], 5 * scale), (0, [], 2 * scale)]
    rule = _mine_rules(spark, rows, 0.1)[0, ("a",), ("b",)]
    assert (rule.lift, rule.kulczynski, rule.jaccard, rule.certainty) == pytest.approx(
        (1.2, 0.75, 0.5, 1)
    )
    assert rule.conviction == math.inf
    assert not _mine_rules(spark, rows, 0.1, kulczynski_above=0.75)


def test_baskets_match_exactly_the_antecedents_they_contain(spark):
    baskets = {tuple(items) for _, items, _ in _make_random_baskets()}
    antecedents = [("a",), ("a", "c"), ("a", "c", "f"), ("", "B", "d", "é"), ("a", "z")]
    matches_df = join_matching_antecedents(
        create_small_dataframe(
            spark, [(items,) for items in baskets], "items array<string>"
        ),
        create_small_dataframe(
            spark, [(items,) for items in antecedents], "antecedent array<string>"
        ),
    )
    actual = sorted(
        (tuple(row["items"]), tuple(row.antecedent)) for row in matches_df.collect()
    )
    assert actual == sorted(
        (items, antecedent)
        for items in baskets
        for antecedent in antecedents
        if set(antecedent) <= set(items)
    )


def test_diverse_itemsets_match_greedy_max_min_selection(spark):
    rows = _make_random_baskets()
    counts = {
        items: count
        for (label, items), count in _expected_itemsets(rows, 0.1, 4).items()
        if label and len(items) > 2
    }
    selected = []

    def min_jaccard_distance(items):
        return min(
            (
                1 - len({*items} & {*itemset}) / len({*items, *itemset})
                for itemset in selected
            ),
            default=1,
        )

    while len(selected) < 6:
        selected.append(
            min(
                counts,
                key=lambda items: (
                    -min_jaccard_distance(items),
                    -counts[items],
                    ", ".join(items),
                ),
            )
        )
    itemsets_df = frequent_itemsets(
        create_small_dataframe(spark, rows, BASKET_SCHEMA),
        0.1,
        ["label"],
        min_size=3,
        max_size=4,
    )
    actual = (
        select_diverse_itemsets(itemsets_df, 6)
        .filter("label = 1")
        .orderBy("rank")
        .collect()
    )
    assert [row.itemset for row in actual] == [
        ", ".join(itemset) for itemset in selected
    ]
    assert actual[0].distance is None


def test_repeated_subsequence_is_counted_once_per_row(spark):
    rows = [
        ("Bars", "2", "Low", "Low"),
        ("Bars", "2", "High", "Low"),
        ("Bars", "2", None, "Low"),
    ]
    df = create_small_dataframe(spark, rows, "a string, b string, c string, d string")
    actual = frequent_subsequences(df, df.columns, [], 2, range(2, 6)).collect()
    assert {row.pattern: row.rows for row in actual} == dict.fromkeys(
        ["Bars -> 2", "Bars -> Low", "2 -> Low", "Bars -> 2 -> Low"], 2
    )
