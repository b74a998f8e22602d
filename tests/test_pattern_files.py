"""Tests for writing and reading the output files of the pattern mining jobs."""

import ast

import pytest

from starlode.plans.exclusive import (
    exclusive_pattern_chart,
    exclusive_patterns,
    saved_pattern_chart,
)
from starlode.plans.pattern_summaries import diverse_category_itemsets
from starlode.plans.patterns import category_itemsets, city_itemset_difference
from tests.builders import make_business, make_review, write_tables
from tests.support import read_csv, run_job_sql


def _parse_itemset(literal):
    return sorted(ast.literal_eval(literal.removeprefix("frozenset")))


def test_itemset_files_are_overwritten_and_sorted_by_size_descending(
    spark, tiny_dir, tmp_path
):
    category_itemsets(spark, tiny_dir, str(tmp_path), min_size=1)
    result = category_itemsets(spark, tiny_dir, str(tmp_path)).collect()
    for label, name in ((1, "helpful"), (0, "unhelpful")):
        saved_itemsets = [
            _parse_itemset(row["itemset"])
            for row in read_csv(tmp_path / f"category_itemsets_{name}.csv")
        ]
        assert sorted(map(", ".join, saved_itemsets)) == sorted(
            row.itemset for row in result if row.label == label
        )
        assert saved_itemsets == sorted(saved_itemsets, key=len, reverse=True)


def test_city_differences_are_written_largest_first(spark, tiny_dir, tmp_path):
    result_df = city_itemset_difference(spark, tiny_dir, str(tmp_path))
    abs_diffs = [
        abs(float(row["support_diff"]))
        for row in read_csv(tmp_path / "city_itemset_differences.csv")
    ]
    assert abs_diffs == sorted(
        (abs(row.support_diff) for row in result_df.collect()), reverse=True
    )
    assert (
        len(read_csv(tmp_path / "city_itemsets_helpful.csv"))
        == result_df.filter("support_helpful > 0").count()
    )


def test_chart_files_preserve_special_characters_in_category_names(spark, tmp_path):
    categories = ", ".join(
        sorted(['Joe\'s "Best"', "Tea,Cake {x} (New) ", " Crêpes\\"])
    )
    data_dir = write_tables(
        tmp_path,
        businesses=[make_business("b", categories=categories)],
        reviews=[make_review("r", useful=5)],
    )
    chart_rows = exclusive_pattern_chart(spark, data_dir).orderBy("side").collect()
    assert chart_rows == [
        ("helpful", 1, categories, 1.0),
        ("unhelpful", 1, categories, -1.0),
    ]


def test_chart_error_includes_missing_filename(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="exclusive_user_helpful.csv is missing"
    ):
        saved_pattern_chart(spark, str(tmp_path), task="user")


def test_unknown_task_raises(spark, tiny_dir):
    with pytest.raises(ValueError, match="category, user"):
        exclusive_patterns(spark, tiny_dir, task="city")


def test_diverse_itemsets_start_with_max_support_and_have_non_increasing_distance(
    spark, tiny_dir
):
    selected = (
        diverse_category_itemsets(spark, tiny_dir)
        .filter("label = 0")
        .orderBy("rank")
        .collect()
    )
    supports = [
        row["support"]
        for row in run_job_sql("category_itemsets", tiny_dir)
        if row["label"] == 0
    ]
    assert (len(selected), selected[0].support) == (10, max(supports))
    distances = [row.distance for row in selected[1:]]
    assert distances == sorted(distances, reverse=True)
