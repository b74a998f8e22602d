"""Job tests on small tables with hand-calculated expected values."""

import math

import pytest

from starlode.functions.hours import WEEKDAYS
from starlode.plans import (
    businesses,
    engagement,
    exclusive,
    pattern_summaries,
    patterns,
    ratings,
    rule_model,
)
from starlode.plans.features import FEATURES
from starlode.session import create_small_dataframe
from starlode.sources.sinks import write_table
from tests.builders import make_business, make_review, make_tip, write_tables

# Helpful review counts by business categories. A, B and C co-occur in 5 of 10, D occurs in 6, and all four in 4.
HELPFUL = {"A, B, C, D": 4, "A, B, C": 1, "D": 2, "E": 3}
UNHELPFUL = {"A, B, C": 1, "E": 39}


@pytest.fixture(scope="module")
def baskets(tmp_path_factory):
    reviews = [
        make_review(f"{useful} {categories} {i}", business_id=categories, useful=useful)
        for useful, counts in ((2, HELPFUL), (1, UNHELPFUL))
        for categories, count in counts.items()
        for i in range(count)
    ]
    business_rows = [
        make_business(categories, categories=categories) for categories in HELPFUL
    ]
    return write_tables(
        tmp_path_factory.mktemp("baskets"), businesses=business_rows, reviews=reviews
    )


@pytest.fixture(scope="module")
def places(tmp_path_factory):
    def make_row(business_id, stars, category, price, closing_hour):
        attributes = price and f"{{'RestaurantsPriceRange2': '{price}'}}"
        hours = f"10:0-{closing_hour}:0"
        fields = {
            "stars": stars,
            "categories": f"{category}, Food",
            "attributes": attributes,
        }
        return make_business(
            business_id, hours=dict.fromkeys(WEEKDAYS, hours), **fields
        )

    rows = [
        make_row("a", 5.0, "Bars", "2", 12),
        make_row("b", 4.0, "Bars", "2", 14),
        make_row("c", 2.0, "Bars", "1", 16),
        make_row("d", 3.0, "Cafes", "2", 18),
        make_row("e", 1.5, "Cafes", None, 2),
    ]
    checkins = [
        {"business_id": key, "date": ", ".join("x" * count)}
        for count, key in enumerate("edcba")
    ]
    return write_tables(
        tmp_path_factory.mktemp("places"), businesses=rows, checkins=checkins
    )


def test_category_rules_compute_all_twelve_metrics(spark, baskets):
    rule = (
        patterns.category_rules(spark, baskets)
        .filter("antecedent = 'A, B, C'")
        .first()
        .asDict()
    )
    assert (rule.pop("label"), rule.pop("antecedent"), rule.pop("consequent")) == (
        1,
        "A, B, C",
        "D",
    )
    supports = {
        "antecedent_support": 0.5,
        "consequent_support": 0.6,
        "support": 0.4,
        "representativity": 1,
    }
    metrics = {
        "confidence": 0.8,
        "lift": 4 / 3,
        "leverage": 0.1,
        "conviction": 2,
        "zhang": 0.5,
        "jaccard": 4 / 7,
    }
    assert rule == pytest.approx(
        supports | metrics | {"certainty": 0.5, "kulczynski": 11 / 15}
    )


def test_kulczynski_matrix(spark, baskets):
    cells = {
        row[1:3]: row.kulczynski
        for row in pattern_summaries.rule_kulczynski_matrix(spark, baskets).collect()
    }
    expected_nonzero = {
        ("A, B, C", "D"): 11 / 15,
        ("A, B, D", "C"): 0.9,
        ("A, C, D", "B"): 0.9,
        ("B, C, D", "A"): 0.9,
    }
    assert len(cells) == 16
    assert {key: value for key, value in cells.items() if value} == pytest.approx(
        expected_nonzero
    )


def test_contrasts_include_support_below_minimum(spark, baskets):
    contrasts = exclusive.recounted_category_contrasts(spark, baskets).collect()
    supports = {
        row.itemset: (row.support_helpful, row.support_unhelpful) for row in contrasts
    }
    assert supports.pop("A, B, C") == (0.5, 0.025)
    assert supports == dict.fromkeys(
        ["A, B, D", "A, C, D", "B, C, D", "A, B, C, D"], (0.4, 0)
    )


def test_rule_coverage(spark, tmp_path):
    rows = [
        (name.split(", "), 2) for name, count in HELPFUL.items() for _ in range(count)
    ] + [(["A", "B", "C"], 0)] * 2
    null_exprs = [f"double(NULL) AS {name}" for name in FEATURES if name != "useful"]
    features_df = create_small_dataframe(
        spark, rows, "top_categories array<string>, useful bigint"
    )
    write_table(
        features_df.selectExpr("*", "uuid() AS review_id", *null_exprs),
        str(tmp_path),
        "review_features",
    )
    vocabulary_df = create_small_dataframe(
        spark, list(enumerate("ABCDE")), "rank int, category string"
    )
    write_table(vocabulary_df, str(tmp_path), "category_vocabulary")

    coverage_df = rule_model.rule_coverage(
        spark, str(tmp_path), settings=rule_model.RuleSettings(kulczynski_above=0.7)
    )
    actual = {row.antecedent: row[1:] for row in coverage_df.collect()}
    assert actual.pop("A, B, C") == pytest.approx((1, 7, 3, 7 / 12, 5 / 7, 0.5))
    assert actual == dict.fromkeys(
        ["A, B, D", "A, C, D", "B, C, D"], pytest.approx((1, 4, 0, 1 / 3, 1, 0.4))
    )


def test_business_profiles(spark, places):
    assert businesses.business_profile(spark, places).drop("city").orderBy(
        "business_id"
    ).collect() == [
        ("a", "Bars", "2", 4, 2.0, 2, "Very High", "Low"),
        ("b", "Bars", "2", 3, 4.0, 2, "High", "Low"),
        ("c", "Bars", "1", 2, 6.0, 0, "Medium", "Medium"),
        ("d", "Cafes", "2", 1, 8.0, 1, "Low", "High"),
        ("e", "Cafes", None, 0, 16.0, 0, "Low", "Very High"),
    ]


def test_rating_probabilities_for_values_with_at_least_two_businesses(spark, places):
    report_df = ratings.rating_probability_report(
        spark, places, standard_error=0.36
    ).filter("feature = 'main_category'")
    assert report_df.filter("rank = 1").orderBy("rating_class").select(
        "value", "probability"
    ).collect() == [
        ("Cafes", 1 / 2),
        ("Cafes", 1 / 2),
        ("Bars", 2 / 3),
    ]
    extremes_df = ratings.rating_probability_extremes(
        spark, places, count=1, standard_error=0.36
    )
    assert sorted(extremes_df.select("value", "side", "p_high").collect()) == [
        ("Bars", "top", 2 / 3),
        ("Cafes", "bottom", 0),
        ("Reno", "bottom", 0.4),
        ("Reno", "top", 0.4),
    ]
    ordered_rows = ratings.rating_probability_ordered(
        spark, places, standard_error=0.36
    ).collect()
    assert len(ordered_rows) == 12
    assert sorted(row for row in ordered_rows if row.p_low is not None) == [
        ("checkin_bin", 1, "Low", 0.5, 0.5, 0),
        ("hours_bin", 1, "Low", 0, 0, 1),
        ("price_range", 2, "2", 0, 1 / 3, 2 / 3),
    ]


def test_monthly_trend_and_user_engagement(spark, tmp_path):
    reviews = [
        make_review("1", stars=5.0, useful=2, date="2019-12-31 23:59:59"),
        make_review("2", stars=1.0, useful=None, date="2020-01-01 00:00:00"),
        make_review("3", stars=2.0, useful=3, date="2020-01-02 00:00:00"),
        make_review("4", "v", stars=3.0, date="2020-01-31 00:00:00"),
        make_review("5", "w", stars=None, date="2020-03-01 00:00:00"),
        make_review("6", business_id="unknown", date="2020-02-30 00:00:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        businesses=[make_business("b")],
        reviews=reviews,
        tips=[make_tip(), make_tip(), make_tip(text=None)],
    )
    assert engagement.city_monthly_trend(spark, data_dir).drop("city").orderBy(
        "month"
    ).collect() == [
        ("2019-12", 1, 1, 5.0, 1.0, 1),
        ("2020-01", 3, 2, 2.0, 0.5, 2),
        ("2020-03", 1, 1, None, 0.0, 1),
    ]
    assert engagement.user_engagement(spark, data_dir).orderBy("user_id").collect() == [
        ("u", 4, 3.0, pytest.approx(10 / 3), 2, 2, 2, pytest.approx(math.sqrt(0.5)), 2),
        ("v", 1, 3.0, None, 1, 1, 1, None, 0),
        ("w", 1, None, None, 1, 1, 1, None, 0),
    ]
