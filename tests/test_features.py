"""Tests for feature tables and sampling, using inputs small enough to verify by hand."""

import math

import pytest

from starlode.plans.features import review_features, user_features
from starlode.plans.profiling import approx_reviewer_thresholds, reviewer_binarization
from starlode.plans.samples import (
    balanced_review_sample,
    reviewer_sample,
    stratified_review_split,
)
from tests.builders import (
    make_business,
    read_table,
    make_review,
    make_user,
    make_tip,
    write_tables,
)
from tests.support import assert_same_rows, read_csv


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        businesses=[
            make_business("b", categories="Tea, Bars, Tea"),
            make_business("nowhere", city=None),
        ],
        reviewers=[
            make_user(
                "u", elite=None, friends="None", member_since="2018-01-01 23:00:00"
            ),
            make_user("once"),
            make_user("nameless", name=None),
        ],
        reviews=[
            make_review(
                "first", date="2019-01-01 23:00:00", useful=2, text=" two\xa0words "
            ),
            make_review("second", date="2019-01-03 01:00:00", useful=1),
            make_review("incomplete", date="2019-01-04 00:00:00", cool=None),
            *(
                make_review(f"later{n}", date="2019-03-01 00:00:00", useful=1)
                for n in range(3)
            ),
            make_review("also later", date="2019-03-02 00:00:00", text=None),
            make_review("undated", date="2019-02-30 00:00:00"),
            make_review("elsewhere", business_id="nowhere", date="2016-01-01 00:00:00"),
            make_review("single month", "once"),
            *(
                make_review(f"anonymous{n}", "nameless", date=f"2019-0{n}-01 00:00:00")
                for n in (1, 2)
            ),
        ],
        checkins=[
            {"business_id": "b", "date": date} for date in ("x, y,z", "", None, "x")
        ],
        tips=[
            make_tip(),
            make_tip(),
            make_tip(text=None),
            make_tip(business_id="nowhere"),
        ],
    )


def test_review_features_match_expected_values(spark, data, tmp_path):
    rows = {
        row.review_id: row
        for row in review_features(
            spark, data, str(tmp_path), top_categories=1
        ).collect()
    }
    assert sorted(rows) == ["first", "later0", "later1", "later2", "second"]
    first, second = rows["first"], rows["second"]
    assert (first.top_categories, first.word_count, first.label, second.label) == (
        ["Tea"],
        2,
        1,
        0,
    )
    assert (first.account_years, first.elite_years, first.friend_count) == (1.0, 0, 1)
    assert (first.checkin_count, first.tip_count) == (4, 2)
    assert (second.days_since_first, second.days_since_start) == (1, 2)
    assert (first.month_reviews, first.month_std) == (3, pytest.approx(math.sqrt(0.5)))
    assert read_table(tmp_path, "category_vocabulary") == [
        {"rank": 1, "category": "Tea"}
    ]
    assert [
        row["share"] for row in read_csv(tmp_path / "reports/review_labels.csv")
    ] == ["0.8", "0.2"]


def test_user_at_threshold_is_labelled_helpful(spark, data, tmp_path):
    (user,) = user_features(spark, data, str(tmp_path)).collect()
    assert (user.useful, user.label, user.average_stars) == (1.2, 1, 3.7)
    assert [row["rows"] for row in read_csv(tmp_path / "reports/user_labels.csv")] == [
        "0",
        "1",
    ]


def test_saved_flags_match_reported_distribution(spark, small_dir, tmp_path):
    distribution = reviewer_binarization(
        spark, small_dir, str(tmp_path), unchanged=["fans"]
    ).collect()
    assert len(distribution) == 26
    for row in distribution:
        flags = read_table(tmp_path, f"reviewer_flags_{row.method}")
        assert sum(user[row.column_name] for user in flags) == row.ones
    assert max(user["fans"] or 0 for user in flags) > 1


def test_approximate_thresholds_are_within_rank_error(spark, data_root):
    users = read_table(data_root / "sf0.1", "reviewers")
    estimates = approx_reviewer_thresholds(spark, str(data_root / "sf0.1")).collect()
    assert len(estimates) == 14 * 4
    for column, percent, count, threshold in estimates:
        values = [user[column] for user in users if user[column] is not None]
        assert count == len(values)
        assert (
            sum(value < threshold for value in values)
            <= (percent / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= threshold for value in values)
            >= (percent / 100 - 0.001) * count - 1
        )


def test_balanced_sample_is_saved_in_random_order(spark, small_dir, tmp_path):
    sample = balanced_review_sample(spark, small_dir, str(tmp_path)).toPandas()
    saved_rows = read_table(tmp_path, "balanced_reviews")
    assert {row["review_id"] for row in saved_rows} == set(
        sample[sample.kept].review_id
    )
    assert (
        sample.groupby("label").kept.sum().tolist()
        == [sample.label.value_counts().min()] * 2
    )
    assert 120 < sum(row["label"] for row in saved_rows[:300]) < 180


def test_stratified_split_preserves_class_proportions(spark, tiny_dir):
    for _, rows in (
        stratified_review_split(spark, tiny_dir, test_share=0.3)
        .toPandas()
        .groupby("label")
    ):
        assert set(rows.class_size) == {len(rows)}
        assert abs((rows.split == "test").sum() - 0.3 * len(rows)) < 1


def test_sampled_users_are_saved_with_all_columns(spark, tiny_dir, tmp_path):
    sampled_ids = {
        row.user_id
        for row in reviewer_sample(spark, tiny_dir, str(tmp_path), size=7).collect()
        if row.kept
    }
    assert len(sampled_ids) == 7
    expected = [
        user
        for user in read_table(tiny_dir, "reviewers")
        if user["user_id"] in sampled_ids
    ]
    assert_same_rows(read_table(tmp_path, "sampled_reviewers"), expected)
