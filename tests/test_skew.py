"""Physical plan tests for skew handling, shuffles, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from starlode.operators.joins import lookup_join
from starlode.operators.ranking import top_per_group
from starlode.plans.features import review_features, build_user_features
from starlode.plans.study import StudyDataset, top_review_cities
from starlode.sources.dataset import Dataset


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return run_and_explain


def _make_skewed_df(spark):
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 9000) AS key"
    )


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(
    spark, configured, final_plan
):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = _make_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    plain_join_plan, lookup_join_plan = (
        final_plan(joined_df.groupBy("key").agg(F.expr("sum(id / count)")))
        for joined_df in (
            skewed_df.join(counts_df, "key"),
            lookup_join(skewed_df, counts_df, "key"),
        )
    )
    assert "skew=true" not in plain_join_plan
    assert "skew=true" in lookup_join_plan


def test_top_per_group_limits_before_the_shuffle(spark, final_plan):
    assert "row_number(), 3, Partial" in final_plan(
        top_per_group(_make_skewed_df(spark), ["key"], ["id"], 3)
    )


def test_counting_reviews_reads_one_column(spark, tiny_dir, final_plan):
    assert "ReadSchema: struct<business_id:string>\n" in final_plan(
        top_review_cities(spark, tiny_dir)
    )


def test_study_filters_are_pushed_down(spark, tiny_dir, final_plan):
    plan = final_plan(StudyDataset(Dataset(spark, tiny_dir), min_reviews=1).reviews)
    assert "GreaterThanOrEqual(date,2019-01-01 00:00:00)" in plan
    assert "In(city" in plan


def _get_shuffled_columns(df, capsys):
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


def test_tips_are_filtered_before_aggregation(spark, tiny_dir, capsys):
    StudyDataset(Dataset(spark, tiny_dir)).tip_summaries.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.index("LeftSemi")


def test_user_features_shuffle_profiles_once(
    spark, tiny_dir, tmp_path, configured, capsys
):
    review_features(spark, tiny_dir, str(tmp_path))
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        sum(
            "fans" in columns
            for columns in _get_shuffled_columns(
                build_user_features(Dataset(spark, tiny_dir)), capsys
            )
        )
        == 1
    )
    assert (
        len(
            _get_shuffled_columns(build_user_features(Dataset(spark, tmp_path)), capsys)
        )
        == 1
    )
