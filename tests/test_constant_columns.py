"""Constant columns must be treated as constant despite floating-point rounding in per-partition sums."""

import pytest

from starlode.plans import profiling, segments
from starlode.sources.schemas import ENTITIES
from tests.builders import append_parquet_file, read_table, make_user, write_tables


@pytest.fixture
def with_constant(small_dir, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def write_dataset(table_name, **constant_columns):
        tables = {name: read_table(small_dir, name) for name in ENTITIES}
        rows = [row | constant_columns for row in tables.pop(table_name)]
        for partition in range(3):
            append_parquet_file(tmp_path, table_name, rows[partition::3])
        return write_tables(tmp_path, **tables)

    return write_dataset


def test_constant_columns_produce_no_reviewer_outliers(spark, tmp_path):
    for partition in range(3):
        append_parquet_file(
            tmp_path,
            "reviewers",
            [make_user(f"{partition} {i}", average_stars=3.7) for i in range(1_406)],
        )
    scores = profiling.reviewer_outliers(spark, str(tmp_path)).collect()
    assert {(row.max_abs_z, row.is_outlier) for row in scores} == {(None, False)}


def test_constant_column_has_null_f_score(spark, with_constant):
    row = (
        profiling.star_group_f_scores(spark, with_constant("reviews", funny=1))
        .filter("feature = 'funny'")
        .first()
    )
    assert (row.between_variance, row.within_variance, row.f_score) == (0, 0, None)


def test_user_kmeans_and_cluster_drivers_handle_constant_column(spark, with_constant):
    data_dir = with_constant("reviewers", average_stars=3.04)
    clustered_count = segments.user_kmeans(spark, data_dir, max_k=2).count()
    row = (
        segments.user_cluster_drivers(spark, data_dir, max_k=2, trees=5)
        .filter("feature = 'average_stars'")
        .first()
    )
    assert sum(row.cluster_sizes) == clustered_count > 300
    assert (row.overall_mean, row.cluster_variances, row.f_score, row.importance) == (
        3.04,
        [0, 0],
        None,
        0,
    )


def test_business_kmeans_handles_constant_column(spark, with_constant):
    assert (
        segments.business_kmeans(
            spark, with_constant("businesses", stars=3.7), max_k=2
        ).count()
        > 300
    )
