"""Tests for checkpointing, shuffle partition sizing and running jobs on empty tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starlode.jobs import all_jobs
from starlode.session import (
    CHECKPOINT_SETTING,
    PARTITION_SETTING,
    run_concurrently,
    materialize,
    shared_folder,
    configure_shuffle_partitions,
)
from tests.builders import write_tables


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_shuffle_partitions_scale_with_input_unless_already_set(spark):
    session = spark.newSession()
    for input_bytes, expected in (
        (1 << 20, None),
        (1 << 40, "4096"),
        (1 << 45, "4096"),
    ):
        configure_shuffle_partitions(session, input_bytes)
        assert session.conf.get(PARTITION_SETTING, None) == expected


def test_only_fixed_size_reports_return_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs_requiring_files = (
        "saved_pattern_chart",
        "review_text_encoding",
        "score_new_reviews",
        "apply_saved_rules",
    )
    jobs_requiring_files += ("foreign_export_import",)
    jobs = {
        name: job
        for name, job in all_jobs().items()
        if name not in jobs_requiring_files
    }
    row_counts = run_concurrently(
        spark, lambda job: len(job(spark, data_dir).collect()), jobs.values()
    )
    assert {
        name: row_count for name, row_count in zip(jobs, row_counts) if row_count
    } == {
        "approx_reviewer_thresholds": 56,
        "approx_silhouette": 1,
        "feature_roc_auc": 4,
        "helpfulness_class_balance": 2,
        "missing_value_counts": 45,
        "model_comparison": 4,
        "rating_probability_ordered": 12,
        "reviewer_binarization": 28,
        "rule_classifier_report": 4,
        "star_group_f_scores": 4,
    }
